"""Files loaded twice are replaced as a whole. The files are made up for the test."""

import os
from collections import Counter

from pyspark.sql import functions as F

from feedyard.plans.load import load_feed
from feedyard.plans.reload import create_file_target, replace_recorded_files
from feedyard.sources.landing import landing_files
from feedyard.spec import FeedSpec, Field

SPEC = FeedSpec(name="checks", landing="in/checks/", fields=(
    Field(1, None, "load_file", "string"), Field(2, None, "load_datetime", "timestamp"), Field(3, "account", "acct", "string")))


def _write(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("account\n" + "".join(f"{x}\n" for x in lines))


def test_recorded_files_give_way_to_their_present_lines(spark, workdir):
    names = {"twice": "in/checks/a+b c=d.csv", "changed": "in/checks/m/it's.csv", "emptied": "in/checks/e.csv", "other": "in/checks/o.csv"}
    for name, key in names.items():
        _write(workdir, key, [name, name])  # a line repeated within a file stays
    target = create_file_target(spark, SPEC)
    for _ in range(2):
        load_feed(spark, SPEC, workdir, landing_files(spark, workdir, SPEC.landing), target=target, cleanup=False)
    _write(workdir, names["changed"], ["new"])
    _write(workdir, names["emptied"], [])
    ledger = spark.createDataFrame([("checks", key) for name, key in names.items() if name != "other"] + [("payments", names["other"])], "feed string, object_key string")
    before = spark.table(target).agg(F.max("load_datetime")).first()[0]
    for _ in range(2):  # a second run changes only the load time
        found = replace_recorded_files(spark, workdir, landing_files(spark, workdir, SPEC.landing), SPEC, ledger, target).collect()
        assert Counter((r.load_file, r.acct) for r in found) == {(names["twice"], "twice"): 2, (names["changed"], "new"): 1, (names["other"], "other"): 4}
        times = {r.load_datetime for r in found if r.load_file != names["other"]}
        assert len(times) == 1 and times.pop() > before
    assert all(os.path.exists(os.path.join(workdir, key)) for key in names.values())
