"""Sinks: appends bind by name and refuse what they cannot place; a staged JDBC load
archives its files only after every append succeeded.

The payments file here is made up for the test.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from feedyard.operators.sinks import append_by_name, create_table
from feedyard.plans.jobs import stage_and_append_jdbc
from feedyard.session import fresh_dir
from feedyard.sources.landing import landing_files

FEED_FIELDS = [
    ("payments", 1, None, "load_file", "string"),
    ("payments", 2, None, "load_dttime", "timestamp"),
    ("payments", 3, "trans_cd", "trans_cd", "string"),
    ("payments", 4, "request_amt", "req_amt", "decimal(18,2)"),
]


def test_append_by_name_refuses_unknown_columns_and_missing_tables(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    create_table(spark, name, "a string, b int", fresh_dir(spark, "sink"))
    append_by_name(spark, spark.createDataFrame([(1, "x")], "b int, a string"), name)
    append_by_name(spark, spark.createDataFrame([("y",)], "a string"), name)
    with pytest.raises(ValueError):
        append_by_name(spark, spark.createDataFrame([("z", 3)], "a string, c int"), name)
    with pytest.raises(Exception):
        append_by_name(spark, spark.createDataFrame([("z",)], "a string"), f"missing_{uuid.uuid4().hex[:8]}")
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted([("x", 1), ("y", None)], key=repr)


def _bucket(spark):
    root = fresh_dir(spark, "jdbc-bucket")
    path = os.path.join(root, "inbound/payments/p1.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write("request_amt,trans_cd\n12.50,ADJ\n,NEW\n")
    ff = spark.createDataFrame(FEED_FIELDS, "feed string, position int, source_field string, target_column string, target_type string")
    return root, ff, landing_files(spark, root, "inbound/payments/")


def test_failed_jdbc_append_keeps_landing_files(spark):
    root, ff, listing = _bucket(spark)
    url = f"jdbc:derby:memory:absent_{uuid.uuid4().hex[:8]}"  # no create=true: the connection fails
    with pytest.raises(Exception):
        stage_and_append_jdbc(spark, root, listing, ff, url, "PAYMENTS")
    assert os.path.exists(os.path.join(root, "inbound/payments/p1.csv"))
    assert not os.path.exists(os.path.join(root, "inbound/processed"))


def test_jdbc_appends_then_archives(spark):
    root, ff, listing = _bucket(spark)
    url = f"jdbc:derby:memory:ok_{uuid.uuid4().hex[:8]};create=true"
    out = stage_and_append_jdbc(spark, root, listing, ff, url, "PAYMENTS")
    rows = sorted((r["TRANS_CD"] if "TRANS_CD" in out.columns else r["trans_cd"]) for r in out.collect())
    assert rows == ["ADJ", "ADJ", "NEW", "NEW"]
    amounts = out.select(F.col(out.columns[3]).alias("amt")).where(F.col("amt").isNotNull()).collect()
    assert sorted(str(r["amt"]) for r in amounts) == ["12.50", "12.50"]
    assert not os.path.exists(os.path.join(root, "inbound/payments/p1.csv"))
    assert os.path.exists(os.path.join(root, "inbound/processed/payments/p1.csv"))


def test_failing_feed_leaves_other_feeds_and_its_files(spark):
    from feedyard.plans.jobs import load_all_feeds

    root = fresh_dir(spark, "all-feeds")
    files = {
        "inbound/checks/c1.csv": "account,check_amount\n0001,1.00\n",
        "inbound/payments/p1.csv": "trans_cd,request_amt\nADJ,2.00\n",
        "gl/subledger/s1.csv": "journalkey,debitamount\n1,3.00\n",
    }
    for key, text in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    rows = [
        ("checks", 1, None, "load_file", "string"), ("checks", 2, None, "load_datetime", "timestamp"),
        ("checks", 3, "account", "acct", "string"), ("checks", 4, "check_amount", "chk_amt", "decimal(20,2)"),
        ("payments", 1, None, "load_file", "string"), ("payments", 2, None, "load_dttime", "timestamp"),
        ("payments", 3, "trans_cd", "trans_cd", "string"), ("payments", 4, "request_amt", "req_amt", "decimal(18,2)"),
        # A type no table can hold: this feed's load fails before it writes anything.
        ("subledger", 1, None, "load_file", "string"), ("subledger", 2, None, "load_datetime", "timestamp"),
        ("subledger", 3, "journalkey", "jrnl_key", "no_such_type"),
    ]
    ff = spark.createDataFrame(rows, "feed string, position int, source_field string, target_column string, target_type string")
    listing = None
    for folder in ("inbound/checks/", "inbound/payments/", "gl/subledger/"):
        part = landing_files(spark, root, folder)
        listing = part if listing is None else listing.unionByName(part)
    report = {r["feed"]: r for r in load_all_feeds(spark, root, listing, ff).collect()}
    assert (report["checks"]["rows_written"], report["checks"]["files_archived"], report["checks"]["files_left"]) == (1, 1, 0)
    assert (report["payments"]["rows_written"], report["payments"]["files_archived"]) == (1, 1)
    assert (report["subledger"]["rows_written"], report["subledger"]["files_deleted"], report["subledger"]["files_left"]) == (0, 0, 1)
    assert os.path.exists(os.path.join(root, "gl/subledger/s1.csv"))
