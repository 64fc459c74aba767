"""Landing files end to end: by-name CSV scans, loads, cleanup and the ledger.

Every file here is made up for the test: invented accounts, names and amounts.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedyard.operators.files import cleanup_plan, execute_cleanup
from feedyard.plans.load import create_ledger, create_target, incremental_load, load_feed, this_load
from feedyard.plans.jobs import drain_in_batches
from feedyard.sources.landing import bind_fields, landing_files, list_files, read_csv_by_name, read_headers, register_csv_tables
from feedyard.sources.records import csv_records
from feedyard.spec import DEFAULT_LAYOUTS, FeedSpec, Field

CHECK_FIELDS = (
    Field(1, None, "load_file", "string"), Field(2, None, "load_datetime", "timestamp"),
    Field(3, "account", "acct", "string"), Field(4, "check_amount", "chk_amt", "decimal(20,2)"),
    Field(5, "payee", "payee", "string"), Field(6, "check_cashed_date", "chk_cashed_dt", "date"),
)


def _spec(**kw):
    return FeedSpec(name="checks", fields=CHECK_FIELDS, landing="in/checks/", cleanup=kw.pop("cleanup", "archive"), archive="in/done/", **kw)


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def bucket(workdir):
    root = workdir
    _write(root, "in/checks/a+b c.csv", "account,check_amount,payee,check_cashed_date\n0001,1.50,\"Doe, \"\"J\"\"\",2025-01-02\n0002,bad,,\n")
    _write(root, "in/checks/sub/11.csv", "﻿payee,check_cashed_date,account,check_amount\r\nZed,,0003,2.25\r\n")
    _write(root, "in/checks/1.csv", "account,check_amount\n0004,3\n0004,3\n")
    _write(root, "in/checks/header_only.csv", "account,check_amount,payee,check_cashed_date\n")
    _write(root, "in/checks/empty.csv", "")
    _write(root, "in/checks_old/x.csv", "account,check_amount\n9999,9\n")
    return root


def test_listing_and_headers(spark, bucket):
    files = {r["object_key"]: r["first_line"] for r in landing_files(spark, bucket, "in/checks/").collect()}
    assert "in/checks_old/x.csv" not in files and "in/checks/empty.csv" not in files
    assert files["in/checks/sub/11.csv"].startswith("﻿payee")
    assert set(r[0] for r in list_files(spark, bucket, "in/checks/").collect()) == {*files, "in/checks/empty.csv"}


def test_scan_binds_by_header_name(spark, bucket):
    files = landing_files(spark, bucket, "in/checks/")
    df = read_csv_by_name(spark, bucket, files, ["account", "check_amount", "payee", "check_cashed_date"])
    rows = sorted(df.collect(), key=lambda r: (r["load_file"], r["account"]))
    assert [r["load_file"] for r in rows] == ["in/checks/1.csv", "in/checks/1.csv", "in/checks/a+b c.csv", "in/checks/a+b c.csv", "in/checks/sub/11.csv"]
    by_acct = {r["account"]: r for r in rows}
    assert by_acct["0001"]["payee"] == 'Doe, "J"'
    assert by_acct["0002"]["payee"] is None and by_acct["0002"]["check_amount"] == "bad"
    assert by_acct["0003"]["payee"] == "Zed" and by_acct["0003"]["check_amount"] == "2.25"
    assert by_acct["0004"]["payee"] is None


def test_quoted_line_break_stays_in_value(spark, workdir):
    _write(workdir, "in/checks/m.csv", 'account,payee\n0001,"two\nlines"\n0002,x\n')
    files = landing_files(spark, workdir, "in/checks/")
    df = read_csv_by_name(spark, workdir, files, ["account", "payee"], multiline=True)
    got = {r["account"]: r["payee"] for r in df.collect()}
    assert got == {"0001": "two\nlines", "0002": "x"}


def test_load_writes_typed_rows_then_archives_only_loaded_files(spark, bucket):
    spec = _spec()
    listing = landing_files(spark, bucket, "in/checks/")
    t0 = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    run = load_feed(spark, spec, bucket, listing, load_time=t0)
    rows = spark.table(run.target).collect()
    assert len(rows) == 5 and {r["load_datetime"] for r in rows} == {t0.replace(tzinfo=None)}
    assert run.metrics == {"rows_read": 5, "rows_written": 5}
    counts = {r["object_key"]: (r["rows_read"], r["rows_written"]) for r in run.per_file.collect()}
    assert counts == {"in/checks/a+b c.csv": (2, 2), "in/checks/sub/11.csv": (1, 1), "in/checks/1.csv": (2, 2), "in/checks/header_only.csv": (0, 0)}
    bad = [r for r in rows if r["acct"] == "0002"][0]
    assert bad["chk_amt"] is None
    status = {r["object_key"]: r["status"] for r in run.cleanup.collect()}
    assert status == {"in/checks/a+b c.csv": "archived", "in/checks/sub/11.csv": "archived", "in/checks/1.csv": "archived"}
    assert os.path.exists(os.path.join(bucket, "in/done/checks/a+b c.csv"))
    assert os.path.exists(os.path.join(bucket, "in/done/checks/sub/11.csv"))
    assert os.path.exists(os.path.join(bucket, "in/checks/header_only.csv"))
    assert os.path.exists(os.path.join(bucket, "in/checks_old/x.csv"))
    again = execute_cleanup(cleanup_plan(run.per_file.where("rows_written > 0").select("object_key"), spec), bucket).collect()
    assert {r["status"] for r in again} == {"already_archived"}


def test_amounts_are_rounded_once_to_the_scale_of_the_target(spark, workdir):
    _write(workdir, "in/checks/a.csv", "account,check_amount\n1,0.049\n")
    target = create_target(spark, _spec().with_fields([f if f.target != "chk_amt" else Field(4, "check_amount", "chk_amt", "decimal(18,1)") for f in CHECK_FIELDS]))
    load_feed(spark, _spec(), workdir, landing_files(spark, workdir, "in/checks/"), target=target)
    assert str(spark.table(target).first()["chk_amt"]) == "0.0"


def test_requested_file_is_exact(spark, bucket):
    spec = _spec()
    listing = landing_files(spark, bucket, "in/checks/")
    run = load_feed(spark, spec, bucket, listing, only=["in/checks/1.csv", "in/checks/missing.csv"])
    assert run.metrics["rows_read"] == 5
    assert run.metrics["kept"] == {"in/checks/1.csv": 2, "in/checks/missing.csv": 0}
    assert os.path.exists(os.path.join(bucket, "in/checks/sub/11.csv"))
    assert not os.path.exists(os.path.join(bucket, "in/checks/1.csv"))


def test_archive_never_overwrites_different_content(spark, bucket):
    spec = _spec()
    _write(bucket, "in/done/checks/1.csv", "something else\n")
    plan = cleanup_plan(spark.createDataFrame([("in/checks/1.csv",)], "object_key string"), spec)
    out = execute_cleanup(plan, bucket).first()
    assert out["status"] == "conflict"
    assert os.path.exists(os.path.join(bucket, "in/checks/1.csv"))


def test_delete_policy_purges_loaded_files(spark, bucket):
    spec = _spec(cleanup="delete")
    run = load_feed(spark, spec, bucket, landing_files(spark, bucket, "in/checks/"))
    assert {r["status"] for r in run.cleanup.collect()} == {"deleted"}
    assert not os.path.exists(os.path.join(bucket, "in/done"))
    assert os.path.exists(os.path.join(bucket, "in/checks/header_only.csv"))


def test_incremental_load_rerun_adds_nothing(spark, bucket):
    spec = _spec(cleanup="keep")
    listing = landing_files(spark, bucket, "in/checks/").withColumnRenamed("object_key", "object_key")
    listing = listing.select("object_key", "size_bytes", "last_modified", "first_line")
    ledger = create_ledger(spark)
    target = create_target(spark, spec)
    first = incremental_load(spark, spec, bucket, listing, ledger, target)
    assert first.rows_written == 5 and first.files_recorded == 3
    second = incremental_load(spark, spec, bucket, listing, ledger, target)
    assert second.rows_written == 0 and second.files_recorded == 0 and second.new_files == 1
    assert spark.table(target).count() == 5
    assert this_load(spark, first.load, spec).count() == 5
    assert spark.table(ledger).where(F.col("feed") == "checks").count() == 3


def _tree(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            p = os.path.join(d, n)
            with open(p, "rb") as f:
                out[os.path.relpath(p, root)] = f.read()
    return out


def test_failed_write_leaves_landing_untouched(spark, bucket):
    spec = _spec()
    # The target lacks a column the feed writes, so the append by name refuses before writing.
    narrow = spec.with_fields([f for f in spec.fields if f.target != "payee"])
    target = create_target(spark, narrow)
    before = _tree(bucket)
    with pytest.raises(Exception):
        load_feed(spark, spec, bucket, landing_files(spark, bucket, "in/checks/"), target=target)
    assert _tree(bucket) == before
    assert spark.table(target).count() == 0


def test_repeated_cleanup_changes_nothing(spark, bucket):
    from feedyard.plans.load import run_cleanup

    spec = _spec()
    run = load_feed(spark, spec, bucket, landing_files(spark, bucket, "in/checks/"))
    after_first = _tree(bucket)
    again = run_cleanup(spark, spec, bucket, run.per_file.where(F.col("rows_written") > 0))
    assert {r["status"] for r in again.collect()} == {"already_archived"}
    assert _tree(bucket) == after_first


def test_text_fields_keep_unmapped_header_fields_in_place():
    from feedyard.sources.landing import text_fields

    spec = ["a", "b", "d"]
    common = "a,b,c,d,e"
    rare = "e,d,c,b,a"
    assert text_fields(spec, [common, rare]) == ["a", "b", "c", "d", "e"]
    assert text_fields(spec, ["﻿z,a"]) == ["z", "a", "b", "d"]
    assert text_fields(spec, [None]) == spec


def test_catalog_registration_binds_by_name_per_layout(spark, bucket):
    from feedyard.plans.jobs import register_landing_view

    spec = _spec()
    listing = landing_files(spark, bucket, "in/checks/")
    name = register_landing_view(spark, bucket, listing, spec)
    by_table = sorted(map(tuple, spark.table(name).collect()), key=repr)
    by_scan = read_csv_by_name(spark, bucket, listing, ["account", "check_amount", "payee", "check_cashed_date"])
    assert by_table == sorted(map(tuple, by_scan.collect()), key=repr)
    assert f"{name}_lines" in [t.name for t in spark.catalog.listTables()]


def test_probe_finds_only_files_with_line_breaks_in_quotes(spark, workdir):
    from feedyard.sources.landing import files_with_broken_lines

    _write(workdir, "p/a.csv", 'id,memo\n1,"two\nlines"\n2,x\n')
    _write(workdir, "p/b.csv", 'id,memo\n1,"a ""quoted"", value"\n')
    _write(workdir, "p/c.csv", "id,memo\n1,plain\n")
    _write(workdir, "p/d.csv", 'id,memo\r\n1,"cr\rinside"\r\n')
    files = landing_files(spark, workdir, "p/")
    assert {r["object_key"] for r in files_with_broken_lines(spark, workdir, files).collect()} == {"p/a.csv", "p/d.csv"}
    rows = read_csv_by_name(spark, workdir, files, ["id", "memo"], multiline=True).collect()
    assert sorted(r["memo"] for r in rows) == ['a "quoted", value', "cr\rinside", "plain", "two\nlines", "x"]


def test_many_files_are_scanned_by_their_common_folder(spark, workdir, monkeypatch):
    import feedyard.sources.landing as landing

    for i in range(6):
        _write(workdir, f"in/checks/m{i % 2}/{i}.csv", ("account,payee\n{0},p{0}\n" if i % 3 else "payee,account\np{0},{0}\n").format(i))
    _write(workdir, "in/checks/m1/7.csv", 'account,payee\n7,"p\n7"\n')
    files = landing_files(spark, workdir, "in/checks/").where("object_key not like '%/4.csv'")

    def scan():
        return sorted(map(tuple, read_csv_by_name(spark, workdir, files, ["account", "payee"], multiline=True).select("account", "payee").collect()))

    named = scan()
    monkeypatch.setattr(landing, "FILES_NAMED", 2)
    assert scan() == named == [*((str(i), f"p{i}") for i in (0, 1, 2, 3, 5)), ("7", "p\n7")]


@pytest.mark.parametrize("range_bytes", [1, 7, 20, 1000])
def test_records_are_the_same_however_a_file_is_divided(spark, workdir, range_bytes):
    lines = ['a,b', '1,"x\n""y"",\n\nz"', '2,5" pipe', '"3",""', '', '4,"\n"', '5,"long ' + "w\n" * 30 + '"', '6,end']
    _write(workdir, "in/a.csv", "\n".join(lines) + "\n")
    _write(workdir, "in/b.csv", "\r\n".join(lines))
    found = csv_records(landing_files(spark, workdir, "in/"), workdir, range_bytes=range_bytes).collect()
    for key in ("in/a.csv", "in/b.csv"):
        assert sorted(r["record"] for r in found if r["object_key"] == key) == sorted(x for x in lines[1:] if x)


def test_kept_counts_agree_for_short_and_long_requests(spark, bucket, monkeypatch):
    import feedyard.plans.load as load

    spec = _spec(cleanup="keep")
    listing = landing_files(spark, bucket, "in/checks/")
    keys = ["in/checks/1.csv", "in/checks/11.csv", "in/checks/sub/11.csv"]
    short = load_feed(spark, spec, bucket, listing, only=keys).metrics["kept"]
    monkeypatch.setattr(load, "KEYS_PER_OBSERVATION", 1)
    long = load_feed(spark, spec, bucket, listing, only=keys).metrics["kept"]
    assert short == long == {"in/checks/1.csv": 2, "in/checks/11.csv": 0, "in/checks/sub/11.csv": 1}


def test_files_that_spark_would_pass_over_are_named_in_an_error(spark, workdir):
    _write(workdir, "p/a.csv", "id\n1\n")
    _write(workdir, "p/_late.csv", "id\n2\n")
    with pytest.raises(Exception, match="_late.csv"):
        landing_files(spark, workdir, "p/")


def test_a_long_header_is_read_to_its_end(spark, workdir):
    _write(workdir, "p/a.csv", "id," + "x" * (2 << 20) + ",last\n1,2,3\n")
    assert read_headers(list_files(spark, workdir, "p/"), workdir).first()["first_line"].endswith(",last")


def test_line_breaks_inside_quotes_stay_in_every_feed(spark, workdir):
    _write(workdir, "in/checks/a.csv", 'account,payee\n1,"two\nlines"\n2,x\n')
    _write(workdir, "in/checks/b.csv", "account,payee\n3,y\n")
    files = landing_files(spark, workdir, "in/checks/")
    name = register_csv_tables(spark, workdir, "in/checks/", files, ["account", "payee"], "quoted_landing", multiline=True)
    assert sorted((r["account"], r["payee"]) for r in spark.table(name).collect()) == [("1", "two\nlines"), ("2", "x"), ("3", "y")]
    assert all(x["multiline"] for x in DEFAULT_LAYOUTS.values())


def test_drain_goes_on_past_rounds_without_rows(spark, workdir):
    fields = spark.createDataFrame(
        [("checks", f.position, f.source, f.target, f.type) for f in CHECK_FIELDS],
        "feed string, position int, source_field string, target_column string, target_type string")
    for i in range(13):
        _write(workdir, f"inbound/checks/{i:02}.csv", "account\n" + ("" if i < 6 else f"{i}\n"))
        os.utime(os.path.join(workdir, f"inbound/checks/{i:02}.csv"), (1_700_000_000 + i, 1_700_000_000 + i))
    history = spark.createDataFrame([], "run_id bigint, feed string, object_key string, size_bytes bigint, last_modified timestamp, loaded_at timestamp, rows_loaded bigint")
    report, target = drain_in_batches(spark, workdir, landing_files(spark, workdir, "inbound/checks/"), fields, history)
    key = "inbound/checks/{}.csv".format
    assert [tuple(r) for r in report.orderBy("round").collect()] == [(2, 5, 4, key("05"), key("09")), (3, 3, 3, key("10"), key("12"))]
    assert sorted(r["acct"] for r in spark.table(target).collect()) == sorted(map(str, range(6, 13)))


def test_long_requests_are_counted_at_one_cost_for_each_line(spark, bucket, monkeypatch):
    """The number of counters that every line passes must not grow with the number of requested files."""
    import feedyard.plans.load as load

    made = []
    monkeypatch.setattr(load, "Observation", lambda name: made.append(Observation(name)) or made[-1])
    keys = ["in/checks/1.csv", *(f"in/checks/none_{i}.csv" for i in range(600)), "in/checks/sub/11.csv"]
    found = load_feed(spark, _spec(cleanup="keep"), bucket, landing_files(spark, bucket, "in/checks/"), only=keys).metrics["kept"]
    assert len(made) == 3
    assert found == dict.fromkeys(keys, 0) | {"in/checks/1.csv": 2, "in/checks/sub/11.csv": 1}


def test_lines_are_not_shuffled_to_meet_their_header(spark):
    lines = spark.createDataFrame([("a.csv", "1", "2"), ("b.csv", "3", "4")], "object_key string, c0 string, c1 string")
    files = spark.createDataFrame([("a.csv", "x,y"), ("b.csv", "y,x")], "object_key string, first_line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bound = bind_fields(lines, files, ["x,y", "y,x"], ["x", "y"], "load_file", False)
        plan = bound._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, bound.collect())) == [("a.csv", "1", "2"), ("b.csv", "4", "3")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
