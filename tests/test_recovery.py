"""Lost targets are rebuilt from archived and left-over files. The files and the ledger are made up for the test."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from feedyard.plans.recovery import rebuild_targets

FIELDS = [("checks", 1, "account", "acct", "string"), ("checks", 2, "check_amount", "chk_amt", "decimal(20,2)"), ("checks", 3, "payee", "payee", "string"),
          ("payments", 1, "request_amt", "req_amt", "decimal(18,2)"), ("payments", 2, "account", "account", "string"), ("payments", 3, "ssn", "ssn", "string"),
          ("subledger", 1, "journalkey", "journalkey", "string")]
STAMPS = [(feed, 10 + i, None, *column) for feed in ("checks", "payments", "subledger") for i, column in enumerate([("load_file", "string"), ("load_datetime", "timestamp")])]


def day(n):
    return dt.datetime(2026, 1, n)


def test_lost_targets_are_rebuilt(spark, workdir):
    checks, payments = "account,check_amount,payee", "﻿ssn,account,request_amt"
    files = {  # key: header, lines, time
        "inbound/checks/left.csv": (checks, ["1,1.50,x", "1,1.50,x"], 1),
        "inbound/checks/changed.csv": (checks, ["2,9,new"], 9),
        "inbound/processed/changed.csv": (checks, ["2,2,old"], 8),
        "inbound/processed/both.csv": (payments, ["900000001,3,30"], 8),
        "inbound/processed/twice.csv": ("payee,account", ["y,4"], 8),
        "inbound/payments/empty.csv": (payments, [], 1),
    }
    listed = []
    for key, (header, lines, at) in files.items():
        path = os.path.join(workdir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([header, *lines]) + "\n")
        listed.append((key, os.path.getsize(path), day(at), header))
    size = {key: n for key, n, *_ in listed}
    before = {key: open(os.path.join(workdir, key), "rb").read() for key in files}
    old, both, twice = (size[f"inbound/processed/{n}.csv"] for n in ("changed", "both", "twice"))
    ledger = [("checks", "inbound/checks/left.csv", size["inbound/checks/left.csv"], day(1), day(d)) for d in (3, 2)]  # recorded by a retried run, too
    ledger += [
        ("checks", "inbound/checks/changed.csv", old, day(1), day(2)),
        ("checks", "inbound/checks/both.csv", both, day(1), day(2)),  # the archive has the other feed's file of that name
        ("payments", "inbound/payments/both.csv", both, day(1), day(2)),
        ("checks", "inbound/checks/twice.csv", twice, day(1), day(2)), ("checks", "inbound/checks/m/twice.csv", twice, day(2), day(4)),
        ("checks", "inbound/checks/twice.csv", twice + 1, day(3), day(5)),
        ("payments", "inbound/payments/empty.csv", size["inbound/payments/empty.csv"], day(1), day(2)),
        ("subledger", "gl/subledger/gone.csv", 5, day(1), day(2)),
    ]
    args = (spark, workdir, spark.createDataFrame(listed, "object_key string, size_bytes bigint, last_modified timestamp, first_line string"),
            spark.createDataFrame(FIELDS + STAMPS, "feed string, position int, source_field string, target_column string, target_type string"),
            spark.createDataFrame(ledger, "feed string, object_key string, size_bytes bigint, last_modified timestamp, loaded_at timestamp"))
    report, targets = rebuild_targets(*args)
    want = {
        ("checks", "inbound/checks/left.csv", day(2)): (0, 2, Decimal(3)), ("checks", "inbound/checks/changed.csv", day(2)): (0, 1, Decimal(2)),
        ("checks", "inbound/checks/both.csv", day(2)): (1, 0, Decimal(0)), ("payments", "inbound/payments/both.csv", day(2)): (0, 1, Decimal(30)),
        ("checks", "inbound/checks/twice.csv", day(2)): (1, 0, Decimal(0)), ("checks", "inbound/checks/m/twice.csv", day(4)): (0, 1, Decimal(0)),
        ("checks", "inbound/checks/twice.csv", day(5)): (1, 0, Decimal(0)), ("payments", "inbound/payments/empty.csv", day(2)): (0, 0, Decimal(0)),
    }
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()} == want
    tables = {feed: Counter(map(tuple, spark.table(name).collect())) for feed, name in targets.items()}
    assert tables["checks"]["1", Decimal("1.50"), "x", "inbound/checks/left.csv", day(2)] == 2
    again, _ = rebuild_targets(*args, targets=targets)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in again.collect()} == want
    assert {feed: Counter(map(tuple, spark.table(name).collect())) for feed, name in targets.items()} == tables
    assert {key: open(os.path.join(workdir, key), "rb").read() for key in files} == before
