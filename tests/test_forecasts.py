"""The clearing forecast against a plain restatement over all checks, and on small made-up ones."""

import datetime as dt
from collections import defaultdict

import pytest

from feedyard.plans.forecasts import expected_clearings
from feedyard.plans.reports import issued_checks
from feedyard.sources import tables

AS_OF = dt.date(2026, 6, 30)
COLUMNS = ["account", "check_number", "transaction_date", "check_cashed_date", "check_amount", "src_file"]


def plain_forecast(checks, horizon):
    seen = []
    for acct, issued, cashed, amount in checks:
        if issued is None or issued > AS_OF or (cashed and cashed < issued):
            continue
        seen.append((acct, (AS_OF - issued).days, (cashed - issued).days if cashed and cashed <= AS_OF else None, float(amount or 0)))
    rates = {}

    def rate(day):
        if day not in rates:
            risk = sum(1 for _, age, delay, _ in seen if age >= day and (delay is None or delay >= day))
            rates[day] = sum(1 for *_, delay, _ in seen if delay == day) / risk if risk else 0
        return rates[day]

    found = defaultdict(lambda: [0.0, 0.0])
    for acct, age, delay, amount in seen:
        still = 1.0
        for ahead in range(1, horizon + 1) if delay is None else ():
            chance = still * rate(age + ahead)
            still *= 1 - rate(age + ahead)
            row = found[acct, AS_OF + dt.timedelta(ahead)]
            row[0] += chance
            row[1] += chance * amount
    return found


def assert_forecast(rows, horizon=30):
    got = {(r.acct, r.day): [r.expected_checks, r.expected_amount] for r in expected_clearings(rows, AS_OF, horizon).collect()}
    want = plain_forecast([(r.acct, r.issued, r.cashed, r.amount) for r in issued_checks(rows).collect()], horizon)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9)
    return got


def test_forecast_equals_a_plain_one(spark, tables_dir):
    assert assert_forecast(tables.rows(spark, tables_dir, "checks"))


def test_odd_checks(spark):
    file = "inbound/checks/a.csv"
    rows = [("a", "1", "2026-06-20", "2026-06-24", "1", file), ("a", "2", "2026-06-28", None, "10", file), ("a", " 2 ", "2026-06-28", None, "10", file),
            ("b", "3", "2026-06-27", "2026-07-02", None, file),  # cashed later than the forecast's day: open
            ("c", "4", "2026-07-01", None, "5", file), ("c", "5", None, None, "5", file), ("c", "6", "2026-06-05", "2026-06-01", "5", file),
            ("c", "7\n", "2026-06-28", None, "5", file), ("d", "8", "2026-06-28", None, "5", "inbound/checks_old/a.csv")]
    got = assert_forecast(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)), 3)
    assert {acct for acct, _ in got} == {"a", "b"}
    assert got["a", dt.date(2026, 7, 2)] == [1, 10] and got["b", dt.date(2026, 7, 1)] == [1, 0]
    assert got["a", dt.date(2026, 7, 3)] == [0, 0]


def test_no_checks(spark):
    assert expected_clearings(spark.createDataFrame([], ", ".join(f"{c} string" for c in COLUMNS))).count() == 0
