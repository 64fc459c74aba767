"""Summary postings, number gaps, payment histories and load profiles on small made-up lines, and against plain counts."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedyard.plans.exceptions import journal_reversal_pairs_df
from feedyard.plans.histories import status_history
from feedyard.plans.postings import number_gaps, summarize_journals
from feedyard.plans.profiles import compare_load_profiles
from feedyard.plans.reports import line_digest
from feedyard.sources import tables

LINE = ["journalkey", "companyreferenceid", "bookcode", "currency", "accountingdate", "ledgeraccountreferenceid", "debitamount", "creditamount", "linememo"]


def test_journals_are_posted_whole_or_held_whole(spark):
    head = ("c1", "b", "eur", "2025-01-02")
    rows = [
        ("1", *head, "100", "5.00", None, "x"), ("1", *head, "200", " ", "5", "x"), ("1", *head, "200", " ", "5", "x"),  # the last one repeats a line
        ("02", " C1", "B ", "EUR", "2025-1-2", "100", "1e0", "", "y"), ("2", *head, "300", None, "1", "y"),
        ("3", *head, "100", "5", "", "z"), ("4", *head, "100", "n/a", "", "z"), ("5", *head, None, "0", "", "z"),
        ("6", *head, "100", "1", "", "z"), ("6", "c2", *head[1:], "100", "", "1", "z"), (None, *head, "100", "0", "", "z"),
    ]
    posted, held = summarize_journals(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINE)))
    day = dt.date(2025, 1, 2)
    assert {tuple(r) for r in posted.collect()} == {
        ("C1", "B", "EUR", day, "100", 2, 2, Decimal(6)), ("C1", "B", "EUR", day, "200", 1, 1, Decimal(-5)), ("C1", "B", "EUR", day, "300", 1, 1, Decimal(-1))}
    reasons = {r["journalkey"]: set(r["reasons"]) for r in held.collect()}
    assert reasons == {"3": {"unbalanced"}, "4": {"unreadable amount"}, "5": {"missing code or date"}, "6": {"mixed heads"}, None: {"no journal key"}}
    assert held.count() == 6


@pytest.mark.parametrize("seed", range(3))
def test_gaps_and_delivered_numbers_cover_the_range(spark, seed):
    draw = random.Random(seed)
    there, hold = set(draw.sample(range(200), 90)) | {10**15}, set(draw.sample(range(-20, 230), 60))
    rows = [(n, True, False) for n in there] * 2 + [(n, False, True) for n in hold]
    found = {r.first_missing: (r.last_missing, r.on_hold) for r in number_gaps(spark, spark.createDataFrame(rows, "number bigint, delivered boolean, on_hold boolean")).collect()}
    order = sorted(there)
    assert found == {a + 1: (b - 1, len({h for h in hold if a < h < b})) for a, b in zip(order, order[1:]) if b > a + 1}


def test_a_payment_gets_a_version_for_every_change(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 7)]
    listing = [(f"inbound/payments/{i}.csv", f"e{i}", 1, day[i]) for i in range(5)] + [("inbound/processed/again.csv", "e0", 1, day[5]), ("inbound/payments_old/x.csv", "x", 1, day[5])]
    lines = [(" 007 ", "1.0", None, None, 0), ("007", None, None, None, 0), ("007", "1.00", None, None, 1), ("007", "1", "2025-01-03", None, 2), ("007", "1", "bad", None, 3),
             ("007", "2", None, "2025-02-01", 4), ("", "1", None, None, 0), (None, "1", None, None, 0)]
    rows = [(*r[:4], f"inbound/payments/{r[4]}.csv") for r in lines] + [("007", "9", None, None, f) for f in ("inbound/processed/again.csv", "inbound/payments_old/x.csv")]
    found = status_history(spark.createDataFrame(rows, "pymnt_id_ref string, request_amt string, check_cashed_date string, cancel_date string, src_file string"),
                           spark.createDataFrame(listing, "object_key string, etag string, size_bytes bigint, last_modified timestamp")).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in found] == [
        (day[0], day[2], Decimal(1), None, None, 2), (day[2], day[3], Decimal(1), dt.date(2025, 1, 3), None, 1),
        (day[3], day[4], Decimal(1), None, None, 1), (day[4], None, Decimal(2), None, dt.date(2025, 2, 1), 1)]


def test_profiles_equal_plain_counts(spark, tables_dir):
    found = {(r.load_month, r.field): tuple(r)[3:] for r in compare_load_profiles(spark, tables_dir).where("feed = 'checks'").collect()}
    months = {r.object_key: r.m for r in tables.listing(spark, tables_dir).select("object_key", F.to_date(F.date_trunc("month", "last_modified")).alias("m")).collect()}
    rows = [r.asDict() for r in tables.rows(spark, tables_dir, "checks").where("src_file like 'inbound/checks/%'").collect()]
    for (month, field), values in found.items():
        own, old = ([r[field] for r in rows if test(months[r["src_file"]])] for test in (lambda m: m == month, lambda m: m < month))
        full, before = [v for v in own if v], [v for v in old if v]
        assert values == (len(own), len(full), len(old), len(before), len(set(full)), len(set(full + before)))
    assert len(found) == 7 * len({months[r["src_file"]] for r in rows})


def test_only_lines_of_held_journals_are_moved_whole(spark):
    """A line's memo is in none of the sums, so posted lines leave it where it is."""
    row = ("1", "c1", "b", "eur", "2025-01-02", "100", "0", "0", "memo")
    posted, _ = summarize_journals(spark.createDataFrame([row, row], ", ".join(f"{c} string" for c in LINE)))
    assert [r["lines"] for r in posted.collect()] == [1]
    swapped = [("1", "c1", "b", "eur", "2025-01-02", "100", "0", *x) for x in (("0", None), (None, "0"))]  # equal but for where the null stands
    posted, _ = summarize_journals(spark.createDataFrame(swapped, ", ".join(f"{c} string" for c in LINE)))
    assert [r["lines"] for r in posted.collect()] == [2]


def test_lines_are_told_apart_by_their_digest(spark):
    lines = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)], "x string, y string")
    assert lines.select(*line_digest(lines)).distinct().count() == 4


def test_reversal_search_moves_no_memos(spark):
    """What is shuffled to find equal lines must not grow with fields that no comparison uses."""
    names = ["src_file", "journalkey", "createreversal", "reversaldate", "ledgeraccountreferenceid", "debitamount", "creditamount", "linememo"]
    row = ("gl/subledger/a.csv", "1", "1", "2025-01-02", "100", "5", "0", "memo")
    lines = spark.createDataFrame([row, row, (*row[:-1], None)], ", ".join(f"{c} string" for c in names))
    postings = spark.createDataFrame([(7, 1, "2025-01-02", "100", "0", "5"), (7, 2, "2025-01-02", "100", "0", "5")],
                                     "posting_id bigint, line_no int, posted_date string, ledger_account string, debit_amount string, credit_amount string")
    found = journal_reversal_pairs_df(lines, postings)
    moved = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x]
    assert moved and not any("linememo" in x for x in moved)
    assert [(r["lines"], r["reversals"], r["state"]) for r in found.collect()] == [(2, [7], "once")]
