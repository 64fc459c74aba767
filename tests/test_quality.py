"""Quarantine splits: each bad line lands in the quarantine with the first rule it breaks,
every other line reaches the target typed as a file load types it.

The check and journal lines here are made up for the test, some deliberately broken.
"""

from pyspark.sql import functions as F

from feedyard.plans.quality import check_quarantine_reason, journal_quarantine_reason, quarantine_split
from feedyard.sources import tables
from feedyard.spec import feed_spec

CHECK_COLS = "src_file string, account string, check_amount string, account_status string, transaction_date string, check_number string, payee string, check_cashed_date string"


def test_check_quarantine_reasons_and_good_lines(spark, tables_dir):
    spec = feed_spec(tables.feed_fields(spark, tables_dir), "checks")
    rows = [
        ("f/a.csv", "0001", "10.00", "F", "2025-01-02", "100", "Ann", "2025-01-05"),   # good
        ("f/a.csv", "0001", "10.00", "F", "2025-01-02", "100", "Ann", "2025-01-05"),   # repeat, good
        ("f/a.csv", "", "5", "O", "2025-01-02", "101", "", ""),                        # good, empties
        ("f/a.csv", "0002", "1.00", "O", "2025-01-02", "  ", "Bo", None),              # blank number
        ("f/a.csv", "0002", "1.00", "O", "2025-01-02", None, "Bo", None),              # null number
        ("f/b.csv", "0003", "$5", "O", "2025-01-02", "102", "Cy", None),               # bad amount
        ("f/b.csv", "0003", "", "O", "2025-01-02", "103", "Cy", None),                 # empty amount
        ("f/b.csv", "0003", "5", "O", "2025-02-30", "104", "Cy", None),                # impossible date
        ("f/b.csv", "0003", "5", "F", "2025-02-03", "105", "Cy", "N/A"),               # bad cashed date
        ("f/b.csv", None, "$5", "O", "junk", None, None, "N/A"),                      # first rule wins
    ]
    lines = spark.createDataFrame(rows, CHECK_COLS)
    target, quarantine = quarantine_split(spark, lines, check_quarantine_reason, spec, lines.columns)
    bad = {(r["check_number"], r["reason"]) for r in spark.table(quarantine).collect()}
    assert bad == {("  ", "no_check_number"), (None, "no_check_number"), ("102", "bad_amount"), ("103", "bad_amount"),
                   ("104", "bad_tran_dt"), ("105", "bad_cashed_dt")}
    assert spark.table(quarantine).count() == 7
    good = spark.table(target)
    assert good.count() == 3
    empties = good.where(F.col("chk_num") == "101").first()
    assert empties["acct"] is None and empties["payee"] is None and empties["chk_cashed_dt"] is None
    assert str(empties["chk_amt"]) == "5.00"


def test_journal_quarantine_reasons(spark, tables_dir):
    spec = feed_spec(tables.feed_fields(spark, tables_dir), "subledger")
    base = {c: None for c in spec.source_fields}
    cases = [
        ("1", "2025-01-31", "10.5", "", "210500", None),
        ("1", "2025-01-31", "", "10.5", "210500", None),
        ("JRN1", "2025-01-31", "1", None, "210500", "bad_journal_key"),
        ("2", "31/01/2025", "1", None, "210500", "bad_accounting_date"),
        ("3", "2025-01-31", "1,0", None, "210500", "bad_amount"),
        ("4", "2025-01-31", "1", "2", "210500", "both_amounts"),
        ("5", "2025-01-31", "", None, "210500", "no_amount"),
        ("6", "2025-01-31", "1", None, " ", "no_account"),
    ]
    rows = []
    for i, (key, day, dr, cr, acct, _) in enumerate(cases):
        r = dict(base, journalkey=key, accountingdate=day, debitamount=dr, creditamount=cr, ledgeraccountreferenceid=acct,
                 journallineexternalreferenceid=str(i))
        rows.append(("gl/subledger/x.csv", *[r[c] for c in spec.source_fields]))
    schema = "src_file string, " + ", ".join(f"`{c}` string" for c in spec.source_fields)
    lines = spark.createDataFrame(rows, schema)
    target, quarantine = quarantine_split(spark, lines, journal_quarantine_reason, spec, ["src_file", "journalkey", "journallineexternalreferenceid"])
    got = {r["journallineexternalreferenceid"]: r["reason"] for r in spark.table(quarantine).collect()}
    assert got == {str(i): c[-1] for i, c in enumerate(cases) if c[-1] is not None}
    assert spark.table(target).count() == 2
