"""Business reports over the landed feed lines.

Each report reads the raw line tables (one row per CSV data line, with its
file in ``src_file``), keeps the lines of the feed's landing folder, applies
the feed's cast rules and aggregates. All are single-pass partial/final hash
aggregations: a hot key (one account holding a third of all checks) is
combined map-side before the shuffle, so no task sees its raw lines. Joins
between sides happen only after each side is aggregated to its key.

Every report has a DataFrame-level function and a ``(spark, tables_dir)``
wrapper that reads the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal, cast_failed
from feedyard.functions.paths import month_start, under_folder, utc_date
from feedyard.sources import tables
from feedyard.spec import DEFAULT_LAYOUTS


def landing_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines whose file lies in the feed's landing folder (subfolders included)."""
    return lines.where(under_folder("src_file", DEFAULT_LAYOUTS[feed]["landing"]))


#: Stands for NULL where a line's fields are hashed, since hashes pass over NULLs; no field holds this text.
NO_VALUE = "\0no value\0"


def line_digest(lines: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all fields, so that lines can be told apart without moving their texts."""
    fields = F.array(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NO_VALUE)) for c in lines.columns))
    return [F.xxhash64(F.lit(salt), fields).alias(f"digest_{salt}") for salt in (1, 2)]


def _nullif_empty(c):
    return F.when(c != "", c)


def _zero_sum(c, scale: int):
    """Exact sum with NULLs counted as zero."""
    return F.coalesce(F.sum(c), F.lit(0).cast(f"decimal(30,{scale})"))


# ---------------------------------------------------------------- checks

def checks_by_account_status_df(check_rows: DataFrame) -> DataFrame:
    """Checks, total amount and cashed checks per account status over the checks landing lines."""
    lines = landing_lines(check_rows, "checks")
    return (
        lines.groupBy(_nullif_empty(F.col("account_status")).alias("acct_stts"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.sum(cast_decimal("check_amount", 20, 2)).alias("total"),
            F.count(cast_date("check_cashed_date")).alias("cashed"),
        )
    )


def daily_cashed_checks_df(check_rows: DataFrame) -> DataFrame:
    """Per cashed date: checks, amount and distinct drawing accounts."""
    lines = landing_lines(check_rows, "checks").select(
        cast_date("check_cashed_date").alias("chk_cashed_dt"),
        cast_decimal("check_amount", 20, 2).alias("amt"),
        "account",
    )
    return (
        lines.where(F.col("chk_cashed_dt").isNotNull())
        .groupBy("chk_cashed_dt")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.sum("amt").alias("amount_total"),
            F.countDistinct("account").alias("accounts"),
        )
    )


def top_payees_by_amount_df(check_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` payees with the largest total; the limit is the report itself."""
    lines = landing_lines(check_rows, "checks").select("payee", cast_decimal("check_amount", 20, 2).alias("amt"))
    per_payee = (
        lines.where(F.col("payee").isNotNull() & F.col("amt").isNotNull())
        .groupBy("payee")
        .agg(F.count(F.lit(1)).alias("checks"), F.sum("amt").alias("total"))
    )
    top = per_payee.orderBy(F.col("total").desc(), F.col("payee").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("payee").asc())))
    return ranked.select(F.col("rank").cast("int"), "payee", "checks", "total")


def account_activity_summary_df(check_rows: DataFrame) -> DataFrame:
    """Per drawing account: checks, amount, first and last transaction date, cashed count and share."""
    lines = landing_lines(check_rows, "checks").select(
        _nullif_empty(F.col("account")).alias("acct"),
        cast_decimal("check_amount", 20, 2).alias("amt"),
        cast_date("transaction_date").alias("tran_dt"),
        cast_date("check_cashed_date").alias("cashed_dt"),
    )
    agg = lines.groupBy("acct").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum("amt").alias("total"),
        F.min("tran_dt").alias("first_tran_dt"),
        F.max("tran_dt").alias("last_tran_dt"),
        F.count("cashed_dt").alias("cashed"),
    )
    return agg.withColumn("cashed_share", (F.col("cashed") / F.col("checks")).cast("double"))


def late_cashed_checks_df(check_rows: DataFrame, stale_after_days: int = 180) -> DataFrame:
    """Per drawing account: checks cashed long after issue (stale-dated) or before their issue date.

    Only lines with both an issue and a cashed date count. ``stale_after_days``
    is the age past which a bank would normally refuse a check. One partial
    and final aggregation per account, so the busiest account is combined
    map-side.
    """
    lines = landing_lines(check_rows, "checks").select(
        _nullif_empty(F.col("account")).alias("acct"),
        cast_decimal("check_amount", 20, 2).alias("amt"),
        F.datediff(cast_date("check_cashed_date"), cast_date("transaction_date")).alias("days"),
    ).where(F.col("days").isNotNull())
    stale = F.col("days") > stale_after_days
    agg = lines.groupBy("acct").agg(
        F.count(F.lit(1)).alias("cashed"),
        F.count_if(stale).alias("stale_cashed"),
        F.sum(F.when(stale, F.col("amt"))).cast("decimal(30,2)").alias("stale_amount"),
        F.count_if(F.col("days") < 0).alias("cashed_before_issue"),
        F.max("days").cast("int").alias("max_days"),
    )
    return agg.where((F.col("stale_cashed") > 0) | (F.col("cashed_before_issue") > 0))


def issued_checks(check_rows: DataFrame) -> DataFrame:
    """acct, number, issued, cashed, amount: one row per check of the landing folder.

    A check is a pair of account and number; all its lines, repeated or sent
    again, are one check with its earliest dates and its largest amount. Lines
    without an account or without a numeric check number are left out.
    """
    acct, number = F.trim("account"), F.trim("check_number")
    lines = landing_lines(check_rows, "checks").where((acct != "") & number.rlike(r"^[0-9]+\z"))
    return lines.groupBy(acct.alias("acct"), number.alias("number")).agg(
        F.min(cast_date("transaction_date")).alias("issued"),
        F.min(cast_date("check_cashed_date")).alias("cashed"),
        F.max(cast_decimal("check_amount", 20, 2)).alias("amount"),
    )


def outstanding_checks_at_month_end_df(check_rows: DataFrame, first: dt.date = dt.date(2025, 1, 31), last: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Per drawing account and month end, the checks issued by that day and not yet cashed, as a bank reconciliation needs them.

    Lines are reduced to checks before the months multiply them.
    """
    checks = issued_checks(check_rows)
    months = F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))
    ends = F.filter(F.transform(months, F.last_day), lambda m: (m >= F.col("issued")) & (F.col("cashed").isNull() | (F.col("cashed") > m)))
    return checks.select("acct", "issued", "amount", F.explode(ends).alias("month_end")).groupBy("acct", "month_end").agg(
        F.count(F.lit(1)).alias("checks"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount_total"), F.min("issued").alias("oldest_dt"))


def check_control_totals_df(check_rows: DataFrame) -> DataFrame:
    """Per checks file: lines, amount total, unreadable amounts and cashed lines."""
    return check_rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(cast_decimal("check_amount", 20, 2)).cast("decimal(38,2)").alias("amount_total"),
        F.count_if(cast_failed("check_amount", "decimal(20,2)")).alias("bad_amounts"),
        F.count(cast_date("check_cashed_date")).alias("cashed"),
    )


# ---------------------------------------------------------------- payments

def _method(c="pymnt_method"):
    return _nullif_empty(F.upper(F.trim(F.col(c))))


def payments_by_unit_and_cycle_df(payment_rows: DataFrame) -> DataFrame:
    """Per operating unit and cycle date: requests, amount and distinct payees."""
    lines = landing_lines(payment_rows, "payments")
    return lines.groupBy(
        F.col("operating_unit").alias("wrktg_oprtg_unit_id"),
        cast_date("cycle_date").alias("cycle_dt"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(cast_decimal("request_amt", 18, 2)).alias("amount_total"),
        F.countDistinct("name1").alias("payees"),
    )


def payment_control_totals_df(payment_rows: DataFrame) -> DataFrame:
    """Per payments file and payment method: lines, amount, cancelled and cashed lines."""
    return payment_rows.groupBy("src_file", _method().alias("method")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(cast_decimal("request_amt", 18, 2)).cast("decimal(38,2)").alias("amount_total"),
        F.count(cast_date("cancel_date")).alias("cancelled"),
        F.count(cast_date("check_cashed_date")).alias("cashed"),
    )


def stale_uncashed_payments_df(payment_rows: DataFrame, as_of: dt.date = dt.date(2026, 6, 30), age_days: int = 180) -> DataFrame:
    """Check payments neither cashed nor cancelled ``age_days`` after the check date."""
    lines = landing_lines(payment_rows, "payments").where(_method() == "CHK")
    typed = lines.select(
        "src_file", "pymnt_id_ref", "holder_id",
        cast_date("check_date").alias("chk_dt"),
        cast_decimal("request_amt", 18, 2).alias("req_amt"),
        cast_date("check_cashed_date").alias("cashed"),
        cast_date("cancel_date").alias("cancelled"),
        "unclaimed_property_type_code",
    )
    cutoff = F.date_sub(F.lit(as_of), age_days)
    stale = typed.where(F.col("chk_dt").isNotNull() & (F.col("chk_dt") <= cutoff) & F.col("cashed").isNull() & F.col("cancelled").isNull())
    return stale.select(
        "src_file", "pymnt_id_ref", "holder_id", "chk_dt", "req_amt",
        F.datediff(F.lit(as_of), F.col("chk_dt")).cast("int").alias("age_days"),
        (F.col("unclaimed_property_type_code").isNotNull() & (F.col("unclaimed_property_type_code") != "")).alias("reported"),
    )


def check_payment_reconciliation_df(check_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Check payment requests against check records, matched by trimmed check number.

    Each side is aggregated to one row per number before the full outer join,
    so the join moves one row per number and side.
    """
    pay = (
        landing_lines(payment_rows, "payments")
        .where(_method() == "CHK")
        .select(F.trim("pymnt_id_ref").alias("number"), cast_decimal("request_amt", 18, 2).alias("amt"))
        .where(F.col("number").isNotNull() & (F.col("number") != ""))
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("payment_lines"), F.max("amt").alias("requested"))
    )
    chk = (
        landing_lines(check_rows, "checks")
        .select(F.trim("check_number").alias("number"), cast_decimal("check_amount", 20, 2).alias("amt"))
        .where(F.col("number").isNotNull() & (F.col("number") != ""))
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("check_lines"), F.max("amt").alias("cashed_amount"))
    )
    both = pay.join(chk, "number", "full_outer")
    pl = F.coalesce("payment_lines", F.lit(0))
    cl = F.coalesce("check_lines", F.lit(0))
    status = (
        F.when(cl == 0, "payment_only")
        .when(pl == 0, "check_only")
        .when(F.coalesce(F.col("requested") == F.col("cashed_amount"), F.lit(False)), "matched")
        .otherwise("amount_mismatch")
    )
    return both.select("number", pl.cast("bigint").alias("payment_lines"), cl.cast("bigint").alias("check_lines"), "requested", "cashed_amount", status.alias("status"))


def payment_check_amount_drift_df(check_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Per month of check date and operating unit: check payments whose cashed check amount differs from the request.

    A check payment (method CHK) is cashed when a checks landing line with the
    same trimmed check number has a cashed date; its cashed amount is the
    largest amount on those lines. Payment lines are first reduced to one row
    per (number, month, unit, requested amount) and cashed checks to one row
    per number, so the join moves per-key rows, not raw lines, and a repeated
    line only raises a count.
    """
    pay = (
        landing_lines(payment_rows, "payments")
        .where(_method() == "CHK")
        .select(
            F.trim("pymnt_id_ref").alias("number"),
            month_start(cast_date("check_date")).alias("month"),
            F.col("operating_unit").alias("wrktg_oprtg_unit_id"),
            cast_decimal("request_amt", 18, 2).alias("requested"),
        )
        .where(F.col("number").isNotNull() & (F.col("number") != "") & F.col("month").isNotNull())
        .groupBy("number", "month", "wrktg_oprtg_unit_id", "requested")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cashed = (
        landing_lines(check_rows, "checks")
        .where(cast_date("check_cashed_date").isNotNull())
        .select(F.trim("check_number").alias("number"), cast_decimal("check_amount", 20, 2).alias("amt"))
        .where(F.col("number").isNotNull() & (F.col("number") != ""))
        .groupBy("number")
        .agg(F.max("amt").alias("cashed_amount"))
    )
    j = pay.join(cashed, "number", "left")
    drift = F.col("cashed_amount").isNotNull() & F.col("requested").isNotNull() & (F.col("cashed_amount") != F.col("requested"))
    n = F.col("n")
    return j.groupBy("month", "wrktg_oprtg_unit_id").agg(
        F.sum(n).cast("bigint").alias("payments"),
        F.sum(F.when(F.col("cashed_amount").isNotNull(), n).otherwise(0)).cast("bigint").alias("cashed"),
        F.sum(F.when(drift, n).otherwise(0)).cast("bigint").alias("drifted"),
        F.sum(F.when(drift, F.col("requested") * n)).cast("decimal(38,2)").alias("requested_total"),
        F.sum(F.when(drift, F.col("cashed_amount") * n)).cast("decimal(38,2)").alias("cashed_total"),
        F.sum(F.when(drift, (F.col("cashed_amount") - F.col("requested")) * n)).cast("decimal(38,2)").alias("drift_total"),
    )


# ---------------------------------------------------------------- sub-ledger

def _journal_typed(journal_rows: DataFrame) -> DataFrame:
    return landing_lines(journal_rows, "subledger").select(
        "src_file",
        cast_bigint("journalkey").alias("jrnl_key"),
        cast_decimal("debitamount", 20, 6).alias("dr"),
        cast_decimal("creditamount", 20, 6).alias("cr"),
        cast_date("accountingdate").alias("acctg_dt"),
        "ledgeraccountreferenceid",
        "createreversal",
        "reversaldate",
    )


def journal_balance_check_df(journal_rows: DataFrame) -> DataFrame:
    """Per journal: lines, debit and credit totals, difference and whether it balances."""
    j = _journal_typed(journal_rows).where(F.col("jrnl_key").isNotNull())
    return balance_from_totals(
        j.groupBy("jrnl_key").agg(F.count(F.lit(1)).alias("lines"), _zero_sum(F.col("dr"), 6).alias("debit_total"), _zero_sum(F.col("cr"), 6).alias("credit_total"))
    )


def balance_from_totals(totals: DataFrame) -> DataFrame:
    """Add difference and balanced to per-journal totals."""
    diff = (F.col("debit_total") - F.col("credit_total")).cast("decimal(31,6)")
    return totals.select(
        "jrnl_key", "lines",
        F.col("debit_total").cast("decimal(30,6)").alias("debit_total"),
        F.col("credit_total").cast("decimal(30,6)").alias("credit_total"),
        diff.alias("difference"),
        (diff == 0).alias("balanced"),
    )


def trial_balance_by_account_month_df(journal_rows: DataFrame) -> DataFrame:
    """Per ledger account and accounting month: lines, debits, credits and net."""
    j = _journal_typed(journal_rows)
    agg = j.groupBy(
        _nullif_empty(F.col("ledgeraccountreferenceid")).alias("lgr_acct_refid"),
        month_start("acctg_dt").alias("acctg_month"),
    ).agg(F.count(F.lit(1)).alias("lines"), _zero_sum(F.col("dr"), 6).alias("debit_total"), _zero_sum(F.col("cr"), 6).alias("credit_total"))
    return agg.withColumn("net", (F.col("debit_total") - F.col("credit_total")).cast("decimal(31,6)"))


def pending_reversals_df(journal_rows: DataFrame) -> DataFrame:
    """Journals that ask for a reversal: reversal date and the amounts to reverse."""
    j = _journal_typed(journal_rows).where((F.col("createreversal") == "1") & F.col("jrnl_key").isNotNull())
    return j.groupBy("jrnl_key").agg(
        F.min(cast_date("reversaldate")).alias("rvsl_dt"),
        F.count(F.lit(1)).alias("lines"),
        _zero_sum(F.col("dr"), 6).alias("debit_total"),
        _zero_sum(F.col("cr"), 6).alias("credit_total"),
    )


def journal_control_totals_df(journal_rows: DataFrame) -> DataFrame:
    """Per sub-ledger file: lines, distinct journals, debit and credit totals, reversal requests."""
    return journal_rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(cast_bigint("journalkey")).alias("journals"),
        F.sum(cast_decimal("debitamount", 20, 6)).cast("decimal(38,6)").alias("debit_total"),
        F.sum(cast_decimal("creditamount", 20, 6)).cast("decimal(38,6)").alias("credit_total"),
        F.count_if(F.col("createreversal") == "1").alias("reversals"),
    )


def backdated_journal_lines_df(journal_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines posted into a month that had closed before their file arrived.

    Lines are first reduced to one row per (file, accounting month), so the
    join with the bucket listing moves one row per file and month, not per line.
    """
    per_file = (
        _journal_typed(journal_rows)
        .groupBy("src_file", month_start("acctg_dt").alias("acctg_month"))
        .agg(F.count(F.lit(1)).alias("lines"), _zero_sum(F.col("dr"), 6).alias("dr"), _zero_sum(F.col("cr"), 6).alias("cr"))
    )
    arrivals = listing.select(F.col("object_key").alias("src_file"), month_start(utc_date("last_modified")).alias("arrival_month"))
    joined = per_file.join(arrivals, "src_file")
    late = joined.where(F.col("acctg_month") < F.add_months(F.col("arrival_month"), -1))
    return late.groupBy("arrival_month", "acctg_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("dr").cast("decimal(30,6)").alias("debit_total"),
        F.sum("cr").cast("decimal(30,6)").alias("credit_total"),
    )


# ---------------------------------------------------------------- wrappers

def checks_by_account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks, total amount and cashed count per account status."""
    return checks_by_account_status_df(tables.rows(spark, tables_dir, "checks"))


def daily_cashed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cashed date: checks, amount and distinct drawing accounts."""
    return daily_cashed_checks_df(tables.rows(spark, tables_dir, "checks"))


def top_payees_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty payees with the largest total check amount."""
    return top_payees_by_amount_df(tables.rows(spark, tables_dir, "checks"))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drawing account: checks, amount, date range and share cashed."""
    return account_activity_summary_df(tables.rows(spark, tables_dir, "checks"))


def late_cashed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drawing account: checks cashed more than 180 days after issue, or before it."""
    return late_cashed_checks_df(tables.rows(spark, tables_dir, "checks"))


def outstanding_checks_at_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding checks per drawing account at every month end from January 2025 to June 2026."""
    return outstanding_checks_at_month_end_df(tables.rows(spark, tables_dir, "checks"))


def check_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of the checks feed per file."""
    return check_control_totals_df(tables.rows(spark, tables_dir, "checks"))


def payments_by_unit_and_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment requests per operating unit and cycle date."""
    return payments_by_unit_and_cycle_df(tables.rows(spark, tables_dir, "payments"))


def payment_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of the payments feed per file and payment method."""
    return payment_control_totals_df(tables.rows(spark, tables_dir, "payments"))


def payment_check_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check payments cashed for another amount than requested, per month of check date and operating unit."""
    return payment_check_amount_drift_df(tables.rows(spark, tables_dir, "checks"), tables.rows(spark, tables_dir, "payments"))


def stale_uncashed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check payments left uncashed and uncancelled for 180 days before 2026-06-30."""
    return stale_uncashed_payments_df(tables.rows(spark, tables_dir, "payments"))


def check_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check payment requests matched to check records by check number."""
    return check_payment_reconciliation_df(tables.rows(spark, tables_dir, "checks"), tables.rows(spark, tables_dir, "payments"))


def journal_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journal: debits, credits and whether it balances."""
    return journal_balance_check_df(tables.rows(spark, tables_dir, "subledger"))


def trial_balance_by_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits, credits and net per ledger account and accounting month."""
    return trial_balance_by_account_month_df(tables.rows(spark, tables_dir, "subledger"))


def pending_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals that ask for an automatic reversal."""
    return pending_reversals_df(tables.rows(spark, tables_dir, "subledger"))


def journal_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of the sub-ledger feed per file."""
    return journal_control_totals_df(tables.rows(spark, tables_dir, "subledger"))


def backdated_journal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines posted into periods closed before their file arrived."""
    return backdated_journal_lines_df(tables.rows(spark, tables_dir, "subledger"), tables.listing(spark, tables_dir))
