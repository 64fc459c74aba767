"""Exception reports: payments requested again within days, and reversals never posted or posted twice.

Both reduce the lines to one row per key before anything is ordered or
joined, so a payee or a journal that holds a third of all lines is combined
before the shuffle and never reaches one task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal
from feedyard.plans.reports import landing_lines, line_digest
from feedyard.sources import tables


def repeated_payment_requests_df(payment_rows: DataFrame, days: int = 14) -> DataFrame:
    """Series of requests for the same payee and amount, each at most ``days`` after the one before.

    Lines equal in all fields count once, so a file sent again reports
    nothing. Cancelled requests and those without payee, cycle date or a
    positive amount are left out. Payees are equal whatever their case and
    blanks. The window runs over one row per payee, amount and date.
    """
    lines = landing_lines(payment_rows, "payments").drop("src_file").select(
        "*",
        F.lower(F.trim(F.regexp_replace("name1", " +", " "))).alias("_payee"),
        cast_date("cycle_date").alias("_dt"),
        cast_decimal("request_amt", 18, 2).alias("req_amt"),
    )
    lines = lines.where((F.col("_payee") != "") & F.col("_dt").isNotNull() & (F.col("req_amt") > 0) & cast_date("cancel_date").isNull()).distinct()
    daily = lines.groupBy("_payee", "req_amt", "_dt").agg(
        F.min("name1").alias("payee"), F.count(F.lit(1)).alias("requests"), F.collect_set("pymnt_id_ref").alias("refs"))
    order = Window.partitionBy("_payee", "req_amt").orderBy("_dt")
    starts = F.coalesce(F.date_diff("_dt", F.lag("_dt").over(order)) > days, F.lit(True))
    series = daily.withColumn("_starts", starts.cast("int")).withColumn("_series", F.sum("_starts").over(order))
    return series.groupBy("_payee", "req_amt", "_series").agg(
        F.min("payee").alias("payee"), F.min("_dt").alias("first_dt"), F.max("_dt").alias("last_dt"), F.sum("requests").alias("requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("refs")))).alias("payment_refs"),
    ).where("requests > 1").select("payee", "req_amt", "first_dt", "last_dt", "requests", "payment_refs")


def _bag(account: Column, net: Column) -> list[Column]:
    """Aggregates that tell bags of (account, net) apart: how many, and two sums of 64-bit hashes.

    They combine before the shuffle and take no room for the lines themselves.
    Lines with a net of zero do not count.
    """
    row = [F.coalesce(F.trim(account), F.lit("")), net]
    counts = net != 0
    return [
        F.count_if(counts).alias("lines"),
        *(F.sum(F.when(counts, F.xxhash64(F.lit(salt), *row)).cast("decimal(20,0)")).alias(f"bag_{salt}") for salt in (1, 2)),
    ]


def _net(debit: str, credit: str) -> Column:
    zero = F.lit(0).cast("decimal(20,6)")
    return (F.coalesce(cast_decimal(debit, 20, 6), zero) - F.coalesce(cast_decimal(credit, 20, 6), zero)).cast("decimal(21,6)")


def journal_reversal_pairs_df(journal_rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Journals that ask for a reversal, with the ledger postings that reverse them.

    A posting reverses a journal if it is dated the journal's reversal date
    and has the same accounts with all net amounts negated. Journals with
    equal lines and date share their postings: the state says whether there
    are fewer postings than journals (missing), as many (once) or more
    (repeated). Lines equal in all fields count once.
    """
    lines = landing_lines(journal_rows, "subledger").drop("src_file")
    # Equal lines are found by a digest, so that only what is compared is moved.
    lines = lines.select(
        *line_digest(lines), cast_bigint("journalkey").alias("jrnl_key"), F.coalesce(F.col("createreversal") == "1", F.lit(False)).alias("asks"),
        cast_date("reversaldate").alias("rvsl_dt"), F.trim("ledgeraccountreferenceid").alias("account"), _net("debitamount", "creditamount").alias("net"),
    ).where("jrnl_key is not null").distinct()
    same = ["rvsl_dt", "lines", "bag_1", "bag_2"]
    journals = lines.groupBy("jrnl_key").agg(
        F.max("asks").alias("asks"), F.min("rvsl_dt").alias("rvsl_dt"), *_bag(F.col("account"), F.col("net")),
    ).where("asks and lines > 0").select("jrnl_key", *same)
    reversals = postings.groupBy("posting_id", cast_date("posted_date").alias("rvsl_dt")).agg(
        *_bag(F.col("ledger_account"), _net("credit_amount", "debit_amount"))).where("lines > 0")
    reversals = reversals.groupBy(*same).agg(F.array_sort(F.collect_list("posting_id")).alias("reversals"))
    asking = journals.groupBy(*same).agg(F.count(F.lit(1)).alias("journals"))
    pairs = asking.join(reversals, same)
    found = F.size("reversals")
    state = F.when(found < F.col("journals"), "missing").when(found == F.col("journals"), "once").otherwise("repeated")
    return journals.join(pairs.withColumn("state", state), same, "left").select(
        "jrnl_key", "rvsl_dt", "lines",
        F.coalesce("reversals", F.array().cast("array<bigint>")).alias("reversals"),
        F.coalesce("state", F.lit("missing")).alias("state"),
    )


def repeated_payment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to pay the same payee the same amount within fourteen days."""
    return repeated_payment_requests_df(tables.rows(spark, tables_dir, "payments"))


def journal_reversal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals that ask for a reversal and the postings that reverse them."""
    return journal_reversal_pairs_df(tables.rows(spark, tables_dir, "subledger"), tables.read_table(spark, tables_dir, "ledger_postings"))
