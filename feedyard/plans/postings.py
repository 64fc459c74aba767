"""From sub-ledger journals to the general ledger: summary postings, and gaps in the journal numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal
from feedyard.functions.paths import under_folder
from feedyard.llm.components import kept, mark_listed
from feedyard.plans.reports import landing_lines, line_digest
from feedyard.session import fresh_dir, fresh_name
from feedyard.sources import tables

HEAD = ["coref_id", "book_cd", "curr", "acctg_dt"]
HOLD_FOLDER = "gl/subledger_hold/"


def _code(name: str) -> Column:
    """A code without case and surrounding blanks; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def _amount(name: str) -> Column:
    """An amount, nothing written being zero; NULL for text that is no amount."""
    return F.when(F.trim(F.coalesce(F.col(name), F.lit(""))) == "", F.lit(0).cast("decimal(20,6)")).otherwise(cast_decimal(name, 20, 6))


def summarize_journals(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summary lines of the journals that can be posted, and the lines held back with their journal's reasons.

    A journal is posted whole or held whole. It is held if its debits and
    credits differ, an amount is unreadable, a line lacks company, book,
    currency, account or date, or its lines disagree in one of these but the
    account; lines without a journal key are held, too. Equal lines count once.
    """
    spark = lines.sparkSession
    named = lines.select(
        *line_digest(lines),
        cast_bigint("journalkey").alias("jrnl_key"), _code("companyreferenceid").alias("coref_id"), _code("bookcode").alias("book_cd"),
        _code("currency").alias("curr"), cast_date("accountingdate").alias("acctg_dt"), _code("ledgeraccountreferenceid").alias("lgr_acct_refid"),
        _amount("debitamount").alias("debit"), _amount("creditamount").alias("credit")).where("jrnl_key is not null").distinct()
    # One row per journal, head and account: what follows works on these, not on lines.
    parts = named.groupBy("jrnl_key", *HEAD, "lgr_acct_refid").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("debit"), F.lit(0)).alias("debit"), F.coalesce(F.sum("credit"), F.lit(0)).alias("credit"),
        F.count_if(F.col("debit").isNull() | F.col("credit").isNull()).alias("unreadable"))
    parts = kept(spark, parts, "journal-parts")
    missing = F.greatest(*(F.max(F.col(c).isNull()) for c in (*HEAD, "lgr_acct_refid")))
    mixed = F.greatest(*(F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in HEAD))
    reasons = {"unbalanced": F.sum("debit") != F.sum("credit"), "unreadable amount": F.sum("unreadable") > 0, "missing code or date": missing, "mixed heads": mixed}
    journals = parts.groupBy("jrnl_key").agg(F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in reasons.items()))).alias("reasons"))
    posted = parts.join(journals.where(F.size("reasons") == 0), "jrnl_key", "left_semi").groupBy(*HEAD, "lgr_acct_refid").agg(
        F.count("*").alias("journals"), F.sum("lines").alias("lines"), (F.sum("debit") - F.sum("credit")).cast("decimal(38,6)").alias("net"))
    reasons_held = kept(spark, journals.where(F.size("reasons") > 0), "held-journals")
    # Whole lines are moved only if their journal is held.
    keyed = lines.withColumn("jrnl_key", cast_bigint("journalkey"))
    held = mark_listed(spark, keyed, reasons_held, "may_be_held", "jrnl_key").where("may_be_held").drop("may_be_held")
    without = keyed.where("jrnl_key is null").distinct().withColumn("reasons", F.array(F.lit("no journal key")))
    return posted, held.join(reasons_held, "jrnl_key").distinct().unionByName(without).drop("jrnl_key")


def post_summary_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed journals' summary lines and the held lines to two new tables; returns the first."""
    posted, held = summarize_journals(landing_lines(tables.rows(spark, tables_dir, "subledger"), "subledger").drop("src_file"))
    name = fresh_name("summary_journals")
    held.write.option("path", fresh_dir(spark, "held-journal-lines")).saveAsTable(f"{name}_held")
    posted.write.option("path", fresh_dir(spark, "summary-journals")).saveAsTable(name)
    return spark.table(name)


def number_gaps(spark: SparkSession, numbers: DataFrame) -> DataFrame:
    """Unbroken runs of numbers that are missing between the smallest and the largest delivered one.

    ``numbers`` has number, delivered and on_hold (booleans), in any number of
    rows. Numbers are dealt out by ranges and each range is searched by itself;
    only the last delivered number of each range is passed on to the next.
    """
    path = fresh_dir(spark, "journal-numbers")
    flags = numbers.groupBy("number").agg(F.max("delivered").alias("delivered"), F.max("on_hold").alias("on_hold"))
    flags.repartitionByRange("number").withColumn("range", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    flags = spark.read.parquet(path)
    delivered = F.when(F.col("delivered"), F.col("number"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    carried = flags.groupBy("range").agg(F.max(delivered).alias("last")).select("range", F.max("last").over(earlier).alias("carried"))
    before = F.max(delivered).over(Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    placed = flags.withColumn("before", before).join(carried, "range").withColumn("before", F.coalesce("before", "carried"))
    runs = placed.where("before is not null").groupBy("before").agg(F.min(delivered).alias("next"), F.count_if(F.col("on_hold") & ~F.col("delivered")).alias("on_hold"))
    return runs.where("next - 1 > before").select((F.col("before") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"), "on_hold")


def missing_journal_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the landed journals' numbers, and how many of each gap's numbers wait in the hold folder."""
    rows = tables.rows(spark, tables_dir, "subledger")
    numbers = rows.select(cast_bigint("journalkey").alias("number"), under_folder("src_file", "gl/subledger/").alias("delivered"), under_folder("src_file", HOLD_FOLDER).alias("on_hold"))
    return number_gaps(spark, numbers.where("number is not null and (delivered or on_hold)"))
