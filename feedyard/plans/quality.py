"""Data-quality jobs: repeated lines, de-duplication, quarantines, sampling and sketches.

Duplicates are found with one hash aggregation on the full line (map-side
combined, so a line repeated a million times costs one partial row per
partition). Quarantine splits compute a reason column in the scan's own
projection and write good and bad lines to separate tables. Estimates use
mergeable sketches (HyperLogLog, quantile summaries) so their cost does not
grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal, is_blank_or_null
from feedyard.operators import mapping
from feedyard.operators.joins import broadcast_if_small
from feedyard.operators.sinks import append_by_name, create_table
from feedyard.plans.reports import landing_lines
from feedyard.sources import tables
from feedyard.spec import Field, FeedSpec, feed_spec, fields_from_table
from feedyard.session import fresh_dir, fresh_name

CHECK_FIELDS = ["account", "check_amount", "account_status", "transaction_date", "check_number", "payee", "check_cashed_date"]


def duplicate_check_lines_df(check_rows: DataFrame) -> DataFrame:
    """Sets of identical check lines (all seven fields equal, NULL equal to NULL) seen twice or more."""
    lines = landing_lines(check_rows, "checks")
    g = lines.groupBy(*CHECK_FIELDS).agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("src_file")).alias("files"))
    return g.where(F.col("copies") >= 2)


def dedupe_checks_df(check_rows: DataFrame, listing: DataFrame, fields) -> DataFrame:
    """One row per distinct mapped check, from the earliest-arrived file (ties: smaller key).

    Each line takes its file's arrival time from the listing (restricted to
    the checks landing folder). That side is broadcast after a count bounds
    it; a larger listing is joined by shuffle, where adaptive execution splits
    a file holding a large share of the lines. The choice per set of copies
    is a ``min`` over an (arrival, key) struct, a map-side combinable
    aggregate, so a line repeated millions of times reaches the final merge
    as one partial row per partition.
    """
    mapped_fields = [f for f in fields if f.source is not None]
    lines = landing_lines(check_rows, "checks")
    typed = mapping.apply_mapping(lines, [Field(0, "src_file", "load_file", "string"), *mapped_fields])
    cols = [f.target for f in mapped_fields]
    arrivals = landing_lines(listing.withColumnRenamed("object_key", "src_file"), "checks").select(
        F.col("src_file").alias("load_file"), "last_modified"
    )
    ranked = typed.join(broadcast_if_small(arrivals), "load_file", "left")
    best = ranked.groupBy(*cols).agg(F.min(F.struct(F.col("last_modified"), F.col("load_file"))).alias("first"))
    return best.select(F.col("first.load_file").alias("load_file"), *cols)


def check_quarantine_reason(df: DataFrame):
    """First rule a check line breaks, or NULL when it is loadable."""
    num = F.col("check_number")
    return (
        F.when(num.isNull() | (F.trim(num) == ""), "no_check_number")
        .when(cast_decimal("check_amount", 20, 2).isNull(), "bad_amount")
        .when(cast_date("transaction_date").isNull(), "bad_tran_dt")
        .when(~is_blank_or_null("check_cashed_date") & cast_date("check_cashed_date").isNull(), "bad_cashed_dt")
    )


def journal_quarantine_reason(df: DataFrame):
    """First posting rule a journal line breaks, or NULL when it is loadable."""
    dr, cr = F.col("debitamount"), F.col("creditamount")
    dr_bad = ~is_blank_or_null(dr) & cast_decimal(dr, 20, 6).isNull()
    cr_bad = ~is_blank_or_null(cr) & cast_decimal(cr, 20, 6).isNull()
    acct = F.col("ledgeraccountreferenceid")
    return (
        F.when(cast_bigint("journalkey").isNull(), "bad_journal_key")
        .when(cast_date("accountingdate").isNull(), "bad_accounting_date")
        .when(dr_bad | cr_bad, "bad_amount")
        .when(~is_blank_or_null(dr) & ~is_blank_or_null(cr), "both_amounts")
        .when(is_blank_or_null(dr) & is_blank_or_null(cr), "no_amount")
        .when(acct.isNull() | (F.trim(acct) == ""), "no_account")
    )


def quarantine_split(spark: SparkSession, lines: DataFrame, reason, spec: FeedSpec, quarantine_cols: list[str]) -> tuple[str, str]:
    """Write loadable lines (typed by the spec) to one table and the rest, with reasons, to another.

    Returns (target table, quarantine table). Lines are screened once into a
    staging folder partitioned by the verdict, so the text is parsed and
    checked in a single pass and each table reads only its own partition.
    """
    staged_dir = fresh_dir(spark, f"{spec.name}-screened")
    verdict = F.when(F.col("__reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    flagged = lines.withColumn("__reason", reason(lines)).withColumn("__verdict", verdict)
    flagged.write.mode("overwrite").partitionBy("__verdict").parquet(staged_dir)
    # The verdict is a text partition value, so reading it back needs no type inference
    # and each side prunes to its own folder.
    staged = spark.read.schema(flagged.schema).parquet(staged_dir)
    good = staged.where(F.col("__verdict") == "good")
    bad = staged.where(F.col("__verdict") == "bad")
    target = create_table(spark, fresh_name(f"{spec.name}_target"), spec.ddl(), fresh_dir(spark, f"{spec.name}-target"))
    # A load reads empty CSV fields as NULL; the line table keeps them as empty
    # text, so they are made NULL here to type good lines as a file load does.
    as_loaded = good.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c != "src_file" else F.col(c) for c in lines.columns])
    stamped = as_loaded.withColumnRenamed("src_file", spec.file_column).withColumn(spec.time_column, F.current_timestamp())
    append_by_name(spark, mapping.apply_mapping(stamped, spec.fields), target)
    qname = fresh_name(f"{spec.name}_quarantine")
    bad.select(*quarantine_cols, F.col("__reason").alias("reason")).write.option("path", fresh_dir(spark, f"{spec.name}-quarantine")).saveAsTable(qname)
    return target, qname


def quarantine_invalid_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check lines that miss or garble key fields, each with the first rule broken; good lines go to the checks table."""
    spec = feed_spec(tables.feed_fields(spark, tables_dir), "checks")
    lines = landing_lines(tables.rows(spark, tables_dir, "checks"), "checks")
    _, q = quarantine_split(spark, lines, check_quarantine_reason, spec, ["src_file", *CHECK_FIELDS])
    return spark.table(q)


def quarantine_invalid_journal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines that break posting rules, each with the first rule broken; good lines go to the journal table."""
    spec = feed_spec(tables.feed_fields(spark, tables_dir), "subledger")
    lines = landing_lines(tables.rows(spark, tables_dir, "subledger"), "subledger")
    _, q = quarantine_split(spark, lines, journal_quarantine_reason, spec, ["src_file", "journalkey", "journallineexternalreferenceid"])
    return spark.table(q)


def duplicate_check_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check lines delivered more than once, within a file or across files."""
    return duplicate_check_lines_df(tables.rows(spark, tables_dir, "checks"))


def dedupe_loaded_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks table without the copies that repeats, re-sends or double loads put in, written as a table."""
    fields = fields_from_table(tables.feed_fields(spark, tables_dir), "checks")
    df = dedupe_checks_df(tables.rows(spark, tables_dir, "checks"), tables.listing(spark, tables_dir), fields)
    name = fresh_name("checks_deduped")
    df.write.option("path", fresh_dir(spark, "checks-deduped")).saveAsTable(name)
    return spark.table(name)


# ---------------------------------------------------------------- sketches and samples

def _checks_landing(spark, tables_dir):
    return landing_lines(tables.rows(spark, tables_dir, "checks"), "checks")


HLL_LG_K = 14


def _hll_text(c):
    """Text as a sketch sees it: one fixed leading character, so an empty string
    (which the sketch would skip) counts as a value; NULL stays NULL and
    distinct texts stay distinct."""
    return F.concat(F.lit("="), c)


def approx_distinct_payees_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct payees per month of issue, from mergeable HyperLogLog sketches."""
    lines = _checks_landing(spark, tables_dir).select("payee", F.trunc(cast_date("transaction_date"), "month").alias("month"))
    lines = lines.where(F.col("payee").isNotNull() & F.col("month").isNotNull())
    return lines.groupBy("month").agg(F.hll_sketch_estimate(F.hll_sketch_agg(_hll_text(F.col("payee")), HLL_LG_K)).alias("payees_estimate"))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_check_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated check-amount quantiles from a mergeable quantile summary (rank error 1/10000)."""
    amt = _checks_landing(spark, tables_dir).select(cast_decimal("check_amount", 20, 2).alias("a")).where(F.col("a").isNotNull())
    one = amt.agg(F.percentile_approx("a", QUANTILES, 10000).alias("v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    out = one.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("amount"))).alias("e"))
    return out.select(F.col("e.q").cast("double").alias("q"), F.col("e.amount").cast("decimal(20,2)").alias("amount")).where(F.col("amount").isNotNull())


HEAVY_SHARE = 0.0075


def approx_heavy_ledger_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger accounts holding a large share of journal lines (reported from 0.75% up).

    Per-account counts are a map-side combined aggregation, so the shuffle is
    one row per account and partition; the total is a scalar subquery.
    """
    lines = landing_lines(tables.rows(spark, tables_dir, "subledger"), "subledger")
    total = lines.agg(F.count(F.lit(1)))
    per = lines.where(F.col("ledgeraccountreferenceid").isNotNull()).groupBy(F.col("ledgeraccountreferenceid").alias("lgr_acct_refid")).agg(F.count(F.lit(1)).alias("n"))
    shared = per.withColumn("share_estimate", (F.col("n") / total.scalar()).cast("double"))
    return shared.where(F.col("share_estimate") >= HEAVY_SHARE).select("lgr_acct_refid", "share_estimate")


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payment column: exact NULL count and a HyperLogLog distinct estimate."""
    df = tables.rows(spark, tables_dir, "payments")
    names = df.columns
    one = df.agg(*[x for i, n in enumerate(names) for x in (
        F.count_if(F.col(n).isNull()).alias(f"z{i}"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hll_text(F.col(n)), HLL_LG_K)).alias(f"d{i}"),
    )])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(f"z{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_estimate")) for i, n in enumerate(names)])
    out = one.select(F.explode(entries).alias("e")).select("e.*")
    return out.select(F.col("position").cast("int"), "column_name", F.col("nulls").cast("bigint"), F.col("distinct_estimate").cast("bigint"))


def sample_lines_per_file(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Up to ``k`` lines drawn uniformly without replacement from every checks landing file.

    Lines are ordered by a hash of the seed, the line and, for repeated lines,
    the number of the copy, so a seed gives the same lines however the files
    are split. Spark limits each file before the shuffle by that order.
    """
    lines = _checks_landing(spark, tables_dir).groupBy("src_file", *CHECK_FIELDS).agg(F.count("*").alias("copies"))
    copies = lines.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    # Nulls are skipped by the hash, so each field also says whether it is there.
    fields = [x for c in ("src_file", *CHECK_FIELDS) for x in (F.col(c).isNull(), F.col(c))]
    drawn = copies.withColumn("order", F.xxhash64(F.lit(seed), "copy", *fields))
    place = F.row_number().over(Window.partitionBy("src_file").orderBy("order", *CHECK_FIELDS, "copy"))
    return drawn.withColumn("place", place).where(F.col("place") <= k).select("src_file", *CHECK_FIELDS)
