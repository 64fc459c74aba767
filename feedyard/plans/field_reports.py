"""Field-level jobs over the raw line tables: casts, mappings, profiles and checks.

These show what a typed load would do to each value without loading: which
text casts, what the mapped table looks like, where values fail. Each is one
narrow projection or one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_bigint, cast_date, cast_decimal, cast_identity
from feedyard.functions.paths import basename, under_folder
from feedyard.operators import audit, mapping
from feedyard.plans.reports import landing_lines
from feedyard.sources import tables
from feedyard.spec import DEFAULT_LAYOUTS, FEEDS, fields_by_feed, fields_from_table


def cast_decimal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount text of checks (decimal(20,2)) and payments (decimal(18,2), widened) as exact decimals."""
    chk = tables.rows(spark, tables_dir, "checks").select(F.col("check_amount").alias("raw"), cast_decimal("check_amount", 20, 2).alias("value"))
    pay = tables.rows(spark, tables_dir, "payments").select(
        F.col("request_amt").alias("raw"), cast_decimal("request_amt", 18, 2).cast("decimal(20,2)").alias("value")
    )
    return chk.unionAll(pay)


def cast_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check transaction-date text as dates."""
    return tables.rows(spark, tables_dir, "checks").select(F.col("transaction_date").alias("raw"), cast_date("transaction_date").alias("value"))


def cast_bigint_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal key and line reference text as 64-bit integers."""
    return tables.rows(spark, tables_dir, "subledger").select(
        F.col("journalkey").alias("raw_key"), cast_bigint("journalkey").alias("key"),
        F.col("journallineexternalreferenceid").alias("raw_ref"), cast_bigint("journallineexternalreferenceid").alias("ref"),
    )


def cast_identity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check identifiers passed through unchanged."""
    return tables.rows(spark, tables_dir, "checks").select(
        cast_identity("account").alias("acct"), cast_identity("check_number").alias("chk_num"), cast_identity("payee").alias("payee")
    )


def _mapped(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    fields = fields_from_table(tables.feed_fields(spark, tables_dir), feed)
    return mapping.apply_mapping(tables.rows(spark, tables_dir, feed), [f for f in fields if f.source is not None])


def apply_mapping_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw check fields renamed and cast to the typed checks columns."""
    return _mapped(spark, tables_dir, "checks")


def apply_mapping_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payment fields renamed and cast to the typed payments columns."""
    return _mapped(spark, tables_dir, "payments")


def apply_mapping_subledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw journal fields renamed and cast to the typed journal-line columns."""
    return _mapped(spark, tables_dir, "subledger")


def match_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed-but-text check lines conformed to the checks target types; ``src_file`` left as is."""
    fields = fields_from_table(tables.feed_fields(spark, tables_dir), "checks")
    raw = tables.rows(spark, tables_dir, "checks")
    renamed = raw.select("src_file", *[F.col(f.source).alias(f.target) for f in fields if f.source is not None and f.source in raw.columns])
    return mapping.match_schema(renamed, {f.target: f.type for f in fields})


def drop_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines without the columns that hold no value anywhere."""
    return mapping.drop_null_fields(tables.rows(spark, tables_dir, "subledger"))


# Requested columns of the select example; one of them does not exist.
SELECTED_PAYMENT_FIELDS = ["ssn", "name1", "intrl_entry_id", "request_amt"]


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines with a requested column list, absent names skipped."""
    return mapping.select_fields(tables.rows(spark, tables_dir, "payments"), SELECTED_PAYMENT_FIELDS)


def hot_account_cashed(row: dict) -> bool:
    """Example row predicate: the busiest drawing account, cashed checks only."""
    return row["account"] == "0004471230" and row["check_cashed_date"] is not None


def filter_rows(spark: SparkSession, tables_dir: str, predicate=hot_account_cashed) -> DataFrame:
    """Check lines kept by a Python function of the whole row."""
    return mapping.filter_rows(tables.rows(spark, tables_dir, "checks"), predicate)


def requested_files_ending_in_1(listing: DataFrame, extra_key: str = "inbound/checks/not_listed_1.csv") -> DataFrame:
    """Checks landing keys whose base name ends in ``1.csv``, plus one key that is not listed."""
    keys = listing.where(under_folder("object_key", DEFAULT_LAYOUTS["checks"]["landing"]) & basename("object_key").endswith("1.csv"))
    extra = listing.sparkSession.createDataFrame([(extra_key,)], "object_key string")
    return keys.select("object_key").unionByName(extra)


def filter_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check lines from a requested set of files, matched by exact key."""
    wanted = requested_files_ending_in_1(tables.listing(spark, tables_dir))
    return mapping.only_files(tables.rows(spark, tables_dir, "checks"), wanted, file_col="src_file", key_col="object_key")


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and NULL counts of each mapped checks column."""
    return audit.schema_profile(_mapped(spark, tables_dir, "checks"))


def describe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max per mapped checks column (dates left out)."""
    return audit.describe(_mapped(spark, tables_dir, "checks"))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, file and typed column: values the load would turn into NULL."""
    by_feed = fields_by_feed(tables.feed_fields(spark, tables_dir))
    parts = [audit.cast_failures(tables.rows(spark, tables_dir, feed), by_feed.get(feed, ()), feed) for feed in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Date fields of the two feeds whose files sometimes carry US dates.
DATE_FIELDS = {
    "checks": ["transaction_date", "check_cashed_date"],
    "payments": ["cycle_date", "check_cashed_date", "cancel_date", "check_date"],
}


def detect_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file and date field: counts of ISO, US, other and empty spellings."""
    parts = [audit.date_spellings(landing_lines(tables.rows(spark, tables_dir, feed), feed), fields) for feed, fields in DATE_FIELDS.items()]
    return parts[0].unionByName(parts[1])

