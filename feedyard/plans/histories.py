"""Histories from append-only lines: what was known about a payment, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_date, cast_decimal
from feedyard.functions.paths import under_folder
from feedyard.sources import tables
from feedyard.spec import ARCHIVE_FOLDER, DEFAULT_LAYOUTS

KNOWN = ["req_amt", "chk_cashed_dt", "cxl_dt"]


def status_history(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per payment and version of its amount, cashing date and cancellation date.

    Lines come from the landing and archive folders; of files with equal
    content only the earliest counts. All lines of a payment in files of one
    time are one report: the largest value of each kind. A report that differs
    from the one before starts a version, nulls being equal.
    """
    folders = under_folder("object_key", DEFAULT_LAYOUTS["payments"]["landing"]) | under_folder("object_key", ARCHIVE_FOLDER)
    files = listing.where(folders).groupBy("etag", "size_bytes").agg(F.min(F.struct("last_modified", "object_key")).alias("first"))
    payment = F.nullif(F.trim("pymnt_id_ref"), F.lit(""))
    reports = lines.join(files.select(F.col("first.object_key").alias("src_file"), F.col("first.last_modified").alias("valid_from")), "src_file")
    reports = reports.where(payment.isNotNull()).groupBy(payment.alias("pymnt_id_ref"), "valid_from").agg(
        F.max(cast_decimal("request_amt", 18, 2)).alias("req_amt"), F.max(cast_date("check_cashed_date")).alias("chk_cashed_dt"), F.max(cast_date("cancel_date")).alias("cxl_dt"))
    order = Window.partitionBy("pymnt_id_ref").orderBy("valid_from")
    known = F.struct(*KNOWN)
    versions = reports.withColumn("new", ~known.eqNullSafe(F.lag(known).over(order))).withColumn("version", F.sum(F.col("new").cast("int")).over(order))
    versions = versions.groupBy("pymnt_id_ref", "version").agg(F.min("valid_from").alias("valid_from"), *(F.first(c).alias(c) for c in KNOWN), F.count("*").alias("reports"))
    return versions.select("pymnt_id_ref", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *KNOWN, "reports")


def payment_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every payment that landed."""
    return status_history(tables.rows(spark, tables_dir, "payments"), tables.listing(spark, tables_dir))
