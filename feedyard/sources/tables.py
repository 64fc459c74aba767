"""Reading the bucket's tables (listing, row tables, ledger, feed fields) from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Row table of each feed: one row per data line, with its file in ``src_file``.
ROW_TABLES = {"checks": "check_rows", "payments": "payment_rows", "subledger": "journal_rows"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the bucket by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket listing: one row per object with key, size, time, etag and header line."""
    return read_table(spark, tables_dir, "landing_objects")


def rows(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The raw line table of a feed (one row per CSV data line, with its file in ``src_file``)."""
    return read_table(spark, tables_dir, ROW_TABLES[feed])


def feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed spec table: one row per output column of each feed."""
    return read_table(spark, tables_dir, "feed_fields")


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load ledger written by earlier runs."""
    return read_table(spark, tables_dir, "load_history")
