"""Reloading files: a target with one partition per landing file, whose rows are replaced as a whole.

After a failed and retried load a table may hold a file's rows twice. Its
partition is named by the file, so writing the file again replaces whatever the
table has for it and touches nothing else. Landing files stay in place, so a run
that stops midway is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.mapping import match_schema
from feedyard.operators.sinks import create_table
from feedyard.plans.load import feed_files, now_utc, typed_rows
from feedyard.session import fresh_dir, fresh_name
from feedyard.spec import FeedSpec


def create_file_target(spark: SparkSession, spec: FeedSpec, name: str | None = None, location: str | None = None) -> str:
    """An empty typed target with one partition per landing file; overwriting replaces only the files that are written."""
    return create_table(spark, name or fresh_name(f"{spec.name}_by_file"), spec.ddl(), location or fresh_dir(spark, f"{spec.name}-by-file"),
                        partitioned_by=[spec.file_column], options={"partitionOverwriteMode": "dynamic"})


def replace_files(spark: SparkSession, spec: FeedSpec, root: str, files: DataFrame, target: str) -> dt.datetime:
    """Let all rows that the target has for ``files`` (object_key, first_line) give way to the files' present lines.

    All reloaded rows get one load time, which is returned. Files without data
    lines lose their rows. The target comes from ``create_file_target``.
    """
    load_time = now_utc()
    typed = match_schema(typed_rows(spark, spec, root, files, load_time), spark.table(target).schema)
    typed.select(*spark.table(target).columns).write.mode("overwrite").insertInto(target)
    # A file that has become empty writes no partition, so its old one is still there.
    written = spark.table(target).where(F.col(spec.time_column) == F.lit(load_time).cast("timestamp")).select(spec.file_column).distinct()
    old = spark.table(target).select(spec.file_column).distinct().join(written, spec.file_column, "left_anti")
    for row in old.join(files.select(F.col("object_key").alias(spec.file_column)), spec.file_column, "left_semi").toLocalIterator():
        quoted = row[0].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({spec.file_column} = '{quoted}')")
    return load_time


def replace_recorded_files(spark: SparkSession, root: str, listing: DataFrame, spec: FeedSpec, ledger: DataFrame, target: str) -> DataFrame:
    """Reload the landing files whose key the ledger holds for the feed, whatever their size or time then; returns the target."""
    recorded = ledger.where(F.col("feed") == spec.name).select("object_key").distinct()
    replace_files(spark, spec, root, feed_files(listing, spec).join(recorded, "object_key", "left_semi"), target)
    return spark.table(target).select(*spec.columns)
