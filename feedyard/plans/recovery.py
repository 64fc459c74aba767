"""Rebuilding lost target tables from the files that earlier loads recorded.

The ledger says which files were loaded, and when. Their content still lies in
the landing folder, if cleanup never ran, or in the archive, which is flat and
shared by several feeds. Files are only read, and the ledger is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.paths import basename, folder_prefix, under_folder
from feedyard.operators.files import IDENTITY
from feedyard.operators.mapping import apply_mapping, match_schema
from feedyard.plans.load import create_target, target_fields
from feedyard.session import fresh_dir
from feedyard.sources.landing import header_names, read_csv_by_name
from feedyard.spec import FeedSpec, all_specs


def headers_by_feed(spark: SparkSession, listing: DataFrame, specs: dict[str, FeedSpec]) -> DataFrame:
    """first_line, header_feed: the feed that knows most of a header's fields, for the distinct headers of ``listing``."""
    found = []
    for (line,) in listing.where("first_line is not null").select("first_line").distinct().collect():
        names = set(header_names(line))
        known, feed = max((len(names & set(spec.source_fields)), feed) for feed, spec in specs.items())
        if known:
            found.append((line, feed))
    return spark.createDataFrame(found, "first_line string, header_feed string")


def recorded_contents(spark: SparkSession, listing: DataFrame, ledger: DataFrame, specs: dict[str, FeedSpec], feeds: list[str]) -> DataFrame:
    """The distinct files that the ledger holds for ``feeds``, with their first load time and the object that has their content.

    Adds loaded_at, content_key (NULL if the content is lost) and that
    object's first_line. An object with the recorded key, size and time is the
    file itself. Else the archive may hold it under its base name, with its
    size and a header of its feed; of several files that fit one archived
    object, the latest has it.
    """
    recorded = ledger.where(F.col("feed").isin(feeds)).groupBy(*IDENTITY).agg(F.min("loaded_at").alias("loaded_at"))
    own = listing.select("object_key", "size_bytes", "last_modified", F.col("object_key").alias("own_key"), F.col("first_line").alias("own_line"))
    archives = {feed: folder_prefix(specs[feed].archive) for feed in feeds}
    in_archive = F.lit(False)
    for folder in set(archives.values()):
        in_archive = in_archive | under_folder("object_key", folder)
    archived = listing.where(in_archive)
    archived = archived.join(headers_by_feed(spark, archived, specs), "first_line").select(
        F.col("object_key").alias("archive_key"), "size_bytes", F.col("header_feed").alias("feed"), F.col("first_line").alias("archive_line"))
    folder = F.coalesce(*(F.when(F.col("feed") == feed, F.lit(path)) for feed, path in archives.items()))
    found = recorded.join(own, ["object_key", "size_bytes", "last_modified"], "left").withColumn(
        "archive_key", F.when(F.col("own_key").isNull(), F.concat(folder, basename("object_key"))))
    found = found.join(archived, ["feed", "archive_key", "size_bytes"], "left")
    fits = F.col("archive_line").isNotNull()
    place = F.row_number().over(Window.partitionBy("feed", F.coalesce("own_key", "archive_key")).orderBy(fits.desc(), F.desc("last_modified"), F.desc("object_key")))
    content = F.coalesce("own_key", F.when(fits & (F.col("place") == 1), F.col("archive_key")))
    return found.withColumn("place", place).select(*IDENTITY, "loaded_at", content.alias("content_key"), F.coalesce("own_line", "archive_line").alias("first_line"))


def rebuild_target(spark: SparkSession, spec: FeedSpec, root: str, contents: DataFrame, target: str) -> None:
    """Let ``target`` hold exactly the lines of the found files, under the path and load time that the ledger has for them."""
    files = contents.where((F.col("feed") == spec.name) & F.col("content_key").isNotNull())
    sizes = files.select(F.col("content_key").alias("object_key"), "first_line", "size_bytes").distinct()
    stamps = files.select("content_key", F.col("object_key").alias(spec.file_column), F.col("loaded_at").alias(spec.time_column))
    lines = read_csv_by_name(spark, root, sizes, spec.source_fields, "content_key", spec.multiline, spec.csv_options, spec.probe_line_breaks)
    schema = spark.table(target).schema
    typed = match_schema(apply_mapping(lines.join(stamps, "content_key"), target_fields(spec, schema)), schema)
    typed.select(*schema.names).write.insertInto(target, overwrite=True)


def rebuild_targets(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, ledger: DataFrame, targets: dict[str, str] | None = None,
                    feeds: tuple[str, ...] = ("checks", "payments")) -> tuple[DataFrame, dict[str, str]]:
    """Rebuild the tables of ``feeds`` and report every recorded file; returns the report and the tables' names.

    Given ``targets`` are overwritten, so a second run leaves the same tables.
    The report has one row per feed, load_file and loaded_at: how many such
    files are lost, and the rows and the sum of all amounts that the rebuilt
    table holds.
    """
    specs = all_specs(feed_fields)
    targets = targets or {feed: create_target(spark, specs[feed]) for feed in feeds}
    path = fresh_dir(spark, "recorded-contents")
    recorded_contents(spark, listing, ledger, specs, list(feeds)).write.mode("overwrite").parquet(path)
    contents = spark.read.parquet(path)
    totals = None
    for feed in feeds:
        spec = specs[feed]
        rebuild_target(spark, spec, root, contents, targets[feed])
        amounts = [F.coalesce(F.col(f.target).cast("decimal(38,6)"), F.lit(0)) for f in spec.fields if f.type.lower().startswith("decimal")]
        total = sum((F.sum(a) for a in amounts), F.lit(0)).cast("decimal(38,6)")
        found = spark.table(targets[feed]).groupBy(F.col(spec.file_column).alias("load_file"), F.col(spec.time_column).alias("loaded_at")).agg(
            F.count("*").alias("rows_found"), total.alias("amount_total")).withColumn("feed", F.lit(feed))
        totals = found if totals is None else totals.unionByName(found)
    files = contents.groupBy("feed", F.col("object_key").alias("load_file"), "loaded_at").agg(F.count_if(F.col("content_key").isNull()).alias("lost"))
    report = files.join(totals, ["feed", "load_file", "loaded_at"], "left").select(
        "feed", "load_file", "loaded_at", "lost", F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(38,6)").alias("amount_total"))
    return report, targets
