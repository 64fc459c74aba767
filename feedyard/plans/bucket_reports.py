"""Reports over the bucket listing and the load ledger.

They answer operational questions before or after a load without opening a
file: what waits in landing, where it would be archived, what was re-sent,
what the ledger already holds, whether headers fit the spec. Every one is a
projection, join or aggregation over listing-sized tables; line tables are
first reduced to one row per file before they meet the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_date
from feedyard.functions.paths import archive_key, basename, folder_prefix, under_folder, utc_date
from feedyard.operators import files as fileops
from feedyard.sources import tables
from feedyard.spec import ARCHIVE_FOLDER, DEFAULT_LAYOUTS, FEEDS, FeedSpec

BOM = "﻿"


def _layout_specs() -> dict[str, FeedSpec]:
    """Specs carrying only the landing layout (enough for listing work)."""
    return {f: FeedSpec(name=f, fields=(), **DEFAULT_LAYOUTS[f]) for f in FEEDS}


def file_manifest_df(listing: DataFrame) -> DataFrame:
    """Landing files of the three feeds with their path below the landing folder, size and time."""
    m = fileops.manifest(listing, _layout_specs())
    return m.select("feed", "object_key", "relative_path", "size_bytes", "last_modified")


def path_basename_df(listing: DataFrame) -> DataFrame:
    """Every object key with its last path segment."""
    return listing.select("object_key", basename("object_key").alias("base_name"))


def archive_path_df(listing: DataFrame) -> DataFrame:
    """Archive key of each checks or payments landing file (feeds and subfolders kept apart)."""
    specs = {k: v for k, v in _layout_specs().items() if v.cleanup == "archive"}
    m = fileops.manifest(listing, specs)
    dest = F.lit(None).cast("string")
    for name, spec in specs.items():
        dest = F.when(F.col("feed") == name, archive_key("object_key", F.col("feed"), spec.landing, ARCHIVE_FOLDER)).otherwise(dest)
    return m.select("object_key", "feed", dest.alias("archive_key"))


def lines_per_file(row_tables: dict[str, DataFrame]) -> DataFrame:
    """(feed, src_file, lines) over the feeds' line tables, one row per file."""
    parts = [df.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines")).withColumn("feed", F.lit(feed)) for feed, df in row_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_loaded_files_df(listing: DataFrame, row_tables: dict[str, DataFrame]) -> DataFrame:
    """Landing files that gave rows, matched on the whole key and the feed."""
    m = fileops.manifest(listing, _layout_specs()).where(fileops.has_header(listing))
    counts = lines_per_file(row_tables)
    return m.join(counts, (m["object_key"] == counts["src_file"]) & (m["feed"] == counts["feed"])).select(m["feed"], m["object_key"], counts["lines"])


def skip_loaded_files_df(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landing file: ``recorded``, ``replaced`` or ``new`` against the load ledger."""
    m = fileops.manifest(listing, _layout_specs())
    return fileops.ledger_status(m, ledger)


def ledger_landing_reconciliation_df(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """State of each recorded identity: pending cleanup, archived, replaced or gone."""
    ids = ledger.groupBy(*fileops.IDENTITY).agg(F.count(F.lit(1)).alias("entries"), F.max("rows_loaded").alias("rows_loaded"))
    lst = listing.select(F.col("object_key").alias("k"), F.col("size_bytes").alias("s"), F.col("last_modified").alias("t"))
    by_key = ids.join(lst, ids["object_key"] == lst["k"], "left").groupBy(*fileops.IDENTITY, "entries", "rows_loaded").agg(
        F.max(F.coalesce((F.col("s") == F.col("size_bytes")) & (F.col("t") == F.col("last_modified")), F.lit(False))).alias("pending"),
        F.max(F.col("k").isNotNull()).alias("listed"),
    )
    arch = listing.select(F.col("object_key").alias("ak"), F.col("size_bytes").alias("asz"))
    target = F.concat(F.lit(folder_prefix(ARCHIVE_FOLDER)), basename("object_key"))
    with_arch = by_key.join(arch, (target == arch["ak"]) & (by_key["size_bytes"] == arch["asz"]), "left").groupBy(
        *fileops.IDENTITY, "entries", "rows_loaded", "pending", "listed"
    ).agg(F.max(F.col("ak").isNotNull()).alias("archived"))
    state = F.when(F.col("pending"), "pending_cleanup").when(F.col("archived"), "archived").when(F.col("listed"), "replaced").otherwise("gone")
    return with_arch.select(*fileops.IDENTITY, "entries", "rows_loaded", state.alias("state"))


def archive_collision_check_df(listing: DataFrame) -> DataFrame:
    """Base names that would collide in a flat archive shared by checks and payments."""
    landing = under_folder("object_key", DEFAULT_LAYOUTS["checks"]["landing"]) | under_folder("object_key", DEFAULT_LAYOUTS["payments"]["landing"])
    archived = under_folder("object_key", ARCHIVE_FOLDER)
    objs = listing.where(landing | archived).select("object_key", "etag", landing.alias("is_landing"), archived.alias("is_archived"), basename("object_key").alias("base_name"))
    g = objs.groupBy("base_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("is_landing").alias("any_landing"),
        F.sort_array(F.collect_list("object_key")).alias("keys"),
        F.max("is_archived").alias("archived"),
        (F.countDistinct("etag") == 1).alias("same_content"),
    )
    return g.where(F.col("any_landing") & (F.col("n") >= 2)).select("base_name", "keys", "archived", "same_content")


def resent_files_df(listing: DataFrame) -> DataFrame:
    """Objects whose (etag, size) equals an earlier object's: re-sent copies and their original."""
    objs = listing.where(F.col("first_line").isNotNull()) if "first_line" in listing.columns else listing
    objs = objs.select("object_key", "etag", "size_bytes", "last_modified")
    originals = objs.groupBy("etag", "size_bytes").agg(
        F.min(F.struct("last_modified", "object_key")).alias("orig"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    joined = objs.join(originals, ["etag", "size_bytes"]).where(F.col("object_key") != F.col("orig.object_key"))
    hours = F.floor((F.unix_micros("last_modified") - F.unix_micros("orig.last_modified")) / F.lit(3_600_000_000)).cast("bigint")
    return joined.select("object_key", F.col("orig.object_key").alias("original_key"), "etag", hours.alias("delay_hours"))


# Business date of each feed's lines.
BUSINESS_DATE = {"checks": "transaction_date", "payments": "cycle_date", "subledger": "accountingdate"}


def file_arrival_lag_df(listing: DataFrame, row_tables: dict[str, DataFrame]) -> DataFrame:
    """Per landing file: newest and oldest business date, arrival time, lag and span in days."""
    parts = []
    for feed, df in row_tables.items():
        d = cast_date(BUSINESS_DATE[feed])
        parts.append(
            df.select("src_file", d.alias("d")).where(F.col("d").isNotNull()).groupBy("src_file")
            .agg(F.max("d").alias("newest_date"), F.min("d").alias("oldest_date")).withColumn("feed", F.lit(feed))
        )
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    m = fileops.manifest(listing, _layout_specs())
    j = m.join(dates, (m["object_key"] == dates["src_file"]) & (m["feed"] == dates["feed"]))
    return j.select(
        m["feed"], m["object_key"], "newest_date", "oldest_date", F.col("last_modified").alias("arrived"),
        F.datediff(utc_date("last_modified"), F.col("newest_date")).cast("int").alias("lag_days"),
        F.datediff("newest_date", "oldest_date").cast("int").alias("span_days"),
    )


def header_layout_report_df(listing: DataFrame, row_tables: dict[str, DataFrame], feed_fields: DataFrame) -> DataFrame:
    """Each landing file's header against the feed spec: missing and extra names, order, BOM, emptiness."""
    spec_names = (
        feed_fields.where(F.col("source_field").isNotNull()).select("feed", "position", "source_field").distinct()
        .groupBy("feed").agg(F.sort_array(F.collect_list(F.struct("position", "source_field"))).alias("s"))
        .select("feed", F.transform("s", lambda x: x["source_field"]).alias("spec"))
    )
    m = fileops.manifest(listing, _layout_specs())
    line = F.col("first_line")
    has_bom = line.startswith(BOM)
    header = F.when(line.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.when(has_bom, F.substring(line, 2, 1 << 30)).otherwise(line), ",")
    )
    h = m.select("object_key", "feed", header.alias("header"), F.coalesce(has_bom, F.lit(False)).alias("has_bom"), line.isNull().alias("empty_file"))
    # The spec table is configuration (three rows after grouping), so this join broadcasts a bounded side.
    j = h.join(F.broadcast(spec_names), "feed", "left").withColumn("spec", F.coalesce("spec", F.array().cast("array<string>")))
    empty = F.col("empty_file")
    missing = F.when(empty, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_except("spec", "header")))
    extra = F.when(empty, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_except("header", "spec")))
    shared_h = F.filter("header", lambda n: F.array_contains(F.col("spec"), n))
    shared_s = F.filter("spec", lambda n: F.array_contains(F.col("header"), n))
    reordered = F.when(empty, F.lit(False)).otherwise(shared_h != shared_s)
    counts = lines_per_file(row_tables)
    out = j.join(counts, (j["object_key"] == counts["src_file"]) & (j["feed"] == counts["feed"]), "left")
    return out.select(
        j["object_key"], j["feed"], missing.alias("missing"), extra.alias("extra"), reordered.alias("reordered"),
        "has_bom", "empty_file", F.coalesce(counts["lines"], F.lit(0)).cast("bigint").alias("data_lines"),
    )


# ---------------------------------------------------------------- wrappers

def _row_tables(spark, tables_dir):
    return {f: tables.rows(spark, tables_dir, f) for f in FEEDS}


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files waiting in each feed's landing folder, from the bucket listing."""
    return file_manifest_df(tables.listing(spark, tables_dir))


def path_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last path segment of every object key."""
    return path_basename_df(tables.listing(spark, tables_dir))


def archive_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive destination of each checks or payments landing file."""
    return archive_path_df(tables.listing(spark, tables_dir))


def match_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that gave rows, with their line counts."""
    return match_loaded_files_df(tables.listing(spark, tables_dir), _row_tables(spark, tables_dir))


def skip_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: recorded, replaced or new against the load ledger."""
    return skip_loaded_files_df(tables.listing(spark, tables_dir), tables.load_history(spark, tables_dir))


def ledger_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file the ledger records."""
    return ledger_landing_reconciliation_df(tables.listing(spark, tables_dir), tables.load_history(spark, tables_dir))


def archive_collision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names that would collide in a flat shared archive."""
    return archive_collision_check_df(tables.listing(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered twice under different keys."""
    return resent_files_df(tables.listing(spark, tables_dir))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each landing file arrives relative to its business dates."""
    return file_arrival_lag_df(tables.listing(spark, tables_dir), _row_tables(spark, tables_dir))


def header_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every landing file against the feed spec."""
    return header_layout_report_df(tables.listing(spark, tables_dir), _row_tables(spark, tables_dir), tables.feed_fields(spark, tables_dir))



def load_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded files of which earlier loads wrote fewer or more rows than the file has lines.

    A file is found where it was loaded, if the bucket still lists that path
    with the recorded size and time, or else in the archive under its base
    name with that size. Files found in neither place are left out.
    """
    identity = ["feed", "object_key", "size_bytes", "last_modified"]
    recorded = tables.load_history(spark, tables_dir).groupBy(*identity).agg(F.max("rows_loaded").alias("rows_loaded"))
    written = tables.read_table(spark, tables_dir, "load_writes").groupBy(*identity).agg(F.sum("rows_written").alias("rows_written"))
    listed = tables.listing(spark, tables_dir).select("object_key", "size_bytes", "last_modified", F.lit(True).alias("in_place"))
    archived = listed.select(F.col("object_key").alias("archive_key"), F.col("size_bytes").alias("archive_size"), F.lit(True).alias("in_archive"))
    archive_key = F.when(F.col("feed") != "subledger", F.concat(F.lit(folder_prefix(ARCHIVE_FOLDER)), basename("object_key")))
    files = recorded.join(written, identity, "left").join(listed, identity[1:], "left").join(
        archived, (archive_key == F.col("archive_key")) & (F.col("size_bytes") == F.col("archive_size")), "left")
    files = files.withColumn("found_key", F.when(F.col("in_place"), F.col("object_key")).otherwise(F.col("archive_key"))).where("found_key is not null")
    lines = lines_per_file({f: tables.rows(spark, tables_dir, f) for f in FEEDS}).select("src_file", F.col("lines").alias("n"), F.col("feed").alias("row_feed"))
    out = files.join(lines, (F.col("found_key") == F.col("src_file")) & (F.col("feed") == F.col("row_feed")), "left").select(
        *identity, "rows_loaded", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"), F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"))
    state = F.when(F.col("rows_written") == 0, "missing").when(F.col("rows_written") < F.col("lines"), "partial").otherwise("doubled")
    return out.where("rows_written != lines").withColumn("state", state)
