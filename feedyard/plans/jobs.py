"""Feed jobs over a bucket root: the entry points a scheduler calls.

Each takes the bucket root folder, its listing (object_key, size_bytes,
last_modified, first_line[, etag]) and the feed-field table, runs loads,
ledgers and cleanups through ``feedyard.plans.load`` and returns a DataFrame
that reports or holds the result.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.casts import cast_failed
from feedyard.operators import files as fileops
from feedyard.operators.sinks import append_by_name
from feedyard.operators.warehouse import append_whole, read_whole
from feedyard.plans.load import (
    create_ledger,
    create_target,
    feed_files,
    incremental_load,
    load_feed,
    now_utc,
    run_cleanup,
    this_load,
    typed_rows,
)
from feedyard.session import fresh_dir, fresh_name
from feedyard.sources.landing import read_csv_by_name, register_csv_tables, text_fields
from feedyard.spec import FeedSpec, all_specs, feed_spec

log = logging.getLogger(__name__)


def load(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, feed: str) -> DataFrame:
    """Load every landing file of ``feed`` into a new typed table, clean up, and return the table."""
    spec = feed_spec(feed_fields, feed)
    run = load_feed(spark, spec, root, listing)
    return spark.table(run.target)


def load_requested_file(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, feed: str, key: str) -> tuple[DataFrame, dict]:
    """Load the one requested file (exact key) while reading the whole landing folder; archive only it."""
    spec = feed_spec(feed_fields, feed)
    run = load_feed(spark, spec, root, listing, only=[key])
    return spark.table(run.target), run.metrics


def read_landing(spark: SparkSession, root: str, listing: DataFrame, spec: FeedSpec, file_column: str = "src_file", every_field: bool = False) -> DataFrame:
    """Landing lines of a feed as text, bound by header name, with each line's file key.

    By default the spec's source fields are read; ``every_field`` also keeps
    header fields the spec does not map (the distinct header lines, a few per
    feed, decide them).
    """
    files = feed_files(listing, spec)
    fields = spec.source_fields
    if every_field:
        layouts = files.groupBy("first_line").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "first_line")
        headers = [r[0] for r in layouts.collect()]
        fields = text_fields(fields, headers)
    return read_csv_by_name(spark, root, files, fields, file_column, spec.multiline, spec.csv_options, spec.probe_line_breaks)


def count_read(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame) -> DataFrame:
    """Data lines per landing file with a header, for all feeds (header-only files give 0)."""
    parts = []
    for feed, spec in all_specs(feed_fields).items():
        files = feed_files(listing, spec)
        lines = read_landing(spark, root, listing, spec).groupBy(F.col("src_file").alias("object_key")).agg(F.count(F.lit(1)).alias("rows_read"))
        per = files.select("object_key").join(lines, "object_key", "left").select(
            F.lit(feed).alias("feed"), "object_key", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read")
        )
        parts.append(per)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_kept(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, requested: list[str]) -> DataFrame:
    """Rows read from the whole checks folder and rows kept per requested key, counted during the load's write."""
    spec = feed_spec(feed_fields, "checks")
    run = load_feed(spark, spec, root, listing, only=requested, cleanup=False)
    rows = [(k, int(run.metrics["rows_read"]), int(run.metrics["kept"][k])) for k in requested]
    return spark.createDataFrame(rows, "object_key string, rows_read bigint, rows_kept bigint")


def load_report(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame) -> DataFrame:
    """Per checks landing file: lines read, rows written, values that failed to cast, and the cleanup action."""
    spec = feed_spec(feed_fields, "checks")
    files = feed_files(listing, spec).select("object_key")
    raw = read_landing(spark, root, listing, spec)
    audit = raw.groupBy(F.col("src_file").alias("object_key")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(cast_failed("check_amount", "decimal(20,2)")).alias("bad_amount"),
        F.count_if(cast_failed("transaction_date", "date")).alias("bad_tran_dt"),
        F.count_if(cast_failed("check_cashed_date", "date")).alias("bad_cashed_dt"),
    )
    audit_path = fresh_dir(spark, "checks-audit")
    files.join(audit, "object_key", "left").write.mode("overwrite").parquet(audit_path)
    run = load_feed(spark, spec, root, listing)
    audited = spark.read.parquet(audit_path)
    moved = run.cleanup.select("object_key", F.col("status")) if run.cleanup is not None else None
    out = audited.join(run.per_file.drop("rows_read"), "object_key", "left")
    if moved is not None:
        out = out.join(moved, "object_key", "left")
    else:
        out = out.withColumn("status", F.lit(None).cast("string"))
    action = F.when(F.col("status") == "archived", "archived").when(F.coalesce("rows_written", F.lit(0)) == 0, "kept").otherwise(F.col("status"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    report = out.select("object_key", z("rows_read").alias("rows_read"), z("rows_written").alias("rows_written"),
                        z("bad_amount").alias("bad_amount"), z("bad_tran_dt").alias("bad_tran_dt"), z("bad_cashed_dt").alias("bad_cashed_dt"), action.alias("action"))
    # The report is kept as a table beside the load's target.
    name = f"{run.target}_report"
    report.write.option("path", fresh_dir(spark, "checks-load-report")).saveAsTable(name)
    return spark.table(name)


def load_all_feeds(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, raise_failures: bool = False) -> DataFrame:
    """Load all three feeds in one run and report each; a failing feed does not stop the others.

    The counts of a feed that fails are those reached before, so rows written
    before a failing cleanup are reported. Failures are logged and, with
    ``raise_failures``, raised together after the last feed.
    """
    rows, failed = [], []
    for feed, spec in all_specs(feed_fields).items():
        n_files = fileops.manifest(listing, {feed: spec}).select("object_key")
        loaded = archived = deleted = rows_read = rows_written = 0
        try:
            run = load_feed(spark, spec, root, listing, cleanup=False)
            rows_read, rows_written = int(run.metrics["rows_read"]), int(run.metrics["rows_written"])
            files = run.per_file.where(F.col("rows_written") > 0)
            loaded = files.count()
            if spec.cleanup != "keep":
                done = run_cleanup(spark, spec, root, files)
                archived, deleted = (done.where(F.col("status") == x).count() for x in ("archived", "deleted"))
        except Exception as error:
            log.exception("loading the %s feed failed", feed)
            failed.append(error)
        present = fileops.file_presence(n_files, root, ["object_key"]).where(F.col("object_key_exists")).count()
        rows.append((feed, loaded, rows_read, rows_written, archived, deleted, present))
    if failed and raise_failures:
        raise ExceptionGroup("feeds that failed to load", failed)
    return spark.createDataFrame(rows, "feed string, files_loaded bigint, rows_read bigint, rows_written bigint, files_archived bigint, files_deleted bigint, files_left bigint")


def cleanup_report(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, feed: str) -> DataFrame:
    """Load a feed, clean up twice, and report per landing file what is where afterwards."""
    spec = feed_spec(feed_fields, feed)
    before = fileops.manifest(listing, {feed: spec}).select("object_key")
    run = load_feed(spark, spec, root, listing, cleanup=False)
    loaded = run.per_file.where(F.col("rows_written") > 0).select("object_key")
    done, again = (run_cleanup(spark, spec, root, loaded, checksums=True) for _ in range(2))
    first = done.select("object_key", F.col("archive_key").alias("dest"), F.col("status").alias("first_status"), F.col("same_bytes").alias("verified"))
    rep = before.join(first, "object_key", "left").join(again.select("object_key", F.col("status").alias("second_status")), "object_key", "left")
    rep = fileops.file_presence(rep, root, ["object_key", "dest"])
    return rep


def archive_report(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame) -> DataFrame:
    """Load checks, archive twice, and report per landing file whether it was moved, verified and left."""
    rep = cleanup_report(spark, root, listing, feed_fields, "checks")
    return rep.select(
        "object_key", F.col("dest").alias("archive_key"),
        F.col("object_key_exists").alias("in_landing"),
        F.coalesce(F.col("dest_exists"), F.lit(False)).alias("in_archive"),
        F.when(F.col("dest").isNotNull(), F.coalesce(F.col("verified"), F.lit(False))).alias("same_bytes"),
    )


def purge_report(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame) -> DataFrame:
    """Load the sub-ledger, delete twice, and report per landing file whether it was loaded and is left."""
    rep = cleanup_report(spark, root, listing, feed_fields, "subledger")
    return rep.select("object_key", F.col("first_status").isNotNull().alias("loaded"), F.col("object_key_exists").alias("in_landing"))


def incremental(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, history: DataFrame, feed: str) -> DataFrame:
    """One restartable run against a ledger seeded from ``history``; returns the rows it appended."""
    spec = feed_spec(feed_fields, feed)
    ledger = create_ledger(spark, seed=history)
    target = create_target(spark, spec)
    run = incremental_load(spark, spec, root, listing, ledger, target)
    if run.load is None:
        return spark.table(target).limit(0)
    return this_load(spark, run.load, spec)


def present_listing(listing: DataFrame, root: str) -> DataFrame:
    """The listing restricted to objects that still exist below ``root``."""
    return fileops.file_presence(listing, root, ["object_key"]).where(F.col("object_key_exists")).drop("object_key_exists")


def rerun_until_stable(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, history: DataFrame, max_runs: int = 10) -> DataFrame:
    """Repeat full checks runs (load, ledger, cleanup) until one changes nothing; one report row per run.

    Raises an error if the run number ``max_runs`` still changes something.
    """
    spec = feed_spec(feed_fields, "checks")
    ledger = create_ledger(spark, seed=history)
    target = create_target(spark, spec)
    rows = []
    for i in range(1, max_runs + 1):
        current = present_listing(listing, root)
        run = incremental_load(spark, spec, root, current, ledger, target)
        rows.append((i, int(run.rows_written), int(run.files_recorded), int(run.files_moved)))
        if run.rows_written == 0 and run.files_recorded == 0 and run.files_moved == 0:
            break
    else:
        raise RuntimeError(f"the checks feed still changes after {max_runs} runs")
    return spark.createDataFrame(rows, "run int, rows_written bigint, files_recorded bigint, files_moved bigint")


def drain_in_batches(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, history: DataFrame, batch: int = 5) -> tuple[DataFrame, str]:
    """Work off the checks backlog in rounds of at most ``batch`` new files; one report row per round that wrote rows.

    The new files are ranked once, by time and key, and round r takes ranks
    (r - 1) * batch + 1 to r * batch. A file without data lines has its rank
    too, but never comes up again. Cleanup that an earlier stop left over is
    finished first.
    """
    spec = feed_spec(feed_fields, "checks")
    ledger = create_ledger(spark, seed=history)
    target = create_target(spark, spec)
    files = feed_files(listing, spec)
    place = F.row_number().over(Window.orderBy("last_modified", "object_key"))
    ranked_dir = fresh_dir(spark, "backlog")
    new = fileops.new_files(files, spark.table(ledger)).withColumn("round", F.ceil(place / batch).cast("int"))
    new.write.mode("overwrite").parquet(ranked_dir)
    ranked = spark.read.parquet(ranked_dir)
    if spec.cleanup != "keep":
        run_cleanup(spark, spec, root, fileops.recorded_files(files, spark.table(ledger)))
    rows = []
    for r in count(1):
        part = ranked.where(F.col("round") == r).drop("round")
        keys = [x[0] for x in part.orderBy("last_modified", "object_key").select("object_key").collect()]  # at most ``batch``
        if not keys:
            break
        run = incremental_load(spark, spec, root, part, ledger, target)
        if run.rows_written:
            rows.append((r, len(keys), int(run.rows_written), keys[0], keys[-1]))
    return spark.createDataFrame(rows, "round int, files int, rows_written bigint, first_key string, last_key string"), target


def load_arriving_file(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, key: str, targets: dict[str, str]) -> DataFrame:
    """Load the one file that an arrival notice names, reading no other, then archive or delete it alone.

    The folder tells the feed and ``targets`` its table. Returns one row:
    feed, load_file, rows_written, amount_total (all decimal columns, nulls as
    zero) and cleanup. A path that is not listed is an error.
    """
    for feed, spec in all_specs(feed_fields).items():
        file = feed_files(listing.where(F.col("object_key") == key), spec)
        if not file.isEmpty():
            break
    else:
        raise ValueError(f"not a listed landing file with a header: {key}")
    run = load_feed(spark, spec, root, listing, target=targets[feed], files=file)
    amounts = [F.coalesce(F.col(f.target).cast("decimal(38,6)"), F.lit(0)) for f in spec.fields if f.type.lower().startswith("decimal")]
    total = sum((F.coalesce(F.sum(a), F.lit(0)) for a in amounts), F.lit(0)).cast("decimal(38,6)")
    rows = this_load(spark, run, spec).agg(F.count(F.lit(1)).alias("rows_written"), total.alias("amount_total"))
    status = None if run.cleanup is None else run.cleanup.select("status").first()
    return rows.select(F.lit(feed).alias("feed"), F.lit(key).alias("load_file"), "rows_written", "amount_total",
                       F.lit(status and status[0]).cast("string").alias("cleanup"))


def load_into(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, feed: str, target: str) -> DataFrame:
    """Load every landing file of ``feed`` into an existing table, whose column types, order and further columns stay."""
    load_feed(spark, feed_spec(feed_fields, feed), root, listing, target=target)
    return spark.table(target)


def table_append(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame) -> DataFrame:
    """Two appends by name into one checks table: lower half of the keys as is, the rest reordered without payee."""
    spec = feed_spec(feed_fields, "checks")
    staged = create_target(spark, spec)
    run = load_feed(spark, spec, root, listing, target=staged, cleanup=False)
    rows = this_load(spark, run, spec)
    keys = feed_files(listing, spec).select("object_key").distinct()
    place = F.row_number().over(Window.orderBy("object_key"))
    lower = keys.withColumn("place", place).where(F.col("place") <= keys.count() // 2).select(F.col("object_key").alias(spec.file_column))
    target = create_target(spark, spec)
    first = rows.join(lower, spec.file_column, "left_semi").select(*spec.columns)
    second = rows.join(lower, spec.file_column, "left_anti")
    append_by_name(spark, first, target)
    cols = [c for c in reversed(spec.columns) if c != "payee"]
    append_by_name(spark, second.select(*cols), target)
    return spark.table(target)


def stage_and_append(spark: SparkSession, spec: FeedSpec, root: str, listing: DataFrame, url: str, table: str, times: int = 1) -> DataFrame:
    """Append a feed's landing files to a warehouse table through a staging folder, then clean up; returns the staged rows.

    The typed rows are staged once as Parquet and each of the ``times``
    appends reads that copy. A failed append raises: it leaves the table's
    earlier rows alone and all landing files in place.
    """
    folder = fresh_dir(spark, f"{spec.name}-stage")
    typed_rows(spark, spec, root, feed_files(listing, spec), now_utc()).write.mode("overwrite").parquet(folder)
    staged = spark.read.parquet(folder)
    for _ in range(times):
        append_whole(staged, url, table)
    if spec.cleanup != "keep":
        run_cleanup(spark, spec, root, staged.select(F.col(spec.file_column).alias("object_key")).distinct())
    return staged


def stage_and_append_jdbc(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, url: str, table: str, times: int = 2, feed: str = "payments") -> DataFrame:
    """Load a feed into a warehouse table, ``times`` appends of the same load, and return the table."""
    staged = stage_and_append(spark, feed_spec(feed_fields, feed), root, listing, url, table, times)
    return read_whole(staged, url, table)


def warehouse_totals(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Control totals per source file of a typed feed: rows, non-null values beside the load stamps, and the sum of all amounts."""
    names = {c.upper(): c for c in rows.columns}
    own = {f.target: F.col(f"`{names[f.target.upper()]}`") for f in spec.fields}
    values = sum((own[f.target].isNotNull().cast("bigint") for f in spec.mapped), F.lit(0).cast("bigint"))
    amounts = [F.coalesce(own[f.target].cast("decimal(38,6)"), F.lit(0)) for f in spec.fields if f.type.lower().startswith("decimal")]
    total = sum((F.sum(a) for a in amounts), F.lit(0)).cast("decimal(38,6)")
    return rows.groupBy(own[spec.file_column].alias("load_file")).agg(
        F.count("*").alias("rows_found"), F.sum(values).alias("values_found"), total.alias("amount_total"),
    ).select(F.lit(spec.name).alias("feed"), "load_file", "rows_found", "values_found", "amount_total")


def warehouse_append_all_feeds(spark: SparkSession, root: str, listing: DataFrame, feed_fields: DataFrame, url: str, tables: dict[str, str]) -> DataFrame:
    """Append every feed to its warehouse table and return control totals per file from what the tables then hold.

    A feed that fails keeps its landing files and its table's earlier rows; the
    others are loaded all the same, and the failures are raised together
    afterwards.
    """
    totals, failed = None, []
    for feed, spec in all_specs(feed_fields).items():
        try:
            staged = stage_and_append(spark, spec, root, listing, url, tables[feed])
        except Exception as error:
            log.exception("appending the %s feed failed", feed)
            failed.append(error)
            continue
        found = warehouse_totals(read_whole(staged, url, tables[feed]), spec)
        totals = found if totals is None else totals.unionByName(found)
    if failed:
        raise ExceptionGroup("feeds that were not appended", failed)
    return totals


def register_landing_view(spark: SparkSession, root: str, listing: DataFrame, spec: FeedSpec, name: str | None = None) -> str:
    """Register a feed's landing folder in the session catalog, bound by header name, and return its name.

    A single CSV table binds columns by position, which mixes up fields when
    files of one folder order their headers differently. The folder is
    therefore registered as one catalog table per header layout, and the name
    returned reads them by field name with each line's file key.
    """
    name = name or fresh_name(f"{spec.name}_landing")
    files = feed_files(listing, spec)
    layouts = files.groupBy("first_line").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "first_line")
    fields = text_fields(spec.source_fields, [r[0] for r in layouts.collect()])
    return register_csv_tables(spark, root, spec.landing, files, fields, name, spec.file_column, spec.multiline, spec.csv_options)
