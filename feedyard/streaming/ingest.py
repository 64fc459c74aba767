"""Structured Streaming ingestion of landing files, and running totals over what landed.

Arrival: a file stream over the landing folder (``binaryFile`` with only
path, length and modification time selected, so file content is never read
by the listing). Its checkpoint's file log is the record of which file
belongs to which micro-batch, so a restart neither skips nor repeats files.

Load: each micro-batch runs the batch loader on its files (header layouts
honoured, fields bound by name), leaving out file versions that the record of
finished batches holds. The rows become a partition of the target through that
record (``feedyard.streaming.batches``), so wherever a run stops, each file
version counts once, for readers of the target and for streams over it.

Totals: a second query streams the typed rows out of the target folder and
keeps per-key aggregates in Spark's checkpointed state store. No watermark is
set, so a line whose business date is months old still counts. Changed keys
are appended to a change log, partitioned by batch id; the current value of
a key is its row from the latest batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.functions.paths import folder_prefix, key_below_root
from feedyard.operators.mapping import apply_mapping
from feedyard.operators.sinks import create_table
from feedyard.plans.reports import balance_from_totals
from feedyard.session import fresh_name
from feedyard.sources.landing import landing_files, read_csv_by_name, read_headers
from feedyard.spec import FeedSpec, Field
from feedyard.streaming.batches import BATCH, BATCH_FILES, FILE_IDENTITY, FILE_RECORD, BatchLog

# Spark's file stream passes over files much older than the newest one unless this age allows them.
OLDEST_FILE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def create_stream_target(spark: SparkSession, spec: FeedSpec, location: str, name: str | None = None) -> str:
    """Typed target partitioned by micro-batch, so a replayed batch overwrites itself."""
    name = name or fresh_name(f"{spec.name}_stream")
    return create_table(spark, name, spec.ddl() + f", {BATCH} bigint", location, partitioned_by=[BATCH])


def file_arrivals(spark: SparkSession, root: str, spec: FeedSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of files arriving in the feed's landing folder (object_key, size_bytes, last_modified)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{root.rstrip('/')}/{folder_prefix(spec.landing)}")
    return files.select(
        key_below_root(F.col("path"), root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def load_batch(spark: SparkSession, spec: FeedSpec, root: str, target: str) -> Callable[[DataFrame, int], None]:
    """The loader of one micro-batch of files; a repeated batch and repeated file versions add nothing."""
    log = BatchLog(spark, target)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        epoch_id = int(epoch_id)
        if log.finished(epoch_id):
            log.complete(epoch_id)
            return
        attempt = log.attempt(epoch_id)
        new = batch.join(log.loaded_files(), FILE_IDENTITY, "left_anti")
        headers = new if "first_line" in new.columns else read_headers(new, root)
        headers.select(*FILE_IDENTITY, "first_line").write.parquet(f"{log.location}/{attempt}/headers")
        files = spark.read.parquet(f"{log.location}/{attempt}/headers").where("first_line is not null")
        raw = read_csv_by_name(spark, root, files, spec.source_fields, spec.file_column, spec.multiline, spec.csv_options, spec.probe_line_breaks)
        load_time = dt.datetime.now(dt.timezone.utc)
        typed = apply_mapping(raw.withColumn(spec.time_column, F.lit(load_time).cast("timestamp")), spec.fields)
        typed.write.parquet(f"{log.location}/{attempt}/rows")
        rows = spark.read.schema(spec.ddl()).parquet(f"{log.location}/{attempt}/rows")
        counts = rows.groupBy(F.col(spec.file_column).alias("object_key")).agg(F.count("*").alias("rows_read"))
        record = files.join(counts, "object_key", "left").select(*FILE_IDENTITY, F.coalesce("rows_read", F.lit(0)).alias("rows_read"))
        record.write.parquet(f"{log.location}/{attempt}/files")
        log.commit(epoch_id, attempt)

    return handle


def load_missed_files(spark: SparkSession, spec: FeedSpec, root: str, target: str) -> int:
    """Load landing files that no micro-batch has loaded as they are now; returns how many.

    Spark's file stream knows files by path, so a file sent again under its
    old name never reaches it. This compares the folder with the record of
    the batches and loads the rest as a batch of its own, with a negative
    batch id. A file whose name Spark does not read raises an error.
    """
    log = BatchLog(spark, target)
    missed = landing_files(spark, root, spec.landing, known=log.loaded_files().select(*FILE_IDENTITY))
    if found := missed.count():
        load_batch(spark, spec, root, target)(missed, log.next_extra_batch())
    return found


def run_feed_stream(spark: SparkSession, spec: FeedSpec, root: str, target: str, checkpoint: str) -> None:
    """Load all that has arrived, files sent again under an old name included, and stop."""
    query = start_feed_stream(spark, spec, root, target, checkpoint)
    query.awaitTermination()
    load_missed_files(spark, spec, root, target)


def start_feed_stream(
    spark: SparkSession,
    spec: FeedSpec,
    root: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading every file that arrives in the feed's landing folder; runs until no file is left.

    Uses ``availableNow``: each start processes what has arrived since the
    checkpoint and stops. Batches that a stopped run left half in place are
    completed first.
    """
    BatchLog(spark, target).complete_all()
    arrivals = file_arrivals(spark, root, spec, max_files_per_trigger)
    return (
        arrivals.writeStream.foreachBatch(load_batch(spark, spec, root, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_rows(spark: SparkSession, table_location: str, schema: str) -> DataFrame:
    """Stream the rows of a batch-partitioned Parquet folder as they are written."""
    return spark.readStream.schema(schema).option("basePath", table_location).parquet(table_location)


def stream_file_records(spark: SparkSession, table_location: str) -> DataFrame:
    """Stream which landing files each finished batch holds, with their data lines (0 for a file with only a header)."""
    return stream_rows(spark, f"{table_location}/{BATCH_FILES}", f"{FILE_RECORD}, {BATCH} bigint")


def start_running_totals(
    spark: SparkSession,
    rows: DataFrame,
    keys: list[str],
    aggs: list,
    changelog_dir: str,
    checkpoint: str,
) -> StreamingQuery:
    """Keep per-key aggregates in checkpointed state; append changed keys to a batch-partitioned change log."""
    agg = rows.groupBy(*keys).agg(*aggs)

    def write_changes(changes: DataFrame, epoch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{changelog_dir}/{BATCH}={int(epoch_id)}")

    return (
        agg.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: its values from the highest batch (a map-side combinable ``max_by``)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values], F.col(f"__v.{BATCH}").alias(BATCH))


def _newest_snapshot(spark: SparkSession, snapshot_dir: str | None):
    """(batch id, rows) of the newest complete snapshot, or (None, None)."""
    if not snapshot_dir:
        return None, None
    from feedyard.operators.files import _fs
    from pyarrow import fs as pafs

    filesystem, base = _fs(snapshot_dir)
    found = []
    for info in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("upto="):
            if filesystem.get_file_info(f"{base}/{name}/_SUCCESS").type != pafs.FileType.NotFound:
                found.append(int(name.split("=", 1)[1]))
    if not found:
        return None, None
    upto = max(found)
    return upto, spark.read.parquet(f"{snapshot_dir.rstrip('/')}/upto={upto}")


def current_totals(spark: SparkSession, changelog_dir: str, keys: list[str], snapshot_dir: str | None = None) -> DataFrame:
    """Latest value of every key in a change log (the row from its highest batch).

    With ``snapshot_dir``, the newest snapshot written by ``snapshot_totals``
    stands in for every batch up to its own, so only later batches are read
    from the change log (the batch-id partition filter prunes the rest).
    """
    log = spark.read.parquet(changelog_dir)
    upto, snap = _newest_snapshot(spark, snapshot_dir)
    rows = log if snap is None else snap.select(*log.columns).unionByName(log.where(F.col(BATCH) > upto))
    return _latest_per_key(rows, keys).drop(BATCH)


def snapshot_totals(spark: SparkSession, changelog_dir: str, keys: list[str], snapshot_dir: str) -> int | None:
    """Write the current value of every key, as of the newest committed batch, as a new snapshot.

    The snapshot goes to ``snapshot_dir/upto=<batch>`` and keeps each key's
    batch id; readers then skip the change log up to that batch. Nothing is
    removed. Returns the batch id, or None for an empty change log.
    """
    log = spark.read.parquet(changelog_dir)
    upto = log.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    prev, snap = _newest_snapshot(spark, snapshot_dir)
    if prev is not None and prev >= upto:
        return prev
    rows = log.where(F.col(BATCH) <= upto)
    if snap is not None:
        rows = snap.select(*log.columns).unionByName(rows.where(F.col(BATCH) > prev))
    _latest_per_key(rows, keys).write.mode("overwrite").parquet(f"{snapshot_dir.rstrip('/')}/upto={int(upto)}")
    return int(upto)


# Line fields the running totals read, typed as the batch reports type them.
# They do not depend on what a feed spec maps, so the streamed totals agree
# with the batch reports over the same lines.
DAILY_CASHED_FIELDS = (
    Field(1, None, "load_file", "string"),
    Field(2, None, "load_datetime", "timestamp"),
    Field(3, "account", "acct", "string"),
    Field(4, "check_amount", "chk_amt", "decimal(20,2)"),
    Field(5, "check_cashed_date", "chk_cashed_dt", "date"),
)
JOURNAL_BALANCE_FIELDS = (
    Field(1, None, "load_file", "string"),
    Field(2, None, "load_datetime", "timestamp"),
    Field(3, "journalkey", "jrnl_key", "bigint"),
    Field(4, "debitamount", "lgr_dr_amt", "decimal(20,6)"),
    Field(5, "creditamount", "lgr_cr_amt", "decimal(20,6)"),
)


def daily_cashed_state(rows: DataFrame) -> tuple[DataFrame, list[str], list]:
    """State for per cashed-date totals: keyed by (date, account), so distinct accounts stay exact."""
    r = rows.where(F.col("chk_cashed_dt").isNotNull())
    return r, ["chk_cashed_dt", "acct"], [F.count(F.lit(1)).alias("checks"), F.sum("chk_amt").alias("amount")]


def daily_cashed_from_state(state: DataFrame) -> DataFrame:
    """Per cashed date: checks, amount and distinct accounts from the (date, account) state rows."""
    return state.groupBy("chk_cashed_dt").agg(
        F.sum("checks").cast("bigint").alias("checks"),
        F.sum("amount").cast("decimal(30,2)").alias("amount_total"),
        F.count("acct").alias("accounts"),
    )


def journal_balance_state(rows: DataFrame) -> tuple[DataFrame, list[str], list]:
    """State for per-journal totals: lines, debit and credit sums keyed by journal."""
    r = rows.where(F.col("jrnl_key").isNotNull())
    return r, ["jrnl_key"], [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("lgr_dr_amt"), F.lit(0).cast("decimal(30,6)")).alias("debit_total"),
        F.coalesce(F.sum("lgr_cr_amt"), F.lit(0).cast("decimal(30,6)")).alias("credit_total"),
    ]


def journal_balance_from_state(state: DataFrame) -> DataFrame:
    """Per-journal balance (difference, balanced) from the journal state rows."""
    return balance_from_totals(state)


def file_counts_state(records: DataFrame) -> tuple[DataFrame, list[str], list]:
    """State for per-file line counts, summed over the file records of the batches."""
    return records, ["object_key"], [F.sum("rows_read").cast("bigint").alias("rows_read")]
