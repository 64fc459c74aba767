"""Feed loads: landing CSV to typed table, then archive or delete what was loaded.

One load is one CSV scan, one projection that stamps lineage and casts by the
spec, and one ``INSERT ... BY NAME`` into the target table. Read and written
counts are observed during that write; the per-file counts come from two
columns of the files that the write added to the target.
Cleanup runs only after the write succeeded and only on files that
gave rows. The incremental load adds a ledger: files whose identity (feed,
key, size, modification time) is recorded are skipped, new ones are loaded
and recorded, and cleanup left over by a stopped run is finished.

The data path has no shuffle and no Python worker; file moves run in
executor tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.operators import files as fileops
from feedyard.operators.mapping import apply_mapping, match_schema, only_files
from feedyard.operators.sinks import append_by_name, create_table
from feedyard.session import fresh_dir, fresh_name
from feedyard.sources.landing import read_csv_by_name
from feedyard.spec import FeedSpec, Field

# Requested keys that one observation counts during the write; longer requests use several.
KEYS_PER_OBSERVATION = 10_000

LEDGER_DDL = "run_id bigint, feed string, object_key string, size_bytes bigint, last_modified timestamp, loaded_at timestamp, rows_loaded bigint"


@dataclass
class LoadRun:
    """What one load did."""

    feed: str
    target: str
    load_time: dt.datetime
    per_file: DataFrame  # object_key, rows_read, rows_written of every file asked for
    cleanup: DataFrame | None  # object_key, archive_key, status, same_bytes
    metrics: dict = field(default_factory=dict)


def now_utc() -> dt.datetime:
    """The current instant in UTC, used as one load's time stamp."""
    return dt.datetime.now(dt.timezone.utc)


def create_target(spark: SparkSession, spec: FeedSpec, name: str | None = None, location: str | None = None) -> str:
    """An empty typed target table for the feed."""
    name = name or fresh_name(f"{spec.name}_target")
    return create_table(spark, name, spec.ddl(), location or fresh_dir(spark, f"{spec.name}-target"))


def feed_files(listing: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's landing files that have a header line."""
    m = fileops.manifest(listing, {spec.name: spec})
    return m.where(fileops.has_header(m))


def typed_rows(spark: SparkSession, spec: FeedSpec, root: str, files: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Landing lines of ``files`` stamped with file and load time, renamed and cast by the spec."""
    raw = read_csv_by_name(spark, root, files, spec.source_fields, spec.file_column, spec.multiline, spec.csv_options, spec.probe_line_breaks)
    return apply_mapping(raw.withColumn(spec.time_column, F.lit(load_time).cast("timestamp")), spec.fields)


def _save(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write a small result (per-file outcomes) to the shared scratch folder and read it back."""
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: How much earlier than the load a file store's clock may date the files that a load writes.
CLOCK_MARGIN = dt.timedelta(hours=1)


def rows_per_file(spark: SparkSession, spec: FeedSpec, target: str, load_time: dt.datetime) -> DataFrame:
    """Rows this load wrote, per source file, from two columns of the target's newest files; older ones are not opened."""
    t = spark.table(target)
    new = F.col("_metadata.file_modification_time") >= F.lit(load_time - CLOCK_MARGIN).cast("timestamp")
    return (
        t.where(new & (F.col(spec.time_column) == F.lit(load_time).cast("timestamp")))
        .groupBy(F.col(spec.file_column).alias("object_key"))
        .agg(F.count(F.lit(1)).alias("rows_written"))
    )


def target_fields(spec: FeedSpec, schema: StructType) -> list[Field]:
    """The spec's fields with the numbers and dates that the target declares, so that text is cast, and rounded, once."""
    declared = {f.name: f.dataType.simpleString() for f in schema.fields if f.dataType.typeName() in ("decimal", "long", "date")}
    return [replace(f, type=declared.get(f.target, f.type)) if f.source is not None else f for f in spec.fields]


def run_cleanup(spark: SparkSession, spec: FeedSpec, root: str, files: DataFrame, checksums: bool = False) -> DataFrame:
    """Archive or delete ``files`` (object_key) under the feed's policy; returns one outcome row per file."""
    plan = fileops.cleanup_plan(files.select("object_key").distinct(), spec)
    return _save(fileops.execute_cleanup(plan, root, checksums), spark, f"{spec.name}-cleanup")


def load_feed(
    spark: SparkSession,
    spec: FeedSpec,
    root: str,
    listing: DataFrame,
    target: str | None = None,
    only: list[str] | None = None,
    files: DataFrame | None = None,
    load_time: dt.datetime | None = None,
    cleanup: bool = True,
) -> LoadRun:
    """Load a feed's landing files into ``target`` (created when None), then clean up.

    ``listing`` describes the bucket (object_key, size_bytes, last_modified,
    first_line). ``only`` keeps the lines of the requested keys (exact match)
    while the whole folder is read; ``files`` narrows the scan to given files.
    Columns take the types that an existing target declares. The run reports
    lines read and rows written for every file asked for, 0 for one with only
    a header; a load keeps every line, so the two are equal.
    """
    load_time = load_time or now_utc()
    target = target or create_target(spark, spec)
    scan = files if files is not None else feed_files(listing, spec)
    raw = read_csv_by_name(spark, root, scan, spec.source_fields, spec.file_column, spec.multiline, spec.csv_options, spec.probe_line_breaks)
    obs = Observation(f"load_{spec.name}")
    raw = raw.observe(obs, F.count(F.lit(1)).alias("rows_read"))
    names, counted = list(dict.fromkeys(only or [])), []
    if names:
        # A histogram with a bin for each key counts exactly, and a line costs the same however many keys there are.
        places = spark.createDataFrame(list(enumerate(names)), f"_place int, {spec.file_column} string")
        raw = raw.join(F.broadcast(places), spec.file_column, "left")
        for at in range(0, len(names), KEYS_PER_OBSERVATION):
            counted.append(Observation(f"kept_{spec.name}_{at}"))
            place = F.when(F.col("_place").between(at, at + KEYS_PER_OBSERVATION - 1), F.col("_place"))
            raw = raw.observe(counted[-1], F.histogram_numeric(place, F.lit(max(2, min(len(names), KEYS_PER_OBSERVATION)))).alias("bins"))
        raw = raw.drop("_place")
    if only is not None:
        raw = only_files(raw, only, file_col=spec.file_column)
    written = Observation(f"written_{spec.name}")
    typed = apply_mapping(raw.withColumn(spec.time_column, F.lit(load_time).cast("timestamp")), target_fields(spec, spark.table(target).schema))
    typed = match_schema(typed, spark.table(target).schema)
    append_by_name(spark, typed.observe(written, F.count(F.lit(1)).alias("rows")), target)
    got = obs.get
    out = {"rows_read": got.get("rows_read", 0), "rows_written": written.get.get("rows", 0)}
    if only is not None:
        out["kept"] = dict.fromkeys(names, 0)
        for place, n in (x for o in counted for x in o.get.get("bins") or []):
            out["kept"][names[round(place)]] += int(n)
    asked = scan.select("object_key").distinct()
    if only is not None:
        asked = asked.where(F.col("object_key").isin(only))
    rows = F.coalesce("rows_written", F.lit(0)).cast("bigint")
    per_file = asked.join(rows_per_file(spark, spec, target, load_time), "object_key", "left").select("object_key", rows.alias("rows_read"), rows.alias("rows_written"))
    per_file = _save(per_file, spark, f"{spec.name}-written")
    done = None
    if cleanup and spec.cleanup != "keep":
        done = run_cleanup(spark, spec, root, per_file.where(F.col("rows_written") > 0))
    return LoadRun(spec.name, target, load_time, per_file, done, out)


def this_load(spark: SparkSession, run: LoadRun, spec: FeedSpec) -> DataFrame:
    """The rows a load appended (its load time is unique to it)."""
    return spark.table(run.target).where(F.col(spec.time_column) == F.lit(run.load_time).cast("timestamp"))


# ---------------------------------------------------------------- ledger

def create_ledger(spark: SparkSession, name: str | None = None, location: str | None = None, seed: DataFrame | None = None) -> str:
    """A load ledger table, optionally seeded with earlier entries."""
    name = name or fresh_name("load_ledger")
    create_table(spark, name, LEDGER_DDL, location or fresh_dir(spark, "load-ledger"))
    if seed is not None:
        append_by_name(spark, seed.select(*[c.split()[0] for c in LEDGER_DDL.split(", ")]), name)
    return name


@dataclass
class IncrementalRun:
    """What one restartable run did: its load, new files seen, ledger entries written, files moved, rows written."""
    load: LoadRun | None
    new_files: int
    files_recorded: int
    files_moved: int
    rows_written: int


def incremental_load(
    spark: SparkSession,
    spec: FeedSpec,
    root: str,
    listing: DataFrame,
    ledger: str,
    target: str,
    load_time: dt.datetime | None = None,
) -> IncrementalRun:
    """Restartable load: skip recorded files, load and record the rest, finish pending cleanup.

    Only files of ``listing`` count. A stop between the write and the ledger
    entry makes the next run load the file again (at-least-once).
    """
    load_time = load_time or now_utc()
    files = feed_files(listing, spec)
    # One join with the ledger marks every landing file recorded or not; the
    # result is saved, so this run's view of the ledger stays fixed while it
    # appends to it.
    status = _save(fileops.with_recorded_flag(files, spark.table(ledger)).select(*fileops.IDENTITY, "first_line", "recorded"), spark, f"{spec.name}-status")
    recorded_before = status.where(F.col("recorded")).select("object_key")
    new = status.where(~F.col("recorded")).drop("recorded")
    n_new = new.count()
    run = None
    recorded = 0
    rows = 0
    if n_new:
        run = load_feed(spark, spec, root, listing, target=target, files=new, load_time=load_time, cleanup=False)
        run_id = int(load_time.timestamp() * 1_000_000)
        entries = new.join(run.per_file.where(F.col("rows_written") > 0), "object_key").select(
            F.lit(run_id).cast("bigint").alias("run_id"), "feed", "object_key", "size_bytes", "last_modified",
            F.lit(load_time).cast("timestamp").alias("loaded_at"), F.col("rows_written").cast("bigint").alias("rows_loaded"),
        )
        entries = _save(entries, spark, f"{spec.name}-entries")
        append_by_name(spark, entries, ledger)
        recorded = entries.count()
        rows = run.metrics["rows_written"]
    moved = 0
    if spec.cleanup != "keep":
        loaded = run.per_file.where(F.col("rows_written") > 0).select("object_key") if run else None
        todo = recorded_before if loaded is None else recorded_before.unionByName(loaded)
        done = run_cleanup(spark, spec, root, todo)
        moved = done.where(F.col("status").isin("archived", "deleted")).count()
        if run:
            run.cleanup = done
    return IncrementalRun(run, n_new, recorded, moved, rows)
