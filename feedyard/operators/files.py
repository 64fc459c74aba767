"""File lifecycle as DataFrames: manifests, ledger status, cleanup plans and the moves themselves.

Files are rows. A manifest is a listing restricted to a feed's landing
folder; which files were loaded is a semi join with the loaded rows' file
keys; which files a rerun may skip is a join with the load ledger. The moves
(copy, verify, delete) run on executors in ``mapInPandas`` tasks through
``pyarrow.fs``, one task per slice of the plan, so a cleanup of many files
is spread over the cluster instead of looping on the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.paths import archive_key, folder_prefix, relative_to, strip_scheme, under_folder
from feedyard.spec import FeedSpec

IDENTITY = ["feed", "object_key", "size_bytes", "last_modified"]


def feed_of(key, specs: dict[str, FeedSpec]):
    """Feed whose landing folder holds the key; NULL elsewhere (archives, look-alikes)."""
    expr = F.lit(None).cast("string")
    for name, spec in specs.items():
        expr = F.when(under_folder(key, spec.landing), F.lit(name)).otherwise(expr)
    return expr


def manifest(listing: DataFrame, specs: dict[str, FeedSpec]) -> DataFrame:
    """Landing files of the given feeds: feed, object_key, relative_path, size_bytes, last_modified (+ the rest of the listing)."""
    tagged = listing.withColumn("feed", feed_of(F.col("object_key"), specs)).where(F.col("feed").isNotNull())
    rel = F.lit(None).cast("string")
    for name, spec in specs.items():
        rel = F.when(F.col("feed") == name, relative_to("object_key", spec.landing)).otherwise(rel)
    return tagged.withColumn("relative_path", rel)


def has_header(listing: DataFrame):
    """Whether a listed file has a header line (zero-byte files have none)."""
    if "first_line" in listing.columns:
        return F.col("first_line").isNotNull()
    return F.col("size_bytes") > 0


def ledger_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: ``recorded`` (identity in the ledger), ``replaced`` (key recorded with another size or time) or ``new``.

    The ledger is reduced to distinct identities first, so duplicate entries
    count once and the join moves one row per recorded identity.
    """
    ids = ledger.select(*IDENTITY).distinct().select(
        F.col("feed").alias("l_feed"), F.col("object_key").alias("l_key"),
        F.col("size_bytes").alias("l_size"), F.col("last_modified").alias("l_time"),
    )
    joined = files.join(ids, (files["feed"] == ids["l_feed"]) & (files["object_key"] == ids["l_key"]), "left")
    same = (F.col("l_size") == F.col("size_bytes")) & (F.col("l_time") == F.col("last_modified"))
    per_file = joined.groupBy("feed", "object_key").agg(
        F.max(F.coalesce(same, F.lit(False))).alias("exact"),
        F.max(F.col("l_key").isNotNull()).alias("known"),
    )
    status = F.when(F.col("exact"), "recorded").when(F.col("known"), "replaced").otherwise("new")
    return per_file.select("feed", "object_key", status.alias("status"))


def new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose identity the ledger does not hold (left anti join on the full identity)."""
    ids = ledger.select(*IDENTITY).distinct()
    return files.join(ids, IDENTITY, "left_anti")


def with_recorded_flag(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files with ``recorded``: whether the ledger holds their identity (one left join on the full identity)."""
    ids = ledger.select(*IDENTITY).distinct().withColumn("recorded", F.lit(True))
    return files.join(ids, IDENTITY, "left").withColumn("recorded", F.coalesce(F.col("recorded"), F.lit(False)))


def recorded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose identity the ledger holds (left semi join on the full identity)."""
    ids = ledger.select(*IDENTITY).distinct()
    return files.join(ids, IDENTITY, "left_semi")


def cleanup_plan(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Source and destination key of each file to clean up under the feed's policy."""
    dest = archive_key("object_key", F.lit(spec.name), spec.landing, spec.archive) if spec.cleanup == "archive" else F.lit(None).cast("string")
    return files.select("object_key", dest.alias("archive_key"), F.lit(spec.cleanup).alias("action"))


# Hadoop spellings of the S3 scheme, as Spark paths carry them, and the scheme pyarrow knows.
_S3_SCHEMES = ("s3a://", "s3n://")


def _fs(root: str):
    from pyarrow import fs as pafs

    if root.startswith(_S3_SCHEMES):
        root = "s3://" + root.split("://", 1)[1]
    if "://" in root and not root.startswith("file://"):
        filesystem, base = pafs.FileSystem.from_uri(root)
        return filesystem, base.rstrip("/")
    return pafs.LocalFileSystem(), strip_scheme(root).rstrip("/")


def _digest(filesystem, path: str) -> str:
    h = hashlib.md5()
    with filesystem.open_input_stream(path) as f:
        while True:
            chunk = f.read(1 << 20)
            if not chunk:
                break
            h.update(chunk)
    return h.hexdigest()


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs as pafs

    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def _move_one(filesystem, base: str, key: str, dest: str | None, action: str, checksums: bool = False) -> tuple[str, bool | None]:
    """Carry out one cleanup step; safe to repeat. Returns (status, same_bytes)."""
    src = f"{base}/{key}"
    src_there = _exists(filesystem, src)
    if action == "keep":
        return ("kept", None)
    if action == "delete":
        if not src_there:
            return ("already_gone", None)
        filesystem.delete_file(src)
        return ("deleted", None)
    dst = f"{base}/{dest}"
    dst_there = _exists(filesystem, dst)
    if not src_there:
        return ("already_archived" if dst_there else "missing", None)
    if dst_there:
        if _digest(filesystem, dst) != _digest(filesystem, src):
            return ("conflict", False)
    else:
        filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
        # Each attempt copies to its own name, so a retried or speculative
        # task never writes into another attempt's copy.
        tmp = f"{dst}.copying-{uuid.uuid4().hex[:12]}"
        filesystem.copy_file(src, tmp)
        if filesystem.get_file_info(tmp).size != filesystem.get_file_info(src).size or (checksums and _digest(filesystem, tmp) != _digest(filesystem, src)):
            filesystem.delete_file(tmp)
            return ("copy_failed", False)
        filesystem.move(tmp, dst)
    try:
        filesystem.delete_file(src)
    except FileNotFoundError:
        pass  # another attempt of this step got there first; the archive copy is verified
    return ("archived", True)


#: Files that one cleanup or lookup task handles.
FILES_PER_TASK = 20


def spread(files: DataFrame) -> DataFrame:
    """Deal a list of files out to tasks; the explicit number keeps adaptive execution from merging the short rows into one."""
    return files.repartition(max(1, -(-files.count() // FILES_PER_TASK)))


def execute_cleanup(plan: DataFrame, root: str, checksums: bool = False) -> DataFrame:
    """Run a cleanup plan on executors; one result row per file.

    Archive: copy to a temporary name, compare sizes (with ``checksums``, the
    content too), rename into place, then delete the source. An existing archive file with other content
    is never overwritten (``conflict``); a source already gone with its archive
    present counts as done, so a repeat changes nothing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            results = [_move_one(filesystem, base, k, d, a, checksums) for k, d, a in zip(b["object_key"], b["archive_key"], b["action"])]
            yield pd.DataFrame({
                "object_key": b["object_key"],
                "archive_key": b["archive_key"],
                "status": [r[0] for r in results],
                "same_bytes": pd.array([r[1] for r in results], dtype="boolean"),
            })

    return spread(plan).mapInPandas(run, "object_key string, archive_key string, status string, same_bytes boolean")


def file_presence(keys: DataFrame, root: str, key_cols: list[str]) -> DataFrame:
    """For each row, whether the file named by each key column exists below ``root`` (checked on executors)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            out = b.copy()
            for c in key_cols:
                out[f"{c}_exists"] = pd.array([None if k is None else _exists(filesystem, f"{base}/{k}") for k in b[c]], dtype="boolean")
            yield out

    schema = T.StructType(list(keys.schema.fields) + [T.StructField(f"{c}_exists", T.BooleanType()) for c in key_cols])
    return spread(keys).mapInPandas(run, schema)


def archive_prefix(spec: FeedSpec) -> str:
    """Folder below which a feed's files are archived: ``<archive>/<feed>/``."""
    return folder_prefix(spec.archive) + spec.name + "/"
