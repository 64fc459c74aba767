"""Archiving with a journal of moves, so that a run killed midway can be finished.

Before any file moves, the journal gets an entry for it: where it goes, the
name of its copy while that is being written, and a checksum. Outcomes follow
after the moves. The next run finds the entries, writes a half copy again under
the same name and renames it into place, so nothing half-done is left. A file
at the archive place that is not the expected one is never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.files import _digest, _exists, _fs, cleanup_plan, spread
from feedyard.spec import FeedSpec

ENTRY = "object_key string, archive_key string, copy_key string, digest string, begun_at timestamp"
OUTCOME = "object_key string, archive_key string, copy_key string, found string, in_landing boolean, same_bytes boolean"


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    filesystem, base = _fs(folder)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder) if _exists(filesystem, base) else spark.createDataFrame([], schema)


def begin_moves(spark: SparkSession, files: DataFrame, spec: FeedSpec, root: str, journal: str) -> DataFrame:
    """Write a journal entry for every file (object_key) that is to be archived, and return the entries.

    A move that an earlier run began and did not end keeps the name of its
    copy. A file that is gone from landing keeps its earlier checksum.
    """
    begun, ended = _written(spark, f"{journal}/begun", ENTRY), _written(spark, f"{journal}/ended", OUTCOME)
    last = begun.groupBy("object_key").agg(F.max_by(F.struct("copy_key", "digest"), "begun_at").alias("last")).select("object_key", "last.*")
    done = ended.where("found != 'occupied'").select("object_key", "copy_key", F.lit(True).alias("done")).distinct()
    plan = cleanup_plan(files.select("object_key").distinct(), spec).join(last.join(done, ["object_key", "copy_key"], "left"), "object_key", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            rows = []
            for key, goal, copy, digest, done in zip(b["object_key"], b["archive_key"], b["copy_key"], b["digest"], b["done"]):
                there = _exists(filesystem, f"{base}/{key}")
                if there and (copy is None or done is True):
                    copy = f"{goal}.copying-{uuid.uuid4().hex[:12]}"
                rows.append((key, goal, copy, _digest(filesystem, f"{base}/{key}") if there else digest))
            yield pd.DataFrame(rows, columns=["object_key", "archive_key", "copy_key", "digest"])

    entries = spread(plan.select("object_key", "archive_key", "copy_key", "digest", "done")).mapInPandas(run, ENTRY.rsplit(", ", 1)[0])
    folder = f"{journal}/begun/{uuid.uuid4().hex[:12]}"
    entries.withColumn("begun_at", F.current_timestamp()).write.parquet(folder)
    return spark.read.schema(ENTRY).parquet(folder)


def _move(filesystem, source: str, goal: str, copy: str | None, digest: str | None) -> tuple[str, bool, bool]:
    """Bring one file to its archive place; returns the state it was found in, whether it is still in landing, and whether the archived bytes are its own."""
    there, taken = _exists(filesystem, source), _exists(filesystem, goal)
    if not there:
        return ("moved" if taken else "missing"), False, taken and _digest(filesystem, goal) == digest
    if taken:
        if _digest(filesystem, goal) != digest:
            return "occupied", True, False
        filesystem.delete_file(source)
        return "copied", False, True
    found = "partial" if _exists(filesystem, copy) else "untouched"
    filesystem.create_dir(goal.rsplit("/", 1)[0], recursive=True)
    filesystem.copy_file(source, copy)
    if _digest(filesystem, copy) != digest:
        return found, True, False
    filesystem.move(copy, goal)
    filesystem.delete_file(source)
    return found, False, True


def archive_with_journal(spark: SparkSession, files: DataFrame, spec: FeedSpec, root: str, journal: str) -> DataFrame:
    """Archive ``files`` (object_key) and finish what an earlier, killed run began; safe to repeat.

    Returns per file: object_key, archive_key, found (``untouched``,
    ``partial`` or ``copied`` by an earlier run, ``moved`` already,
    ``occupied`` by a different file, or ``missing``), in_landing and
    same_bytes. Occupied files stay in landing. The tasks of one run must not
    be run twice at a time (leave ``spark.speculation`` off).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            rows = [(key, goal, copy, *_move(filesystem, f"{base}/{key}", f"{base}/{goal}", f"{base}/{copy}", digest))
                    for key, goal, copy, digest in zip(b["object_key"], b["archive_key"], b["copy_key"], b["digest"])]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in OUTCOME.split(", ")])

    folder = f"{journal}/ended/{uuid.uuid4().hex[:12]}"
    spread(begin_moves(spark, files, spec, root, journal)).mapInPandas(run, OUTCOME).write.parquet(folder)
    return spark.read.schema(OUTCOME).parquet(folder).drop("copy_key")
