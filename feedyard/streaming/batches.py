"""The record of finished batches of a streamed table.

A batch is written beside the table first. Then one small file, the batch's
entry, says which attempt counts; only after that are its files moved into the
table. A run that stops before the entry has changed nothing that anyone reads.
A run that stops after it is completed by the next one, which moves what is
left and never writes the rows again. So readers of the table, streams included,
see every file of a batch exactly once.

Below the table's folder:

- ``_staged/<batch>-<attempt>/``: rows and file record of an attempt
- ``_batches/open/<batch>``: the entry of a batch whose files are being moved
- ``_batches/done/<batch>``: the entry of a batch that is in place
- ``_batch_files/batch_id=<batch>/``: the landing files that the batch holds
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.files import _exists, _fs

BATCH = "batch_id"
BATCH_FILES = "_batch_files"
#: What tells one version of a landing file from another.
FILE_IDENTITY = ["object_key", "size_bytes", "last_modified"]
FILE_RECORD = "object_key string, size_bytes bigint, last_modified timestamp, rows_read bigint"
#: Files moved at once.
MOVERS = 16


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


class BatchLog:
    """Finished batches of one table that is partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self.spark, self.table = spark, table
        self.location = table_location(spark, table)
        self.files, self.base = _fs(self.location)

    def _entries(self, state: str) -> list[int]:
        found = self.files.get_file_info(pafs.FileSelector(f"{self.base}/_batches/{state}", allow_not_found=True))
        return [int(x.base_name) for x in found if x.is_file and x.base_name.lstrip("-").isdigit()]

    def finished(self, batch: int) -> bool:
        """Whether the batch has an entry, so that its rows must not be written again."""
        return any(_exists(self.files, f"{self.base}/_batches/{state}/{batch}") for state in ("open", "done"))

    def next_extra_batch(self) -> int:
        """A negative number for a batch that the file stream knows nothing of."""
        return min(0, *self._entries("open"), *self._entries("done"), 0) - 1

    def attempt(self, batch: int) -> str:
        """A new folder below the table for the rows and the file record of one attempt."""
        return f"_staged/{batch}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch: int, attempt: str) -> None:
        """Make the attempt count and bring its files into the table."""
        self.files.create_dir(f"{self.base}/_batches/open", recursive=True)
        new = f"{self.base}/{attempt}/entry"
        with self.files.open_output_stream(new) as out:
            out.write(attempt.encode())
        self.files.move(new, f"{self.base}/_batches/open/{batch}")  # a half-written entry never has a batch's name
        self.complete(batch)

    def complete(self, batch: int) -> None:
        """Move what is left of a committed batch into place; safe to repeat."""
        entry = f"{self.base}/_batches/open/{batch}"
        if not _exists(self.files, entry):
            return
        with self.files.open_input_stream(entry) as own:
            attempt = own.read().decode()
        moves = []
        for part, folder in (("files", f"{BATCH_FILES}/{BATCH}={batch}"), ("rows", f"{BATCH}={batch}")):
            self.files.create_dir(f"{self.base}/{folder}", recursive=True)
            found = self.files.get_file_info(pafs.FileSelector(f"{self.base}/{attempt}/{part}", allow_not_found=True))
            moves += [(x.path, f"{self.base}/{folder}/{x.base_name}") for x in found if x.is_file and x.base_name.endswith(".parquet")]
        with ThreadPoolExecutor(MOVERS) as pool:
            list(pool.map(lambda move: self.files.move(*move), moves))
        self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION ({BATCH} = {batch})")
        self.spark.catalog.refreshTable(self.table)
        self.files.create_dir(f"{self.base}/_batches/done", recursive=True)
        self.files.move(entry, f"{self.base}/_batches/done/{batch}")

    def complete_all(self) -> None:
        """Complete the batches that a stopped run committed but did not bring into place."""
        for batch in self._entries("open"):
            self.complete(batch)

    def loaded_files(self) -> DataFrame:
        """The file versions in the table, with the data lines of each and its batch."""
        folder = f"{self.location}/{BATCH_FILES}"
        schema = f"{FILE_RECORD}, {BATCH} bigint"
        if not _exists(self.files, f"{self.base}/{BATCH_FILES}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)
