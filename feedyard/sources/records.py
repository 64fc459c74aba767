"""Records of CSV files whose quoted values hold line breaks, read by many tasks at once.

A byte range of such a file may begin inside a quoted value. Each range first
finds out, for both cases, whether a value is open at its end; put together in
file order that tells every range how it begins. Then each range gives the
records that start in it, reading on past its end to complete the last one.
Spark's own CSV parser takes the records apart afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a file that one task reads, and bytes fetched at a time.
RANGE_BYTES, FETCH_BYTES = 64 << 20, 1 << 20
#: Records handed on at a time.
RECORDS = 5_000


def still_open(line: bytes, inside: bool, quote: bytes, sep: bytes) -> bool:
    """Whether a quoted value is open at the end of a line, given whether one was at its start.

    Only a quote at the start of a value opens it; others are ordinary characters.
    """
    at = 0
    while True:
        if not inside:
            if not line.startswith(quote, at):
                at = line.find(sep, at) + 1
                if at == 0:
                    return False
                continue
            at += 1
        at = line.find(quote, at)
        if at < 0:
            return True
        inside = line.startswith(quote, at + 1)  # a doubled quote stands for one
        at += 2 if inside else 1
        if not inside:
            at = line.find(sep, at) + 1
            if at == 0:
                return False


def lines_from(file, start: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every line that starts at ``start`` or later, without its line feed."""
    at = max(start - 1, 0)
    file.seek(at)
    rest, skip = b"", start > 0
    while True:
        data = file.read(FETCH_BYTES)
        lines = (rest + data).split(b"\n")
        rest = lines.pop() if data else b""
        for line in lines:
            if not skip and (data or line):
                yield at, line
            skip = False
            at += len(line) + 1
        if not data:
            return


def csv_records(files: DataFrame, root: str, quote: str = '"', sep: str = ",", encoding: str = "UTF-8", range_bytes: int | None = None) -> DataFrame:
    """The records of ``files`` (object_key, size_bytes) as text: object_key and record, headers and blank lines left out.

    Line breaks inside quoted values stay as they are. The encoding must
    write a line feed and the quote as in ASCII.
    """
    from feedyard.operators.files import _fs

    step, marks = range_bytes or RANGE_BYTES, (quote.encode(), sep.encode())
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(step).cast("bigint"))
    ranges = files.select("object_key", F.explode(starts).alias("start"), "size_bytes")
    # The last range has no end: a file may have grown since it was listed.
    stop = F.when(F.col("start") + step < F.col("size_bytes"), F.col("start") + step).otherwise(F.lit((1 << 63) - 1))
    ranges = ranges.select("object_key", "start", stop.alias("stop"), (F.col("size_bytes") > step).alias("divided"))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            found = []
            for key, start, stop in zip(b["object_key"], b["start"], b["stop"]):
                states = [False, True]
                with filesystem.open_input_file(f"{base}/{key}") as file:
                    for at, line in lines_from(file, start):
                        if at >= stop:
                            break
                        if marks[0] in line or True in states:
                            states = [still_open(line, s, *marks) for s in states]
                found.append((key, start, stop, *states))
            yield pd.DataFrame(found, columns=["object_key", "start", "stop", "after_closed", "after_open"])

    def begins(group: pd.DataFrame) -> pd.DataFrame:
        group, inside, found = group.sort_values("start"), False, []
        for closed, open_ in zip(group["after_closed"], group["after_open"]):
            found.append(inside)
            inside = open_ if inside else closed
        return group[["object_key", "start", "stop"]].assign(inside=found)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            for key, start, stop, inside in zip(b["object_key"], b["start"], b["stop"], b["inside"]):
                found, parts, header = [], [], start == 0
                with filesystem.open_input_file(f"{base}/{key}") as file:
                    for at, line in lines_from(file, start):
                        if at >= stop and not parts:
                            break
                        own = bool(parts) or not inside  # else it ends a record of the range before
                        inside = still_open(line, inside, *marks) if inside or marks[0] in line else False
                        if own:
                            parts.append(line)
                        if inside or not own:
                            continue
                        record = b"\n".join(parts).removesuffix(b"\r")
                        if record.strip() and not header:
                            found.append(record.decode(encoding, errors="replace"))
                        parts, header = [], False
                        if len(found) >= RECORDS:
                            yield pd.DataFrame({"object_key": key, "record": found})
                            found = []
                if parts and not header:  # the file ends inside a quoted value
                    found.append(b"\n".join(parts).decode(encoding, errors="replace"))
                if found:
                    yield pd.DataFrame({"object_key": key, "record": found})

    several = ranges.where("divided").repartition("object_key", "start").mapInPandas(ends, "object_key string, start bigint, stop bigint, after_closed boolean, after_open boolean")
    known = several.groupBy("object_key").applyInPandas(begins, "object_key string, start bigint, stop bigint, inside boolean")
    known = known.unionByName(ranges.where("not divided").select("object_key", "start", "stop", F.lit(False).alias("inside")))
    return known.repartition("object_key", "start").mapInPandas(records, "object_key string, record string")
