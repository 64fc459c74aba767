"""Reading landing files: listing, header discovery and CSV scans bound by header name.

Spark's CSV reader binds columns by position, yet files of one feed arrive
with their fields in different orders. A scan therefore reads all files with
numbered columns and joins each line to its file's field positions, which come
from the file's header. Headers are read on executors (first line of each file
only); the driver sees the distinct headers, not the files.

A listing is written once and read back, so it stays a snapshot of the
folder. Feeds whose quoted values may span lines are probed with a splittable
text pass, and files that hold such a value are read record by record
(``feedyard.sources.records``). A folder can also be registered in the catalog
and read by field name through one view.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.paths import decoded_file_uri, folder_prefix, key_below_root
from feedyard.operators.joins import broadcast_if_small
from feedyard.session import fresh_dir
from feedyard.sources.records import csv_records

BOM = "﻿"
#: Up to so many files are named to Spark one by one, so that it opens no other; beyond that it scans their common folder.
FILES_NAMED = 500
#: Files whose field positions are sent to every task; a row holds a number for each field.
HEADERS_BROADCAST = 50_000
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE", "encoding": "UTF-8"}


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every file below ``root/folder`` as a row, without reading its content.

    Columns: object_key (path below root), size_bytes, last_modified. Empty
    files and names starting with ``_`` or ``.`` are listed, too, though
    Spark's readers pass over them. One task lists the folder and one each of
    its subfolders with all below; nothing passes through the driver.
    """
    from pyarrow import fs as pafs

    from feedyard.operators.files import _fs

    schema = "object_key string, size_bytes bigint, modified_ms bigint, is_folder boolean"

    def entries(filesystem, base: str, start: str, recursive: bool) -> pd.DataFrame:
        found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{start}", allow_not_found=True, recursive=recursive))
        found = [x for x in found if not (x.base_name.startswith(".") and x.base_name.endswith(".crc"))]
        rows = [(x.path[len(base) + 1 :], x.size or 0, (x.mtime_ns or 0) // 1_000_000, not x.is_file) for x in found]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            for start in b["folder"]:
                yield entries(filesystem, base, start.rstrip("/"), recursive=False)

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            yield b[~b["is_folder"]]
            for start in b["object_key"][b["is_folder"]]:
                found = entries(filesystem, base, start, recursive=True)
                yield found[~found["is_folder"]]

    first = spark.createDataFrame([(folder_prefix(folder),)], "folder string").coalesce(1).mapInPandas(top, schema)
    files = first.repartition(spark.sparkContext.defaultParallelism).mapInPandas(below, schema)
    return files.select("object_key", "size_bytes", F.timestamp_millis("modified_ms").alias("last_modified"))


def refuse_hidden(keys: Sequence[str]) -> None:
    """Raise if a file name begins with ``_`` or ``.``: Spark's readers would pass over it without a word."""
    hidden = sorted(k for k in keys if k.rsplit("/", 1)[-1][:1] in ("_", "."))
    if hidden:
        raise ValueError(f"landing files have names that Spark does not read; rename them: {hidden[:20]}")


def header_names(line: str | None) -> list[str]:
    """Field names of a header line; one leading byte-order mark is not part of a name."""
    if line is None:
        return []
    if line.startswith(BOM):
        line = line[1:]
    return next(csv.reader(io.StringIO(line)), [])


def read_headers(files: DataFrame, root: str) -> DataFrame:
    """Add ``first_line`` (the header, NULL for an empty file) to a DataFrame of object keys.

    Each executor task opens its files and reads up to the first line break.
    """
    from feedyard.operators.files import _fs

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for b in batches:
            firsts = []
            for key in b["object_key"]:
                firsts.append(_first_line(filesystem, f"{base}/{key}"))
            out = b.copy()
            out["first_line"] = firsts
            yield out

    schema = T.StructType(list(files.schema.fields) + [T.StructField("first_line", T.StringType())])
    return files.mapInPandas(run, schema)


def _first_line(filesystem, path: str) -> str | None:
    chunks = []
    with filesystem.open_input_stream(path) as f:
        while chunk := f.read(8192):
            chunks.append(chunk)
            if b"\n" in chunk:
                break
    buf = b"".join(chunks)
    if not buf:
        return None
    line = buf.split(b"\n", 1)[0]
    if line.endswith(b"\r"):
        line = line[:-1]
    return line.decode("utf-8", errors="replace")


def _escape_glob(path: str) -> str:
    out = []
    for ch in path:
        if ch in "\\*?[]{}":
            out.append("\\")
        out.append(ch)
    return "".join(out)


def text_fields(spec_fields: Sequence[str], header_lines: Sequence[str | None]) -> list[str]:
    """Every field a feed's files carry: the spec's fields in spec order, plus header names the spec lacks.

    ``header_lines`` are the distinct header lines, most common first. A name
    the spec does not know is placed after the name that precedes it in the
    first (most common) header holding it, so it keeps its usual neighbours.
    """
    out = list(dict.fromkeys(spec_fields))
    for line in header_lines:
        if line is None:
            continue
        names = header_names(line)
        for i, n in enumerate(names):
            if n in out or not n:
                continue
            before = next((names[j] for j in range(i - 1, -1, -1) if names[j] in out), None)
            out.insert(out.index(before) + 1 if before is not None else 0, n)
    return out


def _file_key(root: str) -> Column:
    """Object key of the file that a scanned line comes from."""
    return key_below_root(decoded_file_uri(F.col("_metadata.file_path")), root)


def _sources(root: str, files: DataFrame) -> tuple[list[str], bool]:
    """Paths to scan for ``files``, and whether they lead to these files alone."""
    named = [r[0] for r in files.select("object_key").limit(FILES_NAMED + 1).collect()]
    if len(named) <= FILES_NAMED:
        refuse_hidden(named)
        return [_escape_glob(f"{root.rstrip('/')}/{k}") for k in named], True
    refuse_hidden([r[0] for r in files.where(F.substring_index("object_key", "/", -1).rlike(r"^[_.]")).select("object_key").take(20)])
    ends = files.agg(F.min("object_key"), F.max("object_key")).first()
    return [_escape_glob(f"{root.rstrip('/')}/{os.path.commonprefix(list(ends)).rpartition('/')[0]}")], False


def files_with_broken_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Keys of the files in which a quoted value spans a line break.

    In CSV with doubled quotes every complete record holds an even number of
    quote characters, so a line with an odd count means the record goes on
    past the line break; a carriage return within a line is one, too. The test
    reads the files as plain text, which splits into byte ranges like any text
    file, so one huge file is spread over many tasks.
    """
    paths, _ = _sources(root, files)
    if not paths:
        return spark.createDataFrame([], "object_key string")
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    within = F.instr(F.rtrim(F.col("value"), F.lit("\r")), "\r") > 0
    return text.where((quotes % 2 == 1) | within).select(_file_key(root).alias("object_key")).distinct()


def bind_fields(lines: DataFrame, files: DataFrame, headers: Sequence[str], fields: Sequence[str], file_column: str, whole: bool) -> DataFrame:
    """Fields by name from lines with ``object_key`` and numbered columns.

    ``files`` gives each file's header, ``headers`` are the distinct ones.
    Lines of other files are dropped unless ``whole`` says that there are none.
    """
    places = [[names.index(f) if f in names else None for f in fields] for names in map(header_names, headers)]
    if whole and len(headers) == 1:
        values = [F.lit(None).cast("string") if i is None else F.col(f"c{i}") for i in places[0]]
    else:
        spark = lines.sparkSession
        known = files.join(spark.createDataFrame(list(zip(headers, places)), "first_line string, places array<int>"), "first_line")
        # Broadcast, so that no line is shuffled to meet its file's header.
        lines = lines.join(broadcast_if_small(known.select("object_key", "places"), HEADERS_BROADCAST), "object_key")
        columns = F.array(*(c for c in lines.columns if c not in ("object_key", "places")))
        values = [F.get(columns, F.get("places", F.lit(i))) for i in range(len(fields))]
    return lines.select(F.col("object_key").alias(file_column), *(v.alias(f) for f, v in zip(fields, values)))


def read_csv_by_name(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    fields: Sequence[str],
    file_column: str = "load_file",
    multiline: bool = False,
    options: dict | None = None,
    probe_line_breaks: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Scan headered CSV files with every field as text, bound by header name.

    ``files`` has object_key and first_line. Fields a file's header lacks are
    NULL; header fields not in ``fields`` are dropped. Empty fields are NULL;
    values are not trimmed. ``file_column`` holds each row's object key.

    ``multiline`` allows quoted values to span lines. A text pass finds the
    files that really hold such a value, and only those are read record by
    record; without ``probe_line_breaks`` all are. With ``table`` the lines come
    from a registered CSV table with numbered columns.
    """
    opts = CSV_OPTIONS | (options or {})
    files = files.where("first_line is not null")
    headers = [r[0] for r in files.select("first_line").distinct().collect() if header_names(r[0])]
    if not headers:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in (file_column, *fields)]))
    schema = numbered_schema(headers)
    broken = None
    if multiline:
        path = fresh_dir(spark, "files-with-line-breaks")
        found = files_with_broken_lines(spark, root, files) if probe_line_breaks else files.select("object_key")
        found.write.mode("overwrite").parquet(path)
        broken = spark.read.schema("object_key string").parquet(path)
        broken = None if broken.isEmpty() else broken
    plain = files if broken is None else files.join(broken, "object_key", "left_anti")
    if table:
        lines, whole = spark.table(table), False
    else:
        paths, whole = _sources(root, plain)
        lines = spark.read.schema(schema).options(**opts).option("recursiveFileLookup", "true").csv(paths) if paths else None
    parts = []
    if lines is not None:
        parts.append(bind_fields(lines.select(_file_key(root).alias("object_key"), *schema.names), plain, headers, fields, file_column, whole))
    if broken is not None:
        odd = files.join(broken, "object_key", "left_semi")
        if "size_bytes" not in odd.columns:
            raise ValueError("files with quoted line breaks need their size_bytes")
        records = csv_records(odd, root, opts["quote"], opts.get("sep", opts.get("delimiter", ",")), opts["encoding"])
        parsed = records.select("object_key", F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), opts).alias("r")).select("object_key", "r.*")
        parts.append(bind_fields(parsed, odd, headers, fields, file_column, True))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def numbered_schema(headers: Sequence[str]) -> T.StructType:
    """Text columns c0, c1, ... for the longest of the headers."""
    return T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max((len(header_names(h)) for h in headers), default=1))])


def landing_files(spark: SparkSession, root: str, folder: str, known: DataFrame | None = None) -> DataFrame:
    """Listing of one landing folder with each file's header line, as a snapshot.

    The listing is written once to the scratch folder and read back, so it
    describes the folder as it was when listed: later steps that use it
    (after a load has archived or deleted files) neither list the folder
    again nor open files that are gone. Empty files are left out, and so are
    the file versions in ``known`` (object_key, size_bytes, last_modified).
    A file that Spark's readers would pass over because of its name raises an
    error.
    """
    path = fresh_dir(spark, "listing")
    files = list_files(spark, root, folder).where("size_bytes > 0")
    if known is not None:
        files = files.join(known, known.columns, "left_anti")
    read_headers(files, root).write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path)
    hidden = found.where(F.substring_index("object_key", "/", -1).rlike(r"^[_.]"))
    refuse_hidden([r["object_key"] for r in hidden.select("object_key").take(20)])
    return found


def register_csv_tables(
    spark: SparkSession,
    root: str,
    folder: str,
    files: DataFrame,
    fields: Sequence[str],
    name: str,
    file_column: str = "load_file",
    multiline: bool = False,
    options: dict | None = None,
) -> str:
    """Register a landing folder in the catalog and return the name to read it by.

    The folder (subfolders included) becomes one external CSV table,
    ``<name>_lines``, with numbered columns. The name returned is a view that
    binds its fields by each file's header and adds the file key in
    ``file_column``. ``files`` has object_key and first_line.
    """
    headers = [r[0] for r in files.where("first_line is not null").select("first_line").distinct().collect()]
    opts = CSV_OPTIONS | {"recursiveFileLookup": "true"} | (options or {})
    spark.catalog.createTable(f"{name}_lines", path=f"{root.rstrip('/')}/{folder_prefix(folder)}", source="csv", schema=numbered_schema(headers), **opts)
    read_csv_by_name(spark, root, files, fields, file_column, multiline, options, table=f"{name}_lines").createOrReplaceTempView(name)
    return name
