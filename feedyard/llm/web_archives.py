"""Web archives (WARC): write pages, normalise whole-file gzip streams to one member per record, and read by index."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept
from feedyard.operators.files import _fs as _open
from feedyard.session import fresh_dir

CHUNK = 1 << 20
#: An archive is closed once it holds so many bytes before compression.
ARCHIVE_BYTES = 256 << 20
#: Shorter payloads are always stored.
REVISIT_BYTES = 1000
LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest and refers_to: the page whose record holds the same payload, null if this one does.

    Of equal payloads of at least REVISIT_BYTES bytes the largest page_id keeps its payload.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    long = pages.where(F.octet_length("html") >= REVISIT_BYTES)
    copies = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that its size tells Spark whether the payloads can stay where they are.
    return pages.join(kept(spark, copies, "copies"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write records as archives that are one gzip stream each; returns the archives' paths.

    A task that is run again writes new files, and only those of the run that
    counted are returned.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        out = None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is None:
                    name, size, gzip = f"pages-{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, wbits=31)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                refers = None if pd.isna(r.refers_to) else int(r.refers_to)
                data = record(r.page_id, r.url, r.html.encode(), r.digest, refers, date)
                out.write(gzip.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    return kept(spark, records.mapInPandas(rows, "archive string"), "archives")


def inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Bytes of a gzip file with one or many members."""
    gzip = zlib.decompressobj(31)
    for data in chunks:
        full = False
        while data or full:
            piece = gzip.decompress(data, CHUNK)
            yield piece
            full = len(piece) == CHUNK and not gzip.eof  # more may follow from the same bytes
            data = gzip.unconsumed_tail or gzip.unused_data
            if gzip.eof:
                gzip = zlib.decompressobj(31)


def split_records(data: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (small letters) and whole bytes of each record; a cut-off last record raises an error."""
    held, at = bytearray(), 0  # bytes before ``at`` are done with

    def more() -> None:
        nonlocal at
        new = next(data)
        if at > CHUNK:
            del held[:at]
            at = 0
        held.extend(new)

    while True:
        try:
            while held[at : at + 1] in (b"", b"\r", b"\n"):
                if at < len(held):
                    at += 1
                else:
                    more()
        except StopIteration:
            return
        try:
            while (end := held.find(b"\r\n\r\n", at)) < 0:
                more()
            headers = read_headers(held[at:end])
            size = end - at + 4 + int(headers["content-length"]) + 4
            while len(held) < at + size:
                more()
        except StopIteration:
            raise ValueError("the archive ends inside a record") from None
        yield headers, bytes(held[at : at + size])
        at += size


def read_headers(head: bytes) -> dict[str, str]:
    """Header lines by name in small letters."""
    lines = bytes(head).decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def normalise_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own, with an index file beside each.

    An archive is inflated once, as a stream; one record is in memory at a
    time. The index has one JSON line per record: archive, offset, length and
    record id. Returns the paths of the index files.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        for batch in batches:
            for archive in batch["archive"]:
                source, path = _open(archive)
                name, offset = f"records-{uuid.uuid4().hex}", 0
                with (source.open_input_stream(path, compression=None) as raw,
                      store.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as out,
                      store.open_output_stream(f"{base}/{name}.index", compression=None) as index):
                    for headers, data in split_records(inflate(iter(lambda: raw.read(CHUNK), b""))):
                        gzip = zlib.compressobj(LEVEL, wbits=31)
                        member = gzip.compress(data) + gzip.flush()
                        out.write(member)
                        line = {"archive": f"{folder}/{name}.warc.gz", "offset": offset, "length": len(member), "record": headers["warc-record-id"]}
                        index.write(json.dumps(line).encode() + b"\n")
                        offset += len(member)
                yield pd.DataFrame({"index": [f"{folder}/{name}.index"]})

    # One archive is one stream, so archives are what can be shared out.
    return kept(spark, archives.repartition(max(1, archives.count())).mapInPandas(rows, "index string"), "indexes")


def read_records(spark: SparkSession, indexes: DataFrame) -> DataFrame:
    """One row per indexed record, each read at its place: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The digest of a response is taken from its payload; a record whose payload does not match its header raises an error.
    """

    def number(value: str | None) -> int | None:
        return None if value is None else int(value.strip("<>").rpartition(":")[2])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for index in batch["index"]:
                store, path = _open(index)
                with store.open_input_stream(path, compression=None) as lines:
                    places = [json.loads(x) for x in lines.read().splitlines()]
                if not places:
                    continue
                store, path = _open(places[0]["archive"])
                with store.open_input_file(path) as archive:
                    for place in places:
                        data = zlib.decompress(archive.read_at(place["length"], place["offset"]), 31)
                        head, _, block = data.partition(b"\r\n\r\n")
                        headers = read_headers(head)
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].partition(":")[2]
                        if headers["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                        found.append((number(headers["warc-record-id"]), int(read_headers(http)["content-length"]), digest,
                                      headers["warc-type"], number(headers.get("warc-refers-to"))))
            frame = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield frame.astype({"page_id": "int64", "payload_bytes": "int64", "refers_to": "Int64"})

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return indexes.repartition(max(1, indexes.count())).mapInPandas(rows, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives, normalise them, and return what the archives then hold.

    A null html is an empty payload. Pages without an id are left out, and
    each row of a repeated id gets a record. Other columns than page_id, url
    and html are ignored. The archives stay in the shared scratch folder.
    """
    folder = fresh_dir(spark, "archives")
    archives = write_archives(spark, plan_records(spark, pages), folder, date)
    return read_records(spark, normalise_archives(spark, archives, folder))
