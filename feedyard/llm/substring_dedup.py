"""Word passages that stand in an earlier document too, found with suffix automata of the earlier documents.

Every window of ``window`` words has an anchor: the smallest hash of the short
word runs in it. Equal windows have equal anchors, so a document only needs to
meet the first document that has one of its anchors: its source. A suffix
automaton of the source gives, at each word of the document, the longest match
that ends there; matches of at least a window are removed.

A window can also stand in an earlier document that is not the source of its
anchor. Windows that their source does not have are therefore compared by hash
with each other. The earliest document with such a window is always among
them, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept
from feedyard.llm.words import NOT_BLANK, Words, list_column, long_column, mix, run_hashes, slices, words_of

#: Words of the runs that anchors are chosen from.
RUN = 7


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows inside one text, and the anchor of each."""
    run = min(RUN, window)
    starts, hashes = words.runs(run)
    full = np.full(len(words.hashes) + 1, np.iinfo(np.uint64).max)
    full[starts] = hashes
    windows, _ = words.runs(window)
    if len(windows) == 0:
        return windows, np.empty(0, np.uint64)
    anchors = full[windows]
    for j in range(1, window - run + 1):
        anchors = np.minimum(anchors, full[windows + j])
    return windows, anchors


def document_anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_words, a 128-bit hash of the word sequence, and the distinct anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_BLANK, lower=False)
                windows, anchors = window_anchors(words, window)
                edges = np.searchsorted(windows, words.first)
                own = [np.unique(anchors[a:b]) for a, b in zip(edges, edges[1:])]
                count = np.diff(words.first)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], count)
                marks = [np.zeros(len(place) + 1, np.uint64) for _ in range(2)]
                for k, sums in enumerate(marks):
                    np.cumsum(mix(words.hashes + mix(place.astype(np.uint64), k + 1)), out=sums[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), *(long_column(m[words.first[1:]] - m[words.first[:-1]]) for m in marks),
                     list_column(long_column(np.concatenate(own)), np.cumsum([0, *map(len, own)]))],
                    ["doc_id", "n_words", "sequence_1", "sequence_2", "anchors"])

    return docs.mapInArrow(rows, "doc_id bigint, n_words bigint, sequence_1 bigint, sequence_2 bigint, anchors array<bigint>")


class SuffixAutomaton:
    """All substrings of one word sequence."""

    def __init__(self, tokens: list[int]) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for t in tokens:
            new = len(self.step)
            self.step.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            p = last
            while p >= 0 and t not in self.step[p]:
                self.step[p][t] = new
                p = self.link[p]
            if p >= 0:
                q = self.step[p][t]
                if self.length[q] == self.length[p] + 1:
                    self.link[new] = q
                else:
                    copy = len(self.step)
                    self.step.append(dict(self.step[q]))
                    self.length.append(self.length[p] + 1)
                    self.link.append(self.link[q])
                    while p >= 0 and self.step[p].get(t) == q:
                        self.step[p][t] = copy
                        p = self.link[p]
                    self.link[q] = self.link[new] = copy
            last = new

    def match_lengths(self, tokens: list[int]) -> list[int]:
        """Length of the longest match that ends at each token."""
        step, link, length = self.step, self.link, self.length
        state = size = 0
        found = []
        for t in tokens:
            while state and t not in step[state]:
                state = link[state]
                size = length[state]
            if t in step[state]:
                state = step[state][t]
                size += 1
            found.append(size)
        return found


def passages(docs: DataFrame, links: DataFrame, window: int) -> DataFrame:
    """The words around a document's shared anchors, for each source of such anchors (the document itself included).

    Returns source, doc_id, places (numbers of the words) and tokens (their hashes).
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, sources, anchors in zip(batch["doc_id"], batch["text"], batch["sources"], batch["anchors"]):
                words = words_of(pa.array([text]), NOT_BLANK, lower=False)
                windows, own = window_anchors(words, window)
                order = np.argsort(anchors)
                anchors, sources = anchors[order], sources[order]
                at = np.minimum(np.searchsorted(anchors, own.view(np.int64)), len(anchors) - 1)
                shared = anchors[at] == own.view(np.int64)
                windows, of = windows[shared], sources[at[shared]]
                for source in np.unique(of):
                    depth = np.zeros(len(words.hashes) + 1, np.int64)
                    depth[windows[of == source]] += 1
                    depth[windows[of == source] + window] -= 1
                    places = np.flatnonzero(np.cumsum(depth))
                    found.append((source, doc_id, places, words.hashes[places].view(np.int64)))
            yield pd.DataFrame(found, columns=["source", "doc_id", "places", "tokens"]).astype({"source": "int64", "doc_id": "int64"})

    return docs.join(links, "doc_id").select("doc_id", "text", "sources", "anchors").mapInPandas(
        rows, "source bigint, doc_id bigint, places array<bigint>, tokens array<bigint>")


def match_sources(parts: DataFrame, window: int) -> DataFrame:
    """Windows of each document's passages that its source has too, merged to spans, and those that the source lacks.

    Returns doc_id, start, end (in words, end excluded) and, for the windows that the source lacks, key_1 and key_2.
    """
    readers = parts.where("source != doc_id")
    sources = parts.where("source = doc_id").select("source", F.col("places").alias("source_places"), F.col("tokens").alias("source_tokens"))

    def automaton(places: np.ndarray, tokens: np.ndarray) -> SuffixAutomaton:
        # Negative marks that no token equals keep passages apart.
        gaps = np.flatnonzero(np.diff(places) > 1) + 1
        marks = [("gap", i) for i in range(len(gaps))]
        joined: list = []
        for part, mark in zip(np.split(tokens, gaps), [*marks, None]):
            joined += [*part.tolist(), mark]
        return SuffixAutomaton(joined[:-1])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, tool = None, None
        for batch in batches:
            found = []
            for source, doc_id, places, tokens, source_places, source_tokens in batch.itertuples(index=False):
                if source != known:
                    known, tool = source, automaton(source_places, source_tokens)
                whole = np.flatnonzero(places[window - 1 :] - places[: len(places) - window + 1] == window - 1)
                has = np.array(tool.match_lengths(tokens.tolist()))[whole + window - 1] >= window
                start = places[whole[has]]
                new = np.flatnonzero(np.diff(start, prepend=-window - 1) > window)
                found += [(doc_id, a, b + window, None, None) for a, b in zip(start[new].tolist(), start[np.append(new[1:], len(start)) - 1].tolist() if len(start) else [])]
                lacks = whole[~has]
                if len(lacks):
                    keys = [run_hashes(tokens.view(np.uint64), window, salt)[lacks].view(np.int64).tolist() for salt in (0, 1)]
                    found += [(doc_id, a, a + window, x, y) for a, x, y in zip(places[lacks].tolist(), *keys)]
            frame = pd.DataFrame(found, columns=["doc_id", "start", "end", "key_1", "key_2"], dtype=object)
            yield frame.astype({"doc_id": "int64", "start": "int64", "end": "int64", "key_1": "Int64", "key_2": "Int64"})

    pairs = readers.join(sources, "source").select("source", "doc_id", "places", "tokens", "source_places", "source_tokens")
    return pairs.mapInPandas(rows, "doc_id bigint, start bigint, end bigint, key_1 bigint, key_2 bigint")


def _cut(text: str | None, spans: np.ndarray | None) -> tuple[int, int, str]:
    """Number of words, how many the spans cover, and the others joined by single spaces."""
    words = (text or "").encode().split()
    if spans is None:
        return len(words), 0, b" ".join(words).decode()
    left, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        left += words[at:start]
        at = max(at, end)
    left += words[at:]
    return len(words), len(words) - len(left), b" ".join(left).decode()


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside a window of words that also stands in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text: the words that stay, joined
    by single spaces. Windows are judged on the texts as given, not on what is
    left of them. A null text has no words; texts shorter than a window never
    change. doc_id identifies a text: rows that repeat it get the same spans
    removed. Rows with a null doc_id are left out, other columns ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = kept(spark, document_anchors(docs, window), "anchors")
    same = ["n_words", "sequence_1", "sequence_2"]
    classes = kept(spark, found.where(F.col("n_words") >= window).groupBy(*same).agg(F.min("doc_id").alias("first")), "sequences")
    copies = found.join(classes, same).where("doc_id > first").select("doc_id", F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("end"))

    # Of equal texts only the first takes part; its anchors lead to the first document that has them.
    heads = found.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("anchors").alias("anchor"))
    sources = heads.groupBy("anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").drop("last")
    links = heads.join(sources, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("source", "anchor")).alias("links"))
    links = kept(spark, links.select("doc_id", F.col("links.source").alias("sources"), F.col("links.anchor").alias("anchors")), "links")
    parts = kept(spark, passages(docs.dropDuplicates(["doc_id"]), links, window), "passages")
    matches = kept(spark, match_sources(parts, window), "matches")

    open_ = matches.where("key_1 is not null")
    firsts = open_.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    again = open_.join(firsts, ["key_1", "key_2"]).where("doc_id > first")
    spans = [x.select("doc_id", "start", "end") for x in (copies, matches.where("key_1 is null"), again)]
    spans = spans[0].unionByName(spans[1]).unionByName(spans[2]).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = [_cut(t, s) for t, s in zip(batch["text"], batch["spans"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{c: [x[k] for x in left] for k, c in enumerate(("n_words", "n_removed", "text"))}})

    return docs.join(kept(spark, spans, "spans"), "doc_id", "left").mapInPandas(rows, "doc_id bigint, n_words bigint, n_removed bigint, text string")
