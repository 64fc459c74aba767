"""Quality rules on repetition: a suffix array over the words of each document finds all its repeated passages.

The suffixes of a slice of documents are sorted together by prefix doubling.
Words count as different in different documents, so a common prefix never
leaves its document. From the longest common prefixes of neighbours in that
order follows, for each word, the longest passage that starts there and stands
elsewhere in the document too. The union of these spans is what the maximal
repeated passages cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedyard.llm.words import NOT_BLANK, Words, own_hashes, slices, words_of

#: Characters that prose seldom has.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeat_lengths(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words the longest passage has that starts there and occurs again in its text."""
    n = len(tokens)
    if n == 0:
        return np.zeros(0, np.int64)
    own = own_hashes(tokens, text)
    order = np.argsort(own, kind="stable")
    head = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    # A suffix's rank is the place in the order where those begin that are equal to it so far.
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    levels, span = [rank], 1
    last = np.searchsorted(text, text, side="right")
    while True:
        open_ranks = np.bincount(rank, minlength=n) > 1
        active = np.flatnonzero(open_ranks[rank])
        if len(active) == 0:
            break
        after = active + span
        inside = after < last[active]
        # Each text has an end of its own, so suffixes of two texts come apart even if their hashes are equal.
        second = np.where(inside, rank[np.minimum(after, n - 1)], -1 - text[active])
        order = np.lexsort((second, rank[active]))
        first, second, active = rank[active][order], second[order], active[order]
        at = np.arange(len(active))
        new_first = np.concatenate([[True], first[1:] != first[:-1]])
        new_pair = new_first | np.concatenate([[True], second[1:] != second[:-1]])
        rank = rank.copy()
        rank[active] = first + np.maximum.accumulate(np.where(new_pair, at, 0)) - np.maximum.accumulate(np.where(new_first, at, 0))
        levels.append(rank)
        span *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Neighbours with an equal first word; their common prefix grows by halving steps.
    pairs = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        fits = np.maximum(x, y) < np.minimum(last[a], last[b])
        same = fits & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        common += np.where(same, 1 << k, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n words the spans cover."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the flags between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line of it."""
    n = len(words.first) - 1
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.text_start[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, words.text_start[1:]]), kind="stable")
    text = np.sort(np.concatenate([np.arange(n), np.searchsorted(words.text_start, breaks, side="right") - 1]), kind="stable")
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    text = text[full]
    keys = own_hashes(words.spans(start[full], end[full]), text)
    _, firsts = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[firsts], minlength=n)


def repetition_rules(docs: DataFrame, passage: int = 10, most_covered: float = 0.4, most_longest: float = 0.3) -> DataFrame:
    """Counts of each document's words, symbols and repetitions, and whether it passes the rules.

    All columns of ``docs`` stay; n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_covered_words, n_longest_repeat,
    base_failed and kept are added (replacing columns of these names). A
    document fails if it has under 50 words, if more than half of its words
    lie in repeated 3-word windows, if repeated passages of at least
    ``passage`` words cover more than ``most_covered`` of its words, or if
    the longest one has more than ``most_longest`` of them. A null text has
    no words. Rows are judged one by one, so repeated rows stay repeated.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "n_longest_repeat"]
    docs = docs.withColumn("text", F.col("text").cast("string")).drop(*counts, "base_failed", "kept")

    def measure(part: pa.RecordBatch) -> list[np.ndarray]:
        words = words_of(part.column("text"), NOT_BLANK, lower=False)
        text, n = words.text, len(words.hashes)
        longest = repeat_lengths(words.hashes, text)
        triple, long = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= passage)
        top = np.zeros(len(part), np.int64)
        np.maximum.at(top, text, longest)
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        chars = np.bincount(text, weights=letters[words.end] - letters[words.start], minlength=len(part)).astype(np.int64)
        return [
            np.diff(words.first), chars, _per_text(SYMBOLS[words.data], words.text_start), repeated_lines(words),
            _per_text(covered(triple, np.full(len(triple), 3), n), words.first),
            _per_text(covered(long, longest[long], n), words.first), top,
        ]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(x, pa.int64()) for x in measure(part))], [*part.schema.names, *counts])

    schema = StructType([*docs.schema, *(StructField(c, LongType()) for c in counts)])
    bad = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repeats = (F.col("n_covered_words") > most_covered * F.col("n_words")) | (F.col("n_longest_repeat") > most_longest * F.col("n_words"))
    return docs.mapInArrow(rows, schema).withColumn("base_failed", bad).withColumn("kept", ~bad & ~repeats)
