"""Stretches of words that repeat with a period, found as maximal pairs in the tree of common prefixes.

Two equal passages of a text are a maximal pair if neither the words before
them nor those after them are equal. A passage of l words that stands again q
words further on covers l + q words with period q; if the pair is maximal, no
neighbouring word continues the period. So maximal pairs that are close enough
are the runs, and nothing needs to be extended.

The suffixes of a slice of texts are sorted, only those that share enough words
with another one of their text. Their LCP intervals form a tree, which is
walked from the leaves: each interval keeps its starts in text order, each with
its left word, and joining two of its children meets every start of the smaller
with its neighbours in the larger. Neighbours suffice: another start between
two starts of a run's pair would give the run a smaller period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.words import NOT_BLANK, Words, own_hashes, slices, words_of


def _ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Rank of each row in the order of the columns, the first one leading; equal rows share the smallest rank."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return ranks


def shared_suffixes(words: Words, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of suffixes that have ``shared`` or more words in common with another one of their text, sorted.

    Also how many words each has in common with the next; 0 where that is
    fewer than ``shared`` or the text ends.
    """
    n, text = len(words.hashes), words.text
    starts, windows = words.runs(shared)
    windows = np.sort(own := own_hashes(windows, text[starts]))
    twice = np.unique(windows[1:][windows[1:] == windows[:-1]])
    again = starts[np.isin(own, twice)]
    if len(again) == 0:
        return again, again
    end = words.first[1:][text]  # where each word's text ends
    follow = again + shared
    ranked = np.union1d(again, follow[follow < end[again]])
    at = np.full(n + 1, -1)
    at[ranked] = np.arange(len(ranked))
    keys = [text[ranked]]
    for k in range(shared):
        keys.append(np.where(ranked + k < end[ranked], words.hashes[np.minimum(ranked + k, n - 1)], np.uint64(0)))
    # levels[k]: ranks by the first shared * 2^k words. Whatever is tied has ranked suffixes after it.
    levels, span = [_ranks(keys)], shared
    while True:
        rank = levels[-1]
        tied = np.flatnonzero((np.bincount(rank, minlength=len(rank)) > 1)[rank])
        if len(tied) == 0:
            break
        after = ranked[tied] + span
        second = np.where(after < end[ranked[tied]], rank[at[np.minimum(after, n)]], -1)
        finer = rank.copy()
        inner = _ranks([rank[tied], second])
        first = _ranks([rank[tied]])
        finer[tied] = rank[tied] + inner - first
        levels.append(finer)
        span *= 2
    order = np.argsort(levels[-1])
    order = order[np.isin(ranked[order], again, assume_unique=True)]
    suffixes = ranked[order]
    common = np.zeros(len(suffixes), np.int64)
    near = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    a, b = suffixes[near], suffixes[near + 1]
    length = np.zeros(len(near), np.int64)

    def both_inside() -> np.ndarray:
        return np.maximum(a, b) + length < end[a]

    for k in range(len(levels) - 1, -1, -1):
        x, y = at[np.minimum(a + length, n)], at[np.minimum(b + length, n)]
        same = both_inside() & (x >= 0) & (y >= 0) & (levels[k][x] == levels[k][y])
        length += np.where(same, shared << k, 0)
    going = np.ones(len(near), bool)
    for _ in range(shared - 1):
        going &= both_inside()
        going &= words.hashes[np.minimum(a + length, n - 1)] == words.hashes[np.minimum(b + length, n - 1)]
        length += going
    common[near] = length
    return suffixes, common


def maximal_pairs(suffixes: list[int], common: list[int], left: list[int], shortest: int, times: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (start, distance, length) that cover ``shortest`` words and ``times`` distances or more.

    ``left`` holds a number for the word before each suffix.
    """
    pairs = []

    def join(one: list, other: list, depth: int) -> list:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for start, before in small:
            place = bisect(large, (start,))
            for near, word in large[max(place - 1, 0) : place + 1]:
                distance = abs(near - start)
                if word != before and (times - 1) * distance <= depth and depth + distance >= shortest:
                    pairs.append((min(near, start), distance, depth))
        if 8 * len(small) > len(large):
            return sorted(large + small)
        for start in small:
            insort(large, start)
        return large

    open_: list[tuple[int, list]] = []  # intervals that may get further children: their depth and starts
    for start, before, depth in zip(suffixes, left, common):
        child = [(start, before)]
        while open_ and open_[-1][0] >= depth:
            inner, starts = open_.pop()
            child = join(starts, child, inner)
            if inner == depth:
                break
        if depth:
            open_.append((depth, child))
    return pairs


def runs_of(words: Words, shortest: int, times: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of all texts, by start and then by period."""
    suffixes, common = shared_suffixes(words, max(1, -(-shortest * (times - 1) // times)))
    if len(suffixes) == 0:
        return []
    # Numbers for left words; a text's first word has none, which no other start of the text shares.
    _, number = np.unique(words.hashes, return_inverse=True)
    left = np.where(np.isin(suffixes, words.first), -1, number[suffixes - 1])
    period: dict[tuple[int, int], int] = {}
    for start, distance, length in maximal_pairs(suffixes.tolist(), common.tolist(), left.tolist(), shortest, times):
        whole = (start, length + distance)
        period[whole] = min(distance, period.get(whole, distance))  # a multiple of the smallest period gives a pair, too
    return sorted((start, length, q) for (start, length), q in period.items())


def _collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words outside the repetitions of all runs, joined by single spaces."""
    words = text.encode().split()
    if runs:
        left, at = [], 0
        for start, end in sorted((start + q, start + length) for start, length, q in runs):
            left += words[at:start]
            at = max(at, end)
        words = left + words[at:]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Runs of every document, and its text with each run cut down to its first period.

    A run is a stretch of words in which words q apart are equal, q being the
    smallest such distance; it has at least ``shortest`` words and ``times``
    periods, and no neighbouring word continues it. Returns doc_id, runs (array
    of start, length and period in words, by start and then by period) and
    text: the words that are left, joined by single spaces, empty for a null
    text. Texts are searched whole and one by one, so repeated rows stay
    repeated; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_BLANK, lower=False)
                own: list[list] = [[] for _ in range(len(part))]
                for start, length, q in runs_of(words, shortest, times):
                    text = int(np.searchsorted(words.first, start, side="right")) - 1
                    own[text].append((start - int(words.first[text]), length, q))
                lists = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in own], pa.list_(kind))
                left = [_collapsed(t or "", r) for t, r in zip(part.column("text").to_pylist(), own)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(left, pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
