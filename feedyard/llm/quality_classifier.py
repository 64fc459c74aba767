"""A quality score from document statistics: random Fourier features, ridge regression, isotonic calibration.

The features approximate a Gaussian kernel, so a linear fit on them bends like
a kernel machine. Each task sums its part of the normal equations; the driver
only sees those sums, whose size does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept
from feedyard.llm.repetition_rules import SYMBOLS, covered, repeated_lines
from feedyard.llm.words import NOT_BLANK, own_hashes, slices, words_of

_B = np.arange(256)
#: Character classes whose share of a text is a statistic.
CLASSES = [
    (_B >= 65) & (_B <= 90), (_B >= 97) & (_B <= 122), (_B >= 48) & (_B <= 57), _B >= 128,
    np.isin(_B, list(b".,;:!?")), np.isin(_B, list(b"!")), SYMBOLS, np.isin(_B, list(b"|")), _B == 10, _B == 32,
]
STATISTICS = len(CLASSES) + 7
#: Sums from all tasks are added up in so many tasks before they reach the driver.
ADDERS = 16
STEPS = 1000


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; all zero for a null or empty one."""
    words = words_of(texts, NOT_BLANK, lower=False)
    n, text = len(texts), words.text
    count, size = np.diff(words.first), np.diff(words.text_start)

    def share(flags: np.ndarray, edges: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]) / np.maximum(total, 1)

    lengths = (words.end - words.start).astype(float)
    mean = np.bincount(text, lengths, n) / np.maximum(count, 1)
    square = np.bincount(text, lengths**2, n) / np.maximum(count, 1)
    keys = own_hashes(words.hashes, text)
    distinct = np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=n) / np.maximum(count, 1)
    starts, runs = words.runs(3)
    _, group, times = np.unique(own_hashes(runs, text[starts]), return_inverse=True, return_counts=True)
    again = starts[times[group] > 1]
    repeated = covered(again, np.full(len(again), 3), len(text))
    return np.stack([
        *(share(c[words.data], words.text_start, size) for c in CLASSES),
        np.log1p(count), mean, np.sqrt(np.maximum(square - mean**2, 0)), distinct,
        share(repeated, words.first, count), np.log1p(repeated_lines(words)), np.log1p(size / np.maximum(count, 1)),
    ], axis=1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of its whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = statistics(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * STATISTICS), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(rows, "doc_id bigint, statistics array<double>")


class FourierFeatures:
    """Random cosines of standardised statistics; the last feature is constant."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, features: int, width: float, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.center, self.scale = center, np.where(scale > 1e-9, scale, 1.0)
        self.weights = draw.normal(0, 1 / width, (len(center), features))
        self.phase = draw.uniform(0, 2 * np.pi, features)

    def __call__(self, values: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(values.to_numpy()) - self.center) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ self.weights + self.phase) * np.sqrt(2 / len(self.phase)), np.ones((len(x), 1))])


def normal_equations(rows: DataFrame, features: FourierFeatures) -> np.ndarray:
    """For folds 0 and 1, the sums of outer products of features and label; fold, features + label, features + label."""
    width = len(features.phase) + 2

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, width, width))
        for batch in batches:
            for fold in (0, 1):
                if len(part := batch[batch["fold"] == fold]):
                    z = np.hstack([features(part["statistics"]), part[["label"]].to_numpy(float)])
                    total[fold] += z.T @ z
        yield pd.DataFrame({"total": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * width * width)
        for batch in batches:
            for x in batch["total"]:
                total += np.frombuffer(x)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.mapInPandas(sums, "total binary").repartition(ADDERS).mapInPandas(add, "total binary").collect()  # ADDERS rows
    return sum(np.frombuffer(r.total) for r in parts).reshape(2, width, width)


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights that minimise squared error plus the penalty, from summed outer products; the constant goes free."""
    grid = sums[:-1, :-1] + np.diag([*[penalty] * (len(sums) - 2), 1e-6])
    return np.linalg.solve(grid, sums[:-1, -1])


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Best rising sequence of rates for ordered bins, by pooling neighbours that fall; empty bins take the rate before."""
    pools: list[list[float]] = []  # positives, total, bins
    for p, t in zip(positives, totals):
        pools.append([p, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p1, t1, n1 = pools.pop()
            pools[-1] = [pools[-1][0] + p1, pools[-1][1] + t1, pools[-1][2] + n1]
    return np.concatenate([np.full(n, p / t if t else 0.0) for p, t, n in pools])


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, trains: Column,
                  features: int = 192, width: float = 4.0, penalty: float = 0.5, seed: int = 7) -> DataFrame:
    """Score of every document: how likely label 1 is.

    ``labels`` has doc_id and label (0 or 1; null is unlabelled); ``trains``
    is a condition on doc_id that says which rows may be learned from. All of
    them are used. Only statistics of the text enter the score. Returns
    doc_id, trains, score (0 to 1; 0.5 if there is nothing to learn from) and
    predicted (1 from 0.5 on). Null texts count as empty. A document with
    several labels is learned from once for each; each row of ``docs`` gets a
    score.
    """
    found = kept(spark, document_statistics(docs), "statistics")
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(2)).cast("int").alias("fold")
    known = labels.where("doc_id is not null and label is not null").select(F.col("doc_id").cast("bigint"), F.col("label").cast("double"))
    rows = kept(spark, found.where(trains).join(known, "doc_id").select("statistics", "label", fold), "labelled")
    moments = rows.select(F.count("*"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    if not moments[0]:
        return found.select("doc_id", trains.alias("trains"), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    make = FourierFeatures(np.array(moments[1 : STATISTICS + 1]), np.array(moments[STATISTICS + 1 :]), features, width, seed)
    sums = normal_equations(rows, make)
    weights, other = ridge(sums.sum(axis=0), penalty), [ridge(sums[1 - k], penalty) for k in (0, 1)]

    def bins(raw: np.ndarray) -> np.ndarray:
        return np.clip(((raw + 0.5) / 2 * STEPS).astype(int), 0, STEPS - 1)

    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each half is scored by the fit on the other half, so the calibration sees honest scores.
        for batch in batches:
            if len(batch):
                raw = np.stack([make(batch["statistics"]) @ w for w in other], axis=1)
                yield pd.DataFrame({"bin": bins(raw[np.arange(len(raw)), batch["fold"]]), "label": batch["label"]})

    table = np.zeros((2, STEPS))
    for r in rows.mapInPandas(tested, "bin int, label double").groupBy("bin").agg(F.sum("label").alias("p"), F.count("*").alias("n")).collect():
        table[:, r.bin] = r.p, r.n
    rates = isotonic(*table)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.clip(rates[bins(make(batch["statistics"]) @ weights)], 0.0, 1.0)})

    scored = found.mapInPandas(scores, "doc_id bigint, score double")
    return scored.select("doc_id", trains.alias("trains"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
