"""Whitened principal components of an embedding table, from the exact characteristic polynomial of its scatter.

Entries are fixed to whole multiples of 1 / ``scale``, so the scatter matrix
n * sum(x x') - S S' is a matrix of integers and can be summed over any number
of partitions without rounding. Its characteristic polynomial is computed
modulo many primes, by reduction to Hessenberg form, and put together by the
Chinese remainder theorem. All roots of that polynomial are real, so Descartes'
rule counts the roots above a point exactly, with their multiplicity; bisection
isolates each eigenvalue to about 200 bits. Inverse iteration in integers of
that precision then gives the null space of (scatter - root), which is the
component, or the components of a repeated eigenvalue.

The driver holds one matrix and one polynomial, whose size depends on the
length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are held between these bounds; a scaled entry beyond them counts as the bound.
LARGEST = 1 << 62
#: Bits of the eigenvalues, and further bits that the elimination works with.
ROOT_BITS, SPARE_BITS = 200, 80
#: Bits of a number's part that floating point can multiply and sum without rounding, and rows summed at once.
PART_BITS, ROWS = 20, 4096
#: A sum travels as this many 32-bit digits, each summed on its own.
DIGITS = 6


@dataclass
class Whitening:
    """A fitted transformation: row k of ``axes`` is the component with the k-th largest eigenvalue."""

    n: int
    scale: int
    sums: np.ndarray  # exact integers, one per dimension
    axes: np.ndarray  # unit eigenvectors
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the rows whose vectors have it and hold finite numbers only, and their scaled entries."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = pc.fill_null(column.flatten(), np.nan).to_numpy()
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        entries = values[first[at][:, None] + np.arange(size)]
        whole = np.isfinite(entries).all(axis=1)
        with np.errstate(over="ignore"):
            scaled = np.clip(np.floor(entries[whole] * scale), -LARGEST, LARGEST)
        yield at[whole], scaled.astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows' * rows in exact integers, by floating point products of parts that cannot round."""
    bits = int(np.abs(rows).max(initial=0)).bit_length()
    n = max(1, -(-bits // PART_BITS))
    parts = [(rows >> PART_BITS * k if k == n - 1 else (rows >> PART_BITS * k) & ((1 << PART_BITS) - 1)).astype(float) for k in range(n)]
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), ROWS):
        for i in range(n):
            for j in range(n):
                part = parts[i][at : at + ROWS].T @ parts[j][at : at + ROWS]
                total += part.astype(np.int64).astype(object) * (1 << PART_BITS * (i + j))
    return total


def moments(vectors: DataFrame, scale: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums and sums of products of their scaled entries, for the most common vector length."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in whole_vectors(batch.column(0), scale):
                products = exact_products(np.insert(rows, 0, 1, axis=1))
                found[rows.shape[1]] = found.get(rows.shape[1], 0) + products
        for size, products in found.items():
            i, j = np.triu_indices(size + 1)
            own = products[i, j]
            digits = {f"d{k}": ((own >> 32 * k) if k == DIGITS - 1 else (own >> 32 * k) & 0xFFFFFFFF).astype(np.int64) for k in range(DIGITS)}
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"size": size, "i": i, "j": j, **digits}), preserve_index=False)

    names = [f"d{k}" for k in range(DIGITS)]
    parts = vectors.mapInArrow(sums, "size bigint, i bigint, j bigint, " + ", ".join(f"{d} bigint" for d in names))
    summed = parts.groupBy("size", "i", "j").agg(*(F.sum(d).alias(d) for d in names)).toPandas()  # one row per pair of dimensions
    if summed.empty:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    value = sum(summed[d].astype(object) * (1 << 32 * k) for k, d in enumerate(names))
    counts = value[(summed["i"] == 0) & (summed["j"] == 0)]
    size = max(zip(counts, summed["size"][counts.index]))[1]
    own = summed["size"] == size
    full = np.zeros((size + 1,) * 2, object)
    full[summed["i"][own], summed["j"][own]] = value[own]
    full[summed["j"][own], summed["i"][own]] = value[own]
    return int(full[0, 0]), full[0, 1:], full[1:, 1:]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2^31, highest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        nonzero = np.flatnonzero(h[k + 1 :, k])
        if len(nonzero) == 0:
            continue
        pivot = k + 1 + nonzero[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row m: the polynomial of the first m rows and columns, lowest power first
    leading[0, 0] = 1
    for m in range(1, d + 1):
        below, weights = 1, np.zeros(m, np.int64)
        for i in range(m - 1, -1, -1):
            weights[i] = below * int(h[i, m - 1]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[m, 1:] = leading[m - 1, :-1]
        leading[m] = (leading[m] - (weights[:, None] * leading[:m] % p).sum(axis=0)) % p
    return leading[d, ::-1]


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top`` whose product exceeds ``product``."""
    divisors = np.arange(2, int(top**0.5) + 2)
    found, reached = [], 1
    for p in count(top - 1, -1):
        if reached > product:
            return found
        if (p % divisors).all():
            found.append(p)
            reached *= p


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first, for a symmetric matrix without negative eigenvalues."""
    d = len(matrix)
    bound = (1 + int(np.trace(matrix)) // d + 1) ** d  # the sizes of all coefficients together are at most this
    primes = primes_below(1 << 31, 2 * bound)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "c": [polynomial_modulo(matrix, p) for p in batch["p"].tolist()]})

    tasks = spark.createDataFrame(pd.DataFrame({"p": primes})).repartition(min(len(primes), 32))
    rests = tasks.mapInPandas(reduce, "p bigint, c array<bigint>").toPandas()
    modulus = 1
    for p in primes:
        modulus *= p
    total = np.zeros(d + 1, object)
    for p, rest in zip(rests["p"].tolist(), rests["c"]):
        others = modulus // p
        total += np.array([int(x) for x in rest], object) * (others * pow(others, -1, p))
    total %= modulus
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, repeated ones counted each time: sign changes after moving it to zero."""
    c = list(polynomial)
    for last in range(len(c), 1, -1):
        for k in range(1, last):
            c[k] += point * c[k - 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], top: int, wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots as (root rounded up to an integer, multiplicity), until ``wanted`` are counted.

    ``top`` lies above all roots. Roots that round up alike count as one repeated root.
    """
    found: list[tuple[int, int]] = []
    open_ = [(0, top, roots_above(polynomial, 0), 0)]  # from, to, roots above from, roots above to
    while open_ and sum(m for _, m in found) < wanted:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if above_low - above_high > 1 and high - low > 1:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
            continue
        while high - low > 1:  # one root: the sign tells on which side of the middle it lies
            middle = (low + high) // 2
            value = 0
            for c in polynomial:
                value = value * middle + c
            if (value if above_high % 2 == 0 else -value) >= 0:
                high = middle
            else:
                low = middle
        found.append((high, above_low - above_high))
    return found


def null_space(matrix: np.ndarray, root: int, size: int) -> np.ndarray:
    """Orthogonal unit vectors that span the null space of (matrix - root), by inverse iteration in integers."""
    d, bits = len(matrix), ROOT_BITS + SPARE_BITS
    shifted = matrix.copy()
    shifted[np.diag_indices(d)] -= root
    draw = np.random.default_rng(0)
    vectors = draw.integers(1 << 40, 1 << 41, (d, size)).astype(object) * (1 << bits - 41)
    for _ in range(2):
        a = np.concatenate([shifted, vectors], axis=1)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or 1  # the matrix is singular: as good as zero
            factors = (a[k + 1 :, k] << bits) // a[k, k]
            a[k + 1 :, k + 1 :] -= factors[:, None] * a[k, k + 1 :] >> bits
        vectors = np.zeros((d, size), object)
        for k in range(d - 1, -1, -1):
            rest = (a[k, d:] << bits) - (a[k, k + 1 : d, None] * vectors[k + 1 :]).sum(axis=0)
            vectors[k] = rest // a[k, k]
        for j in range(size):
            for i in range(j):
                along = ((vectors[:, i] * vectors[:, j]).sum() << bits) // (vectors[:, i] ** 2).sum()
                vectors[:, j] -= along * vectors[:, i] >> bits
            largest = int(np.abs(vectors[:, j]).max())
            vectors[:, j] = (vectors[:, j] << bits) // largest
    found = (vectors / (1 << bits)).astype(float).T
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = 32, scale: int = 64) -> Whitening:
    """Fit the components of the one array column of ``vectors``.

    Vectors that are null or hold null or infinite entries or NaN are left
    out, and so are those of another length than the most common one (of
    equally common ones the longest). There are fewer components than asked
    for if the vectors have fewer dimensions or do not vary in all of them.
    """
    n, sums, products = moments(vectors, scale)
    scatter = products * n - np.outer(sums, sums) if n else products
    trace = int(np.trace(scatter)) if n else 0
    if trace == 0:
        return Whitening(n, scale, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0), 0.0)
    more = max(0, ROOT_BITS - trace.bit_length())
    polynomial = [c << more * k for k, c in enumerate(characteristic_polynomial(spark, scatter))]
    fine = scatter * (1 << more)
    roots = largest_roots(polynomial, (trace << more) + 1, components)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spaces = [null_space(fine, *roots[k]) for k in batch["k"]]
            yield pd.DataFrame({"k": batch["k"], "axes": [x.ravel() for x in spaces]})

    tasks = spark.createDataFrame(pd.DataFrame({"k": range(len(roots))})).repartition(len(roots))
    solved = tasks.mapInPandas(solve, "k bigint, axes array<double>").toPandas().sort_values("k")
    axes = np.concatenate([np.reshape(x, (-1, len(scatter))) for x in solved["axes"]])[:components]
    values = [Fraction(root, 1 << more) for root, times in roots for _ in range(times)][:components]
    eigenvalues = np.array([float(v / n**2) for v in values])
    # Whitening is linear, so the covariance of its results follows from that of the vectors.
    covariance = np.array([[float(Fraction(x, n**2)) for x in row] for row in scatter.tolist()])
    spread = axes / np.sqrt(eigenvalues)[:, None]
    error = float(np.abs(spread @ covariance @ spread.T - np.eye(len(axes))).max())
    return Whitening(n, scale, sums, axes, eigenvalues, np.array([float(v / trace) for v in values]), error)


def whiten(vectors: DataFrame, model: Whitening, key: str, column: str) -> DataFrame:
    """Each usable vector on the model's components: the key column, deviation and whitened (array<double>).

    Deviation is the exact sum over dimensions of (n * x - S)^2 for the scaled
    entries x and their sums S; null if 64 bits cannot hold it. Rows are
    transformed one by one, so repeated rows stay repeated; other columns are
    ignored. Vectors that the fit leaves out give no row.
    """
    means = np.array([float(Fraction(s, model.n)) for s in model.sums.tolist()])
    spread = (model.axes / np.sqrt(model.eigenvalues)[:, None]).T

    def deviations(rows: np.ndarray) -> list[int | None]:
        largest = int(np.abs(rows).max(initial=0)) * model.n + max(map(abs, model.sums.tolist()))
        kind = np.int64 if largest**2 * rows.shape[1] < 1 << 63 else object
        exact = ((rows.astype(kind) * model.n - model.sums.astype(kind)) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact.tolist()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, scaled in whole_vectors(batch.column(1), model.scale):
                if scaled.shape[1] != len(means):
                    continue
                values = (scaled - means) @ spread
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(deviations(scaled), pa.int64()), lists], [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(rows, f"`{key}` {kind}, deviation bigint, whitened array<double>")
