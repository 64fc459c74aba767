"""Whitened components against floating-point eigenvectors, and the exact parts against plain arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm.whitening import characteristic_polynomial, exact_products, fit_whitening, largest_roots, roots_above, whiten

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "clash") for i, v in enumerate(vectors)], SCHEMA)


def test_products_are_exact_for_entries_of_any_size():
    draw = np.random.default_rng(0)
    for bits in (3, 20, 21, 45, 62):
        rows = draw.integers(-(1 << bits), 1 << bits, (50, 4))
        plain = rows.astype(object)
        assert (exact_products(rows) == plain.T @ plain).all()


def test_polynomial_and_roots_of_a_matrix_with_repeated_eigenvalues(spark):
    matrix = np.array([[5, 2, 0, 0], [2, 5, 0, 0], [0, 0, 7, 0], [0, 0, 0, 0]], object)  # eigenvalues 7, 7, 3, 0
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -17, 91, -147, 0]
    assert [roots_above(polynomial, x) for x in (-1, 0, 2, 3, 6, 7)] == [4, 3, 3, 2, 2, 0]
    assert largest_roots(polynomial, 18, 4) == [(7, 2), (3, 1)]


@pytest.mark.parametrize("components", [3, 32])
def test_whitening_equals_plain_eigenvectors_and_leaves_out_broken_vectors(spark, components):
    draw = np.random.default_rng(1)
    good = draw.normal(size=(200, 6)) @ np.diag([3, 2, 1, 0.5, 0.3, 0.2])
    odd = [None, [None] * 6, [1, 2, float("nan"), 1, 1, 1], [float("inf")] * 6, [], [1, 2]]
    rows = [*good[:100], *odd[:1], [0.5] * 6, [0.5] * 6, *odd[2:], *good[100:]]
    df = table(spark, rows)
    model = fit_whitening(spark, df.select("embedding"), components)
    found = {r.vec_id: r for r in whiten(df, model, "vec_id", "embedding").collect()}
    used = [i for i, v in enumerate(rows) if v is not None and len(v) == 6 and np.isfinite(np.float32(v)).all()]
    x = np.floor(64 * np.float32([rows[i] for i in used]).astype(float)).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(components, 6)
    plain = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    assert sorted(found) == used and model.n == len(used)
    assert np.allclose(np.abs([found[i].whitened for i in used]), np.abs(plain), atol=1e-9)
    assert [found[i].deviation for i in used] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[::-1][:k] / values.sum()) and model.identity_error < 1e-9


def test_repeated_eigenvalues_and_flat_dimensions(spark):
    corners = [[a, b, c, 1.0] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]  # three equal eigenvalues, one of zero
    df = table(spark, corners)
    model = fit_whitening(spark, df.select("embedding"))
    white = np.array([r.whitened for r in whiten(df, model, "vec_id", "embedding").collect()])
    assert white.shape == (8, 3) and np.allclose(white.T @ white / 8, np.eye(3)) and np.allclose(model.explained, 1 / 3)


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[3, 3], [3, 3]], [None]])
def test_nothing_to_whiten(spark, vectors):
    df = table(spark, vectors)
    found = whiten(df, fit_whitening(spark, df.select("embedding")), "vec_id", "embedding")
    assert found.where(F.size("whitened") > 0).count() == 0


def test_a_deviation_that_needs_more_than_64_bits_is_null(spark):
    df = table(spark, [[1e12, 0], [-1e12, 1], [0, 0]])
    found = whiten(df, fit_whitening(spark, df.select("embedding")), "vec_id", "embedding").orderBy("vec_id").collect()
    assert [r.deviation is None for r in found] == [True, True, False]
