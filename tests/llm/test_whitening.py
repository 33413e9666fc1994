"""Whitening against floating-point eigenvectors, with repeated eigenvalues and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasekit.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_components_match_floating_point(spark):
    chooser = np.random.default_rng(3)
    vectors = chooser.normal(size=(400, 6)) * [9, 5, 2, 1, 0.5, 0.1]
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    rows = table(spark, vectors.tolist() + odd)
    fit = whitening.fit_whitening(rows, components=4)
    x = np.floor(1024 * vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == 400
    np.testing.assert_allclose(fit.variances, values[::-1][:4], rtol=1e-10)
    np.testing.assert_allclose(np.abs((axes.T[::-1][:4] * fit.components).sum(axis=1)), 1, rtol=1e-12)
    found = dict(rows.select("vec_id", whitening.whiten(F.col("embedding"), fit).alias("w")).collect())
    assert all(found[400 + i] is None for i in range(len(odd)))
    exact = [(400 * int(v) - int(s)) ** 2 for v, s in zip(x[7], x.sum(axis=0))]
    assert found[7]["deviation"] == sum(exact)
    whitened = rows.select(whitening.whiten(F.col("embedding"), fit)["whitened"].alias("w")).where("w is not null")
    assert whitening.identity_error(whitened, 4) < 1e-12


def test_repeated_eigenvalues_give_orthogonal_components(spark):
    corners = [[float(s * (i == j)) for j in range(4)] for i in range(4) for s in (1, -1)]
    fit = whitening.fit_whitening(table(spark, corners), components=3)
    np.testing.assert_allclose(fit.variances, [1024**2 / 4] * 3)
    np.testing.assert_allclose(fit.components @ fit.components.T, np.eye(3), atol=1e-14)


@pytest.mark.parametrize("vectors, n", [([[1.0, 2.0]] * 3, 3), ([[5.0]], 1)])
def test_equal_vectors_have_no_component(spark, vectors, n):
    fit = whitening.fit_whitening(table(spark, vectors))
    assert (fit.n, len(fit.variances)) == (n, 0)


def test_no_usable_vector(spark):
    assert whitening.fit_whitening(table(spark, [None, []])) is None
    assert whitening.fit_whitening(table(spark, [])) is None


def test_sums_stay_exact_for_large_numbers(spark):
    vectors = [[2.0**39 + 1, -3.0], [2.0**39 - 1, 7.0], [-(2.0**39), 1 / 1024]]
    full = whitening.scatter(table(spark, vectors).select("embedding"), 2)
    x = [[int(v * 1024) for v in row] for row in vectors]
    assert full[1, 1] == sum(a * a for a, _ in x)
    assert full[1, 2] == sum(a * b for a, b in x)
    assert list(full[0]) == [3, sum(a for a, _ in x), sum(b for _, b in x)]


@pytest.mark.parametrize("p", [101, 65537])
def test_polynomial_of_a_matrix_without_pivots(p):
    matrix = np.array([[2, 0, 1], [0, 3, 0], [1, 0, 2]], object)  # (x - 3)^2 (x - 1)
    assert whitening.polynomial_modulo(matrix, p).tolist() == [-9 % p, 15, -7 % p, 1]


def test_job_covers_every_row(spark, sf0001):
    rows = jobs.whitened_embeddings(spark, sf0001)
    assert rows.count() == 8 * 500
    assert rows.first()["identity_error"] < 1e-6
