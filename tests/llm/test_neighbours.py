"""Nearest neighbours against a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasekit.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def search(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "own column") for i, v in rows], SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0, **options)
    answers = {}
    for query, rank, other, score in sorted(tuple(r) for r in found.collect()):
        answers.setdefault(query, []).append((other, score))
        assert len(answers[query]) == rank
    return answers


def test_recall_with_many_copies_and_odd_rows(spark):
    chooser = np.random.default_rng(2)
    vectors = chooser.normal(size=(600, 16)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0] * 3]
    answers = search(spark, rows + [(1000 + 5 * i, v) for i, v in enumerate(odd)] + rows[:20] + [(None, rows[0][1])])
    assert sorted(answers) == list(range(0, 600, 5))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, found in answers.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(600), -np.round(scores, 12)))[:5]
        hits += len(set(best) & {i for i, _ in found})
        np.testing.assert_allclose([s for _, s in found], scores[[i for i, _ in found]], atol=1e-12)
    assert hits >= 0.95 * 5 * len(answers)
    assert [i for i, _ in answers[200]] == [100, 101, 102, 103, 104]


def test_fewer_rows_than_asked_for(spark):
    answers = search(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])])
    assert [i for i, _ in answers[0]] == [1, 2]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_nothing_to_find(spark, rows):
    assert search(spark, rows) == {}


def test_job_answers_every_query(spark, sf0001):
    assert jobs.nearest_embeddings(spark, sf0001).count() == 5 * 10
