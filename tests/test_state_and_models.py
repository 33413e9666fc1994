"""Merged balls, live boards, sketches, split and model fits."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasekit.operators import models, sketches
from creasekit.operators.grains import team_innings
from creasekit.plans import jobs
from creasekit.sources.tables import read_parquet_table, tables_from_folder
from tests.conftest import assert_same_rows


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_balls_are_not_sorted_to_find_their_match(spark, sf0001):
    plan = tables_from_folder(spark, sf0001).deliveries.select("over", "match_winner")._jdf.queryExecution().executedPlan()
    assert "ShuffledHashJoin" in plan.toString() and "SortMergeJoin" not in plan.toString()


def test_score_features_sum_the_balls_before_any_join(spark, sf0001):
    t = tables_from_folder(spark, sf0001)
    without_fields = t.deliveries.drop("venue", "season", "match_winner")
    assert_same_rows(models.score_features(t.matches, without_fields).collect(), jobs.score_features(spark, sf0001).collect())


def test_distinct_players_exact_when_small(spark, sf001):
    d = tables_from_folder(spark, sf001).deliveries
    approx = sketches.approx_distinct_players_by_season(d)
    exact = (
        d.select("season", F.col("batting_team").alias("team"), F.col("batsman").alias("p"), F.lit("bat").alias("k"))
        .unionByName(d.select("season", F.col("bowling_team").alias("team"), F.col("bowler").alias("p"),
                              F.lit("bowl").alias("k")))
        .groupBy("season", "team").agg(F.count_distinct(F.when(F.col("k") == "bat", F.col("p"))).alias("batters"),
                                       F.count_distinct(F.when(F.col("k") == "bowl", F.col("p"))).alias("bowlers"))
    )
    assert_same_rows([tuple(r) for r in approx.collect()], [tuple(r) for r in exact.collect()])


def test_quantiles_within_rank_error(spark, sf001):
    d = tables_from_folder(spark, sf001).deliveries
    got = sketches.approx_innings_score_quantiles(d).collect()
    totals = team_innings(d.where(F.col("inning").isin(1, 2)), ("season",)).collect()
    by_season = {}
    for r in totals:
        by_season.setdefault(r["season"], []).append(r["total"])
    for r in got:
        values = sorted(by_season[r["season"]])
        n = len(values)
        assert r["innings"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["score"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_split_counts_and_determinism(spark, sf001):
    f = jobs.win_features(spark, sf001)
    s1 = models.train_test_split(f, stratify="win")
    s2 = models.train_test_split(f.repartition(5), stratify="win")
    assert sorted(tuple(r) for r in s1.collect()) == sorted(tuple(r) for r in s2.collect())
    counts = f.join(s1, list(models.INNINGS_KEY)).groupBy("win").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in counts:
        assert r["t"] == math.ceil(0.25 * r["n"])
    assert s1.count() == f.count()


def _logistic_numpy(x, y, iters=100):
    """Newton's method for log-loss + 0.5 * |w|^2 with an unpenalized intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_win_model_matches_the_stated_objective(spark, sf001):
    f = jobs.win_features(spark, sf001)
    split = models.train_test_split(f, stratify="win")
    fitted = models.fit_win_model(f, split)
    train = f.join(split.where("split = 'train'"), list(models.INNINGS_KEY)).toPandas()
    test = f.join(split.where("split = 'test'"), list(models.INNINGS_KEY)).toPandas()
    cols = list(models.WIN_FEATURES)
    mu, sd = train[cols].mean(), train[cols].std(ddof=0).replace(0, 1)
    w = _logistic_numpy(((train[cols] - mu) / sd).to_numpy(float), train["win"].to_numpy(float))
    xt = np.hstack([((test[cols] - mu) / sd).to_numpy(float), np.ones((len(test), 1))])
    expected = 1 / (1 + np.exp(-xt @ w))
    got = fitted.predictions.toPandas().merge(test[list(models.INNINGS_KEY)], on=list(models.INNINGS_KEY))
    want = dict(zip(map(tuple, test[list(models.INNINGS_KEY)].to_numpy()), expected))
    for row in got.itertuples(index=False):
        assert row.predicted_prob == pytest.approx(want[(row.match_id, row.inning, row.batting_team)], abs=1e-4)
    m = models.classification_metrics(fitted.predictions).first()
    preds = fitted.predictions.toPandas()
    pos, neg = preds[preds.win == 1].predicted_prob.to_numpy(), preds[preds.win == 0].predicted_prob.to_numpy()
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert m["roc_auc"] == pytest.approx(brute, abs=1e-9)
    assert m["accuracy"] == pytest.approx((preds.predicted_class == preds.win).mean())


def test_score_model_is_least_squares(spark, sf001):
    f = jobs.score_features(spark, sf001)
    split = models.train_test_split(f)
    fitted = models.fit_score_model(f, split)
    train = f.join(split.where("split = 'train'"), list(models.INNINGS_KEY)).toPandas()
    cols = list(models.SCORE_FEATURES)
    xb = np.hstack([train[cols].to_numpy(float), np.ones((len(train), 1))])
    beta = np.linalg.lstsq(xb, train["final_score"].to_numpy(float), rcond=None)[0]
    preds = fitted.predictions.toPandas()
    test = f.toPandas().merge(preds[list(models.INNINGS_KEY)], on=list(models.INNINGS_KEY))
    expected = np.hstack([test[cols].to_numpy(float), np.ones((len(test), 1))]) @ beta
    got = preds.merge(test.assign(expected=expected)[[*models.INNINGS_KEY, "expected"]], on=list(models.INNINGS_KEY))
    assert np.allclose(got.predicted_score, got.expected, rtol=1e-6, atol=1e-6)
    resid = ((got.final_score - got.predicted_score) ** 2).sum()
    total = ((got.final_score - got.final_score.mean()) ** 2).sum()
    assert fitted.r2 == pytest.approx(1 - resid / total)


def test_kmeans_finds_planted_styles(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(40):
        fast = i % 2 == 0
        rows.append((f"P{i:02d}", 60, float(rng.normal(20 if fast else 35, 2)), float(rng.normal(160 if fast else 110, 5)),
                     float(rng.normal(30 if fast else 45, 2)), float(rng.normal(70 if fast else 40, 3))))
    feats = spark.createDataFrame(rows, "batsman string, innings bigint, avg_runs double, strike_rate double, "
                                        "dot_ball_pct double, boundary_pct double")
    out = models.cluster_batters(feats).toPandas()
    fast = out[out.batsman.str[1:].astype(int) % 2 == 0]
    assert set(fast.cluster) == {"Aggressor"}
    assert set(out[~out.batsman.isin(fast.batsman)].cluster) == {"Anchor"}
    prof = models.cluster_profile(models.cluster_batters(feats)).toPandas().set_index("cluster")
    assert prof.loc["Aggressor", "strike_rate"] > prof.loc["Anchor", "strike_rate"]
    assert prof.loc["Anchor", "median_strike_rate"] == pytest.approx(out.strike_rate.median())
    # Career runs for the labels: made-up balls where P00 scores most, then P01.
    d = spark.createDataFrame([("P00", 50), ("P01", 40), ("P02", 1), ("P00", 6)], "batsman string, batsman_runs int")
    top = models.cluster_top_scorers(models.cluster_batters(feats), d, top=2).collect()
    assert [(r["batsman"], r["total_runs"]) for r in top] == [("P00", 56), ("P01", 40)]


def test_fixture_scoring_covers_every_fixture(spark, sf001):
    got = jobs.score_fixtures(spark, sf001)
    fixtures = read_parquet_table(spark, sf001, "upcoming_fixtures")
    assert got.count() == fixtures.count()
    probs = [r["win_probability"] for r in got.collect() if r["win_probability"] is not None]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
