"""Chase model, dashboard refresh, season reads and live bowling figures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creasekit.operators.chase import fit_chase_model
from creasekit.plans import jobs
from creasekit.sources.tables import filter_by_season, read_tables
from tests.conftest import assert_same_rows


def made_matches(spark, winners):
    return spark.createDataFrame(list(winners.items()), "match_id long, winner string")


def test_chase_split_keeps_matches_whole_and_model_ranks(spark, sf001):
    scored = jobs.chase_win_probability(spark, sf001).persist()
    parts = scored.groupBy("match_id").agg(F.count_distinct("split").alias("sides"), F.max("split").alias("split"))
    assert parts.where("sides > 1").count() == 0
    matches, tested = parts.count(), parts.where("split = 'test'").count()
    assert tested in (matches // 4, matches // 4 + 1)
    test = scored.where("split = 'test'")
    won, lost = (test.where(f"win = {w}").agg(F.avg("win_probability")).first()[0] for w in (1, 0))
    assert won > lost + 0.3
    # The penalized fit leaves the summed training error at zero, because its intercept is free.
    assert abs(scored.where("split = 'train'").agg(F.sum(F.col("win") - F.col("win_probability"))).first()[0]) < 1e-3


@pytest.mark.parametrize("wins", [0, 1])
def test_one_outcome_in_training_is_every_prediction(spark, wins):
    rows = [(i, 1, 50, 19, 0, 50 / 19, wins) for i in range(8)]
    states = spark.createDataFrame(
        rows, "match_id long, over int, runs_needed long, overs_left int, wickets_lost long, required_rate double, win int")
    assert {r.win_probability for r in fit_chase_model(states).scored.collect()} == {float(wins)}


def test_refresh_writes_every_report_from_the_stored_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="dashboard-")
    first = jobs.refresh_dashboard(spark, sf0001, f"{root}/1").collect()
    assert len(first) == 28 and sorted(os.listdir(f"{root}/1/reports")) == sorted(r.report for r in first)
    player, side = (spark.read.parquet(f"{root}/1/reports/{name}").first()[0] for name in ("batter_card", "best_venue"))
    chosen = {r.report: r.row_count for r in jobs.refresh_dashboard(spark, sf0001, f"{root}/2", [player], [side]).collect()}
    before = {r.report: r.row_count for r in first}
    assert chosen["batter_card"] == 1 and chosen["best_venue"] == 1
    assert chosen["season_overview"] == before["season_overview"] and chosen["score_fixtures"] == before["score_fixtures"]
    kept = spark.read.parquet(f"{root}/2/reports/rivalry_record")
    assert 0 < kept.count() < before["rivalry_record"] and kept.where((F.col("team_low") != side) & (F.col("team_high") != side)).isEmpty()
    for name in ("batter_card", "win_factors", "rivalry_streak"):
        one = spark.read.parquet(f"{root}/1/reports/{name}")
        direct = getattr(jobs, name)(spark, sf0001)
        assert_same_rows([tuple(r) for r in one.collect()], [tuple(r) for r in direct.collect()])


def test_one_season_reads_one_partition(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stored-")
    jobs.load_tables(spark, sf0001, root)
    season = read_tables(spark, root).matches.where("season IS NOT NULL").agg(F.min("season")).first()[0]
    part = filter_by_season(read_tables(spark, root), season)
    plan = part.deliveries._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
    assert {r.season for r in part.matches.select("season").distinct().collect()} == {season}
    whole = jobs.filter_by_season(spark, sf0001, stored=root)
    assert jobs.filter_by_season(spark, sf0001, season, root).count() == whole.where(F.col("season") == season).count() > 0
