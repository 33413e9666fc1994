"""Physical plan checks for the batch reports.

No report evaluates Python on rows, builds a cartesian product, or runs an
ordered window without a partition key, except the season-level trend whose
input is one row per season.
"""

from __future__ import annotations

import inspect
import re

import pytest

from creasekit.operators import models, teams
from creasekit.plans import jobs
from creasekit.sources.tables import tables_from_folder

# Jobs that write files, train models or run streams are checked elsewhere.
NOT_PLAIN = {
    "live_innings_scoreboard", "live_batting_scorecard", "load_tables", "merge_ball_corrections",
    "run_batting_queries", "run_bowling_queries", "run_team_queries", "run_and_export_analysis",
    "cluster_batters", "cluster_profile", "fit_win_model", "classification_metrics", "win_factors",
    "fit_score_model", "predictions_by_venue", "score_fixtures", "advanced_team_report",
    "player_head_to_head", "compare_players",
}
# Windows over one row per season (a calendar-bounded handful of rows).
SEASON_LEVEL_WINDOWS = {"toss_trend_inflection"}

REPORTS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in NOT_PLAIN
)


def _unpartitioned_ordered_window(line: str) -> bool:
    groups = re.findall(r"\], \[([^\[\]]*)\]", line)
    return len(groups) == 1 and bool(re.search(r"\b(ASC|DESC)\b", groups[0]))


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan
    if name not in SEASON_LEVEL_WINDOWS:
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert not any(_unpartitioned_ordered_window(w) for w in windows), windows


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.season_top_scorer(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.season_top_scorer(spark, sf0001)._jdf
                         .queryExecution().explainString(
                             spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    ball_scans = [s for s in schemas if "batter" in s]
    assert ball_scans and all("fielder" not in s and "dismissal_kind" not in s for s in ball_scans)
    assert "Scan parquet" in plan


def test_ball_totals_are_hashed_not_sorted(spark, sf0001):
    t = tables_from_folder(spark, sf0001)
    for report in (teams.powerplay_innings(t.deliveries), teams.run_rate_by_over(t.deliveries),
                   models.powerplay_rows(t.deliveries), models.score_features(t.matches, t.deliveries)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "total_runs" in plan
        assert not any("SortAggregate" in line and "total_runs" in line for line in plan.splitlines())
