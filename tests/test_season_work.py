"""Season reports, chosen players, stored models, ball repair, run impact and forecasts of past matches."""

from __future__ import annotations

import itertools
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from creasekit.__main__ import main
from creasekit.operators import  models, teams
from creasekit.operators.impact import player_run_impact
from creasekit.plans import jobs
from creasekit.sources.repair import NUMBERS, repair_numbers
from creasekit.sources.tables import filter_by_season, read_tables
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    root = tempfile.mkdtemp(prefix="season-work-")
    jobs.load_tables(spark, sf0001, root)
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_quality_report_counts_the_stored_balls(spark, stored):
    written = spark.read.parquet(f"{stored}/quality_report")
    counts = {r.metric: r.value for r in written.where("table_name = 'deliveries'").collect()}
    d = read_tables(spark, stored).deliveries
    assert int(counts["rows"]) == d.count() and int(counts["columns"]) == len(d.columns)
    assert int(counts["nulls:fielder"]) == d.where("fielder IS NULL").count() > 0


def test_season_reports_equal_reports_over_that_season(spark, stored):
    tables, out = read_tables(spark, stored), tempfile.mkdtemp(prefix="season-reports-")
    labels = sorted(r.season for r in tables.matches.select("season").dropna().distinct().collect())[:2]
    found = jobs.season_reports(spark, None, stored, f"{out}/all", labels)
    assert found.count() == 10 * len(labels)
    one = filter_by_season(tables, labels[1])
    for name in ("top_partnerships", "toss_win_conversion"):
        table = spark.read.parquet(f"{out}/all/{name}")
        assert_same_rows(rows(table.where(F.col("season") == labels[1]).drop("season")), rows(getattr(jobs, name)(spark, one)))
    player = spark.read.parquet(f"{out}/all/top_partnerships").first().batter1
    jobs.season_reports(spark, None, stored, f"{out}/one", labels, [player])
    whole, kept = (spark.read.parquet(f"{out}/{run}/top_partnerships") for run in ("all", "one"))
    assert_same_rows(rows(kept), rows(whole.where((F.col("batter1") == player) | (F.col("batter2") == player))))


def test_command_line_chooses_season_and_players(spark, stored):
    d = read_tables(spark, stored).deliveries
    season = d.agg(F.min("season")).first()[0]
    pair = [r.batsman for r in d.where(F.col("season") == season).select("batsman").distinct().orderBy("batsman").limit(2).collect()]
    out = tempfile.mkdtemp(prefix="chosen-")
    main(["compare_players", stored, "--stored", "--season", season, "--players", *pair, "--out", f"{out}/pair"])
    assert sorted(r.player for r in spark.read.parquet(f"{out}/pair").collect()) == pair
    main(["runs_by_season", stored, "--stored", "--season", season, "--players", pair[0], "--out", f"{out}/one"])
    assert [(r.batsman, r.season) for r in spark.read.parquet(f"{out}/one").collect()] == [(pair[0], season)]
    with pytest.raises(TypeError, match="home_grounds"):
        main(["home_away_by_city", stored, "--stored"])


def completions(record, limit=4):
    """All whole-number completions with values up to ``limit``, by trying them."""
    kinds = [[v] if v is not None else range(limit + 1) for v in record[3:]]
    for extras in itertools.product(*kinds):
        for bat in [record[0]] if record[0] is not None else range(limit + 1):
            full = (bat, sum(extras), bat + sum(extras), *extras)
            if min(full) >= 0 and all(a is None or a == b for a, b in zip(record, full)):
                yield full


def test_repair_fills_only_what_has_one_value(spark):
    numbers = [(None, 0, 1), (None, 0, 1), (None, 0, 1, 2), (None, 0), (None, 0, 1), (None, 0), (0,), (None, 0, -1)]
    records = list(itertools.product(*numbers))
    found = repair_numbers(spark.createDataFrame(records, ", ".join(f"{n} int" for n in NUMBERS)).withColumn(
        "before", F.array(*NUMBERS))).collect()
    for row in found:
        record, got = tuple(row.before), tuple(row[n] for n in NUMBERS)
        fits = list(completions(record))
        same = tuple(column[0] if len(set(column)) == 1 else None for column in zip(*fits)) if fits else record
        assert got == same, (record, got)
        status = "contradictory" if not fits else "complete" if None not in record else "open" if None in got else "repaired"
        assert row.status == status, record
    assert len(found) == len(records)


def test_repaired_feed_needs_no_second_repair(spark, odd):
    out = tempfile.mkdtemp(prefix="repair-")
    changed = jobs.repair_ball_numbers(spark, odd, f"{out}/feed")
    feed, fixed = spark.read.parquet(f"{odd}/ball_by_ball.parquet"), spark.read.parquet(f"{out}/feed/ball_by_ball.parquet")
    assert fixed.columns == feed.columns and fixed.count() == feed.count()
    assert repair_numbers(fixed).where("status = 'repaired'").isEmpty()
    left = changed.where("status IN ('open', 'contradictory')").count()
    assert spark.read.parquet(f"{out}/feed/quarantine").count() == left


def test_run_impacts_cancel_out(spark, odd):
    total = jobs.player_run_impact(spark, odd).agg(F.sum(F.col("batting_impact") + F.col("bowling_impact"))).first()[0]
    assert abs(total) < 1e-6 * 10**3


SEASON_REPORTS = {  # report: whether it needs the matches, the balls
    "batting_summary": (False, True), "phase_strike_rate_matrix": (False, True), "top_partnerships": (False, True),
    "bowling_summary": (False, True), "phase_economy_matrix": (False, True), "death_specialists": (False, True),
    "team_head_to_head": (True, False), "toss_win_conversion": (True, False),
    "venue_first_innings_average": (True, True), "chase_success_by_target": (True, True),
}
