"""Reports that follow from match results: the league table, fixture previews and the audit of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import any_wicket, count_if, credited, faced, legal, ratio
from creasekit.operators.grains import team_rows
from creasekit.operators.teams import venue_first_innings_average
from creasekit.sources.cleaning import NO_RESULT

ALL_OUT_WICKETS = 10
INNINGS_BALLS = 120


def season_points_table(m: DataFrame, d: DataFrame) -> DataFrame:
    """League table of every season: played, won, lost, no result, points, net run rate and position.

    ``d`` holds one row per delivery (corrections merged). A side that is all
    out counts as having faced its full twenty overs; matches without a
    result count for points but not for the run rate.
    """
    league = m.where("season IS NOT NULL AND team1 <> team2").where(
        F.col("match_type").isNull() | (F.lower(F.trim("match_type")) == "league"))
    record = team_rows(league).groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("team") == F.col("winner")).alias("wins"),
        count_if(F.col("winner") == NO_RESULT).alias("no_results"),
    )
    innings = d.where("inning IN (1, 2)").groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("runs"),
        F.when(count_if(any_wicket()) >= ALL_OUT_WICKETS, INNINGS_BALLS).otherwise(count_if(legal())).alias("balls"),
    )
    played = league.where(F.col("winner") != NO_RESULT).select("match_id", "season", "team1", "team2")
    sides = innings.join(played, "match_id").where("batting_team IN (team1, team2)").select(
        "season", "batting_team", "runs", "balls", F.explode(F.array("team1", "team2")).alias("team"))
    scored = F.col("batting_team") == F.col("team")
    totals = sides.groupBy("season", "team").agg(*(
        F.sum(F.when(side, F.col(value))).alias(f"{value}_{name}")
        for name, side in (("for", scored), ("against", ~scored)) for value in ("runs", "balls")))
    rate = ratio(F.col("runs_for"), F.col("balls_for"), 6.0) - ratio(F.col("runs_against"), F.col("balls_against"), 6.0)
    table = record.join(totals, ["season", "team"], "left").select(
        "season", "team", "matches", "wins",
        (F.col("matches") - F.col("wins") - F.col("no_results")).alias("losses"), "no_results",
        (2 * F.col("wins") + F.col("no_results")).alias("points"), rate.alias("net_run_rate"))
    order = Window.partitionBy("season").orderBy(
        F.col("points").desc(), F.col("net_run_rate").desc_nulls_last(), F.col("team").asc())
    return table.withColumn("position", F.row_number().over(order))


def latest_matches(sides: DataFrame, last: int) -> DataFrame:
    """The latest ``last`` matches of every side; a match without a date counts as its latest."""
    latest = Window.partitionBy("team").orderBy(F.col("date").desc_nulls_first(), F.col("match_id").desc())
    return sides.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= last)


def fixture_matchups(fixtures: DataFrame, m: DataFrame, d: DataFrame, last: int = 5) -> DataFrame:
    """How each side's current batters did against the other side's current bowlers, in every match they ever met.

    A squad is everyone who batted or bowled for the side in its latest
    ``last`` matches. ``d`` has one row per delivery.
    """
    recent = latest_matches(team_rows(m), last).select("match_id", "team").distinct()
    roles = F.array(*(F.struct(F.col(side).alias("team"), F.col(player).alias("player")) for side, player in (
        ("batting_team", "batsman"), ("batting_team", "non_striker"), ("bowling_team", "bowler"))))
    squads = d.select("match_id", F.inline(roles)).join(recent, ["match_id", "team"], "left_semi").select("team", "player").distinct()
    met = d.groupBy("batsman", "bowler").agg(
        count_if(faced()).alias("balls"), F.sum("batsman_runs").alias("runs"),
        count_if(credited(fold_case=True) & (F.col("player_dismissed") == F.col("batsman"))).alias("dismissals"))
    sides = F.array(*(F.struct(F.col(a).alias("batting_team"), F.col(b).alias("bowling_team")) for a, b in (
        ("team_a", "team_b"), ("team_b", "team_a"))))
    innings = fixtures.where("team_a <> team_b").select("fixture_id", F.inline(sides))
    batters = squads.select(F.col("team").alias("batting_team"), F.col("player").alias("batsman"))
    bowlers = squads.select(F.col("team").alias("bowling_team"), F.col("player").alias("bowler"))
    return innings.join(batters, "batting_team").join(met, "batsman").join(bowlers, ["bowling_team", "bowler"]).select(
        "fixture_id", "batting_team", "batsman", "bowler", "balls", "runs", "dismissals",
        ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"))


def fixture_preview(fixtures: DataFrame, m: DataFrame, d: DataFrame, last: int = 5) -> DataFrame:
    """Each fixture with the sides' record against each other, their recent form and the ground's scoring.

    Form is the share won of a side's latest ``last`` matches against anyone;
    a match without a date counts as its latest.
    """
    sides = team_rows(m)
    met = sides.groupBy(F.col("team").alias("team_a"), F.col("opponent").alias("team_b")).agg(
        F.count_distinct("match_id").alias("meetings"),
        count_if(F.col("winner") == F.col("team")).alias("team_a_wins"),
        count_if(F.col("winner") == F.col("opponent")).alias("team_b_wins"),
    )
    form = latest_matches(sides, last).groupBy("team").agg(
        ratio(count_if(F.col("win") == 1), F.count(F.lit(1)), 100.0).alias("form"))
    grounds = m.groupBy("venue").agg(F.count(F.lit(1)).alias("venue_matches")).join(
        venue_first_innings_average(m, d), "venue")
    out = fixtures.join(met, ["team_a", "team_b"], "left").join(grounds, "venue", "left")
    for side in ("team_a", "team_b"):
        out = out.join(form.select(F.col("team").alias(side), F.col("form").alias(f"{side}_form")), side, "left")
    return out.select(
        "fixture_id", "team_a", "team_b",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("meetings", "team_a_wins", "team_b_wins")),
        "team_a_form", "team_b_form", F.coalesce("venue_matches", F.lit(0)).cast("bigint").alias("venue_matches"),
        "venue_avg_score")


def reconcile_match_results(m: DataFrame, d: DataFrame) -> DataFrame:
    """Whether each sheet's winner and margin follow from the balls (one row per delivery).

    ``status`` is 'agrees', 'disagrees', 'no result', 'no balls' (an innings
    is missing) or 'no sheet'.
    """
    sheets = m.select("match_id", "winner", "result_margin", F.lower(F.trim("result")).alias("result"),
                      F.lit(True).alias("has_sheet"))
    out_kind = F.coalesce(F.lower("dismissal_kind") != "retired hurt", F.lit(True))
    innings = d.where("match_id IS NOT NULL").groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("runs"), count_if(any_wicket() & out_kind).alias("wickets"))
    first, second = F.col("inning") == 1, F.col("inning") == 2
    won_by = F.col("batting_team") == F.col("winner")
    scores = innings.join(sheets.select("match_id", "winner"), "match_id", "left").groupBy("match_id").agg(
        F.sum(F.when(first, F.col("runs"))).alias("first_runs"),
        F.sum(F.when(second, F.col("runs"))).alias("second_runs"),
        F.sum(F.when(second, F.col("wickets"))).alias("second_wickets"),
        F.bool_or(first & won_by).alias("winner_first"), F.bool_or(second & won_by).alias("winner_second"))
    agrees = F.expr("""
        CASE result
            WHEN 'runs' THEN first_runs > second_runs AND result_margin = first_runs - second_runs AND winner_first
            WHEN 'wickets' THEN second_runs > first_runs AND result_margin = 10 - second_wickets AND winner_second
            WHEN 'tie' THEN first_runs = second_runs
        END""")
    status = (
        F.when(F.col("has_sheet").isNull(), "no sheet")
        .when(F.col("result") == "no result", "no result")
        .when(F.col("first_runs").isNull() | F.col("second_runs").isNull(), "no balls")
        .when(agrees, "agrees").otherwise("disagrees"))
    return sheets.join(scores, "match_id", "full").select(
        "match_id", "first_runs", "second_runs", "second_wickets", status.alias("status"))
