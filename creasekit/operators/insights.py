"""Headline findings about the competition, one number each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.functions.metrics import conceded, count_if, in_phase, legal, sum_if
from creasekit.operators import teams
from creasekit.operators.grains import batter_innings

# Death-overs economy that separates tight bowling from the rest, and the seasons of a long career.
TIGHT_ECONOMY = 9.29
LONG_CAREER = 5


def _mean_gap(value: str, group) -> F.Column:
    """Mean of ``value`` where ``group`` holds, minus the mean elsewhere."""
    return F.avg(F.when(group, F.col(value))) - F.avg(F.when(~group, F.col(value)))


def _field_first(m: DataFrame, d: DataFrame) -> DataFrame:
    recent = m.where(F.substring("season", 1, 4) > "2016")
    return recent.agg((100.0 * count_if(F.lower("toss_decision") == "field") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("value"))


def _powerplay_gap(m: DataFrame, d: DataFrame) -> DataFrame:
    return teams.powerplay_innings(d).agg(_mean_gap("powerplay_runs", F.col("outcome") == "win").alias("value"))


def _chase_above_14(m: DataFrame, d: DataFrame) -> DataFrame:
    return teams.win_rate_by_required_rate(m, d).agg(F.max(F.when(F.col("rr_bucket") == "14+", F.col("win_rate"))).alias("value"))


def _top_venue(m: DataFrame, d: DataFrame) -> DataFrame:
    grounds = teams.venue_first_innings_average(m, d).where(F.col("venue_avg_score").isNotNull())
    best = grounds.agg(F.min(F.struct((-F.col("venue_avg_score")).alias("low"), "venue")).alias("b"))
    return best.select((-F.col("b.low")).alias("value"), F.col("b.venue").alias("subject"))


def _death_economy_gap(m: DataFrame, d: DataFrame) -> DataFrame:
    spells = d.where(in_phase("Death")).groupBy("match_id", "bowling_team").agg(
        sum_if(F.lit(True), conceded()).alias("runs"), count_if(legal()).alias("balls"),
        F.max((F.col("bowling_team") == F.col("match_winner")).cast("int")).alias("won"))
    spells = spells.where(F.col("balls") > 0).withColumn("tight", 6.0 * F.col("runs") / F.col("balls") < TIGHT_ECONOMY)
    return spells.agg((100.0 * _mean_gap("won", F.col("tight"))).alias("value"))


def _tenure_variance(m: DataFrame, d: DataFrame) -> DataFrame:
    spread = batter_innings(d).groupBy("batsman").agg(F.var_pop("runs").alias("spread"))
    careers = d.groupBy("batsman").agg((F.count_distinct("season") > LONG_CAREER).alias("long"))
    both = spread.join(careers, "batsman").agg(
        F.avg(F.when(F.col("long"), F.col("spread"))).alias("a"), F.avg(F.when(~F.col("long"), F.col("spread"))).alias("b"))
    return both.select((100.0 * (F.col("a") / F.nullif(F.col("b"), F.lit(0.0)) - 1)).alias("value"))


def _biggest_upset(m: DataFrame, d: DataFrame) -> DataFrame:
    gap = F.col("winner_win_pct") - F.col("loser_win_pct")
    worst = teams.upsets(m).agg(F.min(F.struct(gap.alias("gap"), "match_id", "winner")).alias("b"))
    return worst.select((-F.col("b.gap")).alias("value"), F.col("b.winner").alias("subject"))


INSIGHTS = {
    "field_first": _field_first, "powerplay_gap": _powerplay_gap, "chase_above_14": _chase_above_14, "top_venue": _top_venue,
    "death_economy_gap": _death_economy_gap, "tenure_variance": _tenure_variance, "biggest_upset": _biggest_upset,
}


def key_insights(m: DataFrame, d: DataFrame) -> DataFrame:
    """All headline findings as (insight, subject, value); a finding without data has no value.

    - ``field_first``: percent of tosses since 2017 after which the winner chose to field.
    - ``powerplay_gap``: runs by which winners' powerplays exceed losers'.
    - ``chase_above_14``: win rate of chases that need more than 14 an over.
    - ``top_venue``: the ground with the highest first-innings average.
    - ``death_economy_gap``: how much more often sides with a tight death economy win, in points.
    - ``tenure_variance``: percent by which innings of long careers vary more than others.
    - ``biggest_upset``: the winner that was furthest behind its opponent over the season.
    """
    rows = []
    for name, find in INSIGHTS.items():
        found = find(m, d)
        subject = F.col("subject") if "subject" in found.columns else F.lit(None)
        rows.append(found.select(F.lit(name).alias("insight"), subject.cast("string").alias("subject"), F.col("value").cast("double")))
    return reduce(DataFrame.unionByName, rows)
