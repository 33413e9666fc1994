"""Runs that players add or save beyond what the situation of the innings led one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import col0, legal

SITUATION = ("inning", "balls_before", "wickets_before")


def situations(d: DataFrame) -> DataFrame:
    """Every delivery of the first two innings with its situation, the next one's, and the runs still to come.

    ``d`` has one row per delivery. The situation is the legal balls and wickets so far.
    """
    innings = Window.partitionBy("match_id", "inning").orderBy("over", "ball", "received_at", "batsman", "bowler")
    before = innings.rowsBetween(Window.unboundedPreceding, -1)
    to_come = innings.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def so_far(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    balls, wickets = legal().cast("int"), col0("is_wicket")
    x = d.where(F.col("inning").isin(1, 2)).select(
        "inning", "batsman", "bowler", "total_runs", balls.alias("balls"), wickets.alias("wickets"),
        so_far(balls).alias("balls_before"), so_far(wickets).alias("wickets_before"),
        F.sum("total_runs").over(to_come).alias("runs_to_come"), F.lead("inning").over(innings).isNull().alias("is_last"))
    return x.withColumns({"balls_after": F.col("balls_before") + F.col("balls"),
                          "wickets_after": F.col("wickets_before") + F.col("wickets")})


def player_run_impact(d: DataFrame) -> DataFrame:
    """Each player's runs above expectation with the bat, and saved with the ball.

    A delivery gains its runs plus the runs expected after it, less those
    expected before it. Expectations are means over all deliveries in the same
    situation, so all gains add up to 0, and so do all impacts.
    """
    x = situations(d)
    expected = x.groupBy(*SITUATION).agg(F.avg("runs_to_come").alias("expected"))
    following = expected.select("inning", F.col("balls_before").alias("balls_after"),
                                F.col("wickets_before").alias("wickets_after"), F.col("expected").alias("expected_after"))
    after = F.when(F.col("is_last"), 0.0).otherwise(F.col("expected_after"))
    gain = F.col("total_runs") + after - F.col("expected")
    gains = x.join(expected, list(SITUATION)).join(following, ["inning", "balls_after", "wickets_after"], "left").select(
        "batsman", "bowler", gain.alias("gain"))
    roles = F.array(
        F.struct(F.col("batsman").alias("player"), F.lit(1).alias("batted"), F.lit(0).alias("bowled"),
                 F.col("gain").alias("bat"), F.lit(0.0).alias("bowl")),
        F.struct(F.col("bowler").alias("player"), F.lit(0).alias("batted"), F.lit(1).alias("bowled"),
                 F.lit(0.0).alias("bat"), (-F.col("gain")).alias("bowl")))
    return gains.select(F.inline(roles)).where("player IS NOT NULL").groupBy("player").agg(
        F.sum("batted").alias("balls_batted"), F.sum("bowled").alias("balls_bowled"),
        F.sum("bat").alias("batting_impact"), F.sum("bowl").alias("bowling_impact"))
