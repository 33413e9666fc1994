"""Side-by-side comparison of chosen players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.operators.batting import batting_summary, career_trajectory
from creasekit.operators.bowling import bowling_summary


def compare_players(d: DataFrame, players: list[str]) -> DataFrame:
    """Each chosen player's batting summary beside their bowling summary.

    Balls on which a chosen player was out at the other end count as outs.
    Bowling columns carry a ``bowl_`` prefix and are NULL for players who
    never bowled.
    """
    involved = F.col("batsman").isin(*players) | F.col("player_dismissed").isin(*players)
    bat = batting_summary(d.where(involved)).where(F.col("batsman").isin(*players)).withColumnRenamed("batsman", "player")
    bowl = bowling_summary(d.where(F.col("bowler").isin(*players)))
    bowl = bowl.select(F.col("bowler").alias("player"), *(F.col(c).alias(f"bowl_{c}") for c in bowl.columns[1:]))
    return bat.join(bowl, "player", "left")


def stacked_careers(d: DataFrame, players: list[str]) -> DataFrame:
    """The chosen players' season-by-season batting rows, with a ``player`` column."""
    rows = career_trajectory(d.where(F.col("batsman").isin(*players) | F.col("player_dismissed").isin(*players)))
    return rows.where(F.col("batsman").isin(*players)).withColumnRenamed("batsman", "player")
