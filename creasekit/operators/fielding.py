"""Fielding records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.functions.metrics import any_wicket, count_if


def fielding_summary(d: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs of every fielder.

    ``d`` holds one row per delivery (corrections merged). A bowler who takes
    a catch off their own bowling is its fielder, whatever the feed names.
    """
    kind = F.lower(F.trim("dismissal_kind"))
    own_catch = kind == "caught and bowled"
    fielder = F.when(own_catch, F.col("bowler")).when(kind.isin("caught", "stumped", "run out"), F.col("fielder"))
    credits = d.where(any_wicket()).select("match_id", kind.alias("kind"), fielder.alias("fielder"))
    return credits.where("fielder IS NOT NULL").groupBy("fielder").agg(
        F.count_distinct("match_id").alias("matches"),
        count_if(F.col("kind").startswith("caught")).alias("catches"),
        count_if(F.col("kind") == "stumped").alias("stumpings"),
        count_if(F.col("kind") == "run out").alias("run_outs"),
        F.count(F.lit(1)).alias("dismissals"),
    )
