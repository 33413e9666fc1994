"""Approximate summaries that stay cheap over the whole history.

Both use mergeable sketches, so per-season results can be combined without
rescanning the balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_innings_score_quantiles(d: DataFrame, probabilities=QUANTILE_PROBABILITIES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of team innings totals (innings 1 and 2) per season.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per season whose
    rank error is at most ``1 / accuracy`` of the season's innings; each
    answer is an observed total. The innings count is exact.
    """
    totals = d.where(F.col("inning").isin(1, 2)).groupBy("season", "match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("total")
    )
    probs = F.array(*(F.lit(float(p)) for p in probabilities))
    agg = totals.groupBy("season").agg(
        F.percentile_approx("total", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("innings")
    )
    return agg.select(
        "season", F.posexplode("q").alias("i", "score"), "innings"
    ).select("season", F.element_at(probs, F.col("i") + 1).alias("p"),
             F.col("score").cast("bigint").alias("score"), "innings")


def approx_distinct_players_by_season(d: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct batters and bowlers used per season and side.

    One scan emits each ball once for the batting side and once for the
    bowling side; HyperLogLog sketches (``hll_sketch_agg``) count the names.
    Small sets are held exactly by the sketch; large ones have about 1.6%
    relative standard error at ``lg_config_k = 14``.
    """
    sides = d.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("batting_team").alias("team"), F.col("batsman").alias("batter"),
                     F.lit(None).cast("string").alias("bowler")),
            F.struct(F.col("bowling_team").alias("team"), F.lit(None).cast("string").alias("batter"),
                     F.col("bowler").alias("bowler")),
        )),
    )
    agg = sides.groupBy("season", "team").agg(
        F.hll_sketch_agg("batter", lg_config_k).alias("bs"), F.hll_sketch_agg("bowler", lg_config_k).alias("ws")
    )
    return agg.select(
        "season", "team",
        F.hll_sketch_estimate("bs").alias("batters"),
        F.hll_sketch_estimate("ws").alias("bowlers"),
    )
