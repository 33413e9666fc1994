"""Rivalries: every pair of sides that met, keyed on the sorted pair.

One job covers every rivalry at once; ``pair=(a, b)`` narrows a report to a
single rivalry in either order and gives no rows for sides that never met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import count_if, ratio, sorted_pair
from creasekit.operators.grains import team_innings

PAIR = ("team_low", "team_high")


def rivalry_matches(m: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """Matches between two different sides, with ``team_low``/``team_high``."""
    lo, hi = sorted_pair("team1", "team2")
    x = m.where(F.col("team1") != F.col("team2")).withColumns({"team_low": lo, "team_high": hi})
    if pair is not None:
        a, b = sorted(pair)
        x = x.where((F.col("team_low") == a) & (F.col("team_high") == b))
    return x


def rivalry_record(m: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """Wins of each side, and no-results, in every rivalry."""
    return rivalry_matches(m, pair).groupBy(*PAIR, F.col("winner").alias("team")).agg(
        F.count(F.lit(1)).alias("wins")
    )


def rivalry_first_innings(m: DataFrame, d: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """Average first-innings score of each side within every rivalry."""
    firsts = team_innings(d).where(F.col("inning") == 1)
    x = rivalry_matches(m, pair).select("match_id", *PAIR).join(firsts, "match_id")
    return x.groupBy(*PAIR, F.col("batting_team").alias("team")).agg(
        F.avg("total").alias("avg_first_innings_score")
    )


def rivalry_toss_impact(m: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """How often each side won the match after winning the toss (0-100)."""
    agg = rivalry_matches(m, pair).groupBy(*PAIR, F.col("toss_winner").alias("team")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("winner") == F.col("toss_winner")).alias("w")
    )
    return agg.select(*PAIR, "team", ratio(F.col("w"), F.col("n"), 100.0).alias("win_rate_when_winning_toss"))


def rivalry_venues(m: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """Who wins where in every rivalry."""
    return rivalry_matches(m, pair).groupBy(*PAIR, "venue", "winner").agg(F.count(F.lit(1)).alias("wins"))


def rivalry_timeline(m: DataFrame, pair: tuple[str, str] | None = None, last: int = 10) -> DataFrame:
    """The latest ``last`` meetings of every rivalry, numbered oldest first.

    Dates order the meetings, NULL dates after all dated ones, then match
    id. The ``row_number <= last`` filter lets Spark cut each rivalry to its
    last meetings before the shuffle (window group limit), so a long rivalry
    never sorts its whole history in one task.
    """
    x = rivalry_matches(m, pair)
    latest_first = Window.partitionBy(*PAIR).orderBy(F.col("date").desc_nulls_first(), F.col("match_id").desc())
    x = x.withColumn("rn", F.row_number().over(latest_first)).where(F.col("rn") <= last)
    x = x.withColumn("kept", F.count(F.lit(1)).over(Window.partitionBy(*PAIR)))
    x = x.withColumn("meeting", (F.col("kept") - F.col("rn") + 1).cast("int"))
    return x.select(
        *PAIR, "meeting", "match_id", "season", "date", "venue", "toss_winner", "toss_decision", "winner",
        "result_margin",
    )


def rivalry_biggest_wins(m: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """Largest winning margin of each side; runs and wickets compared as numbers."""
    return rivalry_matches(m, pair).groupBy(*PAIR, F.col("winner").alias("team")).agg(
        F.max("result_margin").cast("int").alias("biggest_margin")
    )


def rivalry_streak(m: DataFrame, pair: tuple[str, str] | None = None, last: int = 10) -> DataFrame:
    """Current run of equal winners ending at the latest kept meeting (at most ``last``)."""
    tl = rivalry_timeline(m, pair, last)
    head = tl.groupBy(*PAIR).agg(
        F.max("meeting").alias("n"), F.max_by(F.col("winner"), F.col("meeting")).alias("team")
    )
    x = tl.join(head, list(PAIR))
    agg = x.groupBy(*PAIR, "team", "n").agg(
        F.max(F.when(~F.col("winner").eqNullSafe(F.col("team")), F.col("meeting"))).alias("last_other")
    )
    return agg.select(*PAIR, "team", (F.col("n") - F.coalesce(F.col("last_other"), F.lit(0))).cast("int").alias("streak"))
