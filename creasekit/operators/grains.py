"""Shared grains that most analyses aggregate from.

Each grain is one aggregation over the enriched balls. Their keys all start
with or contain ``match_id``, so when the balls are already hash-partitioned
by match (after the join that enriches them) the grouping needs no further
shuffle, and partial aggregation shrinks the rows before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import (
    PHASES, any_wicket, boundary_runs, count_if, faced, in_phase, legal, sum_if,
)


def batter_innings(d: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (batsman, match_id, inning[, extra keys]) the batter was on strike.

    Columns: runs, faced, legal, fours, sixes, boundary_runs, legal_bat_dots and
    per phase runs and legal balls (``pp_runs``, ``pp_legal`` ...).
    """
    phase_cols = []
    for label, prefix in zip((p[0] for p in PHASES), ("pp", "mid", "death")):
        phase_cols += [
            sum_if(in_phase(label), F.col("batsman_runs")).alias(f"{prefix}_runs"),
            count_if(in_phase(label) & legal()).alias(f"{prefix}_legal"),
        ]
    return d.groupBy("batsman", "match_id", "inning", *extra_keys).agg(
        F.sum("batsman_runs").alias("runs"),
        count_if(faced()).alias("faced"),
        count_if(legal()).alias("legal"),
        count_if(F.col("batsman_runs") == 4).alias("fours"),
        count_if(F.col("batsman_runs") == 6).alias("sixes"),
        F.sum(boundary_runs()).cast("bigint").alias("boundary_runs"),
        count_if(legal() & (F.col("batsman_runs") == 0)).alias("legal_bat_dots"),
        *phase_cols,
    )


def batter_rows(d: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``batter_innings`` and dismissals from one pass over the balls.

    Each ball is emitted once for its striker and once for the dismissed
    player (if any), then grouped by (batsman, match_id, inning[, extra]).
    ``strike_rows`` counts the striker rows (0 for a group where the player
    was only dismissed, e.g. run out at the other end) and ``outs`` the
    dismissals, so callers keep the groups with ``strike_rows > 0`` as
    innings and sum ``outs`` over all groups.
    """
    roles = F.array(
        F.struct(F.col("batsman").alias("player"), F.lit(True).alias("on_strike"), F.lit(0).alias("out")),
        F.struct(F.col("player_dismissed").alias("player"), F.lit(False).alias("on_strike"), F.lit(1).alias("out")),
    )
    cols = ["match_id", "inning", "over", "batsman_runs", "wide_runs", "noball_runs", *extra_keys]
    x = d.select(*cols, F.inline(roles)).where(F.col("player").isNotNull())
    s = F.col("on_strike")
    phase_cols = []
    for label, prefix in zip((p[0] for p in PHASES), ("pp", "mid", "death")):
        phase_cols += [
            sum_if(s & in_phase(label), F.col("batsman_runs")).alias(f"{prefix}_runs"),
            count_if(s & in_phase(label) & legal()).alias(f"{prefix}_legal"),
        ]
    return x.groupBy(F.col("player").alias("batsman"), "match_id", "inning", *extra_keys).agg(
        count_if(s).alias("strike_rows"),
        sum_if(s, F.col("batsman_runs")).alias("runs"),
        count_if(s & faced()).alias("faced"),
        count_if(s & legal()).alias("legal"),
        sum_if(s, boundary_runs()).alias("boundary_runs"),
        F.sum("out").cast("bigint").alias("outs"),
        *phase_cols,
    )


def outs(d: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Dismissals per player (``batsman``): rows naming them in ``player_dismissed``."""
    return (
        d.where(F.col("player_dismissed").isNotNull())
        .groupBy(F.col("player_dismissed").alias("batsman"), *extra_keys)
        .agg(F.count(F.lit(1)).alias("outs"))
    )


def team_innings(d: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Innings totals per (match_id, inning, batting_team[, extra keys])."""
    return d.groupBy("match_id", "inning", "batting_team", *extra_keys).agg(
        F.sum("total_runs").alias("total"),
        count_if(any_wicket()).alias("wickets"),
    )


def team_rows(m: DataFrame) -> DataFrame:
    """Each match once per side: (team, opponent, win, and the sheet fields)."""
    sides = F.array(
        F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
        F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent")),
    )
    rows = m.select("*", F.inline(sides))
    return rows.withColumn("win", (F.col("team") == F.col("winner")).cast("int"))


def batting_first(m: DataFrame) -> DataFrame:
    """Adds ``batting_first``: the toss winner if the lower-cased decision is
    ``bat``, the other side if ``field``, else NULL."""
    decision = F.lower(F.col("toss_decision"))
    other = F.when(F.col("toss_winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    return m.withColumn(
        "batting_first",
        F.when(decision == "bat", F.col("toss_winner")).when(decision == "field", other),
    )


def first_innings_totals(d: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per match, the summed ``total_runs`` of inning-1 rows (``first``)."""
    return d.where(F.col("inning") == 1).groupBy("match_id", *extra_keys).agg(F.sum("total_runs").alias("first"))


def top_k(df: DataFrame, key: str | tuple[str, ...], score: str, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` rows with highest ``score``, ties by ``key`` ascending; with ``by``, ``k`` rows of each such group.

    Every task first cuts its own rows to the top ``k`` (of each group). The
    result has at most ``k`` rows (a group), so it is safe to broadcast for few groups.
    """
    order = [F.col(score).desc(), *(F.col(c).asc() for c in ((key,) if isinstance(key, str) else key))]
    if not by:
        return df.orderBy(*order).limit(k)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("_rank") <= k).drop("_rank")
