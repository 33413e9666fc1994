"""Batting analyses over the enriched deliveries table.

Every function takes the enriched balls (``d``) and returns a DataFrame.
Thresholds are keyword arguments. Where a report is about one player the
function computes every player and takes the player as an optional filter.
``by`` names columns, such as the season, for whose every value the report is
made on its own, top lists and thresholds included; they come first in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import (
    DISMISSAL_CLASSES, PHASES, any_wicket, count_if, credited, dismissal_class, faced, in_phase,
    legal, phase, ratio, sorted_pair, sum_if,
)
from creasekit.operators.grains import batter_innings, batter_rows, outs, top_k


def _only(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def season_top_scorer(d: DataFrame) -> DataFrame:
    """Leading run scorer of each season (a NULL season is one group).

    Top-1 per group is an aggregate (``min_by`` over a descending key), so no
    window has to sort a whole season in one task.
    """
    per = d.groupBy("season", "batsman").agg(F.sum("batsman_runs").alias("total_runs"))
    best = per.groupBy("season").agg(
        F.min_by(F.struct("batsman", "total_runs"), F.struct(-F.col("total_runs"), F.col("batsman"))).alias("b")
    )
    return best.select("season", "b.batsman", "b.total_runs")


def consistency_index(d: DataFrame, min_innings: int = 50) -> DataFrame:
    """Mean innings score over its population standard deviation."""
    inn = batter_innings(d)
    agg = inn.groupBy("batsman").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("runs").alias("avg_runs"),
        F.stddev_pop("runs").alias("stddev_runs"),
        F.sum("runs").alias("runs"),
        F.sum("faced").alias("balls"),
    ).where(F.col("innings") >= min_innings)
    return agg.select(
        "batsman", "avg_runs", "stddev_runs",
        ratio(F.col("avg_runs"), F.col("stddev_runs")).alias("consistency_index"),
        ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
        "innings",
    )


def strike_rate_by_phase(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Strike rate (balls faced) in powerplay, middle and death overs."""
    cols = []
    for label, _, _ in PHASES:
        cond = in_phase(label)
        cols.append(ratio(sum_if(cond, F.col("batsman_runs")), count_if(cond & faced()), 100.0).alias(label))
    agg = d.groupBy("batsman").agg(*cols, count_if(faced()).alias("total_balls"))
    return agg.where(F.col("total_balls") >= min_balls).select(
        "batsman",
        F.col("Powerplay").alias("powerplay_sr"),
        F.col("Middle").alias("middle_sr"),
        F.col("Death").alias("death_sr"),
        "total_balls",
    )


def boundary_analysis(d: DataFrame) -> DataFrame:
    """Fours, sixes and the share of runs they bring, per batter."""
    inn = batter_innings(d)
    agg = inn.groupBy("batsman").agg(
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.sum("runs").alias("total_runs"),
        F.count(F.lit(1)).alias("innings"),
    )
    return agg.select(
        "batsman", "fours", "sixes",
        ratio(4 * F.col("fours") + 6 * F.col("sixes"), F.col("total_runs"), 100.0).alias("boundary_percentage"),
        ratio(F.col("fours") + F.col("sixes"), F.col("innings")).alias("avg_boundaries_per_innings"),
        "total_runs",
    )


def batting_vs_teams(d: DataFrame, min_innings: int = 3) -> DataFrame:
    """Average and strike rate of each batter against each bowling side."""
    inn = batter_innings(d, ("bowling_team",))
    agg = inn.groupBy("batsman", F.col("bowling_team").alias("opposition")).agg(
        F.avg("runs").alias("avg_runs"),
        F.sum("runs").alias("runs"),
        F.sum("faced").alias("balls"),
        F.count(F.lit(1)).alias("innings"),
    ).where(F.col("innings") >= min_innings)
    return agg.select(
        "batsman", "opposition", "avg_runs",
        ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
        "innings",
    )


def opening_stands(d: DataFrame) -> DataFrame:
    """One row per innings: the opening pair and their stand.

    ``ball_index = (over - 1) * 6 + ball``; the first row by
    (ball_index, over, ball) names the pair; the stand is ``total_runs`` up
    to and including the first wicket's index (the whole innings if none).
    Both facts are per-innings aggregates joined back to the balls, so an
    innings with an outsized number of rows is reduced map-side and its
    join partition can be split by adaptive execution.
    """
    idx = d.withColumn("ball_index", (F.col("over") - 1) * 6 + F.col("ball"))
    lo, hi = sorted_pair("batsman", "non_striker")
    heads = idx.groupBy("match_id", "inning").agg(
        F.min(F.when(any_wicket(), F.col("ball_index"))).alias("first_wicket"),
        F.min_by(
            F.struct(lo.alias("batter1"), hi.alias("batter2")),
            F.struct("ball_index", "over", "ball", "batsman", "non_striker"),
        ).alias("pair"),
    )
    upto = idx.select("match_id", "inning", "ball_index", "total_runs").join(
        heads.select("match_id", "inning", "first_wicket"), ["match_id", "inning"]
    ).where(F.col("first_wicket").isNull() | (F.col("ball_index") <= F.col("first_wicket")))
    stands = upto.groupBy("match_id", "inning").agg(F.sum("total_runs").alias("stand"))
    out = heads.join(stands, ["match_id", "inning"], "left")
    return out.select(
        "match_id", "inning", "pair.batter1", "pair.batter2",
        F.coalesce(F.col("stand"), F.lit(0)).cast("bigint").alias("stand"),
    )


def opening_partnerships(d: DataFrame, min_innings: int = 10) -> DataFrame:
    """Opening pairs by how often their stand reaches fifty."""
    stands = opening_stands(d)
    agg = stands.groupBy("batter1", "batter2").agg(
        F.count(F.lit(1)).alias("innings_together"),
        F.avg("stand").alias("avg_partnership_runs"),
        count_if(F.col("stand") >= 50).alias("fifties"),
    ).where(F.col("innings_together") >= min_innings)
    return agg.select(
        "batter1", "batter2", "innings_together", "avg_partnership_runs",
        ratio(F.col("fifties"), F.col("innings_together"), 100.0).alias("fifty_plus_pct"),
    )


def early_wicket_impact(d: DataFrame) -> DataFrame:
    """Average innings total by the over of the first wicket: 1-3, 4-6, 7+, none."""
    per = d.groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("final_score"),
        F.min(F.when(any_wicket(), F.col("over"))).alias("wicket_over"),
    )
    per = per.withColumn(
        "first_wicket_over", F.min("wicket_over").over(Window.partitionBy("match_id", "inning"))
    )
    bucket = (
        F.when(F.col("first_wicket_over").isNull(), "No Wicket")
        .when(F.col("first_wicket_over") <= 3, "1-3")
        .when(F.col("first_wicket_over") <= 6, "4-6")
        .otherwise("7+")
    )
    return per.groupBy(bucket.alias("wicket_bucket")).agg(
        F.avg("final_score").alias("avg_final_score"), F.count(F.lit(1)).alias("innings")
    )


def first_wicket_phase_impact(d: DataFrame) -> DataFrame:
    """Average innings total by the phase of the first wicket (none counts as over 20)."""
    per = d.groupBy("match_id", "inning").agg(
        F.sum("total_runs").alias("final_score"),
        F.coalesce(F.min(F.when(any_wicket(), F.col("over"))), F.lit(20)).alias("fw"),
    )
    bucket = (
        F.when(F.col("fw").between(1, 6), "early").when(F.col("fw").between(7, 15), "middle").otherwise("late")
    )
    return per.groupBy(bucket.alias("wicket_bucket")).agg(
        F.avg("final_score").alias("avg_final_score"), F.count(F.lit(1)).alias("innings")
    )


def after_dot_streaks(d: DataFrame, min_sequences: int = 10) -> DataFrame:
    """Runs from the scoring shot after two dot balls plus the next two balls.

    Over a batter's legal balls in an innings, in (over, ball) order.
    Precondition: (over, ball) is unique within an innings.

    Exact copies of a record are counted first (one row with count ``n``),
    so the window holds one row per distinct delivery; the previous and next
    balls are read through the counts (a record seen twice is both of the two
    balls before the next one).
    """
    part = ["match_id", "inning", "batsman"]
    order = ["over", "ball", "received_at", "batsman_runs"]
    rows = d.where(legal()).groupBy(*part, *order).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*part).orderBy(*order)
    r, n = F.col("batsman_runs"), F.col("n")
    lag1, lag1_n, lag2 = F.lag(r, 1).over(w), F.lag(n, 1).over(w), F.lag(r, 2).over(w)
    lead1, lead1_n, lead2 = F.lead(r, 1).over(w), F.lead(n, 1).over(w), F.lead(r, 2).over(w)
    prev2 = F.when(lag1_n >= 2, lag1).otherwise(lag2)
    next1 = F.when(n >= 2, r).otherwise(lead1)
    next2 = F.when(n >= 3, r).when(n == 2, lead1).otherwise(F.when(lead1_n >= 2, lead1).otherwise(lead2))
    seq = rows.select(
        "batsman", r.alias("r0"), lag1.alias("p1"), prev2.alias("p2"), next1.alias("n1"), next2.alias("n2")
    ).where((F.col("r0") > 0) & (F.col("p1") == 0) & (F.col("p2") == 0))
    value = F.col("r0") + F.coalesce(F.col("n1"), F.lit(0)) + F.coalesce(F.col("n2"), F.lit(0))
    agg = seq.groupBy("batsman").agg(
        F.count(F.lit(1)).alias("sequences"), F.avg(value).alias("avg_runs_next_3_balls")
    )
    return agg.where(F.col("sequences") >= min_sequences)


def score_brackets(d: DataFrame, min_innings: int = 30) -> DataFrame:
    """Share of a batter's innings in 0-10, 11-30, 31-50, 51-99 and 100+."""
    inn = batter_innings(d)
    runs = F.col("runs")
    brackets = (
        ("pct_0_10", runs <= 10), ("pct_11_30", runs.between(11, 30)), ("pct_31_50", runs.between(31, 50)),
        ("pct_50_99", runs.between(51, 99)), ("pct_100_plus", runs >= 100),
    )
    agg = inn.groupBy("batsman").agg(
        F.count(F.lit(1)).alias("innings"), *(count_if(c).alias(n) for n, c in brackets)
    ).where(F.col("innings") >= min_innings)
    return agg.select(
        "batsman", "innings", *(ratio(F.col(n), F.col("innings"), 100.0).alias(n) for n, _ in brackets)
    )


def _class_shares(total_col: str) -> list:
    return [
        ratio(F.col(f"n_{c}"), F.col(total_col), 100.0).alias(f"{c.replace(' ', '_')}_pct")
        for c in DISMISSAL_CLASSES
    ]


def dismissal_breakdown(d: DataFrame, top: int = 30) -> DataFrame:
    """How the leading run scorers get out, as shares of their dismissals.

    One pass: each ball counts once for its striker's runs and once for the
    dismissed player's class of dismissal; the top-k is taken over batters
    who were on strike, on the aggregated table.
    """
    roles = F.array(
        F.struct(F.col("batsman").alias("player"), F.col("batsman_runs").alias("runs"),
                 F.lit(True).alias("on_strike"), F.lit(None).cast("string").alias("cls")),
        F.struct(F.col("player_dismissed").alias("player"), F.lit(0).alias("runs"),
                 F.lit(False).alias("on_strike"), dismissal_class().alias("cls")),
    )
    x = d.select(F.inline(roles)).where(F.col("player").isNotNull())
    per = x.groupBy(F.col("player").alias("batsman")).agg(
        F.sum("runs").alias("total_runs"),
        count_if(F.col("on_strike")).alias("strike_rows"),
        count_if(F.col("cls").isNotNull()).alias("dismissals"),
        *(count_if(F.col("cls") == c).alias(f"n_{c}") for c in DISMISSAL_CLASSES),
    )
    leaders = top_k(per.where(F.col("strike_rows") > 0), "batsman", "total_runs", top)
    return leaders.where(F.col("dismissals") > 0).select("batsman", *_class_shares("dismissals"), "dismissals")


def runs_by_season(d: DataFrame, player: str | None = None) -> DataFrame:
    """Runs of every batter in every season they batted."""
    rows = _only(d.where(F.col("season").isNotNull()), "batsman", player)
    return rows.groupBy("batsman", "season").agg(F.sum("batsman_runs").alias("runs"))


def career_trajectory(d: DataFrame, player: str | None = None) -> DataFrame:
    """Season-by-season record: runs, legal balls, innings, outs, average, strike rate.

    Innings and dismissals come from one pass over the balls.
    """
    rows = d.where(F.col("season").isNotNull())
    if player is not None:
        rows = rows.where((F.col("batsman") == player) | (F.col("player_dismissed") == player))
    groups = batter_rows(rows, ("season",))
    if player is not None:
        groups = groups.where(F.col("batsman") == player)
    innings = F.col("strike_rows") > 0
    per = groups.groupBy("batsman", "season").agg(
        F.sum("runs").alias("runs"), F.sum("legal").alias("balls"), count_if(innings).alias("innings"),
        F.sum("outs").alias("outs"),
    ).where(F.col("innings") > 0)
    return per.select(
        "batsman", "season", "runs", "balls", "innings", "outs",
        ratio(F.col("runs"), F.col("outs")).alias("average"),
        ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
    )


def career_year_curve(d: DataFrame) -> DataFrame:
    """Pool batters by their 1st, 2nd, ... played season."""
    inn = batter_innings(d.where(F.col("season").isNotNull()), ("season",))
    per = inn.groupBy("batsman", "season").agg(
        F.sum("runs").alias("runs"), F.sum("legal").alias("balls"), F.count(F.lit(1)).alias("innings")
    )
    per = per.withColumn(
        "career_year", F.row_number().over(Window.partitionBy("batsman").orderBy("season")).cast("int")
    )
    agg = per.groupBy("career_year").agg(
        F.avg("runs").alias("avg_runs"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum("innings").alias("innings"),
    )
    return agg.select(
        "career_year", "avg_runs", ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"), "innings"
    )


def top_batters(d: DataFrame, top: int) -> DataFrame:
    return top_k(d.groupBy("batsman").agg(F.sum("batsman_runs").alias("runs")), "batsman", "runs", top)


def top_bowlers(d: DataFrame, top: int, fold_case: bool = False) -> DataFrame:
    per = d.groupBy("bowler").agg(count_if(credited(fold_case)).alias("wickets"))
    return top_k(per, "bowler", "wickets", top)


def matchup_strike_rates(d: DataFrame, top: int = 10) -> DataFrame:
    """Strike rate of each top run scorer against each top wicket-taker.

    Both top sets have at most ``top`` rows, so they are broadcast for the
    semi joins that cut the balls down before the aggregation.
    """
    rows = d.join(F.broadcast(top_batters(d, top).select("batsman")), "batsman", "left_semi")
    rows = rows.join(F.broadcast(top_bowlers(d, top).select("bowler")), "bowler", "left_semi")
    agg = rows.groupBy("batsman", "bowler").agg(
        F.sum("batsman_runs").alias("runs"), count_if(faced()).alias("balls")
    )
    return agg.select("batsman", "bowler", "runs", "balls",
                      ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"))


def main_team(d: DataFrame) -> DataFrame:
    """Per batter: career runs and the batting side they scored most for."""
    per = d.groupBy("batsman", "batting_team").agg(F.sum("batsman_runs").alias("runs"))
    return per.groupBy("batsman").agg(
        F.sum("runs").alias("total_runs"),
        F.min_by(F.col("batting_team"), F.struct(-F.col("runs"), F.col("batting_team"))).alias("team"),
    )


def top_run_scorers(d: DataFrame, top: int = 15) -> DataFrame:
    """Career run leaders with the side they scored most for."""
    return top_k(main_team(d), "batsman", "total_runs", top).select("batsman", "total_runs", "team")


def _phase_grid(keys: DataFrame, *key: str) -> DataFrame:
    """Every key crossed with the three phase labels (a literal array, no join)."""
    return keys.select(*key, F.explode(F.array(*(F.lit(p[0]) for p in PHASES))).alias("phase"))


def phase_strike_rate_matrix(d: DataFrame, top: int = 20, player: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Strike rate per phase for the batters who faced most balls (long form)."""
    keys = [*by, "batsman"]
    faced_per = d.groupBy(*keys).agg(count_if(faced()).alias("balls"))
    chosen = _only(faced_per, "batsman", player) if player else top_k(faced_per, "batsman", "balls", top, by)
    rows = d.where(phase().isNotNull()).join(F.broadcast(chosen.select(*keys)), keys, "left_semi")
    per = rows.groupBy(*keys, phase().alias("phase")).agg(
        F.sum("batsman_runs").alias("runs"), count_if(faced()).alias("balls")
    )
    grid = _phase_grid(chosen, *keys).join(per, [*keys, "phase"], "left")
    return grid.select(
        *keys, "phase",
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("balls"), F.lit(0)).cast("bigint").alias("balls"),
        ratio(F.col("runs"), F.col("balls"), 100.0, zero=0.0).alias("strike_rate"),
    )


def consistency_profile(d: DataFrame, min_innings: int = 50) -> DataFrame:
    """Consistency with the sample deviation, main side, and a top-ten flag."""
    inn = batter_innings(d)
    agg = inn.groupBy("batsman").agg(
        F.avg("runs").alias("avg_runs"),
        F.stddev_samp("runs").alias("std_runs"),
        F.count(F.lit(1)).alias("innings"),
    ).where(F.col("innings") >= min_innings)
    agg = agg.withColumn("consistency_index", ratio(F.col("avg_runs"), F.col("std_runs")))
    agg = agg.join(main_team(d).select("batsman", F.col("team").alias("batting_team")), "batsman", "left")
    best = top_k(agg.where(F.col("consistency_index").isNotNull()), "batsman", "consistency_index", 10)
    flagged = agg.join(F.broadcast(best.select("batsman", F.lit(True).alias("top10"))), "batsman", "left")
    return flagged.select(
        "batsman", "avg_runs", "std_runs", "innings", "consistency_index", "batting_team",
        F.coalesce(F.col("top10"), F.lit(False)).alias("top10"),
    )


def batter_card(d: DataFrame, player: str | None = None) -> DataFrame:
    """Matches, runs, average, strike rate, fifties and hundreds; 0 on a zero denominator.

    Innings and dismissals come from one pass over the balls.
    """
    rows = d if player is None else d.where((F.col("batsman") == player) | (F.col("player_dismissed") == player))
    groups = batter_rows(rows)
    if player is not None:
        groups = groups.where(F.col("batsman") == player)
    innings = F.col("strike_rows") > 0
    agg = groups.groupBy("batsman").agg(
        F.count_distinct(F.when(innings, F.col("match_id"))).alias("matches"),
        F.sum("runs").alias("runs"),
        F.sum("faced").alias("balls"),
        count_if(innings & F.col("runs").between(50, 99)).alias("fifties"),
        count_if(innings & (F.col("runs") >= 100)).alias("hundreds"),
        F.sum("outs").alias("outs"),
        count_if(innings).alias("innings"),
    ).where(F.col("innings") > 0)
    return agg.select(
        "batsman", "matches", "runs",
        ratio(F.col("runs"), F.col("outs"), zero=0.0).alias("average"),
        ratio(F.col("runs"), F.col("balls"), 100.0, zero=0.0).alias("strike_rate"),
        "fifties", "hundreds",
    )


def innings_histogram(d: DataFrame, bins: int = 25, player: str | None = None) -> DataFrame:
    """Equal-width histogram of each batter's innings scores over their own range."""
    inn = batter_innings(_only(d, "batsman", player)).select("batsman", "runs")
    rng = inn.groupBy("batsman").agg(F.min("runs").alias("lo"), F.max("runs").alias("hi"))
    x = inn.join(rng, "batsman")
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    x = x.withColumn("width", width)
    raw_bin = F.floor((F.col("runs") - F.col("lo")).cast("double") / F.col("width"))
    x = x.withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int"),
    )
    agg = x.groupBy("batsman", "bin", "lo", "width").agg(F.count(F.lit(1)).alias("innings"))
    start = F.col("lo") + F.col("bin") * F.col("width")
    return agg.select(
        "batsman", "bin", start.alias("bin_start"), (start + F.col("width")).alias("bin_end"), "innings"
    )


def batting_summary(d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One wide record per batter; every ratio is NULL on a zero denominator.

    Innings and dismissals come from one pass over the balls.
    """
    groups = batter_rows(d, by)
    innings = F.col("strike_rows") > 0
    inn_runs = F.when(innings, F.col("runs"))
    agg = groups.groupBy(*by, "batsman").agg(
        F.count_distinct(F.when(innings, F.col("match_id"))).alias("matches"),
        F.sum("runs").alias("runs"),
        F.sum("legal").alias("balls"),
        F.sum("boundary_runs").alias("boundary_runs"),
        count_if(innings).alias("innings"),
        F.avg(inn_runs).alias("avg_runs"),
        F.stddev_samp(inn_runs).alias("std_runs"),
        count_if(innings & F.col("runs").between(50, 99)).alias("fifties"),
        count_if(innings & (F.col("runs") >= 100)).alias("hundreds"),
        F.sum("outs").alias("outs"),
        *(F.sum(f"{p}_{kind}").alias(f"{p}_{kind}") for p in ("pp", "mid", "death") for kind in ("runs", "legal")),
    ).where(F.col("innings") > 0)
    return agg.select(
        *by, "batsman", "matches", "runs", "balls", "boundary_runs", "innings", "avg_runs", "std_runs",
        "fifties", "hundreds", "outs",
        ratio(F.col("pp_runs"), F.col("pp_legal"), 100.0).alias("powerplay_sr"),
        ratio(F.col("mid_runs"), F.col("mid_legal"), 100.0).alias("middle_sr"),
        ratio(F.col("death_runs"), F.col("death_legal"), 100.0).alias("death_sr"),
        ratio(F.col("runs"), F.col("outs")).alias("average"),
        ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
        ratio(F.col("boundary_runs"), F.col("runs"), 100.0).alias("boundary_pct"),
        ratio(F.col("avg_runs"), F.col("std_runs")).alias("consistency"),
    )


RADAR_METRICS = ("average", "strike_rate", "boundary_pct", "consistency", "powerplay_sr", "death_sr")


def player_radar(d: DataFrame, players: list[str] | None = None, min_innings: int = 30) -> DataFrame:
    """Six skills per batter scaled 0-100 against batters with ``min_innings``.

    The per-metric ranges form a six-row table that is broadcast.
    """
    summary = batting_summary(d)
    long = summary.select("batsman", "innings", *RADAR_METRICS).unpivot(
        ["batsman", "innings"], list(RADAR_METRICS), "metric", "raw"
    )
    ranges = (
        long.where((F.col("innings") >= min_innings) & F.col("raw").isNotNull())
        .groupBy("metric").agg(F.min("raw").alias("lo"), F.max("raw").alias("hi"))
    )
    x = long.join(F.broadcast(ranges), "metric", "left")
    if players is not None:
        x = x.where(F.col("batsman").isin(*players))
    scaled = F.when(
        F.col("raw").isNull() | F.col("lo").isNull() | (F.col("hi") == F.col("lo")), F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.col("raw") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return x.select("batsman", "metric", scaled.alias("value"))


def player_head_to_head(d: DataFrame, player_a: str, player_b: str) -> DataFrame:
    """Over matches where both batted: who outscored whom."""
    per = (
        d.where(F.col("batsman").isin(player_a, player_b))
        .groupBy("match_id")
        .agg(
            sum_if(F.col("batsman") == player_a, F.col("batsman_runs")).alias("a_runs"),
            sum_if(F.col("batsman") == player_b, F.col("batsman_runs")).alias("b_runs"),
            count_if(F.col("batsman") == player_a).alias("a_rows"),
            count_if(F.col("batsman") == player_b).alias("b_rows"),
        )
        .where((F.col("a_rows") > 0) & (F.col("b_rows") > 0))
    )
    agg = per.agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("a_runs") > F.col("b_runs")).alias("player_a_better"),
        count_if(F.col("a_runs") < F.col("b_runs")).alias("player_b_better"),
        count_if(F.col("a_runs") == F.col("b_runs")).alias("ties"),
    ).where(F.col("matches") > 0)
    return agg.select(
        F.lit(player_a).alias("player_a"), F.lit(player_b).alias("player_b"),
        "matches", "player_a_better", "player_b_better", "ties",
    )


def top_partnerships(d: DataFrame, top: int = 20, by: tuple[str, ...] = ()) -> DataFrame:
    """Most productive pairs by runs off the bat while together (unordered pair)."""
    lo, hi = sorted_pair("batsman", "non_striker")
    agg = d.groupBy(*by, lo.alias("batter1"), hi.alias("batter2")).agg(
        F.sum("batsman_runs").alias("runs"), count_if(faced()).alias("balls")
    )
    best = top_k(agg, ("batter1", "batter2"), "runs", top, by)
    return best.select(*by, "batter1", "batter2", "runs", "balls",
                       ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"))
