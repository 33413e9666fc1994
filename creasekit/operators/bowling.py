"""Bowling analyses over the enriched deliveries table.

Wickets are *credited* (not run outs, retirements or obstruction) or *any*.
The exclusion list is compared exactly in the SQL-style reports and
case-insensitively in the dashboard-style ones; each function says which.
``by`` names columns, such as the season, for whose every value the report is
made on its own, top lists and thresholds included; they come first in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import (
    DISMISSAL_CLASSES, PHASES, any_wicket, conceded, count_if, credited, dismissal_class, dot,
    in_phase, legal, phase, ratio, sum_if,
)
from creasekit.operators.batting import _phase_grid, top_batters, top_bowlers
from creasekit.operators.grains import top_k


def _only(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def season_top_wicket_taker(d: DataFrame) -> DataFrame:
    """Most credited wickets (exact list) each season; a NULL season is one group."""
    per = d.groupBy("season", "bowler").agg(count_if(credited()).alias("wickets"))
    best = per.groupBy("season").agg(
        F.min_by(F.struct("bowler", "wickets"), F.struct(-F.col("wickets"), F.col("bowler"))).alias("b")
    )
    return best.select("season", "b.bowler", "b.wickets")


def economy_by_phase(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Economy in powerplay, middle and death overs."""
    cols = [
        ratio(sum_if(in_phase(p[0]), conceded()), count_if(in_phase(p[0]) & legal()), 6.0).alias(name)
        for p, name in zip(PHASES, ("powerplay_economy", "middle_economy", "death_economy"))
    ]
    agg = d.groupBy("bowler").agg(*cols, count_if(legal()).alias("balls"))
    return agg.where(F.col("balls") >= min_balls)


def dot_ball_percentage(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Dots per 100 legal balls, with economy and credited wickets."""
    agg = d.groupBy("bowler").agg(
        count_if(dot()).alias("dots"),
        F.sum(conceded()).alias("runs"),
        count_if(credited()).alias("wickets"),
        count_if(legal()).alias("balls"),
    ).where(F.col("balls") >= min_balls)
    return agg.select(
        "bowler",
        ratio(F.col("dots"), F.col("balls"), 100.0).alias("dot_ball_pct"),
        ratio(F.col("runs"), F.col("balls"), 6.0).alias("economy"),
        "wickets", "balls",
    )


def death_specialists(d: DataFrame, min_overs: float = 20, by: tuple[str, ...] = ()) -> DataFrame:
    """Bowlers in overs 16-20 by economy, with credited wickets and dot share."""
    rows = d.where(F.col("over").between(16, 20))
    agg = rows.groupBy(*by, "bowler").agg(
        count_if(legal()).alias("balls"),
        F.sum(conceded()).alias("runs"),
        count_if(credited()).alias("wickets"),
        count_if(dot()).alias("dots"),
    ).withColumn("overs", F.col("balls") / F.lit(6.0))
    agg = agg.where(F.col("overs") >= min_overs)
    return agg.select(
        *by, "bowler",
        ratio(F.col("runs"), F.col("balls"), 6.0).alias("death_economy"),
        "wickets",
        ratio(F.col("dots"), F.col("balls"), 100.0).alias("dot_ball_pct"),
        ratio(F.col("runs"), F.col("overs")).alias("avg_runs_per_over"),
        "overs",
    )


def death_bowling_chart(d: DataFrame, min_overs: float = 20, marks: int = 10) -> DataFrame:
    """Economy in overs 16-20 against wickets of any kind, with the ``marks`` most economical bowlers marked."""
    bowlers = d.where(F.col("over").between(16, 20)).groupBy("bowler").agg(
        count_if(legal()).alias("balls"), F.sum(conceded()).alias("runs"),
        count_if(F.col("is_wicket") == 1).alias("wickets"), count_if(dot()).alias("dots"))
    chart = bowlers.where(F.col("balls") >= 6 * min_overs).select(
        "bowler", (F.col("balls") / 6.0).alias("overs"), ratio(F.col("runs"), F.col("balls"), 6.0).alias("economy"),
        "wickets", ratio(F.col("dots"), F.col("balls"), 100.0).alias("dot_ball_pct"))
    best = chart.orderBy("economy", F.col("wickets").desc(), "bowler").limit(marks).select(F.col("bowler").alias("best"))
    marked = chart.join(F.broadcast(best.withColumn("marked", F.lit(True))), F.col("bowler").eqNullSafe(F.col("best")), "left")
    return marked.select(*chart.columns, F.coalesce("marked", F.lit(False)).alias("marked"))


def bowling_vs_hand(d: DataFrame, min_balls: int = 100) -> DataFrame:
    """Economy and credited wickets against left- and right-handed batters.

    Yields an empty result when the feed has no ``batsman_hand`` column.
    """
    if "batsman_hand" not in d.columns:
        return d.sparkSession.createDataFrame(
            [], "bowler string, hand string, economy double, wickets bigint, balls bigint"
        )
    rows = d.where(F.col("batsman_hand").isNotNull())
    agg = rows.groupBy("bowler", F.col("batsman_hand").alias("hand")).agg(
        F.sum(conceded()).alias("runs"),
        count_if(credited()).alias("wickets"),
        count_if(legal()).alias("balls"),
    ).where(F.col("balls") >= min_balls)
    return agg.select("bowler", "hand", ratio(F.col("runs"), F.col("balls"), 6.0).alias("economy"), "wickets", "balls")


def _copy_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse exact copies of a record into one row with their count ``n``.

    Re-sent records repeat a delivery exactly; counting them in a hash
    aggregation (reduced map-side) keeps every later window as small as the
    number of distinct deliveries, however many copies the feed holds.
    """
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def pressure_before_wickets(d: DataFrame, min_wickets: int = 30) -> DataFrame:
    """Grouped dot pressure before credited wickets.

    Over a bowler's legal balls in an innings, a running count of scoring
    balls forms groups; at each wicket take the whole group size of the
    previous ball if that ball was a dot, else 0 (runs 1,0,0,W,0 give 5).
    Precondition: (over, ball) unique per innings.

    Copies of a record are counted, not repeated: a scoring record seen
    ``n`` times opens ``n`` groups of which only the last takes the dots
    that follow, and a wicket seen ``n`` times has its own earlier copies
    as the previous ball of the later ones.
    """
    part = ["match_id", "inning", "bowler"]
    order = ["over", "ball", "received_at", "total_runs", "wk"]
    rows = _copy_runs(d.where(legal()).withColumn("wk", credited()), [*part, *order])
    scoring = F.col("total_runs") != 0
    w = Window.partitionBy(*part).orderBy(*order)
    rows = rows.withColumn(
        "grp", F.sum(F.when(scoring, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    dots_in_group = F.sum(F.when(scoring, F.lit(0)).otherwise(F.col("n"))).over(Window.partitionBy(*part, "grp"))
    group_size = dots_in_group + F.when(F.col("grp") > 0, 1).otherwise(0)
    rows = rows.withColumn("streak", F.when(scoring, F.lit(0)).otherwise(group_size))
    rows = rows.withColumn("prev", F.coalesce(F.lag("streak", 1).over(w), F.lit(0)))
    own = F.when(scoring, F.lit(0)).otherwise((F.col("n") - 1) * F.col("streak"))
    agg = rows.where(F.col("wk")).groupBy("bowler").agg(
        F.sum(F.col("prev") + own).alias("_total"), F.sum("n").alias("wickets")
    ).where(F.col("wickets") >= min_wickets)
    return agg.select("bowler", (F.col("_total") / F.col("wickets")).alias("avg_dots_before_wicket"), "wickets")


def bowling_discipline(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Share of all deliveries that are wides or no-balls."""
    agg = d.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("total_balls"),
        count_if(F.col("wide_runs") > 0).alias("wide_balls"),
        count_if(F.col("noball_runs") > 0).alias("noballs"),
    ).where(F.col("total_balls") >= min_balls)
    return agg.select(
        "bowler",
        ratio(F.col("wide_balls") + F.col("noballs"), F.col("total_balls"), 100.0).alias("discipline_score"),
        "total_balls", "wide_balls", "noballs",
    )


def wickets_by_over(d: DataFrame) -> DataFrame:
    """Credited wickets (exact list) per bowler and over number."""
    return d.where(credited()).groupBy("bowler", F.col("over").alias("over_number")).agg(
        F.count(F.lit(1)).alias("wickets")
    )


def most_expensive_overs(d: DataFrame, top: int = 30) -> DataFrame:
    """Costliest single overs, with the striker who took most runs in each."""
    key = ["match_id", "inning", "over", "bowler"]
    per_batter = d.groupBy(*key, "batsman").agg(
        F.sum(conceded()).alias("conceded"), F.sum("batsman_runs").alias("bat_runs")
    )
    per_over = per_batter.groupBy(*key).agg(
        F.sum("conceded").alias("runs_conceded"),
        F.min_by(F.col("batsman"), F.struct(-F.col("bat_runs"), F.col("batsman"))).alias("batsman"),
    )
    best = per_over.orderBy(F.col("runs_conceded").desc(), *(F.col(k).asc() for k in key)).limit(top)
    return best.select(*key, "batsman", "runs_conceded")


def powerplay_vs_death(d: DataFrame, min_overs: float = 20) -> DataFrame:
    """Bowlers with enough overs in both powerplay and death, compared."""
    pp, death = in_phase("Powerplay"), in_phase("Death")
    agg = d.groupBy("bowler").agg(
        count_if(pp & legal()).alias("pp_balls"),
        sum_if(pp, conceded()).alias("pp_runs"),
        count_if(pp & credited()).alias("powerplay_wickets"),
        count_if(death & legal()).alias("death_balls"),
        sum_if(death, conceded()).alias("death_runs"),
        count_if(death & credited()).alias("death_wickets"),
    )
    agg = agg.withColumns({
        "powerplay_overs": F.col("pp_balls") / F.lit(6.0),
        "death_overs": F.col("death_balls") / F.lit(6.0),
    }).where((F.col("powerplay_overs") >= min_overs) & (F.col("death_overs") >= min_overs))
    return agg.select(
        "bowler",
        ratio(F.col("pp_runs"), F.col("pp_balls"), 6.0).alias("powerplay_economy"),
        ratio(F.col("death_runs"), F.col("death_balls"), 6.0).alias("death_economy"),
        "powerplay_wickets", "death_wickets", "powerplay_overs", "death_overs",
    )


def wicket_type_counts(d: DataFrame, bowler: str | None = None) -> DataFrame:
    """Wickets per bowler and raw dismissal kind (case kept)."""
    rows = _only(d.where(any_wicket() & F.col("dismissal_kind").isNotNull()), "bowler", bowler)
    return rows.groupBy("bowler", "dismissal_kind").agg(F.count(F.lit(1)).alias("wickets"))


def economy_pressure_index(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Economy discounted by dot share: ``economy * (1 - dot_ball_pct / 100)``."""
    agg = d.groupBy("bowler").agg(
        F.sum(conceded()).cast("bigint").alias("runs_conceded"),
        count_if(legal()).alias("legal_balls"),
        count_if(dot()).alias("dot_balls"),
    ).where(F.col("legal_balls") >= min_balls)
    agg = agg.withColumns({
        "economy": ratio(F.col("runs_conceded"), F.col("legal_balls"), 6.0),
        "dot_ball_pct": ratio(F.col("dot_balls"), F.col("legal_balls"), 100.0),
    })
    return agg.withColumn(
        "economy_pressure_index", F.col("economy") * (F.lit(1.0) - F.col("dot_ball_pct") / F.lit(100.0))
    )


def matchup_economy(d: DataFrame, top: int = 15) -> DataFrame:
    """Top run scorers against top wicket-takers (case-insensitive list)."""
    rows = d.join(F.broadcast(top_batters(d, top).select("batsman")), "batsman", "left_semi")
    rows = rows.join(F.broadcast(top_bowlers(d, top, fold_case=True).select("bowler")), "bowler", "left_semi")
    agg = rows.groupBy("batsman", "bowler").agg(
        count_if(legal()).alias("balls"),
        F.sum("batsman_runs").alias("runs"),
        count_if(credited(fold_case=True) & (F.col("player_dismissed") == F.col("batsman"))).alias("dismissals"),
    )
    return agg.select("batsman", "bowler", "balls", "runs", "dismissals",
                      ratio(F.col("runs"), F.col("balls"), 6.0).alias("economy"))


def dot_streak_before_wicket(d: DataFrame, min_balls: int = 200, min_wickets: int = 30) -> DataFrame:
    """True run of consecutive dots just before each credited wicket.

    ``streak = pos - 1 - (position of the last scoring ball before it, or 0)``
    over the bowler's legal balls in an innings; a run-less wicket ball counts
    as a dot. Runs 1,0,0,W,0 give 2.

    Copies of a record are counted, not repeated: positions advance by each
    record's copy count, and a run-less wicket seen ``n`` times contributes
    ``S, S+1, ..., S+n-1`` (its own earlier copies are dots before it).
    """
    part = ["match_id", "inning", "bowler"]
    order = ["over", "ball", "received_at", "total_runs", "wk"]
    rows = _copy_runs(d.where(legal()).withColumn("wk", credited(fold_case=True)), [*part, *order])
    w = Window.partitionBy(*part).orderBy(*order)
    rows = rows.withColumn("end_pos", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_scoring = F.max(F.when(F.col("total_runs") != 0, F.col("end_pos"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("end_pos") - F.col("n") + 1
    rows = rows.withColumn("streak", start - 1 - F.coalesce(last_scoring, F.lit(0)))
    n = F.col("n")
    copies_total = F.when(
        F.col("total_runs") == 0, n * F.col("streak") + n * (n - 1) / 2
    ).otherwise(F.col("streak"))
    agg = rows.groupBy("bowler").agg(
        F.sum(F.when(F.col("wk"), n).otherwise(0)).alias("wickets"),
        F.sum(F.when(F.col("wk"), copies_total)).alias("_total"),
        F.sum(n).alias("balls"),
        F.sum(F.when(dot(), n).otherwise(0)).alias("dots"),
    ).where((F.col("balls") >= min_balls) & (F.col("wickets") >= min_wickets))
    return agg.select(
        "bowler", (F.col("_total") / F.col("wickets")).alias("avg_dots_before_wicket"), "wickets",
        ratio(F.col("dots"), F.col("balls"), 100.0).alias("dot_ball_pct"), "balls",
    )


def wicket_timing_matrix(d: DataFrame, top: int = 20) -> DataFrame:
    """Top wicket-takers (case-insensitive list) by over 1-20, 0 where none."""
    best = top_bowlers(d, top, fold_case=True).select("bowler")
    per = (
        d.where(credited(fold_case=True))
        .join(F.broadcast(best), "bowler", "left_semi")
        .groupBy("bowler", "over").agg(F.count(F.lit(1)).alias("wickets"))
    )
    grid = best.select("bowler", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("over"))
    out = grid.join(per, ["bowler", "over"], "left")
    return out.select("bowler", F.col("over").cast("int").alias("over"),
                      F.coalesce(F.col("wickets"), F.lit(0)).cast("bigint").alias("wickets"))


def top_wicket_takers(d: DataFrame, top: int = 15) -> DataFrame:
    """Career credited wickets (exact list), the top ``top``."""
    return top_bowlers(d, top).select("bowler", "wickets")


def phase_economy_matrix(d: DataFrame, top: int = 20, bowler: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Economy per phase for the bowlers who bowled most legal balls (long form)."""
    keys = [*by, "bowler"]
    per_bowler = d.groupBy(*keys).agg(count_if(legal()).alias("balls"))
    chosen = _only(per_bowler, "bowler", bowler) if bowler else top_k(per_bowler, "bowler", "balls", top, by)
    rows = d.where(phase().isNotNull()).join(F.broadcast(chosen.select(*keys)), keys, "left_semi")
    per = rows.groupBy(*keys, phase().alias("phase")).agg(
        F.sum(conceded()).alias("runs"), count_if(legal()).alias("balls")
    )
    grid = _phase_grid(chosen, *keys).join(per, [*keys, "phase"], "left")
    return grid.select(
        *keys, "phase",
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("balls"), F.lit(0)).cast("bigint").alias("balls"),
        ratio(F.col("runs"), F.col("balls"), 6.0, zero=0.0).alias("economy"),
    )


def wicket_type_shares(d: DataFrame, top: int = 20) -> DataFrame:
    """For the top takers of any wicket, the share of each dismissal class."""
    rows = d.where(any_wicket()).withColumn("cls", dismissal_class())
    per = rows.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("wickets"),
        *(count_if(F.col("cls") == c).alias(c) for c in DISMISSAL_CLASSES),
    )
    best = top_k(per, "bowler", "wickets", top)
    long = best.select(
        "bowler", "wickets",
        F.explode(F.array(*(F.struct(F.lit(c).alias("dismissal_class"), F.col(f"`{c}`").alias("n"))
                            for c in DISMISSAL_CLASSES))).alias("x"),
    )
    return long.select("bowler", "x.dismissal_class",
                       ratio(F.col("x.n"), F.col("wickets"), 100.0, zero=0.0).alias("pct"))


def bowler_card(d: DataFrame, bowler: str | None = None) -> DataFrame:
    """Matches, any wickets, economy, average and strike rate; 0 on a zero denominator."""
    agg = _only(d, "bowler", bowler).groupBy("bowler").agg(
        F.count_distinct("match_id").alias("matches"),
        count_if(any_wicket()).alias("wickets"),
        count_if(legal()).alias("balls"),
        F.sum(conceded()).alias("runs"),
    )
    return agg.select(
        "bowler", "matches", "wickets",
        ratio(F.col("runs"), F.col("balls"), 6.0, zero=0.0).alias("economy"),
        ratio(F.col("runs"), F.col("wickets"), zero=0.0).alias("average"),
        ratio(F.col("balls"), F.col("wickets"), zero=0.0).alias("strike_rate"),
    )


def wickets_by_season(d: DataFrame, bowler: str | None = None) -> DataFrame:
    """Any-kind wickets of every bowler per season."""
    rows = _only(d.where(F.col("season").isNotNull()), "bowler", bowler)
    return rows.groupBy("bowler", "season").agg(F.sum("is_wicket").cast("bigint").alias("wickets"))


def bowling_summary(d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One wide record per bowler (case-insensitive credited wickets)."""
    agg = d.groupBy(*by, "bowler").agg(
        F.count_distinct("match_id").alias("matches"),
        count_if(legal()).alias("legal_balls"),
        F.sum(conceded()).cast("bigint").alias("runs_conceded"),
        count_if(credited(fold_case=True)).alias("wickets"),
        count_if(dot() & legal()).alias("dot_balls"),
    )
    return agg.select(
        *by, "bowler", "matches", "legal_balls", "runs_conceded", "wickets", "dot_balls",
        (F.col("legal_balls") / F.lit(6.0)).alias("overs"),
        ratio(F.col("runs_conceded"), F.col("legal_balls"), 6.0).alias("economy"),
        ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
        ratio(F.col("legal_balls"), F.col("wickets")).alias("strike_rate"),
        ratio(F.col("dot_balls"), F.col("legal_balls"), 100.0).alias("dot_ball_pct"),
    )
