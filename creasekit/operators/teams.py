"""Team, venue, toss and season analyses.

``m`` is the clean matches table and ``d`` the enriched balls. ``'No
Result'`` counts as a loss and stays in every denominator. ``by`` names
columns of both tables, such as the season, for whose every value the report
is made on its own; they come first in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasekit.functions.metrics import boundary_runs, count_if, credited, legal, ratio
from creasekit.operators.grains import batting_first, first_innings_totals, team_innings, team_rows

NO_RESULT = "No Result"


def _only(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def _rate(wins: str = "wins", matches: str = "matches"):
    return ratio(F.col(wins), F.col(matches), 100.0)


def toss_impact(m: DataFrame) -> DataFrame:
    """Win rate batting first versus chasing, at home-type and neutral grounds.

    Each match yields its two roles through one ``inline`` of a two-element
    array, so the table is scanned once.
    """
    bf = batting_first(m).withColumn(
        "venue_type", F.when(F.col("neutral_venue") == 1, "neutral").otherwise("home")
    )
    chaser = F.when(F.col("batting_first") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    roles = bf.select(
        "venue_type", "winner",
        F.inline(F.array(
            F.struct(F.col("batting_first").alias("team"), F.lit("bat_first").alias("role")),
            F.struct(chaser.alias("team"), F.lit("chase").alias("role")),
        )),
    )
    agg = roles.groupBy("team", "venue_type", "role").agg(
        F.count(F.lit(1)).alias("matches"), count_if(F.col("team") == F.col("winner")).alias("wins")
    )
    return agg.withColumn("win_rate", _rate())


def powerplay_innings(d: DataFrame) -> DataFrame:
    """Powerplay runs per (match_id, season, batting_team, inning) with the outcome."""
    pp = d.where(F.col("over").between(1, 6))
    per = pp.groupBy("match_id", "season", "batting_team", "inning", "match_winner").agg(
        F.sum("total_runs").alias("powerplay_runs")
    )
    return per.withColumn(
        "outcome", F.when(F.col("batting_team") == F.col("match_winner"), "win").otherwise("loss")
    )


def powerplay_vs_outcome(d: DataFrame) -> DataFrame:
    """Average powerplay runs of winning and losing innings, by season."""
    return powerplay_innings(d).groupBy("season", "outcome").agg(
        F.avg("powerplay_runs").alias("avg_powerplay_runs"), F.count(F.lit(1)).alias("innings")
    )


def powerplay_distribution(d: DataFrame) -> DataFrame:
    """Spread of powerplay runs in winning and losing innings, by season."""
    return powerplay_innings(d).groupBy("season", "outcome").agg(
        F.avg("powerplay_runs").alias("avg_powerplay_runs"),
        F.min("powerplay_runs").alias("min_powerplay_runs"),
        F.max("powerplay_runs").alias("max_powerplay_runs"),
        F.stddev_pop("powerplay_runs").alias("stddev_powerplay_runs"),
        F.count(F.lit(1)).alias("innings"),
    )


def venue_analysis(m: DataFrame, d: DataFrame, min_matches: int = 10) -> DataFrame:
    """Scoring and chasing profile of each ground.

    A winner that batted in two innings (a super over) joins twice and the
    match then counts twice, as the innings-level join implies.
    """
    totals = team_innings(d)
    first = totals.where(F.col("inning") == 1).select("match_id", F.col("total").alias("first_total"))
    second = totals.where(F.col("inning") == 2).select("match_id", F.col("batting_team").alias("second_team"))
    won = totals.select("match_id", F.col("batting_team").alias("winner"), F.col("total").alias("winning_total"))
    rows = (
        m.select("match_id", "venue", "winner")
        .join(first, "match_id", "left")
        .join(won, ["match_id", "winner"], "left")
        .join(second, "match_id", "left")
    )
    rows = rows.withColumn("chase_win", (F.col("second_team") == F.col("winner")).cast("int"))
    agg = rows.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("first_total").alias("avg_first_innings_score"),
        F.avg("winning_total").alias("avg_winning_score"),
        F.sum(F.coalesce(F.col("chase_win"), F.lit(0))).alias("chases_won"),
    ).where(F.col("matches") >= min_matches)
    return agg.select(
        "venue", "matches", "avg_first_innings_score", "avg_winning_score",
        _rate("chases_won").alias("chasing_success_rate"),
    )


def chase_overs(m: DataFrame, d: DataFrame) -> DataFrame:
    """Inning-2 runs per (match_id, over) with the running total and required rate.

    Only matches with a sheet and an inning 1. The running total is a
    window per match, a few dozen rows each.
    """
    target = first_innings_totals(d).withColumn("target", F.col("first") + 1)
    sides = d.where(F.col("inning") == 2).groupBy("match_id", "over", "batting_team").agg(F.sum("total_runs").alias("runs"))
    overs = sides.groupBy("match_id", "over").agg(F.sum("runs").alias("runs"), F.max("batting_team").alias("chasing_team"))
    w = Window.partitionBy("match_id").orderBy("over")
    overs = overs.withColumn("runs_scored", F.sum("runs").over(w))
    overs = overs.withColumn(
        "chasing_team", F.max("chasing_team").over(Window.partitionBy("match_id"))
    )
    x = overs.join(target, "match_id").join(m.select("match_id", "winner"), "match_id")
    rrr = F.when(F.col("over") != 20, (F.col("target") - F.col("runs_scored")) / (F.lit(20.0) - F.col("over")))
    return x.withColumn("required_run_rate", rrr)


def win_rate_by_required_rate(m: DataFrame, d: DataFrame) -> DataFrame:
    """How often the chasing side wins given the required rate after each over."""
    x = chase_overs(m, d)
    r = F.col("required_run_rate")
    bucket = (
        F.when(r < 6, "<6").when(r < 8, "6-8").when(r < 10, "8-10").when(r < 12, "10-12")
        .when(r < 14, "12-14").otherwise("14+")
    )
    agg = x.groupBy(bucket.alias("rr_bucket")).agg(
        F.count(F.lit(1)).alias("overs_observed"),
        count_if(F.col("winner") == F.col("chasing_team")).alias("wins"),
    )
    return agg.select("rr_bucket", "overs_observed", _rate("wins", "overs_observed").alias("win_rate"))


def season_team_performance(m: DataFrame, d: DataFrame) -> DataFrame:
    """Season record, scoring rate and wickets per side, with change since its previous season."""
    rec = team_rows(m).groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("win").cast("bigint").alias("wins")
    )
    bat = d.groupBy(F.col("batting_team").alias("team"), "season").agg(
        ratio(F.sum("total_runs"), count_if(legal()), 6.0).alias("runs_per_over")
    )
    bowl = d.groupBy(F.col("bowling_team").alias("team"), "season").agg(count_if(credited()).alias("wickets"))
    x = rec.join(bat, ["team", "season"], "left").join(bowl, ["team", "season"], "left")
    x = x.withColumns({
        "win_pct": _rate(),
        "wickets_per_match": ratio(F.col("wickets"), F.col("matches")),
    })
    w = Window.partitionBy("team").orderBy(F.col("season").asc_nulls_first())
    return x.select(
        "team", "season", "matches", "wins", "win_pct", "runs_per_over", "wickets_per_match",
        (F.col("win_pct") - F.lag("win_pct").over(w)).alias("win_pct_yoy"),
        (F.col("runs_per_over") - F.lag("runs_per_over").over(w)).alias("rpo_yoy"),
        (F.col("wickets_per_match") - F.lag("wickets_per_match").over(w)).alias("wickets_yoy"),
    )


TARGET_BUCKETS = (
    ("<140", None, 139), ("140-150", 140, 150), ("151-160", 151, 160), ("161-170", 161, 170),
    ("171-180", 171, 180), ("181-190", 181, 190), ("191-200", 191, 200),
)


def chase_success_by_target(m: DataFrame, d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Chase success rate by size of target (first-innings total + 1)."""
    keys = [*by, "match_id"]
    totals = team_innings(d, by)
    first = totals.where(F.col("inning") == 1).select(*keys, (F.col("total") + 1).alias("target"))
    second = totals.where(F.col("inning") == 2).select(*keys, F.col("batting_team").alias("chaser"))
    x = first.join(second, keys).join(m.select(*keys, "winner"), keys)
    t = F.col("target")
    bucket = None
    for label, lo, hi in TARGET_BUCKETS:
        cond = t <= hi
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise("200+")
    agg = x.groupBy(*by, bucket.alias("target_bucket")).agg(
        F.count(F.lit(1)).alias("matches"), count_if(F.col("winner") == F.col("chaser")).alias("wins")
    )
    return agg.select(*by, "target_bucket", "matches", _rate().alias("chase_success_rate"))


def toss_decision_trend(m: DataFrame) -> DataFrame:
    """Share of toss winners choosing to field, by season."""
    agg = m.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), count_if(F.lower(F.col("toss_decision")) == "field").alias("field")
    )
    return agg.select("season", "matches", _rate("field").alias("field_first_pct"))


def toss_trend_inflection(m: DataFrame) -> DataFrame:
    """Season-on-season change of the field-first share, flagging the largest rise.

    Seasons are a calendar-bounded handful of rows, so the ordered window
    over all of them runs on the already aggregated trend.
    """
    trend = toss_decision_trend(m).where(F.col("season").isNotNull())
    w = Window.orderBy("season")
    x = trend.withColumn("change", F.col("field_first_pct") - F.lag("field_first_pct").over(w))
    best = x.where(F.col("change").isNotNull()).orderBy(F.col("change").desc(), F.col("season").asc()).limit(1)
    x = x.join(F.broadcast(best.select("season", F.lit(True).alias("flag"))), "season", "left")
    return x.select("season", "field_first_pct", "change",
                    F.coalesce(F.col("flag"), F.lit(False)).alias("inflection"))


def run_rate_by_over(d: DataFrame) -> DataFrame:
    """Average runs per over number for sides that went on to win or lose."""
    per = d.groupBy("match_id", "season", "over", "batting_team", "match_winner").agg(F.sum("total_runs").alias("runs"))
    outcome = F.when(F.col("batting_team") == F.col("match_winner"), "win").otherwise("loss")
    return per.groupBy("over", outcome.alias("outcome")).agg(
        F.avg("runs").alias("avg_runs_per_over"), F.count(F.lit(1)).alias("overs")
    )


def season_standings(m: DataFrame) -> DataFrame:
    """Per (team, season): matches, wins and win_pct over team rows."""
    return team_rows(m).groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("win").cast("bigint").alias("wins")
    ).withColumn("win_pct", _rate())


def upsets(m: DataFrame) -> DataFrame:
    """Decided matches won by the side with the weaker season record."""
    st = season_standings(m).select("team", "season", "win_pct")
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    x = batting_first(m.where(F.col("winner") != NO_RESULT)).withColumn("loser", loser)
    x = x.join(st.select(F.col("team").alias("winner"), "season", F.col("win_pct").alias("winner_win_pct")),
               ["winner", "season"])
    x = x.join(st.select(F.col("team").alias("loser"), "season", F.col("win_pct").alias("loser_win_pct")),
               ["loser", "season"])
    x = x.where(F.col("winner_win_pct") < F.col("loser_win_pct"))
    return x.select(
        "match_id", "season", "team1", "team2", "winner", "winner_win_pct", "loser_win_pct", "venue",
        "toss_winner", "toss_decision", "batting_first", "result_margin",
    )


def team_head_to_head(m: DataFrame, team: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Record of every side against every other side, both directions."""
    rows = team_rows(m).where(F.col("team") != F.col("opponent"))
    rows = _only(rows, "team", team)
    agg = rows.groupBy(*by, F.col("team").alias("team_a"), F.col("opponent").alias("team_b")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("win").cast("bigint").alias("team_a_wins")
    )
    return agg.withColumn("team_a_win_pct", _rate("team_a_wins"))


def clutch_performance(m: DataFrame, d: DataFrame) -> DataFrame:
    """How chasing sides fare in overs 16+ with a required rate above ten (rates 0-1)."""
    first = first_innings_totals(d)
    chase = d.where(F.col("inning") == 2)
    overs = chase.groupBy("match_id", "batting_team", "over").agg(F.sum("total_runs").alias("runs"))
    w = Window.partitionBy("match_id", "batting_team").orderBy("over")
    overs = overs.withColumn("runs_scored", F.sum("runs").over(w)).join(first, "match_id", "left")
    req = F.when(
        (F.col("over") != 20) & F.col("first").isNotNull(),
        (F.col("first") + 1 - F.col("runs_scored")) / (F.lit(20.0) - F.col("over")),
    )
    clutch = overs.where((F.col("over") >= 16) & (req > 10)).groupBy("match_id", "batting_team").agg(
        (F.sum("runs") / F.count_distinct("over")).alias("rpo")
    )
    late = chase.where(F.col("over") >= 16).groupBy("match_id", "batting_team").agg(
        F.sum("is_wicket").alias("wickets_lost")
    )
    x = clutch.join(late, ["match_id", "batting_team"], "left").join(
        m.select("match_id", "winner"), "match_id", "left"
    )
    x = x.withColumn("win", F.coalesce((F.col("batting_team") == F.col("winner")).cast("int"), F.lit(0)))
    return x.groupBy("batting_team").agg(
        F.count_distinct("match_id").alias("clutch_matches"),
        F.avg("rpo").alias("avg_runs_per_over"),
        F.avg("wickets_lost").alias("avg_wickets_lost"),
        F.avg("win").alias("win_rate"),
    )


def home_away_by_city(m: DataFrame, home_grounds: DataFrame, team: str | None = None) -> DataFrame:
    """Record in each side's home cities versus everywhere else."""
    homes = home_grounds.select("team", "city", F.lit(True).alias("is_home")).distinct()
    rows = _only(team_rows(m), "team", team).join(homes, ["team", "city"], "left")
    rows = rows.withColumn("home_away", F.when(F.col("is_home"), "home").otherwise("away"))
    agg = rows.groupBy("team", "home_away").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("win") == 1, F.col("match_id"))).alias("wins"),
    )
    return agg.withColumn("win_rate", _rate())


def home_away_by_venue(m: DataFrame) -> DataFrame:
    """Record at each side's most-played ground, away, and at neutral grounds."""
    rows = team_rows(m)
    home = rows.groupBy("team", "venue").agg(F.count(F.lit(1)).alias("n")).groupBy("team").agg(
        F.min_by(F.col("venue"), F.struct(-F.col("n"), F.col("venue"))).alias("home_venue")
    )
    rows = rows.join(home, "team", "left")
    location = (
        F.when(F.coalesce(F.col("neutral_venue"), F.lit(0)) == 1, "neutral")
        .when(F.col("venue") == F.col("home_venue"), "home")
        .otherwise("away")
    )
    agg = rows.groupBy("team", location.alias("location")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("win").cast("bigint").alias("wins")
    )
    return agg.withColumn("win_pct", _rate())


def rolling_form(m: DataFrame, team: str | None = None, window: int = 5) -> DataFrame:
    """Trailing win percentage per side, restarting each season.

    The window is partitioned by (team, season): one season of one side,
    a few dozen matches.
    """
    rows = _only(team_rows(m).where(F.col("season").isNotNull()), "team", team)
    order = Window.partitionBy("team", "season").orderBy(F.col("date").asc_nulls_last(), F.col("match_id"))
    rows = rows.withColumn("match_number", F.row_number().over(order).cast("int"))
    trailing = order.rowsBetween(1 - window, 0)
    rows = rows.withColumn("rolling_win_pct", F.avg(F.col("win") * F.lit(100.0)).over(trailing))
    return rows.select("team", "season", "match_number", "match_id", "rolling_win_pct")


def venue_first_innings_average(m: DataFrame, d: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean first-innings total per ground, over its matches that have one."""
    keys = [*by, "match_id"]
    x = m.select(*keys, "venue").join(first_innings_totals(d, by), keys, "left")
    return x.groupBy(*by, "venue").agg(F.avg("first").alias("venue_avg_score"))


def season_overview(m: DataFrame, d: DataFrame) -> DataFrame:
    """Headline totals per season and for all seasons together (``'All'``)."""
    inn = d.groupBy("season", "match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("total"), count_if(F.col("batsman_runs") == 6).alias("sixes")
    )
    balls = inn.groupBy("season").agg(
        F.sum("total").alias("runs"), F.sum("sixes").alias("sixes"), F.max("total").alias("highest_score")
    )
    matches = m.groupBy("season").agg(F.count_distinct("match_id").alias("matches"))
    per_season = matches.join(balls, "season", "full")
    all_balls = balls.agg(
        F.sum("runs").alias("runs"), F.sum("sixes").alias("sixes"), F.max("highest_score").alias("highest_score")
    )
    all_matches = m.agg(F.count_distinct("match_id")).scalar()
    overall = all_balls.select(F.lit("All").alias("season"), all_matches.alias("matches"), "runs", "sixes",
                               "highest_score")
    out = per_season.where(F.col("season").isNotNull()).unionByName(overall)
    return out.select(
        "season",
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("sixes"), F.lit(0)).cast("bigint").alias("sixes"),
        F.coalesce(F.col("highest_score"), F.lit(0)).cast("bigint").alias("highest_score"),
    )


def season_trends(d: DataFrame) -> DataFrame:
    """Runs and wickets per match and boundary share, by season."""
    per = d.where(F.col("season").isNotNull()).groupBy("season", "match_id").agg(
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        F.sum(boundary_runs()).alias("boundary_runs"),
    )
    agg = per.groupBy("season").agg(
        F.avg("runs").alias("avg_runs_per_match"),
        F.avg("wickets").alias("avg_wickets_per_match"),
        F.sum("boundary_runs").alias("b"),
        F.sum("runs").alias("r"),
    )
    return agg.select("season", "avg_runs_per_match", "avg_wickets_per_match",
                      ratio(F.col("b"), F.col("r"), 100.0).alias("boundary_pct"))


def season_champions(m: DataFrame) -> DataFrame:
    """Title winner of each season.

    Matches whose lower-cased ``match_type`` is ``final`` decide titles; only
    when no final exists anywhere does each season's last match (by date,
    NULL dates latest, then id) stand in. The global "any final" fact is a
    scalar subquery.
    """
    is_final = F.lower(F.col("match_type")) == "final"
    if "stage" in m.columns:
        is_final = is_final | (F.lower(F.col("stage")) == "final")
    finals = m.where(is_final)
    from_finals = finals.where(F.col("season").isNotNull()).select(
        "season", F.col("winner").alias("champion")
    ).distinct()
    has_final = finals.agg(F.count(F.lit(1)) > 0).scalar()
    seasons = m.where(F.col("season").isNotNull())
    last = seasons.groupBy("season").agg(
        F.max_by(F.col("winner"), F.struct(F.col("date").isNull(), F.col("date"), F.col("match_id"))).alias("champion")
    )
    fallback = last.where(~has_final).select("season", "champion")
    return from_finals.unionByName(fallback)


def titles_matrix(m: DataFrame) -> DataFrame:
    """Titles per (season, team) over every season and every champion, 0 where none.

    The champion names (a handful of sides) are gathered into one array (a
    scalar subquery) that is exploded against each season.
    """
    champs = season_champions(m)
    names = champs.agg(F.array_sort(F.collect_set("champion"))).scalar()
    seasons = champs.select("season").distinct()
    grid = seasons.select("season", F.explode(names).alias("team"))
    counts = champs.groupBy("season", F.col("champion").alias("team")).agg(F.count(F.lit(1)).alias("titles"))
    return grid.join(counts, ["season", "team"], "left").select(
        "season", "team", F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles")
    )


def toss_win_conversion(m: DataFrame, team: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """How often winning the toss turns into winning the match, by decision as stored."""
    rows = _only(m.where(F.col("toss_decision").isNotNull()), "toss_winner", team)
    agg = rows.groupBy(*by, "toss_winner", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"), count_if(F.col("winner") == F.col("toss_winner")).alias("wins")
    )
    return agg.select(*by, "toss_winner", "toss_decision", "matches", _rate().alias("win_pct"))


def best_venue(m: DataFrame, team: str | None = None, min_matches: int = 5) -> DataFrame:
    """Each side's best ground by win rate among grounds it played ``min_matches`` times."""
    rows = _only(team_rows(m), "team", team)
    per = rows.groupBy("team", "venue").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("win") == 1, F.col("match_id"))).alias("wins"),
    ).withColumn("win_rate", _rate()).where(F.col("matches") >= min_matches)
    best = per.groupBy("team").agg(
        F.min_by(F.struct("venue", "matches", "wins", "win_rate"),
                 F.struct(-F.col("win_rate"), F.col("venue"))).alias("b")
    )
    return best.select("team", "b.venue", "b.matches", "b.wins", "b.win_rate")
