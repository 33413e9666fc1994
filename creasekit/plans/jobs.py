"""Runnable jobs: each reads the raw inputs in a folder and returns one report.

Every job has the signature ``(spark, data_dir) -> DataFrame``. ``data_dir``
holds ``match_sheets``, ``ball_by_ball``, ``team_aliases``,
``home_grounds`` and ``upcoming_fixtures`` as Parquet. The jobs clean the
inputs on the fly (the same plan the ingest job stores), so each report
runs over the whole history. Reports that need only matches and balls also
take ``Tables`` in place of the folder: the stored tables, or one season of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creasekit.operators import batting, bowling, fielding, matrices, results, rivalry, teams
from creasekit.sources import cleaning
from creasekit.sources.corrections import latest_versions
from creasekit.sources.tables import Tables, read_parquet_table, raw_inputs, tables_from_folder


def _t(spark: SparkSession, data_dir: str | Tables) -> Tables:
    return data_dir if isinstance(data_dir, Tables) else tables_from_folder(spark, data_dir)


# Ingest ---------------------------------------------------------------

def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean matches table: canonical teams, parsed dates, 'No Result' winners, one row per match."""
    raw = raw_inputs(spark, data_dir)
    return cleaning.clean_matches(raw.sheets, raw.aliases)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ball table: tidy names, canonical teams, numeric gaps as 0, overs and balls from 1."""
    raw = raw_inputs(spark, data_dir)
    return cleaning.clean_deliveries(raw.balls, raw.aliases)


def enriched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean balls with the match fields copied on (the table later reports read)."""
    return _t(spark, data_dir).deliveries


def merged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ball table with one row per delivery: its latest version."""
    raw = raw_inputs(spark, data_dir)
    return cleaning.clean_deliveries(latest_versions(raw.balls), raw.aliases)


# Batting ----------------------------------------------------------------

def season_top_scorer(spark, data_dir):
    """Leading run scorer of each season (a NULL season is one group)."""
    return batting.season_top_scorer(_t(spark, data_dir).deliveries)


def consistency_index(spark, data_dir):
    """Mean innings score over its population standard deviation."""
    return batting.consistency_index(_t(spark, data_dir).deliveries)


def strike_rate_by_phase(spark, data_dir):
    """Strike rate (balls faced) in powerplay, middle and death overs."""
    return batting.strike_rate_by_phase(_t(spark, data_dir).deliveries)


def boundary_analysis(spark, data_dir):
    """Fours, sixes and the share of runs they bring, per batter."""
    return batting.boundary_analysis(_t(spark, data_dir).deliveries)


def batting_vs_teams(spark, data_dir):
    """Average and strike rate of each batter against each bowling side."""
    return batting.batting_vs_teams(_t(spark, data_dir).deliveries)


def opening_partnerships(spark, data_dir):
    """Opening pairs by how often their stand reaches fifty."""
    return batting.opening_partnerships(_t(spark, data_dir).deliveries)


def early_wicket_impact(spark, data_dir):
    """Average innings total by the over of the first wicket: 1-3, 4-6, 7+, none."""
    return batting.early_wicket_impact(_t(spark, data_dir).deliveries)


def first_wicket_phase_impact(spark, data_dir):
    """Average innings total by the phase of the first wicket (none counts as over 20)."""
    return batting.first_wicket_phase_impact(_t(spark, data_dir).deliveries)


def after_dot_streaks(spark, data_dir):
    """Runs from the scoring shot after two dot balls plus the next two balls."""
    return batting.after_dot_streaks(_t(spark, data_dir).deliveries)


def score_brackets(spark, data_dir):
    """Share of a batter's innings in 0-10, 11-30, 31-50, 51-99 and 100+."""
    return batting.score_brackets(_t(spark, data_dir).deliveries)


def dismissal_breakdown(spark, data_dir):
    """How the leading run scorers get out, as shares of their dismissals."""
    return batting.dismissal_breakdown(_t(spark, data_dir).deliveries)


def runs_by_season(spark, data_dir):
    """Runs of every batter in every season they batted."""
    return batting.runs_by_season(_t(spark, data_dir).deliveries)


def career_trajectory(spark, data_dir):
    """Season-by-season record: runs, legal balls, innings, outs, average, strike rate."""
    return batting.career_trajectory(_t(spark, data_dir).deliveries)


def career_year_curve(spark, data_dir):
    """Pool batters by their 1st, 2nd, ... played season."""
    return batting.career_year_curve(_t(spark, data_dir).deliveries)


def matchup_strike_rates(spark, data_dir):
    """Strike rate of each top run scorer against each top wicket-taker."""
    return batting.matchup_strike_rates(_t(spark, data_dir).deliveries)


def top_run_scorers(spark, data_dir):
    """Career run leaders with the side they scored most for."""
    return batting.top_run_scorers(_t(spark, data_dir).deliveries)


def phase_strike_rate_matrix(spark, data_dir):
    """Strike rate per phase for the batters who faced most balls (long form)."""
    return batting.phase_strike_rate_matrix(_t(spark, data_dir).deliveries)


def consistency_profile(spark, data_dir):
    """Consistency with the sample deviation, main side, and a top-ten flag."""
    return batting.consistency_profile(_t(spark, data_dir).deliveries)


def batter_card(spark, data_dir):
    """Matches, runs, average, strike rate, fifties and hundreds; 0 on a zero denominator."""
    return batting.batter_card(_t(spark, data_dir).deliveries)


def innings_histogram(spark, data_dir):
    """Equal-width histogram of each batter's innings scores over their own range."""
    return batting.innings_histogram(_t(spark, data_dir).deliveries)


def batting_summary(spark, data_dir):
    """One wide record per batter; every ratio is NULL on a zero denominator."""
    return batting.batting_summary(_t(spark, data_dir).deliveries)


def player_radar(spark, data_dir):
    """Six skills per batter scaled 0-100 against batters with ``min_innings``."""
    return batting.player_radar(_t(spark, data_dir).deliveries)


def _two_leading_batters(d: DataFrame) -> list[str]:
    """Names of the two leading run scorers, fewer if the data has fewer (a two-row top-k)."""
    return [row["batsman"] for row in batting.top_batters(d, 2).collect()]


def player_head_to_head(spark, data_dir, players=()):
    """Two batters, by default the leading run scorers, compared over the matches both batted in."""
    d = _t(spark, data_dir).deliveries
    pair = list(players) or _two_leading_batters(d)
    if len(pair) > 2:
        raise ValueError("give two players")
    if len(pair) < 2:
        return batting.player_head_to_head(d, "", "").limit(0)
    return batting.player_head_to_head(d, *pair)


def compare_players(spark, data_dir, players=()):
    """Side-by-side summaries of the chosen players, by default the two leading run scorers."""
    from creasekit.operators.compare import compare_players as compare

    d = _t(spark, data_dir).deliveries
    return compare(d, list(players) or _two_leading_batters(d))


def compare_players_careers(spark, data_dir, players=()):
    """Season-by-season batting rows of the chosen players, by default the two leading run scorers, stacked."""
    from creasekit.operators.compare import stacked_careers

    d = _t(spark, data_dir).deliveries
    return stacked_careers(d, list(players) or _two_leading_batters(d))


def matchup_strike_rate_grid(spark, data_dir):
    """Strike rates of the top run scorers against the top wicket-takers, every pair listed."""
    return matrices.strike_rate_grid(_t(spark, data_dir).deliveries)


def fielding_summary(spark, data_dir):
    """Catches, stumpings and run-outs of every fielder."""
    return fielding.fielding_summary(merged_deliveries(spark, data_dir))


def top_partnerships(spark, data_dir):
    """Most productive pairs by runs off the bat while together (unordered pair)."""
    return batting.top_partnerships(_t(spark, data_dir).deliveries)


# Bowling ----------------------------------------------------------------

def season_top_wicket_taker(spark, data_dir):
    """Most credited wickets (exact list) each season; a NULL season is one group."""
    return bowling.season_top_wicket_taker(_t(spark, data_dir).deliveries)


def economy_by_phase(spark, data_dir):
    """Economy in powerplay, middle and death overs."""
    return bowling.economy_by_phase(_t(spark, data_dir).deliveries)


def dot_ball_percentage(spark, data_dir):
    """Dots per 100 legal balls, with economy and credited wickets."""
    return bowling.dot_ball_percentage(_t(spark, data_dir).deliveries)


def death_specialists(spark, data_dir):
    """Bowlers in overs 16-20 by economy, with credited wickets and dot share."""
    return bowling.death_specialists(_t(spark, data_dir).deliveries)


def death_bowling_chart(spark, data_dir):
    """Economy in the last five overs against wickets of any kind, the ten best marked."""
    return bowling.death_bowling_chart(_t(spark, data_dir).deliveries)


def bowling_vs_hand(spark, data_dir):
    """Economy and credited wickets against left- and right-handed batters."""
    return bowling.bowling_vs_hand(_t(spark, data_dir).deliveries)


def pressure_before_wickets(spark, data_dir):
    """Grouped dot pressure before credited wickets."""
    return bowling.pressure_before_wickets(_t(spark, data_dir).deliveries)


def bowling_discipline(spark, data_dir):
    """Share of all deliveries that are wides or no-balls."""
    return bowling.bowling_discipline(_t(spark, data_dir).deliveries)


def wickets_by_over(spark, data_dir):
    """Credited wickets (exact list) per bowler and over number."""
    return bowling.wickets_by_over(_t(spark, data_dir).deliveries)


def most_expensive_overs(spark, data_dir):
    """Costliest single overs, with the striker who took most runs in each."""
    return bowling.most_expensive_overs(_t(spark, data_dir).deliveries)


def powerplay_vs_death(spark, data_dir):
    """Bowlers with enough overs in both powerplay and death, compared."""
    return bowling.powerplay_vs_death(_t(spark, data_dir).deliveries)


def wicket_type_counts(spark, data_dir):
    """Wickets per bowler and raw dismissal kind (case kept)."""
    return bowling.wicket_type_counts(_t(spark, data_dir).deliveries)


def economy_pressure_index(spark, data_dir):
    """Economy discounted by dot share: ``economy * (1 - dot_ball_pct / 100)``."""
    return bowling.economy_pressure_index(_t(spark, data_dir).deliveries)


def matchup_economy(spark, data_dir):
    """Top run scorers against top wicket-takers (case-insensitive list)."""
    return bowling.matchup_economy(_t(spark, data_dir).deliveries)


def dot_streak_before_wicket(spark, data_dir):
    """True run of consecutive dots just before each credited wicket."""
    return bowling.dot_streak_before_wicket(_t(spark, data_dir).deliveries)


def wicket_timing_matrix(spark, data_dir):
    """Top wicket-takers (case-insensitive list) by over 1-20, 0 where none."""
    return bowling.wicket_timing_matrix(_t(spark, data_dir).deliveries)


def top_wicket_takers(spark, data_dir):
    """Career credited wickets (exact list), the top ``top``."""
    return bowling.top_wicket_takers(_t(spark, data_dir).deliveries)


def phase_economy_matrix(spark, data_dir):
    """Economy per phase for the bowlers who bowled most legal balls (long form)."""
    return bowling.phase_economy_matrix(_t(spark, data_dir).deliveries)


def wicket_type_shares(spark, data_dir):
    """For the top takers of any wicket, the share of each dismissal class."""
    return bowling.wicket_type_shares(_t(spark, data_dir).deliveries)


def bowler_card(spark, data_dir):
    """Matches, any wickets, economy, average and strike rate; 0 on a zero denominator."""
    return bowling.bowler_card(_t(spark, data_dir).deliveries)


def wickets_by_season(spark, data_dir):
    """Any-kind wickets of every bowler per season."""
    return bowling.wickets_by_season(_t(spark, data_dir).deliveries)


def bowling_summary(spark, data_dir):
    """One wide record per bowler (case-insensitive credited wickets)."""
    return bowling.bowling_summary(_t(spark, data_dir).deliveries)


# Teams, venues and seasons ------------------------------------------------

def toss_impact(spark, data_dir):
    """Win rate batting first versus chasing, at home-type and neutral grounds."""
    return teams.toss_impact(_t(spark, data_dir).matches)


def powerplay_vs_outcome(spark, data_dir):
    """Average powerplay runs of winning and losing innings, by season."""
    return teams.powerplay_vs_outcome(_t(spark, data_dir).deliveries)


def venue_analysis(spark, data_dir):
    """Scoring and chasing profile of each ground."""
    t = _t(spark, data_dir)
    return teams.venue_analysis(t.matches, t.deliveries)


def win_rate_by_required_rate(spark, data_dir):
    """How often the chasing side wins given the required rate after each over."""
    t = _t(spark, data_dir)
    return teams.win_rate_by_required_rate(t.matches, t.deliveries)


def season_team_performance(spark, data_dir):
    """Season record, scoring rate and wickets per side, with change since its previous season."""
    t = _t(spark, data_dir)
    return teams.season_team_performance(t.matches, t.deliveries)


def chase_success_by_target(spark, data_dir):
    """Chase success rate by size of target (first-innings total + 1)."""
    t = _t(spark, data_dir)
    return teams.chase_success_by_target(t.matches, t.deliveries)


def toss_decision_trend(spark, data_dir):
    """Share of toss winners choosing to field, by season."""
    return teams.toss_decision_trend(_t(spark, data_dir).matches)


def toss_trend_inflection(spark, data_dir):
    """Season-on-season change of the field-first share, flagging the largest rise."""
    return teams.toss_trend_inflection(_t(spark, data_dir).matches)


def powerplay_distribution(spark, data_dir):
    """Spread of powerplay runs in winning and losing innings, by season."""
    return teams.powerplay_distribution(_t(spark, data_dir).deliveries)


def run_rate_by_over(spark, data_dir):
    """Average runs per over number for sides that went on to win or lose."""
    return teams.run_rate_by_over(_t(spark, data_dir).deliveries)


def upsets(spark, data_dir):
    """Decided matches won by the side with the weaker season record."""
    return teams.upsets(_t(spark, data_dir).matches)


def team_head_to_head(spark, data_dir):
    """Record of every side against every other side, both directions."""
    return teams.team_head_to_head(_t(spark, data_dir).matches)


def team_head_to_head_matrix(spark, data_dir):
    """Win percentage of every side against every side, empty where they never met."""
    return matrices.head_to_head_grid(_t(spark, data_dir).matches)


def season_points_table(spark, data_dir):
    """League table of every season, with points, net run rate and position."""
    return results.season_points_table(_t(spark, data_dir).matches, merged_deliveries(spark, data_dir))


def fixture_preview(spark, data_dir):
    """Every upcoming fixture with past meetings, recent form and the ground's scoring."""
    t = _t(spark, data_dir)
    fixtures = cleaning.standardize_teams(
        read_parquet_table(spark, data_dir, "upcoming_fixtures"), ("team_a", "team_b"),
        read_parquet_table(spark, data_dir, "team_aliases"))
    return results.fixture_preview(fixtures, t.matches, t.deliveries)


def reconcile_match_results(spark, data_dir, output_path: str | None = None):
    """Audit of every sheet against the balls; matches that fail it are also stored in a quarantine table."""
    from creasekit.session import run_folder

    root = output_path or run_folder(spark, "audit")
    audit = results.reconcile_match_results(clean_matches(spark, data_dir), merged_deliveries(spark, data_dir))
    audit.write.mode("overwrite").parquet(f"{root}/audit")
    stored = spark.read.parquet(f"{root}/audit")
    stored.where("status IN ('no sheet', 'no balls', 'disagrees')").write.mode("overwrite").parquet(f"{root}/quarantine")
    return stored


def clutch_performance(spark, data_dir):
    """How chasing sides fare in overs 16+ with a required rate above ten (rates 0-1)."""
    t = _t(spark, data_dir)
    return teams.clutch_performance(t.matches, t.deliveries)


def home_away_by_city(spark, data_dir):
    """Record in each side's home cities versus everywhere else."""
    return teams.home_away_by_city(_t(spark, data_dir).matches, read_parquet_table(spark, data_dir, "home_grounds"))


def home_away_by_venue(spark, data_dir):
    """Record at each side's most-played ground, away, and at neutral grounds."""
    return teams.home_away_by_venue(_t(spark, data_dir).matches)


def rolling_form(spark, data_dir):
    """Trailing win percentage per side, restarting each season."""
    return teams.rolling_form(_t(spark, data_dir).matches)


def venue_first_innings_average(spark, data_dir):
    """Mean first-innings total per ground, over its matches that have one."""
    t = _t(spark, data_dir)
    return teams.venue_first_innings_average(t.matches, t.deliveries)


def season_overview(spark, data_dir):
    """Headline totals per season and for all seasons together (``'All'``)."""
    t = _t(spark, data_dir)
    return teams.season_overview(t.matches, t.deliveries)


def season_trends(spark, data_dir):
    """Runs and wickets per match and boundary share, by season."""
    return teams.season_trends(_t(spark, data_dir).deliveries)


def season_champions(spark, data_dir):
    """Title winner of each season."""
    return teams.season_champions(_t(spark, data_dir).matches)


def titles_matrix(spark, data_dir):
    """Titles per (season, team) over every season and every champion, 0 where none."""
    return teams.titles_matrix(_t(spark, data_dir).matches)


def toss_win_conversion(spark, data_dir):
    """How often winning the toss turns into winning the match, by decision as stored."""
    return teams.toss_win_conversion(_t(spark, data_dir).matches)


def best_venue(spark, data_dir):
    """Each side's best ground by win rate among grounds it played ``min_matches`` times."""
    return teams.best_venue(_t(spark, data_dir).matches)


# Rivalries ----------------------------------------------------------------

def rivalry_record(spark, data_dir):
    """Wins of each side, and no-results, in every rivalry."""
    return rivalry.rivalry_record(_t(spark, data_dir).matches)


def rivalry_first_innings(spark, data_dir):
    """Average first-innings score of each side within every rivalry."""
    t = _t(spark, data_dir)
    return rivalry.rivalry_first_innings(t.matches, t.deliveries)


def rivalry_toss_impact(spark, data_dir):
    """How often each side won the match after winning the toss (0-100)."""
    return rivalry.rivalry_toss_impact(_t(spark, data_dir).matches)


def rivalry_venues(spark, data_dir):
    """Who wins where in every rivalry."""
    return rivalry.rivalry_venues(_t(spark, data_dir).matches)


def rivalry_timeline(spark, data_dir):
    """The latest ``last`` meetings of every rivalry, numbered oldest first."""
    return rivalry.rivalry_timeline(_t(spark, data_dir).matches)


def rivalry_biggest_wins(spark, data_dir):
    """Largest winning margin of each side; runs and wickets compared as numbers."""
    return rivalry.rivalry_biggest_wins(_t(spark, data_dir).matches)


def rivalry_streak(spark, data_dir):
    """Current run of equal winners ending at the latest kept meeting (at most ``last``)."""
    return rivalry.rivalry_streak(_t(spark, data_dir).matches)


def filter_by_season(spark, data_dir, season: str = "All", stored: str | None = None):
    """Enriched balls of one season (``'All'`` keeps every row), reading only its partition of the stored tables.

    ``sources.tables.filter_by_season`` gives the season's matches, too.
    """
    from creasekit.sources.tables import filter_by_season, read_tables

    tables = read_tables(spark, stored) if stored else _stored(spark, data_dir)
    cols = ["match_id", "inning", "over", "ball", "batsman", "bowler", "total_runs", "season"]
    return filter_by_season(tables, season).deliveries.select(*cols)


def dimension_values(spark, data_dir):
    """Selectable seasons, batters, bowlers, teams and venues."""
    from creasekit.sources.tables import dimension_values as dims

    return dims(_t(spark, data_dir))


def data_quality_report(spark, data_dir):
    """Sizes, date range, distinct teams and players, and most-NULL columns of both tables."""
    from creasekit.sources.tables import data_quality_report as report

    return report(_t(spark, data_dir))




# Ingest and storage -------------------------------------------------------

def load_tables(spark, data_dir, output_path: str | None = None):
    """Clean both raw inputs, store matches and season-partitioned deliveries,
    store the data quality report beside them, and return the stored
    enriched deliveries."""
    from creasekit.session import run_folder
    from creasekit.sources.cleaning import ENRICHED_COLUMNS
    from creasekit.sources.tables import data_quality_report as report
    from creasekit.sources.tables import read_tables, write_tables

    root = output_path or run_folder(spark, "tables")
    write_tables(_t(spark, data_dir), root, mode="overwrite")
    stored = read_tables(spark, root)
    report(stored).coalesce(1).write.mode("overwrite").parquet(f"{root}/quality_report")
    return stored.deliveries.select(*ENRICHED_COLUMNS)


def merge_ball_corrections(spark, data_dir, stored_path: str | None = None, output_path: str | None = None):
    """Merge the feed into the ball table in ``stored_path``, if any, and write the result to a new folder."""
    from creasekit.session import run_folder
    from creasekit.sources.corrections import merge_balls

    stored = spark.read.parquet(stored_path) if stored_path else None
    merged = merge_balls(stored, read_parquet_table(spark, data_dir, "ball_by_ball"), output_path or run_folder(spark, "balls"))
    cols = ["match_id", "inning", "over", "ball", "batter", "bowler", "batsman_runs", "total_runs", "is_wicket",
            "received_at"]
    return merged.select(*cols)


def load_changed_seasons(spark, data_dir, cutoff=None, output_path: str | None = None):
    """Load the records received before ``cutoff`` (default: all but the last 30 days), then merge in the rest.

    Only seasons with new or corrected deliveries are written again. One row
    per season says what changed.
    """
    from pyspark.sql import functions as F

    from creasekit.session import run_folder
    from creasekit.sources.corrections import counter_bases, merge_changed_seasons, season_balls
    from creasekit.sources.tables import read_tables, write_tables

    raw = raw_inputs(spark, data_dir)
    path = output_path or run_folder(spark, "seasons-table")
    limit = F.lit(cutoff).cast("timestamp") if cutoff else raw.balls.agg(F.max("received_at") - F.expr("INTERVAL 30 DAYS")).scalar()
    matches, bases = cleaning.clean_matches(raw.sheets, raw.aliases), counter_bases(raw.balls)

    def part(balls):
        return season_balls(balls, raw.aliases, matches, bases)

    write_tables(Tables(matches, part(raw.balls.where(F.col("received_at") < limit))), path)
    changes = merge_changed_seasons(spark, path, part(raw.balls.where(F.col("received_at") >= limit)))
    sizes = read_tables(spark, path).deliveries.groupBy("season").agg(F.count("match_id").alias("deliveries"))
    joined = sizes.alias("s").join(changes.alias("c"), F.col("s.season").eqNullSafe(F.col("c.season")), "left")
    added, corrected = (F.coalesce(F.col(f"c.{c}"), F.lit(0)) for c in ("added", "corrected"))
    return joined.select("s.season", "deliveries", added.alias("added"), corrected.alias("corrected"),
                         (added + corrected > 0).alias("replaced"))


def _feed(spark, data_dir):
    """The ball feed in ``data_dir`` as a stream."""
    from creasekit.streaming.live import feed_stream

    schema = read_parquet_table(spark, data_dir, "ball_by_ball").schema
    table = f"{data_dir.rstrip('/')}/ball_by_ball.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return feed_stream(spark, table, schema)  # a table stored as a folder of part files
    return feed_stream(spark, data_dir, schema, file_glob="ball_by_ball.parquet")


def live_innings_scoreboard(spark, data_dir):
    """The innings scoreboard stream run over the whole feed; returns the final board."""
    from creasekit.session import run_folder
    from creasekit.streaming.live import latest_board, run_to_files
    from creasekit.streaming.live import live_innings_scoreboard as board

    root = run_folder(spark, "scoreboard")
    run_to_files(board(_feed(spark, data_dir)), f"{root}/board", f"{root}/checkpoint")
    return latest_board(spark, f"{root}/board", ["match_id", "inning"])


def live_batting_scorecard(spark, data_dir):
    """The batting scorecard stream run over the whole feed; returns the final cards."""
    from creasekit.session import run_folder
    from creasekit.streaming.figures import batting_card, batting_facts, follow_deliveries, read_deliveries

    root = run_folder(spark, "scorecard")
    follow_deliveries(_feed(spark, data_dir), f"{root}/deliveries", f"{root}/checkpoint", facts=batting_facts)
    return batting_card(read_deliveries(spark, f"{root}/deliveries"))


def live_bowling_figures(spark, data_dir):
    """The bowling figures stream run over the whole feed; returns the final figures."""
    from creasekit.session import run_folder
    from creasekit.streaming.figures import follow_deliveries, read_figures

    root = run_folder(spark, "bowling-figures")
    follow_deliveries(_feed(spark, data_dir), f"{root}/deliveries", f"{root}/checkpoint")
    return read_figures(spark, f"{root}/deliveries")


# Sketches ----------------------------------------------------------------

def approx_innings_score_quantiles(spark, data_dir):
    """Approximate quantiles of innings totals per season, from a mergeable summary."""
    from creasekit.operators.sketches import approx_innings_score_quantiles as q

    return q(_t(spark, data_dir).deliveries)


def approx_distinct_players_by_season(spark, data_dir):
    """Approximate distinct batters and bowlers per season and side, from HLL sketches."""
    from creasekit.operators.sketches import approx_distinct_players_by_season as q

    return q(_t(spark, data_dir).deliveries)


# Named families ------------------------------------------------------------

def _stored(spark, data_dir):
    """Store the clean tables once per run and read them back (as the families expect).

    Tables that are given are taken as they are."""
    if isinstance(data_dir, Tables):
        return data_dir
    from creasekit.session import run_folder
    from creasekit.sources.tables import read_tables, write_tables

    root = run_folder(spark, "tables")
    write_tables(_t(spark, data_dir), root)
    return read_tables(spark, root)


def run_batting_queries(spark, data_dir):
    """The ten named batting reports over the stored tables, as (analysis, row JSON)."""
    from creasekit.plans.catalog import family_as_rows

    return family_as_rows("batting", _stored(spark, data_dir))


def run_bowling_queries(spark, data_dir):
    """The ten named bowling reports over the stored tables, as (analysis, row JSON)."""
    from creasekit.plans.catalog import family_as_rows

    tables = _stored(spark, data_dir)
    if not isinstance(data_dir, Tables) and "batsman_hand" not in read_parquet_table(spark, data_dir, "ball_by_ball").columns:
        tables = Tables(tables.matches, tables.deliveries.drop("batsman_hand"))
    return family_as_rows("bowling", tables)


def run_team_queries(spark, data_dir):
    """The twelve named team reports over the stored tables, as (analysis, row JSON)."""
    from creasekit.plans.catalog import family_as_rows

    return family_as_rows("team", _stored(spark, data_dir))


def run_and_export_analysis(spark, data_dir, name: str = "batting", output_path: str | None = None):
    """Run a named analysis (default: the batting family) and export it as CSV."""
    from creasekit.plans.catalog import run_and_export
    from creasekit.session import run_folder

    tables = _stored(spark, data_dir)
    return run_and_export(name, tables, output_path or run_folder(spark, f"export-{name}"))


# Models ----------------------------------------------------------------------

def batter_style_features(spark, data_dir):
    """Style features of established batters: scoring, tempo, dot share, boundary share."""
    from creasekit.operators.models import batter_style_features as f

    return f(_t(spark, data_dir).deliveries)


def cluster_batters(spark, data_dir):
    """Anchors and aggressors from two-cluster k-means on the style features."""
    from creasekit.operators import models

    return models.cluster_batters(models.batter_style_features(_t(spark, data_dir).deliveries))


def cluster_top_scorers(spark, data_dir):
    """The clustered batters with most career runs (labels for the style chart)."""
    from creasekit.operators.models import cluster_top_scorers as top

    return top(cluster_batters(spark, data_dir), _t(spark, data_dir).deliveries)


def cluster_profile(spark, data_dir):
    """Per cluster: size and mean features, with medians over all clustered batters."""
    from creasekit.operators.models import cluster_profile as profile

    return profile(cluster_batters(spark, data_dir))


def win_features(spark, data_dir):
    """Per-innings powerplay, toss and ground features with the win label."""
    from creasekit.operators.models import win_features as f

    t = _t(spark, data_dir)
    return f(t.matches, t.deliveries)


def train_test_split(spark, data_dir):
    """The stratified split of the win-model rows."""
    from creasekit.operators.models import train_test_split as split

    return split(win_features(spark, data_dir), stratify="win")


def _win_model(spark, data_dir):
    from creasekit.operators import models

    features = win_features(spark, data_dir)
    return models.fit_win_model(features, models.train_test_split(features, stratify="win"))


def fit_win_model(spark, data_dir):
    """Test-row predictions of the logistic win model."""
    return _win_model(spark, data_dir).predictions


def classification_metrics(spark, data_dir):
    """Accuracy and exact ROC-AUC of the win model on its test rows."""
    from creasekit.operators.models import classification_metrics as metrics

    return metrics(_win_model(spark, data_dir).predictions)


def win_factors(spark, data_dir):
    """The win model's standardized coefficients, helping or hurting, ranked by size."""
    from creasekit.operators.models import win_factors as factors

    return factors(_win_model(spark, data_dir))


def score_features(spark, data_dir):
    """Per-innings state at ten overs, the ground's average and the final score."""
    from creasekit.operators.models import score_features as f

    t = _t(spark, data_dir)
    return f(t.matches, t.deliveries)


def _score_model(spark, data_dir):
    from creasekit.operators import models

    features = score_features(spark, data_dir)
    return models.fit_score_model(features, models.train_test_split(features))


def fit_score_model(spark, data_dir):
    """Test-row predictions of the least-squares final-score model."""
    return _score_model(spark, data_dir).predictions


def predictions_by_venue(spark, data_dir):
    """Score predictions labelled by ground, rarer grounds folded into 'Other'."""
    from creasekit.operators.models import predictions_by_venue as by_venue

    return by_venue(_score_model(spark, data_dir).predictions)


def train_win_model(spark, data_dir, output_path: str | None = None):
    """Train the win model, save it to a new folder for ``score_fixtures``, and return what it weighs most."""
    from creasekit.operators import models
    from creasekit.session import run_folder

    fitted = _win_model(spark, data_dir)
    models.save_model(fitted, output_path or run_folder(spark, "win-model"))
    return models.win_factors(fitted)


def score_fixtures(spark, data_dir, model: str | None = None):
    """Win probability of each upcoming fixture from the side's history, toss and ground.

    ``model`` is a folder from ``train_win_model``; without it a model is trained first.
    """
    from creasekit.operators.models import load_win_model
    from creasekit.operators.models import score_fixtures as score
    from creasekit.sources.cleaning import standardize_teams

    t = _t(spark, data_dir)
    fixtures = standardize_teams(
        read_parquet_table(spark, data_dir, "upcoming_fixtures"), ("team_a", "team_b", "toss_winner"),
        read_parquet_table(spark, data_dir, "team_aliases"),
    )
    fitted = load_win_model(spark, model) if model else _win_model(spark, data_dir)
    return score(fitted, fixtures, t.matches, t.deliveries)


def advanced_team_report(spark, data_dir):
    """Both models' metrics and factors, rolling form, home and away records,
    chase success by target and rivalry records, as (section, row JSON)."""
    from pyspark.sql import functions as F

    from creasekit.operators.models import classification_metrics as metrics
    from creasekit.operators.models import win_factors as factors

    t = _t(spark, data_dir)
    win = _win_model(spark, data_dir)
    score = _score_model(spark, data_dir)
    r2 = spark.createDataFrame([(score.r2, score.train_rows)], "r2 double, train_rows bigint")
    sections = {
        "win_model_metrics": metrics(win.predictions),
        "win_factors": factors(win),
        "score_model_fit": r2,
        "rolling_form": teams.rolling_form(t.matches),
        "home_away": teams.home_away_by_venue(t.matches),
        "chase_success_by_target": teams.chase_success_by_target(t.matches, t.deliveries),
        "rivalry_record": rivalry.rivalry_record(t.matches),
    }
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _chase_model(spark, data_dir):
    from creasekit.operators.chase import chase_states, fit_chase_model

    return fit_chase_model(chase_states(clean_matches(spark, data_dir), merged_deliveries(spark, data_dir)))


def chase_win_probability(spark, data_dir):
    """Win probability of every chase after each over, from runs needed, overs left and wickets lost."""
    return _chase_model(spark, data_dir).scored


def chase_model_metrics(spark, data_dir):
    """Accuracy and ROC-AUC of the chase model on matches it was not trained on."""
    return _chase_model(spark, data_dir).metrics


def key_insights(spark, data_dir, stored: str | None = None):
    """The headline findings, from the tables in ``stored`` or a fresh stored copy."""
    from creasekit.operators.insights import key_insights as insights
    from creasekit.sources.tables import read_tables

    tables = read_tables(spark, stored) if stored else _stored(spark, data_dir)
    return insights(tables.matches, tables.deliveries)


def refresh_dashboard(spark, data_dir, output_path: str | None = None, players=(), chosen_teams=()):
    """Store the clean tables once and write every dashboard report from them."""
    from creasekit.plans.dashboard import refresh_dashboard as refresh
    from creasekit.session import run_folder

    fixtures = cleaning.standardize_teams(
        read_parquet_table(spark, data_dir, "upcoming_fixtures"), ("team_a", "team_b", "toss_winner"),
        read_parquet_table(spark, data_dir, "team_aliases"))
    return refresh(spark, _t(spark, data_dir), read_parquet_table(spark, data_dir, "home_grounds"), fixtures,
                   output_path or run_folder(spark, "dashboard"), players, chosen_teams)


def season_reports(spark, data_dir, stored: str | None = None, output_path: str | None = None, seasons=(), players=(),
                   chosen_teams=()):
    """Ten player and team reports for each season on its own, from the tables in ``stored`` or a fresh stored copy."""
    from creasekit.plans.seasons import season_reports as reports
    from creasekit.session import run_folder
    from creasekit.sources.tables import read_tables

    tables = read_tables(spark, stored) if stored else _stored(spark, data_dir)
    return reports(spark, tables, output_path or run_folder(spark, "seasons"), seasons, players, chosen_teams)


def player_run_impact(spark, data_dir):
    """Runs each player added with the bat or saved with the ball, beyond what the situation led one to expect."""
    from creasekit.operators.impact import player_run_impact as impact

    return impact(merged_deliveries(spark, data_dir))


def fixture_matchups(spark, data_dir):
    """For every upcoming fixture, how each side's current batters did against the other side's current bowlers."""
    fixtures = cleaning.standardize_teams(
        read_parquet_table(spark, data_dir, "upcoming_fixtures"), ("team_a", "team_b"),
        read_parquet_table(spark, data_dir, "team_aliases"))
    return results.fixture_matchups(fixtures, clean_matches(spark, data_dir), merged_deliveries(spark, data_dir))


def repair_ball_numbers(spark, data_dir, output_path: str | None = None):
    """Write the feed with restored run and extras values; return the records that had a gap or don't add up.

    Records that stay open or contradict themselves are also stored in a quarantine table.
    """
    from creasekit.session import run_folder
    from creasekit.sources.repair import NUMBERS, repair_numbers

    root = output_path or run_folder(spark, "repair")
    repaired = repair_numbers(read_parquet_table(spark, data_dir, "ball_by_ball"))
    repaired.write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    checked.drop("status").write.parquet(f"{root}/ball_by_ball.parquet")
    checked.where("status IN ('open', 'contradictory')").distinct().write.parquet(f"{root}/quarantine")
    changed = checked.where("status <> 'complete'").distinct()
    return changed.select("match_id", "inning", "ball", "received_at", *NUMBERS, "status")


def backtest_fixture_forecasts(spark, data_dir, stored: str | None = None):
    """Forecasts of every past match from earlier seasons only, beside its outcome."""
    from creasekit.operators.backtest import backtest_fixture_forecasts as backtest
    from creasekit.sources.tables import read_tables

    return backtest(read_tables(spark, stored) if stored else _stored(spark, data_dir))


def forecast_accuracy(spark, data_dir, stored: str | None = None):
    """Accuracy and ROC-AUC of the fixture forecasts in every past season."""
    from creasekit.operators.backtest import forecast_accuracy as accuracy

    return accuracy(backtest_fixture_forecasts(spark, data_dir, stored))
