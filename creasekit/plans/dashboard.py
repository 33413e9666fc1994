"""Nightly refresh: clean the feed once, then write every dashboard page from the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.operators import batting, bowling, models, rivalry, teams
from creasekit.sources.tables import Tables, read_tables, write_tables

PLAYER, RIVALS = ("batsman", "bowler"), ("team_low", "team_high")


@dataclass(frozen=True)
class Sources:
    """What reports are made from: the stored tables and, for some, two small lookups."""

    tables: Tables
    home_grounds: DataFrame | None = None
    fixtures: DataFrame | None = None

    @property
    def matches(self) -> DataFrame:
        return self.tables.matches

    @property
    def balls(self) -> DataFrame:
        return self.tables.deliveries

    @cached_property
    def win_model(self) -> models.FittedModel:
        features = models.win_features(self.matches, self.balls)
        return models.fit_win_model(features, models.train_test_split(features, stratify="win"))


@dataclass(frozen=True)
class Report:
    """How to compute a report, and the columns that name its player or teams."""

    build: Callable[[Sources], DataFrame]
    players: tuple[str, ...] = ()
    teams: tuple[str, ...] = ()

    def rows(self, sources: Sources, chosen_players, chosen_teams) -> DataFrame:
        found = self.build(sources)
        for columns, chosen in ((self.players, chosen_players), (self.teams, chosen_teams)):
            if columns and chosen:
                found = found.where(reduce(lambda a, b: a | b, (F.col(c).isin(list(chosen)) for c in columns)))
        return found


PAGES: dict[str, dict[str, Report]] = {
    "Overview": {
        "season_overview": Report(lambda s: teams.season_overview(s.matches, s.balls)),
        "season_trends": Report(lambda s: teams.season_trends(s.balls)),
        "season_champions": Report(lambda s: teams.season_champions(s.matches), teams=("champion",)),
    },
    "Batting Analysis": {
        "batter_card": Report(lambda s: batting.batter_card(s.balls), ("batsman",)),
        "innings_histogram": Report(lambda s: batting.innings_histogram(s.balls), ("batsman",)),
        "phase_strike_rate_matrix": Report(lambda s: batting.phase_strike_rate_matrix(s.balls), ("batsman",)),
        "runs_by_season": Report(lambda s: batting.runs_by_season(s.balls), ("batsman",)),
    },
    "Bowling Analysis": {
        "bowler_card": Report(lambda s: bowling.bowler_card(s.balls), ("bowler",)),
        "wicket_type_counts": Report(lambda s: bowling.wicket_type_counts(s.balls), ("bowler",)),
        "phase_economy_matrix": Report(lambda s: bowling.phase_economy_matrix(s.balls), ("bowler",)),
        "wickets_by_season": Report(lambda s: bowling.wickets_by_season(s.balls), ("bowler",)),
    },
    "Team Strategy": {
        "toss_win_conversion": Report(lambda s: teams.toss_win_conversion(s.matches), teams=("toss_winner",)),
        "home_away_by_city": Report(lambda s: teams.home_away_by_city(s.matches, s.home_grounds), teams=("team",)),
        "team_head_to_head": Report(lambda s: teams.team_head_to_head(s.matches), teams=("team_a", "team_b")),
        "best_venue": Report(lambda s: teams.best_venue(s.matches), teams=("team",)),
    },
    "Player Comparison": {
        "batting_summary": Report(lambda s: batting.batting_summary(s.balls), ("batsman",)),
        "bowling_summary": Report(lambda s: bowling.bowling_summary(s.balls), ("bowler",)),
        "player_radar": Report(lambda s: batting.player_radar(s.balls), ("batsman",)),
        "career_trajectory": Report(lambda s: batting.career_trajectory(s.balls), ("batsman",)),
    },
    "Match Simulator": {
        "score_fixtures": Report(lambda s: models.score_fixtures(s.win_model, s.fixtures, s.matches, s.balls)),
        "win_factors": Report(lambda s: models.win_factors(s.win_model)),
    },
    "Rivalry Deep Dive": {
        "rivalry_record": Report(lambda s: rivalry.rivalry_record(s.matches), teams=RIVALS),
        "rivalry_first_innings": Report(lambda s: rivalry.rivalry_first_innings(s.matches, s.balls), teams=RIVALS),
        "rivalry_toss_impact": Report(lambda s: rivalry.rivalry_toss_impact(s.matches), teams=RIVALS),
        "rivalry_venues": Report(lambda s: rivalry.rivalry_venues(s.matches), teams=RIVALS),
        "rivalry_timeline": Report(lambda s: rivalry.rivalry_timeline(s.matches), teams=RIVALS),
        "rivalry_biggest_wins": Report(lambda s: rivalry.rivalry_biggest_wins(s.matches), teams=RIVALS),
        "rivalry_streak": Report(lambda s: rivalry.rivalry_streak(s.matches), teams=RIVALS),
    },
}


def refresh_dashboard(
    spark: SparkSession, tables: Tables, home_grounds: DataFrame, fixtures: DataFrame, path: str,
    players: tuple[str, ...] = (), chosen_teams: tuple[str, ...] = (), at_once: int = 4,
) -> DataFrame:
    """Store ``tables`` under ``path``, compute all pages from the stored copy and write each report there.

    ``path`` must be new: a dashboard reads the previous refresh until this one is
    complete. ``players`` and ``chosen_teams`` keep only rows that name one of them, in reports about players
    or teams. Returns (page, report, row_count).
    """
    write_tables(tables, path, mode="errorifexists")
    sources = Sources(read_tables(spark, path), home_grounds, fixtures)
    sources.win_model

    def write(item: tuple[str, str, Report]) -> tuple[str, str, int]:
        page, name, report = item
        report.rows(sources, players, chosen_teams).write.parquet(f"{path}/reports/{name}")
        return page, name, spark.read.parquet(f"{path}/reports/{name}").count()

    items = [(page, name, report) for page, reports in PAGES.items() for name, report in reports.items()]
    with ThreadPoolExecutor(at_once) as pool:  # small reports leave room for others
        return spark.createDataFrame(list(pool.map(write, items)), "page string, report string, row_count bigint")
