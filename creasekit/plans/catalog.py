"""Named analyses and families, run over the stored tables.

The three families are the long-standing named reports: ten batting, ten
bowling and twelve team reports. ``run_analysis`` runs one by name or a
whole family; ``family_as_rows`` returns a family as one long table of
(analysis, row as JSON), which is a single lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.operators import batting, bowling, teams
from creasekit.sources.tables import Tables, export_csv

Analysis = Callable[[Tables], DataFrame]

BATTING: dict[str, Analysis] = {
    "season_top_scorer": lambda t: batting.season_top_scorer(t.deliveries),
    "consistency_index": lambda t: batting.consistency_index(t.deliveries),
    "strike_rate_by_phase": lambda t: batting.strike_rate_by_phase(t.deliveries),
    "boundary_analysis": lambda t: batting.boundary_analysis(t.deliveries),
    "batting_vs_teams": lambda t: batting.batting_vs_teams(t.deliveries),
    "opening_partnerships": lambda t: batting.opening_partnerships(t.deliveries),
    "early_wicket_impact": lambda t: batting.early_wicket_impact(t.deliveries),
    "after_dot_streaks": lambda t: batting.after_dot_streaks(t.deliveries),
    "score_brackets": lambda t: batting.score_brackets(t.deliveries),
    "dismissal_breakdown": lambda t: batting.dismissal_breakdown(t.deliveries),
}

BOWLING: dict[str, Analysis] = {
    "season_top_wicket_taker": lambda t: bowling.season_top_wicket_taker(t.deliveries),
    "economy_by_phase": lambda t: bowling.economy_by_phase(t.deliveries),
    "dot_ball_percentage": lambda t: bowling.dot_ball_percentage(t.deliveries),
    "death_specialists": lambda t: bowling.death_specialists(t.deliveries),
    "bowling_vs_hand": lambda t: bowling.bowling_vs_hand(t.deliveries),
    "pressure_before_wickets": lambda t: bowling.pressure_before_wickets(t.deliveries),
    "bowling_discipline": lambda t: bowling.bowling_discipline(t.deliveries),
    "wickets_by_over": lambda t: bowling.wickets_by_over(t.deliveries),
    "most_expensive_overs": lambda t: bowling.most_expensive_overs(t.deliveries),
    "powerplay_vs_death": lambda t: bowling.powerplay_vs_death(t.deliveries),
}

TEAM: dict[str, Analysis] = {
    "toss_impact": lambda t: teams.toss_impact(t.matches),
    "powerplay_vs_outcome": lambda t: teams.powerplay_vs_outcome(t.deliveries),
    "venue_analysis": lambda t: teams.venue_analysis(t.matches, t.deliveries),
    "top_partnerships": lambda t: batting.top_partnerships(t.deliveries),
    "win_rate_by_required_rate": lambda t: teams.win_rate_by_required_rate(t.matches, t.deliveries),
    "season_team_performance": lambda t: teams.season_team_performance(t.matches, t.deliveries),
    "chase_success_by_target": lambda t: teams.chase_success_by_target(t.matches, t.deliveries),
    "toss_decision_trend": lambda t: teams.toss_decision_trend(t.matches),
    "powerplay_distribution": lambda t: teams.powerplay_distribution(t.deliveries),
    "run_rate_by_over": lambda t: teams.run_rate_by_over(t.deliveries),
    "upsets": lambda t: teams.upsets(t.matches),
    "team_head_to_head": lambda t: teams.team_head_to_head(t.matches),
}

FAMILIES: dict[str, dict[str, Analysis]] = {"batting": BATTING, "bowling": BOWLING, "team": TEAM}


def family_members(family: str, tables: Tables) -> dict[str, Analysis]:
    """The family's analyses; the batting-hand report is skipped when that column is absent."""
    members = dict(FAMILIES[family])
    if family == "bowling" and "batsman_hand" not in tables.deliveries.columns:
        members.pop("bowling_vs_hand")
    return members


def run_analysis(name: str, tables: Tables) -> DataFrame | dict[str, DataFrame]:
    """Run one named analysis, or every analysis of a family when ``name`` is a family."""
    if name in FAMILIES:
        return {n: fn(tables) for n, fn in family_members(name, tables).items()}
    for members in FAMILIES.values():
        if name in members:
            return members[name](tables)
    raise KeyError(f"unknown analysis {name!r}")


def _as_rows(results: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(n).alias("analysis"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for n, df in results.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def family_as_rows(family: str, tables: Tables) -> DataFrame:
    """A whole family as one table of (analysis, row), each row as JSON text with all its fields."""
    return _as_rows(run_analysis(family, tables))


def run_and_export(name: str, tables: Tables, path: str, at_once: int = 4) -> DataFrame:
    """Run an analysis and write it as a headed UTF-8 CSV under ``path``.

    A family gives one CSV folder per analysis, ``at_once`` of them at the same time. Returns what was written, read
    back from the files: the table of one analysis, or a family's rows as
    (analysis, row), each row as JSON text.
    """
    results = run_analysis(name, tables)
    spark = tables.matches.sparkSession

    def written(df: DataFrame, folder: str) -> DataFrame:
        export_csv(df, folder)
        return spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(folder)

    if name not in FAMILIES:
        return written(results, path)
    with ThreadPoolExecutor(at_once) as pool:  # small reports leave room for others
        return _as_rows(dict(zip(results, pool.map(written, results.values(), (f"{path}/{n}" for n in results)))))
