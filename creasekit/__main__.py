"""Run one report from the command line.

    python -m creasekit REPORT DATA_DIR [--stored] [--season S] [--players NAME ...] [--teams NAME ...]
                        [--out PATH] [--format parquet|csv] [--show N]

REPORT is any job name in ``creasekit.plans.jobs`` (``--list`` prints them);
DATA_DIR holds the raw Parquet tables or, with ``--stored``, the tables that
``load_tables`` wrote. Chosen players and teams keep the rows that name one of
them; comparisons compare the chosen players. Without ``--out`` the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.plans import jobs
from creasekit.sources.tables import filter_by_season, read_tables, tables_from_folder

PLAYER_COLUMNS = ("player", "batsman", "bowler", "fielder", "batter1", "batter2", "player_a", "player_b")
TEAM_COLUMNS = ("team", "team1", "team2", "team_a", "team_b", "team_low", "team_high", "toss_winner", "champion",
                "batting_team", "bowling_team", "opponent")


def report_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def naming(df: DataFrame, columns: tuple[str, ...], chosen: list[str]) -> DataFrame:
    """Rows that name one of ``chosen`` in any of ``columns``; a report without such a column stays whole."""
    found = [F.col(c).isin(chosen) for c in columns if c in df.columns]
    return df.where(reduce(lambda a, b: a | b, found)) if found and chosen else df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creasekit", description="Run one cricket analytics report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--stored", action="store_true")
    parser.add_argument("--season")
    parser.add_argument("--players", nargs="+", default=[])
    parser.add_argument("--teams", nargs="+", default=[])
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return
    if args.report not in report_names() or not args.data_dir:
        parser.error("give a report name (see --list) and a data folder")
    spark = SparkSession.builder.appName(f"creasekit-{args.report}").getOrCreate()
    source = args.data_dir
    if args.stored or args.season:
        tables = read_tables(spark, source) if args.stored else tables_from_folder(spark, source)
        source = filter_by_season(tables, args.season or "All")
    report = getattr(jobs, args.report)
    takes_players = "players" in inspect.signature(report).parameters
    df = report(spark, source, **({"players": args.players} if takes_players else {}))
    df = naming(df, TEAM_COLUMNS, args.teams)
    if not takes_players:
        df = naming(df, PLAYER_COLUMNS, args.players)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
