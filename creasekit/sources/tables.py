"""Reading raw inputs and storing, reading and profiling the clean tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasekit.sources.cleaning import clean_deliveries, clean_matches, enrich_deliveries

# What a scorer's CSV export writes for a missing cell.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``; a missing file raises an error."""
    if isinstance(folder, Tables):
        raise TypeError(f"this report also reads {name}: give the folder with the raw inputs")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headed CSV file, or a folder of them, with every column as text.

    Cells that stand for a missing value are NULL. Types are conformed later by the cleaning
    functions. Quoted cells may hold line breaks, so a file is read by one
    task: export a long history as several files.
    """
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False)
    return df.select(*(F.when(~F.col(f"`{c}`").isin(*CSV_NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns))


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of the ingest job."""

    sheets: DataFrame
    balls: DataFrame
    aliases: DataFrame


def raw_inputs(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs(
        sheets=read_parquet_table(spark, folder, "match_sheets"),
        balls=read_parquet_table(spark, folder, "ball_by_ball"),
        aliases=read_parquet_table(spark, folder, "team_aliases"),
    )


@dataclass(frozen=True)
class Tables:
    """The clean matches table and the enriched deliveries table."""

    matches: DataFrame
    deliveries: DataFrame


def build_tables(raw: RawInputs) -> Tables:
    """Clean both raw inputs and copy the match fields onto every ball (lazy)."""
    matches = clean_matches(raw.sheets, raw.aliases)
    deliveries = enrich_deliveries(clean_deliveries(raw.balls, raw.aliases), matches)
    return Tables(matches=matches, deliveries=deliveries)


def tables_from_folder(spark: SparkSession, folder: str) -> Tables:
    """The clean tables of the raw inputs in ``folder``, as lazy plans over the files that are there now."""
    return build_tables(raw_inputs(spark, folder))


def write_tables(tables: Tables, path: str, mode: str = "overwrite") -> None:
    """Store ``matches`` and ``deliveries`` under ``path``.

    ``mode`` is ``overwrite`` (replace both), ``ignore`` (build only when
    missing) or ``errorifexists`` (only a new folder). Deliveries are partitioned by season, so season-scoped reads
    prune files, and sorted by match within each file so Parquet statistics
    skip row groups on match filters. Hash partitioning on the match
    spreads every season over many writer tasks, so no
    task holds a whole season however large the history grows, and needs
    no sampling pass over the input. Balls that a join has just dealt by match stay where they are.
    """
    if mode not in ("overwrite", "ignore", "errorifexists"):
        raise ValueError("mode must be 'overwrite', 'ignore' or 'errorifexists'")
    root = path.rstrip("/")
    tables.matches.write.mode(mode).parquet(f"{root}/matches")
    write_deliveries(tables.deliveries, root, mode)


def write_deliveries(deliveries: DataFrame, path: str, mode: str, only_its_seasons: bool = False) -> None:
    """Store the balls under ``path``; ``only_its_seasons`` leaves the files of all other seasons alone."""
    (
        deliveries.repartition("match_id")
        .sortWithinPartitions("season", "match_id", "inning", "over", "ball")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if only_its_seasons else "static")
        .partitionBy("season")
        .parquet(f"{path}/deliveries")
    )


def read_tables(spark: SparkSession, path: str) -> Tables:
    """The stored tables; ``season`` stays text even where every label is a plain year."""
    root = path.rstrip("/")
    found = spark.read.parquet(f"{root}/deliveries").schema
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "season" else f.dataType) for f in found])
    return Tables(
        matches=spark.read.parquet(f"{root}/matches"),
        deliveries=spark.read.schema(schema).parquet(f"{root}/deliveries"),
    )


def load_csv_tables(spark: SparkSession, sheets: str, balls: str, aliases: DataFrame, output: str) -> Tables:
    """Clean a match file and a ball file in CSV, store both tables under ``output`` and return them."""
    raw = RawInputs(read_raw_csv(spark, sheets), read_raw_csv(spark, balls), aliases)
    write_tables(build_tables(raw), output)
    return read_tables(spark, output)


def filter_by_season(tables: Tables, season: str = "All") -> Tables:
    """Keep one season, compared exactly as text; ``'All'`` keeps everything.

    On stored tables the filter prunes the season partitions.
    """
    if season == "All":
        return tables
    return Tables(
        matches=tables.matches.where(F.col("season") == F.lit(season)),
        deliveries=tables.deliveries.where(F.col("season") == F.lit(season)),
    )


def dimension_values(tables: Tables) -> DataFrame:
    """Distinct non-NULL seasons, batters, bowlers, teams and venues as (dimension, value)."""
    m, d = tables.matches, tables.deliveries
    parts = [
        m.select(F.lit("season").alias("dimension"), F.col("season").alias("value")),
        d.select(F.lit("batter").alias("dimension"), F.col("batsman").alias("value")),
        d.select(F.lit("bowler").alias("dimension"), F.col("bowler").alias("value")),
        m.select(F.lit("team").alias("dimension"), F.col("team1").alias("value")),
        m.select(F.lit("team").alias("dimension"), F.col("team2").alias("value")),
        m.select(F.lit("venue").alias("dimension"), F.col("venue").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def _profile(df: DataFrame, table_name: str, extra: dict, top: int = 10) -> DataFrame:
    """Row count, column count, ``extra`` one-row aggregates and the ``top``
    most-NULL columns (ties by name) of ``df``, from one aggregation."""
    stats = df.agg(
        F.count(F.lit(1)).cast("string").alias("rows"),
        *(expr.alias(name) for name, expr in extra.items()),
        *(F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in df.columns),
    )
    headline = stats.select(
        "rows", F.lit(str(len(df.columns))).alias("columns"), *extra
    ).unpivot([], ["rows", "columns", *extra], "metric", "value")
    nulls = stats.select(*(f"`nulls:{c}`" for c in df.columns)).unpivot(
        [], [f"nulls:{c}" for c in df.columns], "metric", "n"
    )
    worst = nulls.orderBy(F.col("n").desc(), F.col("metric").asc()).limit(top).select(
        "metric", F.col("n").cast("string").alias("value")
    )
    return headline.unionByName(worst).select(F.lit(table_name).alias("table_name"), "metric", "value")


def data_quality_report(tables: Tables) -> DataFrame:
    """Sizes, date range, distinct teams and players, and most-NULL columns.

    One row per (table_name, metric) with the value as text.
    """
    m, d = tables.matches, tables.deliveries
    matches_part = _profile(m, "matches", {
        "min_date": F.date_format(F.min("date"), "yyyy-MM-dd"),
        "max_date": F.date_format(F.max("date"), "yyyy-MM-dd"),
    })
    teams = (
        m.select(F.explode(F.array("team1", "team2", "toss_winner", "winner")).alias("t"))
        .where(F.col("t").isNotNull())
        .agg(F.count_distinct("t").cast("string").alias("value"))
        .select(F.lit("matches").alias("table_name"), F.lit("teams").alias("metric"), "value")
    )
    players = (
        d.select(F.explode(F.array("batsman", "non_striker", "bowler", "player_dismissed", "fielder")).alias("p"))
        .where(F.col("p").isNotNull())
        .agg(F.count_distinct("p").cast("string").alias("value"))
        .select(F.lit("deliveries").alias("table_name"), F.lit("players").alias("metric"), "value")
    )
    return matches_part.unionByName(teams).unionByName(_profile(d, "deliveries", {})).unionByName(players)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as UTF-8 CSV with a header row; quotes inside a field are doubled."""
    df.write.mode(mode).option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
