"""Reports follow their inputs: new balls, new columns, changed settings, few players."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from creasekit.operators import batting, models
from creasekit.operators.compare import compare_players
from creasekit.plans import catalog, jobs
from creasekit.sources.tables import Tables, read_raw_csv, read_tables, tables_from_folder, write_tables


def test_reports_see_balls_added_later(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="growing-")
    for name in ("match_sheets", "team_aliases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    balls = spark.read.parquet(f"{sf0001}/ball_by_ball.parquet")

    def runs():
        return jobs.runs_by_season(spark, folder).agg(F.sum("runs")).first()[0]

    balls.where("match_id % 2 = 0").write.parquet(f"{folder}/ball_by_ball.parquet")
    half = runs()
    balls.where("match_id % 2 = 1").write.mode("append").parquet(f"{folder}/ball_by_ball.parquet")
    assert runs() > half


def test_reports_without_match_fields_do_not_join(spark, sf0001):
    d = tables_from_folder(spark, sf0001).deliveries
    plan = batting.batting_summary(d)._jdf.queryExecution().optimizedPlan().toString()
    assert "player_of_match" not in plan and "match_sheets" not in plan and "toss_decision" not in plan


def test_compared_players_keep_outs_at_the_other_end(spark, sf001):
    d = tables_from_folder(spark, sf001).deliveries
    players = [r.batsman for r in batting.top_batters(d, 2).collect()]
    whole = {r.batsman: r for r in batting.batting_summary(d).where(F.col("batsman").isin(*players)).collect()}
    compared = {r.player: r for r in compare_players(d, players).collect()}
    columns = batting.batting_summary(d).columns[1:]
    assert {p: [r[c] for c in columns] for p, r in compared.items()} == {p: [r[c] for c in columns] for p, r in whole.items()}


def test_a_single_batter_has_a_cluster(spark):
    features = spark.createDataFrame(
        [("Ann Lee", 30.0, 120.0, 40.0, 15.0, 12)],
        "batsman string, avg_runs double, strike_rate double, dot_ball_pct double, boundary_pct double, innings bigint")
    assert [r.cluster for r in models.cluster_batters(features).collect()] == ["Anchor"]


def test_stored_seasons_stay_text(spark, sf0001):
    t = tables_from_folder(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="years-"), "league")
    plain = F.col("season").rlike("^[0-9]{4}$")
    write_tables(Tables(t.matches.where(plain), t.deliveries.where(plain)), root)
    assert dict(read_tables(spark, root).deliveries.dtypes)["season"] == "string"


def test_exports_are_plain_csv(spark, sf0001):
    t = tables_from_folder(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "top")
    odd = t.deliveries.select("match_id", F.lit('say "hi", or\tnot').alias("said"), F.lit(None).cast("string").alias("none")).limit(3)
    catalog.export_csv(odd, out)
    rows = [r for f in glob.glob(f"{out}/*.csv") for r in csv.DictReader(open(f, encoding="utf-8"))]
    assert len(rows) == 3 and all(r["said"] == 'say "hi", or\tnot' and r["none"] == "" for r in rows)


def test_csv_cells_keep_quotes_breaks_and_spaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cells.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('id,note\n1,"two\nlines, ""quoted"""\n2, NA \n3,NA\n4,"#N/A N/A"\n')
    assert [r["note"] for r in read_raw_csv(spark, path).orderBy("id").collect()] == [
        'two\nlines, "quoted"', " NA ", None, None]
