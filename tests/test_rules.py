"""Hand-computed cases for the order-sensitive and edge-case rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creasekit.operators import  rivalry, teams
from creasekit.functions.names import clean_player


def test_player_names_are_tidied(spark):
    # Made-up names with stray spacing, tabs and a no-break space.
    names = ["o'neil-ray", "  ab  de\t", "McDonald", "josé  álvarez", "ÉLAN", None, "r2d2 x"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_player("n")).collect()]
    assert got == ["O'Neil-Ray", "Ab De", "McDonald", "José Álvarez", "ÉLAN", None, "R2D2 X"]


def _aliases(spark):
    return spark.createDataFrame(
        [("eastmoor lancers", "Eastmoor Lancers"), ("eastmoor daredevils", "Eastmoor Lancers")], "alias string, team string"
    )


def _sheets(spark, rows):
    schema = "match_id bigint, season string, date date, venue string, team1 string, team2 string, " \
             "toss_winner string, toss_decision string, winner string, result_margin int, neutral_venue int, city string"
    return spark.createDataFrame(rows, schema)


def test_rivalry_streak_is_capped_by_the_timeline(spark):
    rows = [(i, "2020", dt.date(2020, 1, 1) + dt.timedelta(days=i), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha",
             10, 0, "C") for i in range(1, 13)]
    got = rivalry.rivalry_streak(_sheets(spark, rows)).collect()
    assert (got[0]["team"], got[0]["streak"]) == ("Alpha", 10)
    tl = rivalry.rivalry_timeline(_sheets(spark, rows)).orderBy("meeting").collect()
    assert [r["match_id"] for r in tl] == list(range(3, 13))


def test_rivalry_timeline_puts_undated_last(spark):
    rows = [
        (1, "2020", None, "G", "Beta", "Alpha", "Alpha", "bat", "Beta", 1, 0, "C"),
        (2, "2020", dt.date(2020, 1, 2), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
        (3, "2020", dt.date(2020, 1, 1), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
    ]
    tl = rivalry.rivalry_timeline(_sheets(spark, rows), last=2).orderBy("meeting").collect()
    assert [r["match_id"] for r in tl] == [2, 1]
    st = rivalry.rivalry_streak(_sheets(spark, rows), last=2).collect()
    assert (st[0]["team"], st[0]["streak"]) == ("Beta", 1)


def test_rolling_form_window_two(spark):
    rows = [
        (1, "2020", dt.date(2020, 1, 1), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
        (2, "2020", dt.date(2020, 1, 2), "G", "Alpha", "Beta", "Alpha", "bat", "Beta", 1, 0, "C"),
        (3, "2020", dt.date(2020, 1, 3), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
    ]
    got = teams.rolling_form(_sheets(spark, rows), team="Alpha", window=2).orderBy("match_number").collect()
    assert [r["rolling_win_pct"] for r in got] == [100.0, 50.0, 50.0]


def test_season_champions_falls_back_without_finals(spark):
    rows = [
        (1, "2020", dt.date(2020, 1, 1), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
        (2, "2020", None, "G", "Alpha", "Beta", "Alpha", "bat", "Beta", 1, 0, "C"),
        (3, "2021", dt.date(2021, 1, 1), "G", "Alpha", "Beta", "Alpha", "bat", "Alpha", 1, 0, "C"),
    ]
    m = _sheets(spark, rows).withColumn("match_type", F.lit("League"))
    got = sorted(tuple(r) for r in teams.season_champions(m).collect())
    assert got == [("2020", "Beta"), ("2021", "Alpha")]
    m2 = m.withColumn("match_type", F.when(F.col("match_id") == 1, "final").otherwise("League"))
    assert sorted(tuple(r) for r in teams.season_champions(m2).collect()) == [("2020", "Alpha")]
