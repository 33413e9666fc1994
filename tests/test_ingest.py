"""Raw CSV layouts, stored tables and season pruning."""

from __future__ import annotations

import os
import re
import tempfile
import threading

from pyspark.sql import functions as F

from creasekit.operators import batting
from creasekit.plans import catalog
from creasekit.sources.tables import (
    Tables, export_csv, filter_by_season, read_tables, tables_from_folder, write_tables,
)
from tests.conftest import assert_same_rows


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_stored_tables_round_trip_and_prune(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-"), "league")
    live = tables_from_folder(spark, sf0001)
    write_tables(live, root)
    write_tables(live, root, mode="ignore")  # already there: left as is
    stored = read_tables(spark, root)
    assert stored.deliveries.count() == live.deliveries.count()
    assert_same_rows([tuple(r) for r in batting.season_top_scorer(stored.deliveries).collect()],
                     [tuple(r) for r in batting.season_top_scorer(live.deliveries).collect()])
    season = stored.matches.where(F.col("season").isNotNull()).first()["season"]
    one = filter_by_season(stored, season)
    plan = one.deliveries._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and all("season" in f for f in filters), filters
    assert one.deliveries.where(F.col("season") != season).count() == 0
    assert filter_by_season(stored, "All").deliveries.count() == stored.deliveries.count()


def test_family_runs_and_exports(spark, sf0001):
    t = tables_from_folder(spark, sf0001)
    results = catalog.run_analysis("bowling", t)
    assert set(results) == set(catalog.BOWLING)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "batting")
    rows = catalog.run_and_export("batting", t, out)
    back = {name: spark.read.option("header", True).csv(f"{out}/{name}").count() for name in catalog.BATTING}
    assert sum(back.values()) == rows.count()
    export_csv(batting.top_run_scorers(t.deliveries), out + "-top")
    assert spark.read.option("header", True).csv(out + "-top").columns == ["batsman", "total_runs", "team"]


def test_family_exports_several_reports_at_once(spark, monkeypatch):
    together = threading.Barrier(2, timeout=30)  # broken if one export waits for the end of another

    def export(df, folder):
        together.wait()
        export_csv(df, folder)

    numbers = spark.range(3)
    monkeypatch.setattr(catalog, "export_csv", export)
    monkeypatch.setitem(catalog.FAMILIES, "batting", {"all": lambda t: t.matches, "odd": lambda t: t.matches.where("id % 2 = 1")})
    rows = catalog.run_and_export("batting", Tables(numbers, numbers), os.path.join(tempfile.mkdtemp(prefix="export-"), "both"))
    assert sorted(map(tuple, rows.collect())) == [("all", f'{{"id":{i}}}') for i in range(3)] + [("odd", '{"id":1}')]
