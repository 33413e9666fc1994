"""Every report that has reference SQL matches DuckDB on the sf0.01 and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from creasekit.plans import jobs
from creasekit.plans.reference_sql import reference_queries
from tests.conftest import assert_same_rows

RAW_TABLES = ("match_sheets", "ball_by_ball", "team_aliases", "home_grounds", "upcoming_fixtures")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _normalize_duck(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return out


@pytest.mark.parametrize("name", sorted(reference_queries()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    expected = _normalize_duck(duck(folder, reference_queries()[name]))
    actual = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert_same_rows(actual, expected)
