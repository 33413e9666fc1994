"""Wide (matrix) forms of long reports, for grids and heatmaps.

Reports are long tables; a grid is a pivot of one as the last step. The
pivot values are passed explicitly so Spark needs no extra pass to find
them; when the caller does not know them, they are read from the (small,
already aggregated) long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.operators.batting import matchup_strike_rates, top_batters, top_bowlers
from creasekit.operators.teams import team_head_to_head, toss_win_conversion


def to_matrix(long: DataFrame, row: str, column: str, value: str, columns: list | None = None,
              fill=None) -> DataFrame:
    """Pivot ``long`` into one row per ``row`` and one column per ``column`` value.

    Missing cells are NULL, or ``fill`` when given.
    """
    if columns is None:
        columns = [r[0] for r in long.select(column).distinct().orderBy(column).collect()]
    wide = long.groupBy(row).pivot(column, columns).agg(F.first(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(c) for c in columns])
    return wide.orderBy(row)


def head_to_head_grid(m: DataFrame) -> DataFrame:
    """Matches and win percentage of every side against every side.

    Both are NULL for a side with itself and for sides that never met. The
    side names are gathered once (a scalar subquery) and listed per side.
    """
    sides = m.select(F.explode(F.array("team1", "team2")).alias("team_a")).where("team_a IS NOT NULL").distinct()
    names = sides.agg(F.collect_list("team_a")).scalar()
    met = team_head_to_head(m).select("team_a", "team_b", "matches", F.col("team_a_win_pct").alias("win_pct"))
    return sides.select("team_a", F.explode(names).alias("team_b")).join(met, ["team_a", "team_b"], "left")


def head_to_head_matrix(m: DataFrame, fill=None) -> DataFrame:
    """The win percentages of ``head_to_head_grid`` side by side: a row per side, a column per opponent.

    Empty cells are NULL (or ``fill``, as on a dashboard that shows them as 0).
    """
    return to_matrix(head_to_head_grid(m), "team_a", "team_b", "win_pct", fill=fill).withColumnRenamed("team_a", "team")


def strike_rate_grid(d: DataFrame, top: int = 10) -> DataFrame:
    """Strike rate of each top run scorer against each top wicket-taker, NULL where they never met."""
    bowlers = top_bowlers(d, top).agg(F.collect_list("bowler")).scalar()
    cells = top_batters(d, top).select("batsman", F.explode(bowlers).alias("bowler"))
    rates = matchup_strike_rates(d, top).select("batsman", "bowler", "strike_rate")
    return cells.join(rates, ["batsman", "bowler"], "left")


def strike_rate_matrix(d: DataFrame, top: int = 10) -> DataFrame:
    """``strike_rate_grid`` side by side: a row per batter, a column per bowler."""
    return to_matrix(strike_rate_grid(d, top), "batsman", "bowler", "strike_rate")


def toss_conversion_matrix(m: DataFrame) -> DataFrame:
    """Toss-to-win percentage by toss winner (rows) and decision as stored (columns), gaps as 0."""
    return to_matrix(toss_win_conversion(m), "toss_winner", "toss_decision", "win_pct", fill=0.0)
