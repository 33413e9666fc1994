"""Restoring run and extras values that follow from the others of the same record.

No value is negative, the total is bat runs plus extras, and the extras are the
sum of their kinds. All of this comes down to one range for the extras, so no
combinations are tried.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRA_KINDS = ("wide_runs", "noball_runs", "bye_runs", "legbye_runs", "penalty_runs")
NUMBERS = ("batsman_runs", "extra_runs", "total_runs", *EXTRA_KINDS)


def repair_numbers(balls: DataFrame) -> DataFrame:
    """``balls`` with every NULL number filled that can have one value only, and a ``status``.

    ``status`` is ``complete`` for records that were right as they are,
    ``repaired``, ``open`` (a NULL is left) or ``contradictory`` (nothing fits,
    nothing is filled). Numbers that are present never change.
    """
    bat, extra, total = (F.col(c).cast("bigint") for c in NUMBERS[:3])
    known = reduce(add, (F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in EXTRA_KINDS))
    missing = reduce(add, (F.col(c).isNull().cast("int") for c in EXTRA_KINDS))
    # greatest and least pass over NULL, which here stands for "no limit".
    least = F.greatest(known, extra, total - bat)
    most = F.least(F.when(missing == 0, known), extra, total - F.coalesce(bat, F.lit(0)))
    negative = reduce(lambda a, b: a | b, (F.coalesce(F.col(c) < 0, F.lit(False)) for c in NUMBERS))
    x = balls.withColumns({"_least": least, "_most": most, "_known": known, "_missing": missing, "_negative": negative})
    fits = ~F.col("_negative") & F.coalesce(F.col("_least") <= F.col("_most"), F.lit(True))
    extras = F.when(F.col("_least") == F.col("_most"), F.col("_least"))
    rest = extras - F.col("_known")
    values = {"batsman_runs": total - extras, "extra_runs": extras, "total_runs": bat + extras}
    values |= {c: F.when((rest == 0) | (F.col("_missing") == 1), rest) for c in EXTRA_KINDS}
    filled = {c: F.coalesce(F.col(c), F.when(fits, v).cast(balls.schema[c].dataType)) for c, v in values.items()}
    had_null, has_null = (reduce(lambda a, b: a | b, (c.isNull() for c in columns))
                          for columns in (map(F.col, NUMBERS), filled.values()))
    status = F.when(~fits, "contradictory").when(~had_null, "complete").when(has_null, "open").otherwise("repaired")
    return x.select(*(filled[c].alias(c) if c in filled else F.col(c) for c in balls.columns), status.alias("status"))
