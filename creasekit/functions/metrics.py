"""Cricket terms as Spark Column expressions.

Every operator states its counting rules through these helpers so that
"a legal ball", "a credited wicket" or "the powerplay" mean the same thing
everywhere. All of them are plain JVM expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that do not count as the bowler's wicket.
NOT_CREDITED_KINDS = ("run out", "retired hurt", "retired out", "obstructing the field")

# Phases of a twenty-over innings: label, first over, last over.
PHASES = (("Powerplay", 1, 6), ("Middle", 7, 15), ("Death", 16, 20))

# Dismissal classes, tested in this order as substrings of the lower-cased kind.
DISMISSAL_CLASSES = ("bowled", "caught", "lbw", "run out", "stumped")


def col0(name: str) -> Column:
    """A numeric column with NULL read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def faced() -> Column:
    """The striker faced the ball: anything but a wide (a no-ball counts)."""
    return col0("wide_runs") == 0


def legal() -> Column:
    """A legal delivery: neither a wide nor a no-ball."""
    return (col0("wide_runs") == 0) & (col0("noball_runs") == 0)


def conceded() -> Column:
    """Runs charged to the bowler: byes, leg-byes and penalties excluded."""
    return col0("total_runs") - col0("bye_runs") - col0("legbye_runs") - col0("penalty_runs")


def credited(fold_case: bool = False) -> Column:
    """A wicket credited to the bowler; a NULL kind is credited.

    ``fold_case`` compares the lower-cased kind with the exclusion list, so
    that ``Run out`` is excluded too; without it the comparison is exact.
    """
    kind = F.lower(F.col("dismissal_kind")) if fold_case else F.col("dismissal_kind")
    return (F.col("is_wicket") == 1) & (kind.isNull() | ~kind.isin(*NOT_CREDITED_KINDS))


def any_wicket() -> Column:
    return F.col("is_wicket") == 1


def dot() -> Column:
    """No run of any kind off the delivery."""
    return F.col("total_runs") == 0


def boundary_runs() -> Column:
    """Runs off the bat when they are a four or a six, else 0."""
    return F.when(F.col("batsman_runs").isin(4, 6), F.col("batsman_runs")).otherwise(F.lit(0))


def in_phase(label: str) -> Column:
    for name, lo, hi in PHASES:
        if name == label:
            return F.col("over").between(lo, hi)
    raise ValueError(f"unknown phase {label!r}")


def phase() -> Column:
    """Phase label of an over; NULL outside overs 1-20."""
    expr = None
    for name, lo, hi in PHASES:
        cond = F.col("over").between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def dismissal_class(kind: str = "dismissal_kind") -> Column:
    """First class whose name occurs in the lower-cased kind, else ``other``."""
    low = F.lower(F.coalesce(F.col(kind), F.lit("")))
    expr = None
    for name in DISMISSAL_CLASSES:
        cond = low.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` holds, as a bigint (0 for none)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("bigint")


def ratio(num: Column, den: Column, scale: float = 1.0, zero: float | None = None) -> Column:
    """``scale * num / den`` as a double; NULL (or ``zero``) when den is 0 or NULL."""
    value = F.lit(float(scale)) * num.cast("double") / den.cast("double")
    if scale == 1.0:
        value = num.cast("double") / den.cast("double")
    out = F.when(den.isNotNull() & (den != 0), value)
    if zero is not None:
        out = out.otherwise(F.lit(float(zero)))
    return out


def sorted_pair(a: str, b: str) -> tuple[Column, Column]:
    """(smaller, larger) of two string columns in code-point order.

    ``least``/``greatest`` skip NULLs, so the pair is spelled out with ``when``.
    """
    first = F.when(F.col(a) <= F.col(b), F.col(a)).otherwise(F.col(b))
    second = F.when(F.col(a) <= F.col(b), F.col(b)).otherwise(F.col(a))
    return first, second
