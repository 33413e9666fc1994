"""Name tidying as Column expressions.

The expressions are written as Spark SQL text and parsed once per column,
which keeps plan building cheap even when many columns are cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def squeeze_spaces_sql(x: str) -> str:
    """Trim and collapse every Unicode white-space run (tabs, no-break spaces) to one space."""
    return f"trim(regexp_replace({x}, '(?U)\\\\s+', ' '))"


def title_case_lower_names_sql(x: str) -> str:
    """Capitalize a name only when it has letters and none is upper case.

    Each letter that starts the text or follows a non-letter is upper-cased
    (``o'neil-ray`` becomes ``O'Neil-Ray``); mixed-case names are kept as
    written. ``initcap`` is not used because it only splits on spaces.
    """
    pieces = f"split({x}, '(?<=[^\\\\p{{L}}])')"
    titled = f"array_join(transform({pieces}, p -> concat(upper(substring(p, 1, 1)), substring(p, 2))), '')"
    # "Has a cased letter and none is upper case": title-casing cannot change
    # a name without cased letters, so no letter test is needed beyond this.
    return f"CASE WHEN lower({x}) = {x} AND upper({x}) <> {x} THEN {titled} ELSE {x} END"


def squeeze_spaces(c: Column | str) -> Column:
    """Trim and collapse every white-space run to one space; NULL stays NULL."""
    if isinstance(c, str):
        return F.expr(squeeze_spaces_sql(_quote(c)))
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def clean_player(name: str) -> Column:
    """Tidy a player name column: squeeze spaces, then title-case all-lower names."""
    inner = f"({squeeze_spaces_sql(_quote(name))})"
    return F.expr(title_case_lower_names_sql(inner))


def alias_key(c: Column | str) -> Column:
    """Lookup key of a team spelling: spaces squeezed, lower case."""
    if isinstance(c, str):
        return F.expr(f"lower({squeeze_spaces_sql(_quote(c))})")
    return F.lower(squeeze_spaces(c))
