"""Filtering captures by the URL lists that held when they were fetched.

Dated list entries (a domain is added or removed) become validity intervals.
Every capture is joined to the intervals of its host and the domains above it
and judged as of its fetch time, so a page fetched before its domain was
listed, or after it was taken off, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; NULL if there is none."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """From entries (domain, category, listed, at) to intervals (domain, category, since, until).

    ``listed`` is true where the domain joins the category's list and false
    where it leaves. ``until`` is NULL while an entry still holds. Entries
    without a domain, a time or ``listed`` are ignored; of entries at the same
    time, one that lists the domain wins.
    """
    known = entries.where("domain IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL")
    changes = known.groupBy(F.lower("domain").alias("domain"), "category", "at").agg(F.bool_or("listed").alias("listed"))
    following = Window.partitionBy("domain", "category").orderBy("at")
    return changes.withColumn("until", F.lead("at").over(following)).where("listed").select(
        "domain", "category", F.col("at").alias("since"), "until")


def domains_above(host: Column) -> Column:
    """The host and all domains that hold it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                   url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Lists that hold each capture's host at its fetch time.

    Returns (id, host, fetch time, categories, blocked), one row per capture.
    The lists are joined to distinct hosts first, so a host with very many
    captures is looked up once and its captures never multiply. Captures
    without a host or a time are not blocked.
    """
    rows = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), F.col(time_col).alias("at"))
    hosts = rows.where("host IS NOT NULL").select("host").distinct()
    listed = (
        hosts.select("host", F.explode(domains_above(F.col("host"))).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("host").agg(F.collect_list(F.struct("category", "since", "until")).alias("intervals"))
    )
    active = F.filter("intervals", lambda i: (i["since"] <= F.col("at")) & (i["until"].isNull() | (F.col("at") < i["until"])))
    categories = F.array_sort(F.array_distinct(F.transform(active, lambda i: F.coalesce(i["category"], F.lit("")))))
    return rows.join(listed, "host", "left").select(
        F.col("id").alias(id_col), "host", F.col("at").alias(time_col),
        F.coalesce(categories, F.array().cast("array<string>")).alias("categories")
    ).withColumn("blocked", F.size("categories") > 0)
