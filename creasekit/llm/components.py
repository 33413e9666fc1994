"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each round
    roughly squares the distance that labels travel, so long chains finish in
    few rounds. Minimums are combined before the shuffle; no node's neighbours
    are gathered in one place, and the joins are hinted to merge, so none
    builds a table of nodes in the driver's memory. Returns (node, component), one row per node
    that has an edge to another node; edges with a NULL end are ignored.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = materialize(_link_smaller(_link_larger(links)))
    return (
        links.select("node", F.col("low").alias("component"))
        .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")))
        .distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.where("low > node").join(smallest.hint("merge"), "node").select(F.col("low").alias("node"), F.col("m").alias("low"))


def _link_smaller(links: DataFrame) -> DataFrame:
    links = links.distinct()
    smallest = links.groupBy("node").agg(F.min("low").alias("m"))
    moved = links.join(smallest.hint("merge"), "node").where("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.unionByName(smallest.select("node", F.col("m").alias("low"))).distinct()
