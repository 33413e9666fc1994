"""Approximate nearest neighbours by cosine: a graph built by NN-descent, searched greedily.

A vector's neighbours are likely neighbours of each other. Starting from
vectors that random projections put side by side, every round joins each
vector with the neighbours of its neighbours and keeps the closest. Rounds work
on codes of one byte per dimension; the results are scored on the
original vectors. Equal vectors are one node of the graph, however many there
are, and no step holds more than a bounded number of rows per node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize, store_round

PROJECTIONS = 4
START_GROUP = 128
GROUPS_AT_ONCE = 512
NOT_SCORED = -2.0


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)


def _numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _encode(dimensions: int):
    """A vector's direction in one signed byte per dimension, and its sort key in each projection."""
    axes = np.random.default_rng(11).normal(size=(dimensions, PROJECTIONS * 62))
    powers = 1 << np.arange(61, -1, -1, dtype=np.int64)

    @F.arrow_udf("code binary, keys array<long>")
    def of_batch(vectors: pa.Array) -> pa.Array:
        v = _numbers(vectors, dimensions)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        signs = (v @ axes > 0).reshape(-1, PROJECTIONS, 62)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes() for row in np.rint(127 * v).astype(np.int8)], pa.binary()),
             pa.array((signs @ powers).tolist(), pa.list_(pa.int64()))], ["code", "keys"])

    return of_batch


def _directions(codes: pa.Array) -> np.ndarray:
    v = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _edges(node: np.ndarray, near: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(near), pa.array(score.astype(np.float32))], ["node", "id", "score"])


def _meet(size: int, count: int):
    """Score all pairs among the rows (hub, id, code, reach) of a hub; keep each id's ``count`` best beyond its reach.

    Rows come sorted by hub. A hub with many rows is cut into groups of
    ``size``, so the pairs grow with the rows and not with their square.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hub, ids, reach = (batch.column(i).to_numpy() for i in (0, 1, 3))
            v = _directions(batch.column(2))
            starts = np.flatnonzero(np.r_[True, hub[1:] != hub[:-1]][:len(hub)])
            place = np.arange(len(hub)) - np.repeat(starts, np.diff(np.r_[starts, len(hub)]))
            group = np.cumsum(place % size == 0) - 1
            members = np.full((group.max(initial=-1) + 1, size), -1)
            members[group, place % size] = np.arange(len(hub))
            for at in range(0, len(members), GROUPS_AT_ONCE):
                m = members[at:at + GROUPS_AT_ONCE]
                scores = v[m] @ v[m].transpose(0, 2, 1)
                scores[(m < 0)[:, None, :] | (ids[m][:, :, None] == ids[m][:, None, :])] = NOT_SCORED
                if size > count:
                    reached = np.maximum(reach[m], np.partition(scores, size - count - 1)[:, :, size - count - 1])
                else:
                    reached = reach[m]
                g, i, j = np.nonzero((scores > np.maximum(reached, NOT_SCORED)[:, :, None]) & (m >= 0)[:, :, None])
                yield _edges(ids[m[g, i]], ids[m[g, j]], scores[g, i, j])

    return run


EDGES = "node long, id long, score float"


def _closest(edges: DataFrame, count: int) -> DataFrame:
    """The ``count`` best different neighbours of every node."""
    once = edges.repartition("node").dropDuplicates(["node", "id"])
    order = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("id").alias("node"), F.col("node").alias("id"), "score"))


def neighbour_graph(
    codes: DataFrame, count: int = 20, group: int = 40, rounds: int = 6, gain: float = 0.005,
) -> DataFrame:
    """Edges (node, id, score) from every node of ``codes`` (node, code, keys) to about its ``count`` closest.

    The neighbours of a node, and the nodes that it is a neighbour of, meet in
    groups of ``group``. Ends after ``rounds`` rounds, or when one raises the mean
    score by less than ``gain``.
    """
    keyed = codes.select("node", "code", F.posexplode("keys").alias("projection", "key"))
    sides = keyed.repartitionByRange("projection", "key").sortWithinPartitions("projection", "key")
    start = sides.select(F.lit(0).cast("long").alias("hub"), F.col("node").alias("id"), "code", F.lit(NOT_SCORED).cast("float").alias("reach"))
    edges = store_round(_closest(start.mapInArrow(_meet(START_GROUP, count), EDGES), count))
    before, mean = None, edges.agg(F.avg("score")).first()[0]
    while mean is not None and (before is None or mean - before >= gain) and rounds:
        reach = edges.groupBy("node").agg(F.when(F.count("id") >= count, F.min("score")).alias("reach"))
        members = codes.select("node", "code").join(reach, "node", "left").select(
            F.col("node").alias("id"), "code", F.coalesce("reach", F.lit(NOT_SCORED)).cast("float").alias("reach"))
        linked = _both_ways(edges).select(F.col("node").alias("hub"), "id").distinct()
        hubs = linked.join(members, "id").select("hub", "id", "code", "reach").repartition("hub").sortWithinPartitions(
            "hub", F.xxhash64("id", F.lit(rounds)))
        met = hubs.mapInArrow(_meet(group, count), EDGES)
        edges = store_round(_closest(_both_ways(edges).unionByName(met), count))
        before, mean, rounds = mean, edges.agg(F.avg("score")).first()[0], rounds - 1
    return edges


def _score(a: Column, b: Column) -> Column:
    @F.arrow_udf("float")
    def of_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", _directions(left), _directions(right)))

    return of_batch(a, b)


def search(graph: DataFrame, codes: DataFrame, queries: DataFrame, width: int = 400, expand: int = 128) -> DataFrame:
    """Walk the graph from each node of ``queries`` (node) towards closer nodes.

    Every round follows the edges, in both directions, of the ``expand`` best
    unopened nodes among the ``width`` best seen so far, until all of these are
    open. Returns (node, id, score).
    """
    links = store_round(_both_ways(graph).select(F.col("node").alias("id"), F.col("id").alias("next")).distinct())
    asked = materialize(codes.join(queries.select("node").distinct(), "node").select("node", F.col("code").alias("asked")))
    seen = asked.select("node", F.col("node").alias("id"), F.lit(2.0).cast("float").alias("score"), F.lit(False).alias("opened"))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    waiting = Window.partitionBy("node").orderBy("opened", F.desc("score"), "id")
    while True:
        ranked = seen.withColumn("place", F.row_number().over(best)).where(F.col("place") <= width).drop("place")
        ranked = store_round(ranked.withColumn("open", ~F.col("opened") & (F.row_number().over(waiting) <= expand)))
        if ranked.where("open").isEmpty():
            return ranked.where("id <> node").select("node", "id", "score")
        found = ranked.where("open").select("node", "id").join(links, "id").select("node", F.col("next").alias("id")).distinct()
        found = found.join(ranked.select("node", "id"), ["node", "id"], "left_anti").join(asked, "node").join(
            codes.select(F.col("node").alias("id"), "code"), "id")
        found = found.select("node", "id", _score(F.col("asked"), F.col("code")).alias("score"), F.lit(False).alias("opened"))
        seen = ranked.select("node", "id", "score", (F.col("opened") | F.col("open")).alias("opened")).unionByName(found)


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    graph_neighbours: int = 20, width: int = 400,
) -> DataFrame:
    """The ``count`` nearest other rows of each query row, by cosine in double precision.

    Ties go to the smaller id. Vectors that are NULL, zero or hold NULL or
    non-finite numbers take no part, nor do vectors of another length than most.
    A repeated id counts once, with its smallest vector; rows without an id are left out.

    Returns (query_id, rank, id, score), fewer than ``count`` rows for a query
    only where there are no more rows.
    """
    vector = F.col("vector")
    rows = embeddings.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                                                              is_query.alias("is_query"))
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = rows.where(finite).withColumn("norm", F.sqrt(_dot(vector, vector))).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", "norm", "is_query")).alias("r")).select("id", "r.*")
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimensions = lengths["d"] if lengths else 1
    rows = rows.where(F.size("vector") == dimensions).withColumn("hash", F.xxhash64("vector"))

    copies = Window.partitionBy("hash", "vector").orderBy("id")
    first = rows.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= count + 1)
    nodes = materialize(first.groupBy("hash", "vector", "norm").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        F.col("ids")[0].alias("node"), "hash", "vector", "norm", "ids"))
    codes = materialize(nodes.select("node", _encode(dimensions)("vector").alias("c")).select("node", "c.*"))
    queries = materialize(rows.where("is_query").select("id", "hash", "vector").join(
        nodes.select("hash", "vector", "node"), ["hash", "vector"]).select(F.col("id").alias("query_id"), "node"))

    graph = neighbour_graph(codes.select("node", "code", "keys"), graph_neighbours)
    found = search(graph, codes.select("node", "code"), queries, width).select("node", "id")
    found = found.unionByName(queries.select("node", F.col("node").alias("id")).distinct())
    asked = nodes.select("node", F.col("vector").alias("v"), F.col("norm").alias("v_norm"))
    seen = nodes.select(F.col("node").alias("id"), "vector", "norm", "ids")
    scored = found.join(asked, "node").join(seen, "id").select(
        "node", (_dot(F.col("v"), vector) / (F.col("v_norm") * F.col("norm"))).alias("score"), F.explode("ids").alias("id"))
    best = scored.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("distance"), "id"))), 1, count + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, count)
    return queries.join(best, "node").select("query_id", F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.id", (-F.col("b.distance")).alias("score"))
