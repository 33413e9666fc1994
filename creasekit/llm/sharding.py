"""Output shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hash bits. Only prefixes whose documents
exceed the byte limit are split on one more bit, so shards stay close to the
limit however uneven the documents are, and a growing corpus splits further
without moving what fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize

BITS_PER_PASS = 12
HASH_BITS = 60


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` of the 60 hash bits in column ``h``."""
    return F.expr(f"shiftright(h, {HASH_BITS} - {bits})") if isinstance(bits, int) else F.call_function(
        "shiftright", F.col("h"), F.lit(HASH_BITS) - bits)


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shards (depth, prefix, bytes) for ``rows`` (h, bytes).

    Sizes are summed once per cell of twelve more bits and added up for every
    shorter prefix; the shortest prefix that fits is a shard. Cells that are
    still too large go through another pass. Rows that share all hash bits
    stay together, in the first prefix that holds nothing else.
    """
    found, above = None, 0
    left = rows
    while True:
        depth = min(above + BITS_PER_PASS, HASH_BITS)
        ends = [F.min("low").alias("low"), F.max("high").alias("high")]
        cells = left.groupBy(_prefix(depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("h").alias("low"), F.max("h").alias("high"))
        levels = cells.select("bytes", "low", "high", "cell", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth")).select(
            "depth", F.expr(f"shiftright(cell, {depth} - depth)").alias("prefix"), "bytes", "low", "high")
        whole = (F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high"))
        sizes = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), *ends).select(
            "depth", "prefix", "bytes", whole.alias("whole"))
        full = sizes.where("NOT whole").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        # A prefix is a shard if it fits, or can't be split, and the one above it doesn't fit.
        top = sizes.where(F.col("depth") == above) if above == 0 else sizes.limit(0)
        below = sizes.join(full, (sizes["depth"] == full["depth"]) & (F.shiftright(sizes["prefix"], 1) == full["parent"])
                           ).select(sizes["depth"], sizes["prefix"], sizes["bytes"], sizes["whole"])
        open_ = materialize(top.unionByName(below))
        fits = F.col("whole") | (F.col("depth") == HASH_BITS)
        shards = open_.where(fits).drop("whole")
        found = shards if found is None else found.unionByName(shards)
        large = open_.where(~fits & (F.col("depth") == depth)).select(F.col("prefix").alias("cell"))
        if large.isEmpty():
            return found
        left = left.join(large, _prefix(depth) == F.col("cell"), "left_semi")
        above = depth


def _hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)


def _with_shards(hashed: DataFrame, rows: DataFrame, max_bytes: int) -> DataFrame:
    """``hashed``, which has the hash bits in ``h``, with the ``depth`` and ``shard`` that ``rows`` (h, bytes) lead to."""
    shards = materialize(directory(rows.select("h", "bytes"), max_bytes).select("depth", "prefix"))
    depths = [r.depth for r in shards.select("depth").distinct().orderBy("depth").collect()]
    if not depths:
        return hashed.withColumns({"depth": F.lit(0), "shard": F.lit("")})
    candidates = F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths))
    cell = max(depths)
    # Each shard covers a range of cells of the deepest level; a document's cell names its shard.
    cells = rows.select(_prefix(cell).alias("cell"), "h").groupBy("cell").agg(F.min("h").alias("h"))
    owner = cells.select("cell", F.explode(candidates).alias("c")).select("cell", "c.*").join(shards, ["depth", "prefix"])
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(conv(cast(prefix AS string), 10, 2), depth, '0')"))
    return hashed.withColumn("cell", _prefix(cell)).join(owner.select("cell", "depth", name.alias("shard")), "cell")


def _sizes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, hash bits and bytes of each document."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return materialize(documents.select(F.col(id_col).alias("id"), _hash(id_col, text_col).alias("h"), size.alias("bytes")))


def assign_shards(documents: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of each document: (id, bytes, depth, shard).

    ``shard`` is the prefix as a text of ``depth`` bits, empty if everything
    fits into one shard. A shard exceeds ``max_bytes`` only if it holds a
    single larger text, or rows repeated with the same id and text. NULL texts
    have no bytes.
    """
    rows = _sizes(documents, id_col, text_col)
    return _with_shards(rows, rows, max_bytes).select(F.col("id").alias(id_col), "bytes", "depth", "shard")


def write_shards(documents: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``documents`` as Parquet with one folder per shard, in place of a column ``shard`` they may have."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "shard"]
    hashed = documents.select(F.struct(*kept).alias("document"), _hash(id_col, text_col).alias("h"))
    placed = _with_shards(hashed, _sizes(documents, id_col, text_col), max_bytes).select("document.*", "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
