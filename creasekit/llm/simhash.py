"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are compared by the pigeonring principle. Cut 64 bits into ``m``
segments on a ring: if two fingerprints differ in at most ``t`` bits, some
segment starts a chain in which every run of its first ``l`` segments differs
in at most ``l * t / m`` bits. Runs with a budget below one bit must be equal;
where the budget is below two bits, all segments but one must be. These equal
segments (about half of all bits) are the join key, so unrelated fingerprints
rarely meet; the longer runs of the chain are checked before the full
distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.llm.components import connected_components
from creasekit.llm.storage import materialize

HASH_SEED = 42
COUNT_ROWS = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of UTF-8 ``text``: each bit is the majority over its shingles.

    Words are split at ASCII white space after lower-casing A-Z. A text of
    fewer words than a shingle counts as one shingle; without words the
    fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNT_ROWS):
        rows = hashes[at:at + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number; NULL counts as empty."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                         for t in texts.cast(pa.binary())), pa.int64())

    return of_batch(text)


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` consecutive segments of nearly equal width."""
    cuts = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain_keys(max_bits: int, segments: int) -> list[tuple[int, int]]:
    """(start, mask) of every set of segments that must be equal in some chain."""
    parts = _segments(segments)
    equal = sum(length * max_bits < segments for length in range(1, segments + 1))
    one_off = sum(length * max_bits < 2 * segments for length in range(1, segments + 1))
    keys = []
    for start in range(segments):
        chain = [parts[(start + i) % segments] for i in range(one_off)]
        for skipped in range(equal, one_off) if one_off > equal else [one_off]:
            keys.append((start, sum(p for i, p in enumerate(chain) if i != skipped)))
    return keys


def _chain_holds(different: Column, start: Column, max_bits: int, segments: int) -> Column:
    """Whether every run of the chain from ``start`` keeps within its budget."""
    parts = _segments(segments)
    holds = F.lit(False)
    for first in range(segments):
        runs, mask = F.lit(True), 0
        for length in range(1, segments + 1):
            mask |= parts[(first + length - 1) % segments]
            if length == segments or (length + 1) * max_bits // segments > length * max_bits // segments:
                budget = length * max_bits // segments
                runs = runs & (F.bit_count(different.bitwiseAND(F.lit(_signed(mask)))) <= budget)
        holds = F.when(start == first, runs).otherwise(holds)
    return holds


def near_pairs(prints: DataFrame, max_bits: int = 3, segments: int = 10) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct fingerprints in column ``fingerprint``. More
    ``segments`` than ``max_bits`` are needed; with the defaults a key fixes
    32 bits. Only pairs that pass all checks leave the join, and a fingerprint
    has a bounded number of neighbours, however many copies a text has.

    The joins here are hinted to merge: sizes are misjudged behind
    ``explode``, and a broadcast would build a side that grows with the corpus
    in the driver's memory.
    """
    if segments <= max_bits:
        raise ValueError("segments must exceed max_bits")
    keys = F.array(*(
        F.struct(F.lit(i).alias("key"), F.lit(start).alias("start"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, (start, mask) in enumerate(_chain_keys(max_bits, segments))
    ))
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    different = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    return left.join(
        right.hint("merge"),
        (F.col("l.key") == F.col("r.key")) & (F.col("l.bits") == F.col("r.bits"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & _chain_holds(different, F.col("l.start"), max_bits, segments)
        & (F.bit_count(different) <= max_bits),
    ).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def _with_groups(rows: DataFrame, max_bits: int = 3, segments: int = 10) -> DataFrame:
    """``rows`` (id, fingerprint, ...) with the ``component_id`` of each."""
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_pairs(prints.select("fingerprint"), max_bits, segments))
    labelled = prints.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return rows.join(found.hint("merge"), "fingerprint")


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3, segments: int = 10,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns (id, fingerprint, component_id), one row per input row;
    ``component_id`` is the smallest id of the group, NULL when no member has
    one. Exact copies share a fingerprint and collapse before the join. Empty
    and NULL texts have fingerprint 0 and are linked like any other.
    """
    rows = materialize(documents.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    return _with_groups(rows, max_bits, segments).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, **options,
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows repeated with the same id and text stay once; rows
    without an id are never dropped as copies of others. Where an id stands on
    different texts, only those that are copies go.
    """
    rows = materialize(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    copies = _with_groups(rows, **options).where("id > component_id").select("id", "text_hash").distinct()
    same = (F.col(f"d.{id_col}") == F.col("c.id")) & (F.xxhash64(f"d.{text_col}") == F.col("c.text_hash"))
    return documents.alias("d").join(copies.alias("c").hint("merge"), same, "left_anti").dropDuplicates([id_col, text_col])
