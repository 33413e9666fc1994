"""Finding benchmark passages in training text with suffix arrays.

Every batch of documents is one shard. Its words are numbered, its suffixes
are sorted, and all suffixes of all benchmark items are looked up at once by
binary search, one more word at a time. That gives each verbatim match with
its place and length. Words that no item has cannot be part of a match, so
only stretches of benchmark words are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize

WINDOW_WORDS = 13
# Benchmark text that is searched in one pass; more text takes more passes.
BLOCK_CHARS = 32_000_000
TEXTS_AT_ONCE = 2000

# Words are runs of ASCII letters and digits, lower-cased, and of all other characters beyond ASCII.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

OVERLAP_TYPE = "struct<n_words:bigint,longest:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Items:
    """Benchmark items as numbers: all words one after another, with 0 after each item."""

    ids: list[str | None]
    vocabulary: dict[bytes, int]
    words: np.ndarray
    item: np.ndarray
    left: np.ndarray
    window: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], window_words: int = WINDOW_WORDS) -> Items:
        """From (id, text) pairs. An item shorter than a window is one window; an empty one has none."""
        texts = [split_words((text or "").encode()) for _, text in rows]
        vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in texts for w in words))}
        sizes = np.array([len(words) for words in texts], np.int64)
        item = np.repeat(np.arange(len(texts)), sizes + 1)
        left = np.repeat(np.cumsum(sizes + 1), sizes + 1) - np.arange(len(item)) - 1
        needed = np.minimum(window_words, sizes)[item]
        return cls(
            ids=[None if i is None else str(i) for i, _ in rows], vocabulary=vocabulary,
            words=np.array([n for words in texts for n in (*map(vocabulary.get, words), 0)], np.int64),
            item=item, left=left, window=np.where((left >= needed) & (left > 0), needed, 0))


def prefix_ranks(words: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Ranks of all suffixes by their first word, then by 2, 4, ... words, up to at least ``depth`` (prefix doubling)."""
    rank, length = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    yield rank
    while length < depth and len(words) and rank.max() < len(words) - 1:
        following = np.full(len(words), -1, np.int64)
        following[:-length] = rank[length:] if length < len(words) else []
        rank = np.unique(rank * (len(words) + 1) + following + 1, return_inverse=True)[1].astype(np.int64)
        length *= 2
        yield rank


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``words``, sorted by at least their first ``depth`` words."""
    for rank in prefix_ranks(words, depth):
        pass
    return np.argsort(rank, kind="stable")


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for all suffixes at once: the first place in [low, high) whose word at ``depth`` is not before ``wanted``."""
    low, high = low.copy(), high.copy()
    while len(at := np.flatnonzero(low < high)):
        middle = (low[at] + high[at]) // 2
        found = words[order[middle] + depth]
        before = found <= wanted[at] if after else found < wanted[at]
        low[at[before]], high[at[~before]] = middle[before] + 1, middle[~before]
    return low


@dataclass
class Windows:
    """Windows that a shard shares with the items; equal windows of several items are one.

    ``suffix`` and ``of_suffix`` are places in the items and the window that starts
    there; ``place`` and ``of_place`` are the same for the shard.
    """

    suffix: np.ndarray
    of_suffix: np.ndarray
    place: np.ndarray
    of_place: np.ndarray
    width: np.ndarray


def find_windows(words: np.ndarray, items: Items) -> Windows:
    """All item windows that occur in ``words``. Repeated text costs its length, not the number of its pairs."""
    longest = int(items.window.max(initial=0))
    order = suffix_array(words, longest)
    padded = np.concatenate([words, np.zeros(longest + 1, np.int64)])
    suffix = np.flatnonzero(items.window)
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order), np.int64)
    none = np.empty(0, np.int64)
    parts, count = [(none,) * 5], 0
    for depth in range(longest):
        wanted = items.words[suffix + depth]
        low, high = (_bound(padded, order, low, high, depth, wanted, after) for after in (False, True))
        whole = (items.window[suffix] == depth + 1) & (low < high)
        begin, first, window = np.unique(low[whole], return_index=True, return_inverse=True)
        sizes = high[whole][first] - begin
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        parts.append((suffix[whole], count + window, order[np.repeat(begin, sizes) + offsets],
                      count + np.repeat(np.arange(len(begin)), sizes), np.full(len(begin), depth + 1)))
        count += len(begin)
        going_on = (low < high) & (items.window[suffix] > depth + 1)
        suffix, low, high = suffix[going_on], low[going_on], high[going_on]
    return Windows(*map(np.concatenate, zip(*parts)))


def match_lengths(text: np.ndarray, items: np.ndarray, longest_item: int) -> np.ndarray:
    """For every place in ``text``, the length of the longest match that starts there with any place in ``items``.

    Among all suffixes in order, the best match of one is the nearest item suffix before or after it.
    """
    ranks = list(prefix_ranks(np.concatenate([text, items]), longest_item))
    order = np.argsort(ranks[-1], kind="stable")
    is_item = order >= len(text)
    at = np.arange(len(order))
    before = np.maximum.accumulate(np.where(is_item, at, -1))
    after = np.minimum.accumulate(np.where(is_item, at, len(order))[::-1])[::-1]
    best = np.zeros(len(text), np.int64)
    for nearest in (before, after):
        known = ~is_item & (nearest >= 0) & (nearest < len(order))
        ours, theirs = order[known], order[nearest[known]]
        length = np.zeros(len(ours), np.int64)
        for level in reversed(range(len(ranks))):
            a, b = ours + length, theirs + length
            inside = np.maximum(a, b) < len(order)
            same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
            length += same * (1 << level)
        best[ours] = np.maximum(best[ours], length)
    return best


def _merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that touch made one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    apart = np.flatnonzero(start[1:] > reach[:-1]) + 1
    return start[np.append(0, apart)], reach[np.append(apart, len(start)) - 1]


def search(texts: list[bytes], items: Items) -> list[dict]:
    """Matches in each text: its words, the longest verbatim match, matched word spans and items."""
    numbers = [np.fromiter(map(items.vocabulary.get, words, repeat(0)), np.int64, len(words))
               for words in map(split_words, texts)]
    found = [{"n_words": len(n), "longest": 0, "spans": [], "items": set()} for n in numbers]
    shortest = int(items.window[items.window > 0].min(initial=WINDOW_WORDS))
    starts, shard = [], []
    for text, n in enumerate(numbers):  # stretches of benchmark words that can hold a window
        edges = np.flatnonzero(np.diff(np.concatenate([[0], n > 0, [0]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2)[(edges[1::2] - edges[::2]) >= shortest]:
            starts.append((text, a, b - a + 1))
            shard += [n[a:b], [0]]
    if not shard:
        return found
    owners, offsets, sizes = np.array(starts, np.int64).T
    begins = np.cumsum(sizes) - sizes
    windows = find_windows(np.concatenate(shard).astype(np.int64), items)
    if not len(windows.place):
        return found
    # The items of each window, and the windows of each text.
    pairs = np.unique(np.stack([windows.of_suffix, items.item[windows.suffix]]), axis=1)
    first_item = np.searchsorted(pairs[0], np.arange(len(windows.width) + 1))
    stretch = np.searchsorted(begins, windows.place, side="right") - 1
    owner, start = owners[stretch], offsets[stretch] + windows.place - begins[stretch]
    order = np.argsort(owner, kind="stable")
    matched, owned = [], []
    for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        number = owner[part[0]]
        begin, end = _merge(start[part], start[part] + windows.width[windows.of_place[part]])
        text = found[number]
        text["spans"] = list(zip(begin.tolist(), end.tolist()))
        ids = [pairs[1][first_item[w]:first_item[w + 1]] for w in np.unique(windows.of_place[part])]
        text["longest"] = int(windows.width[windows.of_place[part]].max())
        text["items"] = {items.ids[i] for i in np.unique(np.concatenate(ids))}
        for a, b in text["spans"]:
            matched += [numbers[number][a:b], [-1]]
            owned.append(np.full(b - a + 1, number))
    used = np.isin(items.item, pairs[1])
    lengths = match_lengths(np.concatenate(matched).astype(np.int64), items.words[used], int(items.left[used].max()))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.concatenate(owned), lengths)
    for text, length in zip(found, longest.tolist()):
        if length >= items.window.max():  # shorter ones hold no window, unless they are a whole item
            text["longest"] = max(text["longest"], length)
    return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int):
    """The benchmark in blocks of about ``block_chars``, one at a time."""
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // block_chars) or 1
    for block in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).distinct().collect()]


def _finder(items: Items):
    """A column function that adds the matches with ``items`` to those found earlier."""

    @F.arrow_udf(OVERLAP_TYPE)
    def add(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(at, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist()
            before = earlier.slice(at, TEXTS_AT_ONCE).to_pylist()
            for now, old in zip(search([t or b"" for t in part], items), before):
                old = old or {"longest": 0, "spans": [], "items": []}
                spans = np.array(now["spans"] + [(s["start"], s["end"]) for s in old["spans"]], np.int64).reshape(-1, 2)
                spans = zip(*(edge.tolist() for edge in _merge(*spans.T))) if len(spans) else ()
                out.append({
                    "n_words": now["n_words"], "longest": max(now["longest"], old["longest"]),
                    "spans": [{"start": a, "end": b} for a, b in spans],
                    "items": sorted((now["items"] | set(old["items"])) - {None})})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("longest", pa.int64()),
                                        ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return add


def find_overlap(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id",
                 benchmark_text_col: str = "text", window_words: int = WINDOW_WORDS,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The overlap of every document with ``benchmark``, as (row, overlap); ``row`` holds the document's columns.

    ``overlap`` is a struct: ``n_words``, the words of the text; ``longest``,
    the longest verbatim match in words; ``spans`` of matched words, merged and
    in order; and the sorted ids of the ``items`` that match (items without an
    id mark spans only). NULL and empty texts have no words. Tasks hold one
    block of the benchmark at a time: a benchmark of several blocks takes as
    many passes, each stored before the next.
    """
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(OVERLAP_TYPE).alias("overlap"))
    for number, block in enumerate(_blocks(benchmark, id_col, benchmark_text_col, block_chars)):
        if number:
            rows = materialize(rows)
        find = _finder(Items.of(block, window_words))
        rows = rows.select("row", find(F.col("row")[text_col], F.col("overlap")).alias("overlap"))
    return rows


def matched_words(overlap: Column) -> Column:
    """Number of words inside the matched spans."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: Column, least_percent: int = 5) -> Column:
    """Whether at least ``least_percent`` of the words are benchmark text."""
    hit = matched_words(overlap)
    return (hit > 0) & (100 * hit >= least_percent * overlap["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Documents that are not contaminated, with all their columns."""
    found = find_overlap(documents, benchmark, text_col, **options)
    return found.where(~is_contaminated(F.col("overlap"))).select("row.*")
