"""Removal of word passages that an earlier document already has.

Passages meet at anchors: of the hashed word runs inside a window of ``least``
words, the smallest is its anchor, so equal windows have equal anchors wherever
they stand. Passages that are the same as a whole are settled by a grouping.
The others go, sorted by document, to the task that owns their anchor's shard.
It keeps a suffix automaton of the passages seen so far, streams each new one
through it for matching statistics, and adds what is new. No automaton holds
more than one anchor's passages; where an anchor has very many (a phrase in
all kinds of surroundings), they are compared window by window instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType
from xxhash import xxh3_64_intdigest

from creasekit.llm.storage import materialize

GRAM_WORDS = 20
# Different passages of one anchor that an automaton takes.
MOST_IN_AUTOMATON = 2000

SPANS = "array<struct<start:int,end:int>>"
PASSAGE = f"struct<anchor:bigint,content:bigint,places:{SPANS}>"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64, and their inverses."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.array([1, *[f] * (size - 1)], np.uint64)) for f in (_FACTOR, inverse))


class RunHashes:
    """Hashes of any run of words in constant time each, from 64 bits of every word."""

    def __init__(self, words: list[bytes]):
        size = 1 << max(12, len(words).bit_length())
        powers, self.inverses = _powers(size)
        numbers = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers * powers[:len(words)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverses[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value of every ``width`` neighbours, from runs of doubling length."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:len(places) - step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def passages(text: bytes, least: int, gram: int = GRAM_WORDS) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first and end word of each run of windows with one anchor."""
    words = text.split()
    if len(words) < least:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = RunHashes(words)
    places = np.arange(len(words) - gram + 1)
    grams = hashes.of(places, places + gram)
    chosen = _smallest_places(grams, least - gram + 1)
    start = np.flatnonzero(np.diff(chosen, prepend=-1))
    end = np.append(start[1:], len(chosen)) - 1 + least
    return grams[chosen[start]], hashes.of(start, end), start, end


class SuffixAutomaton:
    """All substrings of the added word sequences."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, last: int, word) -> int:
        """The state after ``word`` whose longest string is one word longer than that of ``last``."""
        step = self.next[last][word]
        if self.length[step] == self.length[last] + 1:
            return step
        copy = self._state(self.length[last] + 1, dict(self.next[step]), self.link[step])
        self.link[step] = copy
        while last >= 0 and self.next[last].get(word) == step:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def match_lengths(self, words: list) -> Iterator[int]:
        """Matching statistics: the length of the longest match that ends with each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield length


def _spans(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).reshape(-1, 2)
    return [{"start": int(a), "end": int(b)} for a, b in edges]


def _known_spans(automaton: SuffixAutomaton, words: list, least: int) -> tuple[list[dict], list[list]]:
    """Spans of ``words`` that the automaton knows, and the runs of windows that it doesn't."""
    lengths = np.fromiter(automaton.match_lengths(words), np.int64, len(words))
    covered, new = np.zeros(len(words), np.int8), np.ones(len(words) - least + 1, np.int8)
    for end in np.flatnonzero(lengths >= least):
        covered[end + 1 - lengths[end]:end + 1] = 1
        new[end + 1 - least] = 0
    return _spans(covered), [words[s["start"]:s["end"] + least - 1] for s in _spans(new)]


def _stream_shard(least: int):
    """Stream the passages of a shard, sorted by anchor and document, through one automaton after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = document = automaton = None
        waiting: list[list] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["anchor"] != anchor:
                    anchor, document, automaton, waiting = row["anchor"], None, SuffixAutomaton(), []
                if row["first"] != document:
                    for words in waiting:
                        automaton.add(words)
                    document, waiting = row["first"], []
                spans, new = _known_spans(automaton, row["words"].split(), least)
                waiting += new
                if spans:
                    out.append({"anchor": anchor, "content": row["content"], "known": spans})
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("anchor", pa.int64()), ("content", pa.int64()), ("known", pa.list_(span))]))

    return run


def _passage_column(least: int):
    """A column function that lists a text's different passages, each with all its places."""

    @F.arrow_udf(f"array<{PASSAGE}>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            places: dict[tuple, list] = {}
            for anchor, content, start, end in zip(*(
                    column.tolist() for column in passages(text.as_buffer().to_pybytes() if text.is_valid else b"", least))):
                places.setdefault((anchor, content), []).append((start, end))
            out.append([(*key, spans) for key, spans in places.items()])
        counts = [len(found) for found in out]
        flat = [passage for found in out for passage in found]
        spans = [span for _, _, where in flat for span in where]
        starts, ends = zip(*spans) if spans else ((), ())
        where = pa.ListArray.from_arrays(
            np.cumsum([0, *(len(w) for _, _, w in flat)], dtype=np.int32),
            pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["start", "end"]))
        return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), pa.StructArray.from_arrays(
            [pa.array([f[0] for f in flat], pa.int64()), pa.array([f[1] for f in flat], pa.int64()), where],
            ["anchor", "content", "places"]))

    return cut


@F.arrow_udf(ArrayType(StringType()))
def _words_of(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The words of each wanted passage, joined by spaces."""
    out = []
    for text, parts in zip(texts.cast(pa.binary()).to_pylist(), wanted.to_pylist()):
        words = text.split()
        out.append([b" ".join(words[p["start"]:p["end"]]).decode() for p in parts])
    return pa.array(out, pa.list_(pa.string()))


@F.arrow_udf(ArrayType(LongType()))
def _window_hashes(passage: pa.Array, least: pa.Array) -> pa.Array:
    """The hash of every window of a passage."""
    out = []
    for text, size in zip(passage.cast(pa.binary()).to_pylist(), least.to_pylist()):
        words = text.split()
        starts = np.arange(len(words) - size + 1)
        out.append(RunHashes(words).of(starts, starts + size))
    return pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the words in the spans; what is kept stays as written, with a space at each cut."""
    out = []
    for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
        if text is None or not spans:
            out.append(text)
            continue
        raw = text.encode()
        places = [m.span() for m in _WORD.finditer(raw)]
        kept, at = [], 0
        for span in sorted(spans, key=lambda s: s["start"]):
            if span["start"] > at:
                kept.append(raw[places[at][0]:places[span["start"] - 1][1]])
            at = max(at, span["end"])
        if at < len(places):
            kept.append(raw[places[at][0]:])
        out.append(b" ".join(kept).decode())
    return pa.array(out, pa.string())


def repeated_spans(documents: DataFrame, least: int = 50) -> DataFrame:
    """Word spans of each document that stand in a document with a smaller id.

    ``documents`` has columns id, version (a hash of the text) and text. A
    word belongs to a span if some window of ``least`` consecutive words
    around it starts in a document with a smaller id. Returns (id, version,
    spans) for documents with such spans; spans may overlap.
    """
    found = documents.where("id IS NOT NULL").select(
        "id", "version", F.explode(_passage_column(least)(F.col("text"))).alias("p")).select("id", "version", "p.*")
    # Most anchors stand in one document only and drop out here.
    shared = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    found = materialize(found.join(materialize(shared.select("anchor")), "anchor"))
    firsts = found.groupBy("anchor", "content").agg(
        F.min("id").alias("first"), F.max("id").alias("last"),
        F.min(F.struct("id", "version", F.col("places")[0]["start"].alias("start"), F.col("places")[0]["end"].alias("end"))).alias("at"))
    varied = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    wanted = firsts.join(varied, "anchor").groupBy(F.col("at.id").alias("id"), F.col("at.version").alias("version")).agg(
        F.collect_list(F.struct("anchor", "content", "contents", "at.start", "at.end")).alias("parts"))
    fetched = documents.join(wanted, ["id", "version"]).select(
        F.col("id").alias("first"), F.explode(F.arrays_zip("parts", _words_of("text", "parts").alias("words"))).alias("p")
    ).select("first", "p.parts.*", "p.words").dropDuplicates(["anchor", "content"])
    few = fetched.where(F.col("contents") <= MOST_IN_AUTOMATON).select("anchor", "first", "content", "words")
    by_automaton = few.repartition("anchor").sortWithinPartitions("anchor", "first").mapInArrow(
        _stream_shard(least), f"anchor bigint, content bigint, known {SPANS}")
    windows = fetched.where(F.col("contents") > MOST_IN_AUTOMATON).select(
        "anchor", "content", "first", F.posexplode(_window_hashes("words", F.lit(least))).alias("start", "window"))
    seen = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    by_window = windows.join(seen, "window").where("earliest < first").groupBy("anchor", "content").agg(
        F.collect_list(F.struct("start", (F.col("start") + least).alias("end"))).alias("known"))
    partly = by_automaton.unionByName(by_window)
    settled = firsts.join(partly, ["anchor", "content"], "left").where("first < last OR known IS NOT NULL").select(
        "anchor", "content", "first", "known")
    inside = F.flatten(F.transform("places", lambda place: F.transform("known", lambda s: F.struct(
        (s["start"] + place["start"]).alias("start"), (s["end"] + place["start"]).alias("end")))))
    return found.join(settled, ["anchor", "content"]).select(
        "id", "version", F.when(F.col("id") > F.col("first"), F.col("places")).otherwise(inside).alias("spans")
    ).where("spans IS NOT NULL").groupBy("id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """Remove passages of ``least`` words or more that a document with a smaller id has.

    All rows and columns stay; only the text changes, and texts without such
    passages stay as they are. NULL texts, and texts of rows without an id,
    are neither changed nor compared.
    """
    others = [c for c in documents.columns if c != text_col]
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"))
    spans = repeated_spans(rows.select("id", "version", "text"), least)
    kept = rows.join(spans, ["id", "version"], "left").select("others", _without("text", "spans").alias("text"))
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c)
                         for c in documents.columns))
