"""Phrases whose words occur together more often than their parts explain.

Texts are read once, in chunks of bounded size with word lists of their own.
Only these lists meet the vocabulary, which is joined and never broadcast.
Phrases become packed word ids, counted in quotient filters: an invertible
permutation spreads them evenly, its upper bits (the quotient) give the bucket
and all other bits (the remainder) are kept, so counts are exact and phrases
can be read back. The sorted filters of all chunks are merged range by range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize, store_round

CHUNK_WORDS = 1 << 21
RANGE_PHRASES = 1 << 20
BUCKET_BITS = 10
NO_LANGUAGE = "und"
BREAK, BLANK = 0, 1
MANY = 255
_SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


class _WordList(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Chunk:
    """Texts in numbers, with one word list per language."""

    def __init__(self, number: int):
        self.number = number
        self.lists: dict[str, _WordList] = {}
        self.texts: dict[str, list[np.ndarray]] = {}
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = self.lists.get(lang)
        if words is None:
            words, self.texts[lang] = self.lists.setdefault(lang, _WordList({b"\n": BREAK, b"": BLANK})), []
        parts = text.lower().translate(_SEPARATORS).replace(b"\n", b" \n ").split(b" ")
        coded = np.fromiter(map(words.__getitem__, parts), np.int32, len(parts))
        self.texts[lang].append(np.append(coded[coded != BLANK], np.int32(BREAK)))
        self.size += len(parts)

    def rows(self) -> Iterator[pa.RecordBatch]:
        for lang, words in self.lists.items():
            coded = np.concatenate(self.texts[lang])
            counts = np.bincount(coded, minlength=len(words))[BLANK + 1:]
            yield pa.RecordBatch.from_arrays([
                pa.array([f"{self.number}/{lang}"]), pa.array([lang]),
                pa.array([list(words)[BLANK + 1:]], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.int64())),
                pa.array([len(words).bit_length()], pa.int32()), pa.array([_narrow(coded, len(words).bit_length())], pa.binary()),
            ], ["chunk", "lang", "words", "counts", "width", "coded"])


def _read_chunks(chunk_words: int):
    """A new chunk after every ``chunk_words`` words, in a row for each of its languages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                chunk.add(lang, text.as_buffer().to_pybytes())
                if chunk.size >= chunk_words:
                    yield from chunk.rows()
                    chunk = _Chunk(chunk.number + 1)
        yield from chunk.rows()

    return run


@dataclass(frozen=True)
class PhraseCodec:
    """Turns three word ids of ``bits`` bits (an even number; 0: no word) into a fingerprint and back.

    A fingerprint has two halves, so that each round of the permutation
    changes one of them by the other and can be undone.
    """

    bits: int

    @property
    def half(self) -> int:
        return 3 * self.bits // 2

    def _rounds(self, halves: list[np.ndarray], factors) -> None:
        for i, factor in factors:
            mixed = (halves[1 - i] + np.uint64(1)) * np.uint64(factor)
            mixed ^= mixed >> np.uint64(32)
            halves[i] = halves[i] ^ mixed * np.uint64(factor) >> np.uint64(64 - self.half)

    def encode(self, words: np.ndarray) -> list[np.ndarray]:
        first, second, third = words.astype(np.uint64)
        cut = np.uint64(self.bits // 2)
        halves = [first << cut | second >> cut,
                  (second & (np.uint64(1) << cut) - np.uint64(1)) << np.uint64(self.bits) | third]
        self._rounds(halves, [(i % 2, f) for i, f in enumerate(_MIX)])
        return halves

    def decode(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        halves = [left, right]
        self._rounds(halves, [(i % 2, f) for i, f in reversed(list(enumerate(_MIX)))])
        cut, bits = np.uint64(self.bits // 2), np.uint64(self.bits)
        low = (np.uint64(1) << cut) - np.uint64(1)
        second = (halves[0] & low) << cut | halves[1] >> bits
        return np.array([halves[0] >> cut, second, halves[1] & (np.uint64(1) << bits) - np.uint64(1)]).astype(np.int64)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """Numbers below 2^bits in as few whole bytes as they need."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _widen(data: bytes, bits: int) -> np.ndarray:
    size = -(-bits // 8)
    wide = np.zeros((len(data) // size if size else 0, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return wide.view("<u8").ravel()


def _sum_equal(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], counts[order]
    new = np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][:len(left)]
    starts = np.flatnonzero(new)
    return left[starts], right[starts], np.add.reduceat(counts, starts) if len(starts) else counts


@dataclass(frozen=True)
class QuotientFilter:
    """Exact counters of the fingerprints in one range of quotients.

    ``range_bits`` upper bits are common to the filter; the next bits name a
    bucket. Only bucket sizes, remainders and counts are stored, a count in
    one byte unless it is large.
    """

    codec: PhraseCodec
    range_bits: int

    @property
    def rest(self) -> int:
        """Bits of the first half that a remainder keeps."""
        return max(0, self.codec.half - self.range_bits - BUCKET_BITS)

    def split(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        """Pack sorted fingerprints into one filter per range."""
        ranges = left >> np.uint64(self.codec.half - self.range_bits)
        cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]][:len(ranges)])
        for start, end in zip(cuts, np.r_[cuts[1:], len(left)].astype(int)):
            part = left[start:end]
            buckets = (part >> np.uint64(self.rest)) & np.uint64((1 << BUCKET_BITS) - 1)
            sizes = np.bincount(buckets.astype(np.int64), minlength=1 << BUCKET_BITS)
            width, n = int(sizes.max()).bit_length(), counts[start:end]
            yield {
                "range": int(ranges[start]), "size_bits": width, "sizes": _narrow(sizes, width),
                "remainders": _narrow(part & np.uint64((1 << self.rest) - 1), self.rest)
                + _narrow(right[start:end], self.codec.half),
                "counts": np.minimum(n, MANY).astype(np.uint8).tobytes(), "large_counts": _narrow(n[n >= MANY], 64),
            }

    def unpack(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted fingerprints and counts of one stored filter."""
        sizes = _widen(row["sizes"], row["size_bits"]).astype(np.int64)
        counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        counts[counts == MANY] = _widen(row["large_counts"], 64)
        n = len(counts)
        cut = n * -(-self.rest // 8)
        kept = _widen(row["remainders"][:cut], self.rest) if self.rest else np.zeros(n, np.uint64)
        buckets = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        upper = np.uint64(row["range"]) << np.uint64(self.codec.half - self.range_bits)
        left = upper | buckets << np.uint64(self.rest) | kept
        return left, _widen(row["remainders"][cut:], self.codec.half), counts


FILTER_COLUMNS = "range long, size_bits int, sizes binary, remainders binary, counts binary, large_counts binary"
_FILTER_TYPE = pa.schema([("range", pa.int64()), ("size_bits", pa.int32()), *(
    (name, pa.binary()) for name in ("sizes", "remainders", "counts", "large_counts"))])


def _phrases(coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of two and three words, as three rows of numbers, and how often each occurs."""
    starts = np.flatnonzero((coded[:-1] > 0) & (coded[1:] > 0))
    pairs, inverse, n_pairs = np.unique(coded[starts] << 32 | coded[starts + 1], return_inverse=True, return_counts=True)
    third = np.append(coded, 0)[starts + 2]
    triples, n_triples = np.unique((inverse << 32 | third)[third > 0], return_counts=True)
    low = (1 << 32) - 1
    of_triples = pairs[triples >> 32]
    words = np.array([np.r_[pairs, of_triples] >> 32, np.r_[pairs, of_triples] & low,
                      np.r_[np.zeros_like(pairs), triples & low]])
    return words, np.r_[n_pairs, n_triples]


def _count_phrases(filters: QuotientFilter):
    """From rows (width, coded, ids): the filters of each chunk. Words without an id end a phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, coded, ids in zip(*batch.columns):
                numbers = _widen(coded.as_buffer(), width.as_py()).astype(np.int64)
                known = ids.values
                lookup = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
                lookup[known.field("at").to_numpy()] = known.field("id").to_numpy()
                words, counts = _phrases(np.where(lookup[numbers] > 0, numbers, BREAK))
                sums = _sum_equal(*filters.codec.encode(lookup[words]), counts)
                rows = list(filters.split(*sums))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _FILTER_TYPE)

    return run


def _merge_filters(filters: QuotientFilter, min_count: int):
    """Merge the filters of each range, which arrive one after the other; return phrases with enough occurrences.

    Counts are added up whenever ``RANGE_PHRASES`` new ones have come, so
    memory holds the distinct phrases of one range, not every chunk's.
    """

    def result(parts):
        left, right, counts = _sum_equal(*map(np.concatenate, zip(*parts)))
        often = counts >= min_count
        words = filters.codec.decode(left[often], right[often])
        return pa.RecordBatch.from_arrays([*map(pa.array, words), pa.array(counts[often].astype(np.int64))],
                                          ["w1", "w2", "w3", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, new = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if parts and row["range"] != current:
                    yield result(parts)
                    parts, new = [], 0
                current = row["range"]
                parts.append(filters.unpack(row))
                new += len(parts[-1][0])
                if new > RANGE_PHRASES:
                    parts, new = [_sum_equal(*map(np.concatenate, zip(*parts)))], 0
        if parts:
            yield result(parts)

    return run


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(10^6 a^2 / (left * right)) in exact decimals."""
    wide = [c.cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (wide[0] * wide[0]), wide[1] * wide[2])


def phrase_scores(
    documents: DataFrame, min_count: int = 10, covered_percent: int = 50, text_col: str = "text", lang_col: str = "lang",
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Phrases of two or three words with at least ``min_count`` occurrences, per language.

    Words are runs without space or tab, in lower case for A-Z; no phrase
    crosses ``. , ; : ! ?`` or a line break. ``score`` compares the phrase's
    count ``a`` with those of its parts, ``l`` and ``r``, at the cut that
    explains it best: floor(10^6 a^2 / (l r)). A phrase goes when one longer
    phrase around it has ``covered_percent`` of its occurrences. ``n`` is the
    number of words of the language. NULL texts count as empty, a NULL
    language as ``und``; repeated rows count each time.

    Returns (lang, phrase, a, l, r, n, score).
    """
    source = documents.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)), F.coalesce(text_col, F.lit("")).cast("binary"))
    chunks = store_round(source.mapInArrow(
        _read_chunks(chunk_words),
        "chunk string, lang string, words array<binary>, counts array<long>, width int, coded binary"))
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    counted = materialize(listed.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")))

    # Every partition numbers its own words; interleaving the numbers keeps them small.
    placed = counted.withColumn("part", F.spark_partition_id())
    total, last_part = placed.agg(F.sum("n"), F.max("part")).first()
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    frequent = placed.where(F.col("n") >= min_count)
    words = materialize(frequent.withColumn("id", row * F.lit((last_part or 0) + 1) + F.col("part") + 1))
    largest = words.agg(F.max("id")).first()[0] or 1
    codec = PhraseCodec(largest.bit_length() + largest.bit_length() % 2)
    filters = QuotientFilter(codec, min(codec.half, (2 * (total or 0) // RANGE_PHRASES).bit_length()))

    ids = listed.select("chunk", "lang", F.col("w.words").alias("word"), (F.col("at") + BLANK + 1).alias("at")).join(
        words.select("lang", "word", "id"), ["lang", "word"])
    ids = ids.groupBy("chunk").agg(F.collect_list(F.struct("at", "id")).alias("ids"))
    parts = chunks.select("chunk", "width", "coded").join(ids, "chunk").select("width", "coded", "ids").mapInArrow(
        _count_phrases(filters), FILTER_COLUMNS)
    phrases = store_round(parts.repartition("range").sortWithinPartitions("range").mapInArrow(
        _merge_filters(filters, min_count), "w1 long, w2 long, w3 long, a long"))
    return _compare_with_parts(phrases, words, covered_percent).join(
        counted.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def _compare_with_parts(phrases: DataFrame, words: DataFrame, covered_percent: int) -> DataFrame:
    """Spell out phrases, score them at their weakest cut and drop those that a longer one covers."""
    pairs, triples = phrases.where("w3 = 0"), phrases.where("w3 > 0")

    def word(i):
        return words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"n{i}"),
                            *(["lang"] if i == 1 else []))

    def pair(i, name):
        return pairs.select(F.col("w1").alias(f"w{i}"), F.col("w2").alias(f"w{i + 1}"), F.col("a").alias(name))

    inside = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    longer = triples.select("a", inside.alias("p")).groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer"))
    pairs_left = pairs.join(longer, ["w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    def cut(k, left, right):
        return F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                        F.col(left).alias("l"), F.col(right).alias("r"))

    of_two = pairs_left.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", *(F.col(t).cast("string") for t in ("t1", "t2"))).alias("phrase"), "a",
        cut(1, "n1", "n2").alias("cut"))
    of_three = triples.join(pair(1, "head"), ["w1", "w2"]).join(pair(2, "tail"), ["w2", "w3"])
    of_three = of_three.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3").select(
        "lang", F.concat_ws(" ", *(F.col(t).cast("string") for t in ("t1", "t2", "t3"))).alias("phrase"), "a",
        F.least(cut(1, "n1", "tail"), cut(2, "head", "n3")).alias("cut"))
    return of_two.unionByName(of_three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(scored: DataFrame, limit: int = 2000, parts: int = 64) -> DataFrame:
    """The first ``limit`` phrases of each language by score, count and spelling, with their ``rank``.

    The best of each part of a language are found first, so no task sorts all
    phrases of a large language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    best = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= limit)
    return best.drop("part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit)
