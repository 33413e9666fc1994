"""Phrase scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from creasekit.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_scores(rows, min_count):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    totals, counts = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = set()
    for (lang, *words), a in counts.items():
        around = [n for (other, *long), n in counts.items() if len(words) == 2 and len(long) == 3 and other == lang
                  and n >= min_count and words in (long[:2], long[1:])]
        if len(words) == 1 or a < min_count or any(100 * n >= 50 * a for n in around):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda cut: 10**6 * a * a // (cut[0] * cut[1]))
        found.add((lang, " ".join(words), a, left, right, totals[lang], 10**6 * a * a // (left * right)))
    return found


@pytest.fixture(scope="module")
def rows():
    chooser = random.Random(5)
    words = ["new", "York", "City", "of", "the", "é", "Éa", "rio", "x1"]
    weights = [5, 5, 3, 9, 9, 1, 1, 1, 1]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", " ; "]
    texts = ["".join(w + chooser.choice(ends) for w in chooser.choices(words, weights, k=60)) for _ in range(40)]
    return [(t, chooser.choice(["en", "de", None])) for t in texts] + [
        (None, "en"), ("", "fr"), (" \t.", None), ("la la " * 50, "fr"), ("new york " * 40, "en"), ("new york " * 40, "en")]


@pytest.mark.parametrize("chunk_words", [50, collocations.CHUNK_WORDS])
def test_scores_match_plain_counts(spark, rows, chunk_words):
    table = spark.createDataFrame([(i, t, lang, "own column") for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = collocations.phrase_scores(table, min_count=4, chunk_words=chunk_words)
    assert {tuple(r) for r in found.collect()} == plain_scores(rows, 4)


def test_ranks_follow_score_count_and_spelling(spark):
    scored = spark.createDataFrame(
        [("en", "b b", 5, 9), ("en", "a b", 5, 9), ("en", "z z", 6, 9), ("en", "c c", 9, 1), ("de", "c c", 1, 1)],
        "lang string, phrase string, a long, score long")
    ranked = collocations.top_phrases(scored, limit=3).orderBy("lang", "rank").select("lang", "rank", "phrase").collect()
    assert [tuple(r) for r in ranked] == [("de", 1, "c c"), ("en", 1, "z z"), ("en", 2, "a b"), ("en", 3, "b b")]


def test_no_text(spark):
    assert collocations.phrase_scores(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.phrase_scores(spark.createDataFrame([(1, None, None, "")], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [2, 14, 20, 42])
@pytest.mark.parametrize("range_bits", [0, 3])
def test_filters_keep_every_phrase_and_count(bits, range_bits):
    chooser = np.random.default_rng(bits)
    words = np.unique(chooser.integers(0, 1 << bits, (3, 500)), axis=1)
    codec = collocations.PhraseCodec(bits)
    filters = collocations.QuotientFilter(codec, min(range_bits, codec.half))
    counts = chooser.integers(1, 10**6, words.shape[1])
    stored = [filters.unpack(row) for row in filters.split(*collocations._sum_equal(*codec.encode(words), counts))]
    left, right, kept = map(np.concatenate, zip(*stored))
    back = codec.decode(left, right)
    assert dict(zip(map(tuple, back.T), kept)) == dict(zip(map(tuple, words.T), counts))


def test_merging_adds_counts():
    codec = collocations.PhraseCodec(4)
    words = np.array([[1, 2, 1], [3, 3, 3], [0, 5, 0]])
    left, right, counts = collocations._sum_equal(*codec.encode(words), np.array([4, 1, 2]))
    assert dict(zip(map(tuple, codec.decode(left, right).T), counts)) == {(1, 3, 0): 6, (2, 3, 5): 1}
