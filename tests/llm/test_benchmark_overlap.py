"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from creasekit.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_overlap_equals_brute_force(spark, documents, prose):
    item, other = prose(40), prose(20)
    items = [(1, item), (1, item), (10, other), (2, "Só short"), (3, ""), (4, None), (None, prose(15))]
    texts = {
        1: prose(30) + " " + item.replace("a", "A") + "! " + prose(10), 2: prose(500) + " " + other.replace(" ", ", ") + ".",
        3: "so short", 4: "só SHORT", 5: None, 6: "", 7: " ".join(item.split()[5:17]), 8: " ".join(item.split()[5:18]),
        9: item + " " + item + " " + other, 10: prose(3000), 11: items[-1][1],
    }
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (10**6, 60):  # in one pass and in several
        found = d.find_overlap(documents(texts), benchmark, block_chars=block_chars).select(
            "row.doc_id", "overlap.*", d.matched_words(F.col("overlap")).alias("n_hit"))
        for row in found.collect():
            w, hit, ids = words(texts[row.doc_id]), set(), set()
            for size in {len(window) for window in windows}:
                for k in range(len(w) - size + 1):
                    if tuple(w[k:k + size]) in windows:
                        ids |= windows[tuple(w[k:k + size])]
                        hit |= set(range(k, k + size))
            assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(str(i) for i in ids - {None})), row
            if row.doc_id == 1:
                assert row.longest == 40


def test_repeated_words_and_longest_match():
    """A long run of one word against another is quick, and the longest match is exact."""
    items = d.Items.of([("run", "ha " * 400), ("mixed", "ha " * 20 + "ho " * 20), ("none", "hey " * 20)])
    found = d.search([b"ha " * 40_000, b"x " + b"ha " * 30 + b"ho " * 5 + b"hey", b"ha ho " * 50], items)
    assert [f["longest"] for f in found] == [400, 30, 0]
    assert [f["spans"] for f in found] == [[(0, 40_000)], [(1, 36)], []]
    assert [f["items"] for f in found] == [{"run", "mixed"}, {"run", "mixed"}, set()]


def test_longest_match_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        texts = [[rng.choice("abc") for _ in range(rng.randrange(60))] for _ in range(4)]
        benchmark = [[rng.choice("ab") for _ in range(rng.randrange(1, 30))] for _ in range(3)]
        found = d.search([" ".join(t).encode() for t in texts], d.Items.of([(i, " ".join(b)) for i, b in enumerate(benchmark)], 4))
        for text, got in zip(texts, found):
            best = 0
            for item in benchmark:
                for i in range(len(item)):
                    for j in range(i + min(4, len(item)), len(item) + 1):
                        if any(text[k:k + j - i] == item[i:j] for k in range(len(text))):
                            best = max(best, j - i)
            assert got["longest"] == best


def test_contaminated_documents_go(spark, documents, prose):
    item = prose(30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents({1: item + " " + prose(50), 2: prose(2000) + " " + item, 3: prose(50), 4: None})
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert d.drop_contaminated(docs, benchmark.limit(0)).count() == 4
