"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import re

from creasekit.llm import components, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts(prose):
    base, passage = prose(300), prose(60)
    words = base.split()
    return {
        1: base, 2: base, 3: " ".join([*words[:150], "CHANGED", *words[151:]]), 4: base.upper(),
        5: prose(80) + " " + passage, 6: passage + "\n" + prose(70), 7: prose(30) + "\t" + passage + " " + prose(9),
        8: None, 9: "", 10: " \n ", 11: "one", 12: "one two", 13: "ha " * 400, 14: "ha " * 90, 15: prose(5000) + " " + passage,
    }


def test_groups_equal_all_pairs(spark, documents, prose):
    texts = odd_texts(prose)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    prints = {i: simhash.simhash((t or "").encode()) & (1 << 64) - 1 for i, t in texts.items()}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    assert {i: r.component_id for i, r in found.items()} == group
    assert group[2] == 1 and group[9] == group[10] == 8


def test_keys_meet_every_close_pair(spark):
    """Fingerprints that differ in any three bits or fewer are found, others aren't."""
    import random

    chooser = random.Random(3)
    base = chooser.getrandbits(63)
    prints = {base} | {base ^ sum(1 << b for b in chooser.sample(range(63), n)) for n in (1, 2, 3, 4, 5) for _ in range(60)}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.near_pairs(rows).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}


def test_one_copy_stays_with_all_columns(documents, prose):
    texts = odd_texts(prose)
    docs = documents([*texts.items(), (1, texts[1]), (None, texts[1])])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {None, 1, 8, 11} <= set(ids) and not {2, 9, 10} & set(ids)


def test_an_id_on_two_texts_loses_only_the_copy(documents, prose):
    first, other = prose(200), prose(200)
    kept = simhash.drop_near_duplicates(documents([(1, first), (5, first), (5, other), (6, other)])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, first), (5, other)]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def without_repeats(texts, least):
    first = {}
    windows = {i: [tuple(w[k:k + least]) for k in range(len(w) - least + 1)]
               for i, t in texts.items() for w in [WORD.findall(t or "")]}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    out = {}
    for i, t in texts.items():
        words = WORD.findall(t or "")
        gone = {k + d for k, window in enumerate(windows[i]) if first[window] < i for d in range(least)}
        out[i] = [w for k, w in enumerate(words) if k not in gone]
    return out


def test_repeated_passages_equal_brute_force(documents, prose, monkeypatch):
    texts = odd_texts(prose)
    expected = without_repeats(texts, 50)
    assert len(expected[2]) == 0 and len(expected[6]) == 70
    for most in (substrings.MOST_IN_AUTOMATON, 1):  # also where every anchor counts as crowded
        monkeypatch.setattr(substrings, "MOST_IN_AUTOMATON", most)
        docs = documents(texts)
        kept = substrings.drop_repeated_passages(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id: WORD.findall(r.text or "") for r in kept.collect()} == expected


def test_words_with_one_checksum_stay_apart(documents, prose):
    before, after = prose(60), prose(60)  # "plumless" and "buckeroo" have the same CRC-32
    texts = {1: f"{before} plumless {after}", 2: f"{before} buckeroo {after}"}
    kept = substrings.drop_repeated_passages(documents(texts)).where("doc_id = 2").first().text
    assert WORD.findall(kept) == ["buckeroo"] == without_repeats(texts, 50)[2]


def test_automaton_finds_longest_matches():
    automaton = substrings.SuffixAutomaton()
    for known in ("abcbc", "bcbd"):
        automaton.add(list(known))
    for text in ("abcbd", "xbcbcx", "dd", "cbcbd"):
        best = [max(n for n in range(e + 2) if any(text[e + 1 - n:e + 1] in k for k in ("abcbc", "bcbd")))
                for e in range(len(text))]
        assert list(automaton.match_lengths(list(text))) == best


def test_empty_tables(documents):
    empty = documents({})
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert substrings.drop_repeated_passages(empty).count() == 0


def test_no_join_is_built_in_the_drivers_memory(spark):
    docs = spark.createDataFrame([(i, f"one two three four {i % 3}") for i in range(9)], "doc_id long, text string")
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    for found in (simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs), simhash.near_pairs(prints)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
