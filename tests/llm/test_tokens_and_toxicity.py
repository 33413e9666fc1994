"""Tokens against the tiktoken library; toxicity on texts that training did not see."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import functions as F

from creasekit.llm import byte_bpe, jobs, toxicity


def test_tokens_equal_tiktoken_and_decode(documents, prose):
    path = jobs.vocabulary_path()
    ranks = {token: i for i, token in enumerate(byte_bpe.read_vocabulary(path))}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chooser = random.Random(1)
    odd = [chr(c) for c in (*range(0, 0x180), 0x2028, 0x2581, 0x3000, 0x1F600, 0x4E00, 0xFEFF)]
    texts = dict(enumerate([None, "", " ", "  a  b\n\n c ", "<|endoftext|>", "don't WE'LL", "a" * 3000, " " * 300, prose(2000),
                            *("".join(chooser.choices(odd, k=40)) for _ in range(300))]))
    ids = documents(texts).select("doc_id", byte_bpe.encoder(path)(F.col("text")).alias("ids"))
    for row in ids.select("*", byte_bpe.decoder(path)(F.col("ids")).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_unseen_toxic_texts_are_found(spark, documents, prose):
    """Made-up insults are a stem with changing ends; the test texts have ends that training lacks."""
    chooser = random.Random(5)

    def text(insults, n):
        words = prose(n).split()
        for insult in insults:
            words.insert(chooser.randrange(len(words)), insult)
        return " ".join(words)

    ends = ["ak", "ek", "ik", "ok", "uk", "yk", "ax", "ex"]
    train = {i: text([f"zwor{chooser.choice(ends[:5])}" for _ in range(4)] if i % 4 == 0 else [], 90) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in train], "doc_id long, toxic int")
    model = toxicity.train_model(documents(train), labels)
    new = {i: text([f"zwor{chooser.choice(ends[5:])}" for _ in range(4)] if i % 2 else [], 50 + 10 * i) for i in range(80)}
    scores = {r.doc_id: r.s for r in documents({**new, 90: None, 91: ""}).select(
        "doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    right = sum((scores[i] >= 0.7) == (i % 2 == 1) for i in new)
    assert right >= 0.95 * len(new)
    assert scores[90] == scores[91] < 0.7
    kept = toxicity.drop_toxic(documents({1: new[1], 2: new[2], 3: None}), model)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents({1: "some words", 2: None})
    for labelled in ([], [(1, 0)], [(1, 1), (None, 0)]):
        model = toxicity.train_model(docs, spark.createDataFrame(labelled, "doc_id long, toxic int"))
        assert model is None
        assert toxicity.drop_toxic(docs, model).count() == 2


def test_gradients_match_differences():
    model = toxicity.fit([b"a b c", b"x y"], [1, 0], steps=3)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    random_numbers = np.random.default_rng(1)
    x, mask = random_numbers.standard_normal((5, 3, 6 * toxicity.STATES)), np.ones((5, 3))
    mask[3:, 1] = 0
    labels = np.array([1, 0, 1])

    def loss():
        p = 1 / (1 + np.exp(-model.forward(x, mask)[0]))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads, _ = model.gradients(x, mask, labels)
    for name in ("recurrent_forward", "recurrent_backward", "attention", "output"):
        weight = model.weights[name].reshape(-1)
        weight[0] += 1e-3
        above = loss()
        weight[0] -= 2e-3
        slope = (above - loss()) / 2e-3
        weight[0] += 1e-3
        assert abs(slope - np.ravel(grads[name])[0]) < 1e-4


def test_windows_cover_every_word():
    for n in (0, 1, 63, 64, 65, 100, 500):
        covered = {k for s in toxicity.window_starts(n) for k in range(s, min(n, s + toxicity.WINDOW))}
        assert covered == set(range(n))


def test_tokenizer_folder_is_a_parameter():
    assert jobs.vocabulary_path("/some/folder") == os.path.join("/some/folder", jobs.VOCABULARY_FILE)


def test_ascii_texts_are_cut_like_all_others():
    chooser = random.Random(2)
    every, ascii_only = regex.compile(byte_bpe.SPLIT_PATTERN), re.compile(byte_bpe.ASCII_SPLIT_PATTERN, re.ASCII)
    for alphabet in (" \n\t\x1c'stlve1_a", [chr(c) for c in range(128)]):
        for _ in range(5000):
            text = "".join(chooser.choices(alphabet, k=12))
            assert ascii_only.findall(text) == every.findall(text)


def test_part_of_a_column_of_ids_decodes():
    codec = byte_bpe.ByteBpe(byte_bpe.sentencepiece_model([bytes([b]) for b in range(256)] + [b"ab", b"abab"]))
    ids = pa.array([[97], [256, 99], None, [], [257, 0, 255], [98]], pa.list_(pa.int32()))
    assert codec.decode(ids.slice(1, 4)).to_pylist() == [b"abc", b"", b"", b"abab\x00\xff"]
    assert codec.decode(ids.slice(0, 0)).to_pylist() == []
