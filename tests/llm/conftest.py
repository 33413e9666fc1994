"""Helpers for small tables of documents; all texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "io", "ou", "é")]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from {id: text}, with a column whose name operators might use themselves."""

    def make(texts):
        rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string")

    return make


@pytest.fixture()
def prose():
    """Random words, the same in every run."""
    chooser = random.Random(7)
    return lambda n: " ".join(chooser.choice(WORDS) for _ in range(n))
