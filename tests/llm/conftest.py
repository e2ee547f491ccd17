"""Helpers for tests of corpus operators; all texts are made up by the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **columns):
        rows = [(i, t, *[v[i] for v in columns.values()]) for i, t in enumerate(texts)]
        extra = "".join(f", {c} string" for c in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{extra}")
    return make


@pytest.fixture()
def babble():
    """Random made-up words from a small vocabulary."""
    rng = random.Random(7)

    def make(n, vocabulary=40):
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    return make
