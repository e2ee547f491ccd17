"""Spelling variants against a comparison of all words.  The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import variants


def near(a, b):
    """One inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, shortest=6, least=5, times=5):
    lower = str.maketrans(variants.UPPER, variants.UPPER.lower())
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in runs.items() if len(w) >= shortest and c >= least}
    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n}


@pytest.fixture()
def texts():
    rng = random.Random(11)
    base = ["".join(rng.choice("abé×Éz") for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    for _ in range(300):
        w = rng.choice(base)
        i = rng.randrange(len(w))
        base.append(w[:i] + rng.choice(["", "a", "b" + w[i]]) + w[i + 1:])
    lines = [" ".join([w] * (5 ** rng.randrange(1, 5) + rng.randrange(3))) for w in base]
    return [*lines, None, "", "Aaaaab-AAAAAB aaaaab_aaaaab1aaaaab", "y" * 5000 + " " + "y" * 4999]


def test_equals_comparing_all_words(spark, make_docs, texts):
    found = variants.spelling_variants(make_docs(texts, word=["x"] * len(texts)))
    assert {tuple(r) for r in found.collect()} == expected(texts)
    assert found.count() == len(expected(texts))


def test_large_blocks_are_cut(spark, make_docs, texts, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK", 7)
    monkeypatch.setattr(variants, "QUERIES", 50)
    found = variants.spelling_variants(make_docs(texts))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, expected(texts)))


def test_no_words(spark, make_docs):
    assert variants.spelling_variants(make_docs([None, "", "short"])).count() == 0


def test_one_letter_away_of_words_with_any_letters():
    words = ["abc", "abd", "xbc", "ac", "abcd", "一bc"]
    tables = variants.position_index(variants._letters([w for w in words if len(w) == 3]))
    for asked in words:
        bits = sum(variants.one_letter_away(tables, variants._letters([asked]), 1, side) for side in (True, False))
        got = [w for w, b in zip([w for w in words if len(w) == 3], np.unpackbits(bits.view(np.uint8), bitorder="little")) if b]
        assert got == [w for w in words if len(w) == 3 and near(asked, w)]
