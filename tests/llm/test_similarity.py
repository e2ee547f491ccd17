from __future__ import annotations

import random
import re

from touchline.llm import components, similarity
from touchline.llm.components import connected_components
from touchline.llm.similarity import near_duplicates
from touchline.llm.text import stored


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(texts):
    sets, root = [_set(t) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_brute_force(spark, make_docs, babble):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "One", "a b c d", "a b c e", "a  b\tc d", "a b c d e", "a b c d e f"]
    for n in (6, 9, 14, 25, 60, 150, 400, 1200):
        base = babble(n, 10**6)
        passage = babble(20, 10**6)
        texts += [base, base.upper()] + [_edited(rng, base, rng.randrange(1, max(2, n // 25))) for _ in range(14)]
        texts += [f"{babble(n, 10**6)} {passage}" for _ in range(5)] + [base + " " + babble(n // 5, 10**6)]
        texts += [" ".join(base.split()[: n * 5 // 6])]
    rng.shuffle(texts)
    got = sorted(tuple(r) for r in near_duplicates(make_docs(texts, set_id=["x"] * len(texts))).collect())
    assert got == _brute(texts)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(50, 60)] + [(3, 3), (9, 8), (8, 9)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = dict.fromkeys(range(100, 141), 100) | dict.fromkeys([7, *range(50, 60)], 7) | {8: 8, 9: 8}
    assert got == want


def test_rounds_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    ids = list(range(10_000))
    random.Random(8).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = connected_components(chain)
    assert (got.count(), got.where("component != 0").count()) == (10_000, 0)
    assert written.count("lowest") < 15


def test_no_documents(spark, make_docs):
    assert near_duplicates(make_docs(["a"]).where("doc_id < 0")).count() == 0


def test_long_texts_with_a_common_passage_are_told_apart_by_sketches(spark, make_docs, babble, monkeypatch):
    written = []
    monkeypatch.setattr(similarity, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    passage = babble(400, 10**6)
    docs = make_docs([f"{babble(3000, 10**6)} {passage}" for _ in range(8)])
    assert near_duplicates(docs).where("doc_id != component_id").count() == 0
    assert sum(t.count() for t in written if "hashes" in t.columns) == 0


def test_few_other_documents_are_marked(spark, make_docs):
    docs = make_docs(["a"] * 2000)
    marked = similarity._marked(docs, docs.where("doc_id % 100 = 7")).where("__marked")
    assert marked.where("doc_id % 100 = 7").count() == 20 and marked.count() < 25
