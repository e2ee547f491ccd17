from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm.scoring import score_documents


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_score_equal_brute_force(spark, make_docs, babble):
    phrase = babble(12)
    texts = [None, "", "  ", "Once", *[f"{phrase} {babble(30, 200)}".title() for _ in range(40)], babble(5000, 300)]
    docs = make_docs(texts, score=["x"] * len(texts))
    learn = F.col("doc_id") % 3 != 1
    counts = Counter(t for i, x in enumerate(texts) if i % 3 != 1 for t in _tokens(x))
    n, v = sum(counts.values()), len(counts)
    for size in (16 << 20, 300):
        rows = score_documents(docs.repartition(3), learn, block_bytes=size).orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == list(range(len(texts)))
        for r, x in zip(rows, texts):
            tokens = _tokens(x)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        # Phrases that recur make the held-out texts likelier than single words do.
        held = [r for r in rows if r.doc_id % 3 == 1 and 4 <= r.doc_id < 44]
        assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
        assert all(r.score < 0 for r in rows)


def test_scores_do_not_depend_on_blocks(spark, make_docs, babble):
    # One half repeats a phrase, the other does not: any part of the blocks would give other weights.
    phrase = babble(40, 500)
    docs = make_docs([phrase if i < 30 else babble(40, 500) for i in range(60)])
    whole, cut = ({r.doc_id: r.score for r in score_documents(docs, F.lit(True), block_bytes=size).collect()}
                  for size in (16 << 20, 300))
    assert whole.keys() == cut.keys() and all(math.isclose(whole[i], cut[i], rel_tol=1e-9) for i in whole)


def test_nothing_to_learn_from(spark, make_docs):
    row = score_documents(make_docs(["a b"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0
    assert score_documents(make_docs(["a"]).where("doc_id < 0"), F.lit(True)).count() == 0
