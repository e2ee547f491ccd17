from __future__ import annotations

import random

import pytest

from touchline.llm.repeats import remove_repeats


def _brute(texts, length):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            piece = raw[i:i + length]
            if piece in seen:
                gone[i:i + length] = [True] * length
            seen.add(piece)
        spans = [i for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1])]
        out.append((len(raw), len(spans), bytes(b for b, g in zip(raw, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [100, 75])
def test_removed_bytes_equal_brute_force(spark, make_docs, babble, length):
    rng = random.Random(length)
    passages = [babble(60, 10**6) for _ in range(4)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "ab" * 120, "äöü" * 90]
    for _ in range(60):
        p = rng.choice(passages)
        a = rng.randrange(len(p) - length - 5)
        b = rng.randrange(a + length - 3, len(p))
        texts.append(babble(rng.randrange(40), 10**6) + p[a:b] + babble(rng.randrange(40), 10**6))
    texts += [passages[0]] * 3 + [passages[1] + "!" + passages[1], babble(4000, 3)]
    docs = make_docs(texts, spans=["x"] * len(texts)).repartition(4)
    got = remove_repeats(docs, length).orderBy("doc_id").collect()
    assert [(r.text_bytes, len(r.spans), bytes(r.kept)) for r in got] == _brute(texts, length)
    assert all(sum(s.end - s.start for s in r.spans) == r.text_bytes - len(r.kept) for r in got)


def test_repeated_rows_are_one_document(spark, make_docs, babble):
    docs = make_docs([babble(80, 10**6)])
    got = remove_repeats(docs.unionAll(docs).coalesce(1)).collect()
    assert len(got) == 2 and all(r.spans == [] for r in got)
    assert remove_repeats(docs.where("doc_id < 0")).count() == 0


def test_short_lengths_are_refused(make_docs):
    with pytest.raises(ValueError):
        remove_repeats(make_docs(["a"]), 20)
