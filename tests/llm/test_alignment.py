"""Token alignment against encoding whole texts at once.  The texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
import tokenizers

from touchline.llm import alignment
from touchline.llm.alignment import Fragment, joined

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
GROUPS = [([1, 2], [3]), ([4], [5, 6]), ([7], [8]), ([4], [5, 6]), ([9, 9], [1, 1])]


def groups_of(a, b, text):
    """Groups of a whole text, or none if a tokenizer does not restore it."""
    raw = (" " + text).encode()
    letters = {c: i for i, c in enumerate(alignment._byte_letters())}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return []

    def ends(tokens):
        total = 0
        return [total := total + len(t) for t in tokens]
    common = sorted({*ends(bytes_a)} & {*ends(bytes_b)})
    place = lambda tokens: [next(k for k, c in enumerate(common) if e <= c) for e in ends(tokens)]
    pa_, pb = place(bytes_a), place(bytes_b)
    return [([i for i, k in zip(ids_a, pa_) if k == g], [i for i, k in zip(ids_b, pb) if k == g])
            for g in range(len(common))]


def expected(texts):
    a = tokenizers.Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    found = [groups_of(a, b, t or "") for t in texts]
    links = [[(i, j) for x, y in g for i in x for j in y] for g in found]
    counts = Counter(p for row in links for p in set(row))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    digest = lambda g: hashlib.sha256(";".join(
        ",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g).encode()).hexdigest() if g else ""
    return [(d, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(row),
             sum(counts[p] == best[p[0]] for p in row), sum(counts[p] for p in row), digest(g))
            for d, (g, row) in enumerate(zip(found, links))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    pieces = ["hello", "World's", " ", " ", " ", "  ", "\n", "\t", "é", "Ünder", "日本", "😀", "12", "3.5", "'", "'s", ",",
              " ", "▁", "<s>", "<|endoftext|>", "<0x0A>", "́", "\r\n", "×", "ß", "a" * 30, " ", "\x00"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(300)]
    plain = [p for p in pieces if p != "▁"]
    long = ["".join(rng.choice(plain) for _ in range(n)) for n in (300, 900, 2500)]
    return [*made, *long, None, "", " ", "x", made[3], made[3]]


def test_equals_encoding_whole_texts(spark, make_docs, texts):
    docs = make_docs(texts, pairs=["x"] * len(texts))
    got = sorted(tuple(r) for r in alignment.align_tokens(docs, A_FILE, B_FILE).collect())
    assert got == expected(texts)


def test_long_texts_are_joined_from_parts(spark, make_docs, texts, monkeypatch):
    monkeypatch.setattr(alignment, "PART_CHARS", 40)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    got = sorted(tuple(r) for r in alignment.align_tokens(make_docs(texts), A_FILE, B_FILE).collect())
    assert got == expected(texts)


def test_no_texts(spark, make_docs):
    assert alignment.align_tokens(make_docs(["x"]).where("doc_id < 0"), A_FILE, B_FILE).count() == 0


def test_fragments_join_in_any_order():
    """Tokens come one by one; a fragment closes a group where both tokenizers end."""
    tokens = []
    for a, b in GROUPS:
        tokens += [Fragment(first_a=[i], n_a=1) for i in a] + [Fragment(first_b=[i], n_b=1) for i in b]
        tokens.append(Fragment(cut=True))
    whole = alignment.text_result(reduce(joined, tokens))
    assert whole["n_groups"] == len(GROUPS) and whole["n_links"] == 11
    assert whole["groups_sha256"] == hashlib.sha256(b"1,2|3;4|5,6;7|8;4|5,6;9,9|1,1").hexdigest()
    rng = random.Random(4)
    for _ in range(50):
        parts = list(tokens)
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [joined(*parts[i:i + 2])]
        again = alignment.text_result(parts[0])
        assert {k: list(v) if k in ("pairs", "times") else v for k, v in again.items()} == {
            k: list(v) if k in ("pairs", "times") else v for k, v in whole.items()}
