"""Language-model scores of documents by deleted interpolation.

The model mixes the maximum-likelihood estimates of word pairs, single words and
a uniform word.  The mixture depends on how often the previous word was seen; its
weights are learned by expectation-maximisation on counts from which the token in
question was deleted.

Counts live in a distributed table, never in one place: each block of documents
asks the owner of every hash range for the corpus counts of its own distinct words
and pairs, each once, and gets them back in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import Block, blocks, mix, per_document, stored, words_of

END = np.uint64(0x656E64)
PAIR = np.uint64(1 << 63)  # marks the keys of pairs, which so follow all words
LEVELS = 48  # context-frequency buckets: powers of two
STEPS = 20  # cells per factor of ten, for the counts that the weights are learned on


class Tokens(NamedTuple):
    """Tokens of a block (every document closes with an end token), the distinct
    keys of words and pairs in order, and the places of the tokens' keys in them."""

    doc: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def score_documents(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id",
                    block_bytes: int = 10 << 20) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Counts and mixture weights come from all documents where ``learn`` holds.
    ``score`` is the model's log10 probability of the text and ``base_score`` that
    of single words with add-one smoothing.  Tokens are white-space separated words
    with A-Z in lower case, and an end token; NULL and empty texts are an end token
    alone.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    named = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.col(f"`{text}`").cast("string").alias("text"))
    corpus = stored(named.mapInArrow(lambda b: _packed(b, block_bytes), "block long, n_train long, ids "
                    f"array<{id_type}>, learn array<boolean>, offsets binary, data binary"), "text-blocks")
    size = corpus.agg(F.count(F.lit(1)).alias("blocks"), F.sum("n_train").alias("tokens")).first()
    parts, n = max(1, size["blocks"]), size["tokens"] or 0
    asked = corpus.select("learn", "offsets", "data", "block").mapInArrow(
        lambda b: _requests(b, parts), "part int, block long, width int, keys binary, counts binary")
    counts = stored(asked.groupBy("part").applyInArrow(_totals, "part int, block long, known long, counts binary"),
                    "token-counts")
    v = counts.agg(F.sum("known")).first()[0] or 0
    answers = counts.select("part", "block", "counts").groupBy("block")

    # Texts and counts meet once, for the weights and for the scores.
    counted = stored(corpus.groupBy("block").cogroup(answers).applyInArrow(
        lambda a, b: _counted(a, b, n), f"ids array<{id_type}>, offsets binary, data binary, "
        "counts array<binary>, cell array<long>, n array<long>"), "counted-blocks")
    # The number of cells is bounded by the levels and the steps.
    cells = counted.select(F.inline(F.arrays_zip("cell", "n"))).groupBy("cell").agg(F.sum("n").alias("n"))
    weights = _mixture(sorted(cells.collect()), v)
    return counted.select("ids", "offsets", "data", "counts").mapInArrow(
        lambda b: _scores(b, n, v, weights), f"doc_id {id_type}, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def _packed(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in blocks(batch.column(2), block_bytes):
            part = batch.slice(row, block.size)
            learn = part.column(1).to_numpy(zero_copy_only=False)
            n = sum(_count_tokens(piece, learn[at:at + piece.size]) for at, piece in _pieces(block))
            whole = pa.array([0, block.size], pa.int32())
            data = pa.compress(block.data.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().int >> 65]), pa.array([int(n)]), pa.ListArray.from_arrays(whole, part.column(0)),
                pa.ListArray.from_arrays(whole, part.column(1)), pa.array([block.offsets.tobytes()]), pa.array([data]),
            ], names=["block", "n_train", "ids", "learn", "offsets", "data"])


def _pieces(block: Block) -> Iterator[tuple[int, Block]]:
    """Parts of a block that are small enough to be cut into words at once."""
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.size, [
        None, pa.py_buffer(block.offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block.data))])
    return blocks(column)


def _count_tokens(block: Block, learn: np.ndarray) -> int:
    return int(learn[words_of(block).doc].sum() + learn.sum())


def _read(offsets: bytes, data: bytes) -> Block:
    offsets = np.frombuffer(offsets, np.int64)
    raw = pa.decompress(data, int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
    return Block(np.frombuffer(raw, np.uint8), offsets)


def _tokens(block: Block) -> Tokens:
    found = [(w.hash, (w.doc + at).astype(np.int32)) for at, piece in _pieces(block) for w in [words_of(piece)]]
    word, doc = (np.concatenate(x) for x in zip(*found))
    ends = np.searchsorted(doc, np.arange(block.size), "right")
    word, doc = np.insert(word, ends, END) >> np.uint64(1), np.insert(doc, ends, np.arange(block.size))
    # The end token also stands before the first word of a text.
    pair = mix(np.concatenate([word[-1:], word[:-1]]) * np.uint64(3) + mix(word)) | PAIR
    words, at_word = _distinct(word)
    pairs, at_pair = _distinct(pair)
    return Tokens(doc, np.concatenate([words, pairs]), at_word, np.concatenate([at_word[-1:], at_word[:-1]]),
                  at_pair + np.int32(len(words)))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(keys, return_inverse=True)
    return known, at.astype(np.int32)


def _slices(keys: np.ndarray, parts: int) -> np.ndarray:
    """First key of each of ``parts`` equal ranges of the hash domain."""
    edges = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _requests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for learn, offsets, data, block in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            t = _tokens(_read(offsets, data))
            use = np.array(learn, bool)[t.doc]
            counts = np.bincount(t.word[use], minlength=len(t.keys)) + np.bincount(t.pair[use], minlength=len(t.keys))
            # Sorted keys are sent as differences, in as few bytes as those need.
            step = np.diff(t.keys, prepend=np.uint64(0))
            rows, cut = [], _slices(t.keys, parts)
            for p in np.flatnonzero(np.diff(cut)):
                a, b = cut[p], cut[p + 1]
                delta = step[a:b].copy()
                delta[0] = t.keys[a]
                width = (int(delta[1:].max(initial=0)).bit_length() + 7) // 8
                packed = delta[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
                rows.append((int(p), block, width, delta[:1].tobytes() + packed, _with_type(counts[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                names=["part", "block", "width", "keys", "counts"])


def _with_type(values: np.ndarray) -> bytes:
    small = _small(values)
    return bytes([small.itemsize]) + small.tobytes()


def _from_typed(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1)


def _unpacked(raw: bytes, width: int) -> np.ndarray:
    rest = np.frombuffer(raw, np.uint8, offset=8).reshape(-1, width) if width else np.zeros((0, 0), np.uint8)
    delta = np.zeros((len(rest) + 1, 8), np.uint8)
    delta[1:, :width] = rest
    delta[0] = np.frombuffer(raw, np.uint8, 8)
    return np.cumsum(delta.view(np.uint64).ravel(), dtype=np.uint64)


def _totals(table: pa.Table) -> pa.Table:
    """The corpus counts of the keys that each block asked for, in its order."""
    rows = table.to_pydict()
    keys = [_unpacked(k, w) for k, w in zip(rows["keys"], rows["width"])]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate([_from_typed(c) for c in rows["counts"]]), len(known)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    words = np.zeros(len(keys), np.int64)
    words[0] = ((total > 0) & (known < PAIR)).sum()
    counts = [_with_type(total[at[e - len(k):e]]) for e, k in zip(ends, keys)]
    return pa.table({"part": table["part"], "block": table["block"], "known": words,
                     "counts": pa.array(counts, pa.binary())})


def _counted(left: pa.Table, right: pa.Table, n: int) -> pa.Table:
    """The block with the corpus counts of its keys, and its cells."""
    answers = [c for _, c in sorted(zip(right["part"].to_pylist(), right["counts"].to_pylist()))]
    learn = left["learn"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    t = _tokens(_read(left["offsets"][0].as_py(), left["data"][0].as_py()))
    cells = [pa.array([c], pa.list_(pa.int64())) for c in _cells(t, learn, _joined(answers), n)]
    return pa.table([*[left[c] for c in ("ids", "offsets", "data")], pa.array([answers], pa.list_(pa.binary())), *cells],
                    names=["ids", "offsets", "data", "counts", "cell", "n"])


def _joined(answers: list[bytes]) -> np.ndarray:
    return np.concatenate([_from_typed(c) for c in answers]).astype(np.int64)


def _cells(t: Tokens, learn: np.ndarray, count: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Histogram of (context level, pair estimate, word estimate) over the tokens
    that were counted, each without itself."""
    use = learn[t.doc]
    context, pair, word = (count[x[use]] - 1 for x in (t.context, t.pair, t.word))
    level = _level(context)
    grid = lambda p: np.where(p > 0, np.round(-np.log10(np.maximum(p, 1e-18)) * STEPS), 999).astype(np.int64)
    code = (level * 1000 + grid(pair / np.maximum(context, 1))) * 1000 + grid(word / max(n - 1, 1))
    return np.unique(code, return_counts=True)


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(np.maximum(context, 0).astype(float))[1], LEVELS - 1).astype(np.int64)


def _mixture(cells: list, v: int, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) of every level.  Levels without tokens share
    the weights of all tokens; a few tokens' worth of those steadies the others."""
    code, size = (np.array([r[i] for r in cells], np.int64) for i in (0, 1))
    value = lambda g: np.where(g == 999, 0.0, 10.0 ** (-g / STEPS))
    p = np.stack([value(code // 1000 % 1000), value(code % 1000), np.full(len(code), 1 / (v + 1))], 1)
    overall = np.array([0.2, 0.6, 0.2])
    for _ in range(rounds if len(code) else 0):
        share = overall * p
        overall = (size[:, None] * share / share.sum(1, keepdims=True)).sum(0) + 1e-3
        overall /= overall.sum()
    weights = np.tile(overall, (LEVELS, 1))
    for level in np.unique(code // 1_000_000):
        mine = code // 1_000_000 == level
        for _ in range(rounds):
            share = weights[level] * p[mine]
            new = (size[mine, None] * share / share.sum(1, keepdims=True)).sum(0) + 5 * overall
            weights[level] = new / new.sum()
    return weights


def _scores(batches: Iterator[pa.RecordBatch], n: int, v: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, offsets, data, counts = (batch.column(c).slice(i, 1) for c in range(4))
            t = _tokens(_read(offsets[0].as_py(), data[0].as_py()))
            yield _scored(ids.flatten(), t, _joined(counts[0].as_py()), n, v, weights)


def _scored(ids: pa.Array, t: Tokens, count: np.ndarray, n: int, v: int, weights: np.ndarray) -> pa.RecordBatch:
    context, pair, word = count[t.context], count[t.pair], count[t.word]
    w = weights[_level(context)]
    p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n, 1) + w[:, 2] / (v + 1)
    # Without a known context, the share of pairs goes to the single words.
    p += np.where(context == 0, w[:, 0] * (word + 1) / (n + v + 1), 0)
    docs = len(ids)
    tokens = np.bincount(t.doc, minlength=docs)
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "n_tokens": tokens,
        "n_known": np.bincount(t.doc[word > 0], minlength=docs), "train_tokens": np.full(docs, n, np.int64),
        "base_score": per_document(np.log10((word + 1) / (n + v + 1)), t.doc, docs),
        "score": per_document(np.log10(p), t.doc, docs)})
