"""Toxicity scores from subword embeddings.

A word is a bag of byte n-grams.  The embeddings of its n-grams are averaged and
fed to a linear softmax; embeddings and softmax are trained together, so a
misspelt or inflected word that was never seen shares most of its vectors with
known ones.  Every word of a text is scored, and a small logistic layer turns the
strongest words and the length of the text into the document's score: a few toxic
words are not diluted by a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from touchline.llm.labels import labelled_sample
from touchline.llm.text import LOWER, Block, annotate, blocks, mix, per_document, prefix_hashes, stored, words_of

LETTERS = np.zeros(256, bool)
LETTERS[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0x80, 0x100)]] = True
SIZES = (3, 4, 5, 6)
PIECE = 256


@dataclass(frozen=True)
class ToxicityModel:
    """``gram_logit`` is each n-gram's embedding times the softmax weights: all
    that scoring needs of the trained network."""

    gram_logit: np.ndarray
    document: np.ndarray

    def score(self, block: Block) -> np.ndarray:
        x = _evidence(block, self.gram_logit)
        return 1 / (1 + np.exp(-np.clip(x @ self.document[:-1] + self.document[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 4000,
                 max_words: int = 200_000, buckets: int = 1 << 18, dim: int = 8, epochs: int = 12,
                 seed: int = 5) -> ToxicityModel:
    """Train on up to ``rows`` toxic and ``rows`` clean documents, taken where ``learn``
    holds and read from beginning to end.  Without examples of both classes, every
    text scores 0.

    Words are counted by class in Spark.  The driver gets the ``max_words`` most
    frequent ones with their counts, and four numbers for each document; no texts.
    """
    sample, weight = labelled_sample(docs, labels, "toxic", rows, learn)
    sample = stored(sample.select("text", "label"), "toxicity-sample")
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(np.zeros(buckets, np.float32), np.array([0.0, 0, 0, 0, -30]))
    words = sample.mapInArrow(_count_words, "word binary, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    words = words.orderBy(F.desc(F.col("clean") + F.col("toxic")), "word").limit(max_words).toArrow()
    hits = np.stack([words["clean"].to_numpy(), words["toxic"].to_numpy()], 1)
    gram_logit = _train_words(words["word"].to_pylist(), hits, buckets, dim, epochs, seed)
    shared = docs.sparkSession.sparkContext.broadcast(gram_logit)
    seen = annotate(sample, [StructField("evidence", ArrayType(DoubleType()))], lambda b: [
        pa.array(list(_evidence(b, shared.value)), pa.list_(pa.float64()))], keep=["label"]).toArrow()
    y = seen["label"].to_numpy()
    evidence = np.array(seen["evidence"].to_pylist())
    return ToxicityModel(gram_logit, _logistic(evidence, y, np.array([weight[v] for v in y])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None,
                   text: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability (0 to 1) that the text is toxic.
    NULL and empty texts get the score of a text without any evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, [StructField("score", DoubleType())], lambda b: [shared.value.score(b)], text, keep)


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every n-gram, word it belongs to).  N-grams at the edge of a
    word differ from the same bytes inside one; the whole word counts as one too."""
    sums, inverse = prefix_hashes(data)
    length, word = end - start, np.arange(len(start))
    grams, owners = [(sums[end] - sums[start]) * inverse[start] + np.uint64(7)], [word]
    for n in SIZES:
        count = np.maximum(length - n + 1, 0)
        owner = np.repeat(word, count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[owner]
        edge = ((at == start[owner]) + 2 * (at + n == end[owner])).astype(np.uint64)
        grams.append((sums[at + n] - sums[at]) * inverse[at] + edge * np.uint64(0x9E37) + np.uint64(n))
        owners.append(owner)
    return (mix(np.concatenate(grams)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


def _distinct_words(block: Block):
    w = words_of(block, LETTERS)
    _, first, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
    return LOWER[block.data], w, first, inverse


def _evidence(block: Block, gram_logit: np.ndarray) -> np.ndarray:
    """Per document: the three strongest word logits and the log word count."""
    data, w, first, inverse = _distinct_words(block)
    out = np.zeros((block.size, 4))
    if not len(w.hash):
        return out
    gram, owner = _grams(data, w.start[first], w.end[first], len(gram_logit))
    logit = (np.bincount(owner, gram_logit[gram], len(first)) / np.bincount(owner, minlength=len(first)))[inverse]
    docs, at = np.unique(w.doc, return_index=True)
    span = np.diff(np.append(at, len(logit)))
    for k in range(3):
        best = np.maximum.reduceat(logit, at)
        out[docs, k] = np.maximum(best, 0)
        place = np.flatnonzero(logit == np.repeat(best, span))
        logit[place[np.unique(w.doc[place], return_index=True)[1]]] = -np.inf
    out[:, 3] = np.log1p(per_document(np.ones(len(w.doc)), w.doc, block.size))
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, label): each word of a block and the number of clean and toxic
    documents with it.  Runs of letters longer than ``PIECE`` bytes, as in texts
    without spaces, are counted in pieces."""
    for batch in batches:
        for row, block in blocks(batch.column(0)):
            label = batch.column(1).slice(row, block.size).to_numpy()
            w = words_of(block, LETTERS)
            pieces = -(-(w.end - w.start) // PIECE)
            word = np.repeat(np.arange(len(pieces)), pieces)
            start = w.start[word] + PIECE * (np.arange(len(word)) - (np.cumsum(pieces) - pieces)[word])
            end = np.minimum(start + PIECE, w.end[word])
            data = LOWER[block.data]
            sums, inverse = prefix_hashes(data)
            _, first, same = np.unique((sums[end] - sums[start]) * inverse[start], return_index=True,
                                       return_inverse=True)
            pairs = np.unique(same * np.int64(block.size) + w.doc[word])
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([raw[s:e] for s, e in zip(start[first], end[first])], pa.binary()),
                 *[pa.array(np.bincount(pairs // block.size, label[pairs % block.size] == v, len(first))
                            .astype(np.int64)) for v in (0, 1)]], names=["word", "clean", "toxic"])


def _train_words(words: list[bytes], hits: np.ndarray, buckets: int, dim: int, epochs: int, seed: int) -> np.ndarray:
    """Each distinct word is an example, weighted by the documents of either
    class that hold it; returns every n-gram's contribution to the toxic logit."""
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *map(len, words)])
    gram, owner = _grams(np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:], buckets)
    order = np.argsort(owner, kind="stable")
    gram, first = gram[order], np.searchsorted(owner[order], np.arange(len(words) + 1))
    share = hits.sum(0) / hits.sum()
    hits = hits / np.maximum(share, 1e-9) / 2  # both classes weigh the same
    vectors = rng.normal(0, 0.1, (buckets, dim)).astype(np.float32)
    out = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    seen_v, seen_o = np.full((buckets, 1), 1e-6, np.float32), np.full((dim, 2), 1e-6, np.float32)
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(words)), max(1, len(words) // 4096)):
            n = first[part + 1] - first[part]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[part], n)
            ids = gram[at]
            begin = np.cumsum(n) - n
            mean = np.add.reduceat(vectors[ids], begin, axis=0) / n[:, None]
            z = mean @ out
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            h = hits[part]
            error = (p * h.sum(1, keepdims=True) - h) / h.sum()
            g_out = mean.T @ error + 1e-5 * out
            g_vec = np.repeat((error @ out.T) / n[:, None], n, axis=0)
            seen_o += g_out ** 2
            out -= 0.1 * g_out / np.sqrt(seen_o)
            used, back = np.unique(ids, return_inverse=True)
            total = np.stack([np.bincount(back, g_vec[:, k], len(used)) for k in range(dim)], 1)
            seen_v[used, 0] += (total ** 2).mean(1)
            vectors[used] -= 0.1 * total / np.sqrt(seen_v[used])
    return (vectors @ (out[:, 1] - out[:, 0])).astype(np.float32)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the bias comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + 1e-2 * w
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
