"""Quality scores from gradient-boosted trees over document statistics.

Each text becomes a short row of statistics (lengths, shares of symbols, capitals,
repeated words and lines...).  Trees are grown on histograms of binned statistics
and kept as flat arrays, so that a whole block of documents walks down all trees
in a few vectorised steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from touchline.llm.labels import labelled_sample
from touchline.llm.text import Block, annotate, per_document, words_of

STATISTICS = ("log_bytes", "log_words", "word_length", "distinct_words", "repeated_lines", "upper", "digits",
              "symbols", "pipes", "punctuation", "exclamations", "line_breaks", "non_ascii")
_SHARES = (range(ord("A"), ord("Z") + 1), b"0123456789", b"#*$%&<>@^~", b"|", b".,;:?", b"!", b"\n", range(128, 256))
_NEWLINE = np.ones(256, bool)
_NEWLINE[10] = False


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth.  Node i of a tree has the children
    2i + 1 and 2i + 2; a row goes right where its statistic exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for t in range(trees):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, self.feature[t, node]] > self.threshold[t, node])
            total += self.leaf[t, node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def document_statistics(block: Block) -> np.ndarray:
    """One row of ``STATISTICS`` for each document; all 0 for an empty text."""
    n = np.diff(block.offsets)
    words, lines = words_of(block), words_of(block, _NEWLINE)
    count = np.bincount(words.doc, minlength=block.size)
    columns = [np.log1p(n), np.log1p(count),
               per_document(words.end - words.start, words.doc, block.size) / np.maximum(count, 1),
               _distinct(words, block.size) / np.maximum(count, 1)]
    n_lines = np.bincount(lines.doc, minlength=block.size)
    columns.append(1 - _distinct(lines, block.size) / np.maximum(n_lines, 1))
    columns[-1][n_lines == 0] = 0
    for members in _SHARES:
        table = np.zeros(256, np.int64)
        table[[*members]] = 1
        seen = np.concatenate([[0], np.cumsum(table[block.data])])
        columns.append((seen[block.offsets[1:]] - seen[block.offsets[:-1]]) / np.maximum(n, 1))
    return np.stack(columns, 1).astype(np.float32)


def _distinct(words, n: int) -> np.ndarray:
    order = np.lexsort((words.hash, words.doc))
    doc, value = words.doc[order], words.hash[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return np.bincount(doc[new], minlength=n)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 10_000,
                trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64) -> Trees:
    """Learn from up to ``rows`` labelled documents of each class where ``learn``
    holds.  Their statistics are computed in Spark; only those reach the driver."""
    sample, weight = labelled_sample(docs, labels, "quality", rows, learn)
    stats = annotate(sample, [StructField("x", ArrayType(FloatType()))],
                     lambda b: [pa.array(list(document_statistics(b)), pa.list_(pa.float32()))], keep=["label"])
    table = stats.collect()
    y = np.array([r["label"] for r in table], float)
    x = np.array([r["x"] for r in table], np.float32).reshape(len(table), len(STATISTICS))
    return _boost(x, y, np.array([weight[int(v)] for v in y]), trees, depth, rate, bins)


def score_quality(docs: DataFrame, model: Trees, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability (0 to 1) that the text is of good
    quality.  NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, [StructField("score", DoubleType())],
                    lambda b: [shared.value.predict(document_statistics(b))], text, keep)


def _between(values: np.ndarray, bins: int) -> np.ndarray:
    """Bin edges halfway between a quantile and the next larger value."""
    known = np.unique(values)
    low = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="lower")
    return (low + known[np.minimum(np.searchsorted(known, low, "right"), len(known) - 1)]) / 2


def _boost(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int, depth: int, rate: float,
           bins: int) -> Trees:
    inner, n_features = 2 ** depth - 1, x.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    share = np.clip(np.average(y, weights=weight), 1e-4, 1 - 1e-4) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return Trees(feature[:0], threshold[:0], leaf[:0], base)
    weight = weight / weight.mean()
    edges = np.stack([_between(x[:, f], bins) for f in range(n_features)], 1)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(n_features)], 1)
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = weight * (p - y), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * n_features + np.arange(n_features)) * bins + binned).ravel()
            size = width * n_features * bins
            g, h = (np.bincount(cell, np.repeat(v, n_features), size).reshape(width, n_features, bins).cumsum(2)
                    for v in (grad, hess))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < 2) | (all_h - h < 2)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-6
            feature[t, first:first + width] = best // bins
            threshold[t, first:first + width] = np.where(
                useful, edges[np.minimum(best % bins, bins - 2), best // bins], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = -rate * np.bincount(at, grad, inner + 1) / (np.bincount(at, hess, inner + 1) + 1)
        score += leaf[t, at]
    return Trees(feature, threshold, leaf, base)
