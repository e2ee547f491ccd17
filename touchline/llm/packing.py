"""Pack token sequences into batches with as little padding as possible.

Sequences are padded to the bound of their length bucket.  The bounds come from
dynamic programming over the histogram of all lengths; inside a bucket, batches
are filled up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import stored

BETWEEN_WORDS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def sequences(docs: DataFrame, max_tokens: int = 2048, text: str = "text") -> DataFrame:
    """One row per training sequence: ``docs`` with ``part``, ``n_tokens`` and the
    text of the part.

    A token is a word with the white space after it.  Texts of more than
    ``max_tokens`` tokens are cut into parts of that length; the parts of a
    document, joined in order, are its whole text.  NULL and empty texts are one
    empty part of 0 tokens.
    """
    raw = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    tokens = F.filter(F.split(raw, BETWEEN_WORDS), lambda t: t != "")
    first = F.sequence(F.lit(1), F.greatest(F.size("__tokens"), F.lit(1)), F.lit(max_tokens))
    parts = F.transform(first, lambda i: F.struct(
        F.when(F.size("__tokens") <= max_tokens, raw).otherwise(
            F.array_join(F.slice("__tokens", i, max_tokens), "")).alias("text"),
        F.least(F.size("__tokens") - i + 1, F.lit(max_tokens)).alias("n")))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "part", "n_tokens")]
    return docs.withColumn("__tokens", tokens).select(*others, F.posexplode(parts).alias("part", "__part")).select(
        *others, "part", F.col("__part.n").alias("n_tokens"), F.col("__part.text").alias(text))


def length_buckets(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total
    padding, for a histogram of length -> number of sequences."""
    length = np.array(sorted(histogram), np.int64)
    if not len(length):
        return []
    n = np.concatenate([[0], np.cumsum([histogram[x] for x in length])]).astype(float)
    tokens = np.concatenate([[0], np.cumsum([x * histogram[x] for x in length])]).astype(float)
    # best[j]: least padding of the j shortest lengths, for the buckets used so far.
    best, cuts = np.full(len(length) + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, len(length))):
        new, cut = best.copy(), np.full(len(length) + 1, -1)
        for j in range(1, len(length) + 1):
            cost = best[:j] + length[j - 1] * (n[j] - n[:j]) - (tokens[j] - tokens[:j])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i
        best = new
        cuts.append(cut)
    bounds, j = [], len(length)
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            bounds.append(int(length[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack(docs: DataFrame, max_tokens: int = 2048, batch_tokens: int = 1 << 16, buckets: int = 8,
         shard_rows: int = 2000, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All ``sequences`` of ``docs`` with ``bucket`` (the length they are padded to),
    ``batch`` (unique over all buckets) and ``slot`` (place in the batch).

    A batch holds as many sequences of one bucket as fit ``batch_tokens`` with
    padding, at least one; only the last batch of a bucket may have free slots.
    The order is a hash order, so a batch mixes documents of all origins.
    Sequences are numbered in hash shards of about ``shard_rows`` rows, whose
    sizes are added up in a table with one row per shard.
    """
    seq = sequences(docs, max_tokens, text)
    # Lengths are at most max_tokens, so the histogram is small.
    histogram = {r["n_tokens"]: r["count"] for r in seq.groupBy("n_tokens").count().collect()}
    bounds = length_buckets(histogram, buckets) or [max_tokens]
    edges = [-1, *bounds]
    rows = [sum(c for x, c in histogram.items() if a < x <= b) for a, b in zip(edges, bounds)]
    pick = lambda values: F.array(*[F.lit(int(v)).cast("long") for v in values])[F.col("__b")]
    index = sum((F.col("n_tokens") > b).cast("int") for b in bounds)
    order = F.xxhash64(F.lit(17), f"`{doc_id}`", "part")
    seq = seq.withColumn("__b", index).withColumn("__order", order).withColumn(
        "__shard", F.pmod("__order", pick([max(1, n // shard_rows) for n in rows])))
    sizes = seq.groupBy("__b", "__shard").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__b").orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("__b", "__shard", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")),
                     "packing-shards")
    inside = Window.partitionBy("__b", "__shard").orderBy("__order", f"`{doc_id}`", "part", "n_tokens")
    at = F.col("__before") + F.row_number().over(inside) - 1
    slots = pick([max(1, batch_tokens // max(b, 1)) for b in bounds])
    return seq.join(offsets, ["__b", "__shard"]).withColumn("__at", at).withColumns({
        "bucket": pick(bounds), "batch": F.col("__b").cast("long") * (1 << 40) + F.floor(F.col("__at") / slots),
        "slot": F.pmod("__at", slots)}).drop("__b", "__shard", "__order", "__before", "__at")
