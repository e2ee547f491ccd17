"""Near-duplicate documents: an exact Jaccard join on word shingles by PartEnum.

The hashes of a document's shingles are a set.  Sets whose sizes fit together are
compared in one size band.  There, similar sets differ in at most ``k`` elements,
so if the hash domain is cut into more than ``k`` partitions, the sets agree
completely on the others.  Each partition's content is a signature: similar
documents share several of them, others hardly any.  Documents that share
enough signatures are compared by small sketches of their sets, and the few that
may still be similar exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from touchline.llm.components import connected_components
from touchline.llm.text import Block, annotate, mix, stored, words_of

# Similar sets share at least this many signatures that are not empty.
COMMON = 3

# Pairs of one signature are compared in squares of at most this many rows.
SQUARE = 4096
SKETCH_WORDS = 16

# Size of the filter for document ids: 2 MB, whatever the number of documents.
FILTER_BITS = 1 << 24


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a component is named after
    its smallest document.  Words are white-space separated, with A-Z in lower
    case.  Texts without words (NULL, empty) have 0 shingles and stay alone.
    Rows that repeat a ``doc_id`` are nodes of their own with the same name.
    """
    threshold = percent / 100

    def describe(block: Block) -> list[pa.Array]:
        hashes, first = shingle_sets(block, words)
        return [pa.array(np.diff(first)), pa.array(_set_ids(hashes, first)), _sketches(hashes, first),
                _wide_sketches(hashes, first)]

    def sign(block: Block) -> list[pa.Array]:
        hashes, first = shingle_sets(block, words)
        signature, owner = _signatures(hashes, first, threshold)
        order = np.argsort(owner, kind="stable")
        return [pa.array(_set_ids(hashes, first)),
                _longs(signature[order], np.searchsorted(owner[order], np.arange(block.size + 1)))]

    def expand(block: Block) -> list[pa.Array]:
        hashes, first = shingle_sets(block, words)
        return [pa.array(_set_ids(hashes, first)), _longs(hashes, first)]

    set_id, n_shingles = StructField("set_id", LongType()), StructField("n_shingles", LongType())
    named = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    # Documents with the same set are one node from here on.
    sketches = [StructField("sketch", BinaryType()), StructField("wide", BinaryType())]
    nodes = stored(annotate(named, [n_shingles, set_id, *sketches], describe, keep=["doc_id"]), "shingle-sets")
    signed = annotate(named, [set_id, StructField("signature", ArrayType(LongType()))], sign, keep=[])
    shared = stored(signed.select(F.explode("signature").alias("signature"), "set_id").repartition("signature")
                    .sortWithinPartitions("signature", "set_id")
                    .mapInArrow(_shared_runs, "signature long, set_id long"), "shared-signatures")
    degree = stored(shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("degree")).where(
        F.col("degree") >= COMMON), "candidates")
    first = nodes.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(degree, "set_id").where("doc_id IS NOT NULL").select("set_id", "doc_id")
    sets = stored(nodes.select("set_id", F.col("n_shingles").alias("size"), "sketch", "wide").join(wanted, "set_id")
                  .dropDuplicates(["set_id"]), "candidate-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        likely = stored(_likely(pairs, sets, threshold), "likely-pairs")
        # Ordered by document first, so that a component is named after its smallest one.
        node = stored(likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id").select(
            "set_id", "doc_id", F.struct("doc_id", "set_id").alias("node")), "likely-sets")
        texts = _marked(named, node).where("__marked").select("text")
        whole = annotate(texts, [set_id, StructField("hashes", ArrayType(LongType()))], expand, keep=[])
        whole = stored(whole.join(node.drop("doc_id"), "set_id").dropDuplicates(["set_id"]), "whole-sets")
        return stored(_similar(likely, whole, percent), "links")

    # First compare each set with the best connected one that it shares signatures with.
    runs = stored(shared.join(degree, "set_id"), "candidate-signatures")
    hub = runs.groupBy("signature").agg(F.max(F.struct("degree", "set_id")).alias("hub"))
    stars = runs.join(hub, "signature").where(F.col("set_id") != F.col("hub.set_id")).groupBy(
        F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= COMMON)
    best = stars.groupBy("a").agg(F.max(F.struct("n", "b")).alias("m")).select("a", "m.b")
    links = similar(best)
    # Then compare all sets that share a signature and are not connected yet.
    found = connected_components(links).select("id.set_id", F.col("component.set_id").alias("component"))
    rest = runs.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    rest = _unconnected_pairs(rest, sets, threshold).groupBy("a", "b").agg(F.sum("n").alias("n"))
    links = links.unionAll(similar(rest.where(F.col("n") >= COMMON).select("a", "b")))

    found = connected_components(links).select("id.set_id", F.col("component.doc_id").alias("component_id"))
    names = first.join(found, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return nodes.join(names, "set_id", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near-duplicates, and
    every document that has none.  Of rows that repeat both ``doc_id`` and text
    one stays; rows without a ``doc_id`` all stay."""
    groups = near_duplicates(docs, words, percent)
    later = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    key = [F.col("doc_id"), F.xxhash64("text").alias("__text")]
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy(*key).count().where("count > 1")
                      .select("doc_id").distinct(), "repeated-rows")
    marked = _marked(docs, later)
    out = marked.where("NOT __marked").select(*docs.columns).unionAll(
        marked.where("__marked").join(later, "doc_id", "left_anti").select(*docs.columns))
    if repeated.isEmpty():
        return out
    again = out.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return out.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(again)


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with ``__marked``: false where ``doc_id`` is surely not in ``wanted``.

    Whole texts are much larger than ids.  This tells by a filter of fixed size which
    of them a join has to move."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = (place % 64).cast("int")
    words = wanted.select(F.floor(place / 64).alias("__word"), bit.alias("bit")).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("__bits"))
    return docs.withColumn("__word", F.floor(place / 64)).join(F.broadcast(words), "__word", "left").withColumn(
        "__marked", F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False)))


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that may be similar by the sketches of their sets."""
    columns = ["size", "sketch", "wide"]
    side = lambda c: sets.select(F.col("set_id").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in columns])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(f"size_{c}").to_numpy() for c in "ab")
            most = (size_a + size_b) * (1 - threshold) / (1 + threshold) + 1e-6
            near = [_differences(sa.as_py(), sb.as_py()) <= m and (
                        not wa.as_py() or not wb.as_py() or _differences(wa.as_py(), wb.as_py()) <= m)
                    for sa, sb, wa, wb, m in zip(*[batch.column(f"{x}_{c}") for x in columns[1:] for c in "ab"], most)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes (a, b) of the pairs whose sets really are similar enough."""
    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("node").alias(f"node_{c}"),
                                 F.col("hashes").alias(f"in_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("in_a") + F.size("in_b") - F.col("common"))).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _unconnected_pairs(runs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs from different components that share signatures (``n`` of them, in one or
    more rows) and may be similar by the sketches of their sets.  The rows of a frequent signature are cut into
    chunks, and each pair of chunks is compared on its own."""
    open_runs = runs.groupBy("signature").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("signature", F.ceil(F.col("size") / SQUARE).cast("int").alias("chunks"))
    rows = runs.join(open_runs, "signature").join(
        sets.select("set_id", "size", "sketch"), "set_id")
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    rows = rows.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.select("signature", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
                       "chunk", "set_id", "component", "size", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            key = np.stack([table.column(c).to_numpy() for c in ("signature", "i", "j")], 1)
            # The last square may go on in the next batch.
            stop = len(key) if batch is None else int(np.flatnonzero((key != key[-1]).any(1)).max(initial=-1)) + 1
            held = table.slice(stop).to_batches()
            if stop:
                yield _pairs_within(key[:stop], table.slice(0, stop), threshold)

    return rows.repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j").mapInArrow(
        compare, "a long, b long, n long")


def _pairs_within(key: np.ndarray, table: pa.Table, threshold: float) -> pa.RecordBatch:
    chunk, ids, component, size = (table.column(c).to_numpy() for c in ("chunk", "set_id", "component", "size"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
    last = np.append(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1, len(key))
    later = last[np.searchsorted(last, np.arange(len(key)), "right")] - np.arange(len(key)) - 1
    across = key[:, 1] != key[:, 2]
    found, row, total = [np.zeros((0, 2), np.int64)], 0, np.cumsum(later)
    while row < len(key):
        stop = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + 200_000, "right")))
        n = later[row:stop]
        a = np.repeat(np.arange(row, stop), n)
        b = a + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        fits = (component[a] != component[b]) & ~(across[a] & (chunk[a] == chunk[b]))
        a, b = a[fits], b[fits]
        # Each element that only one set has flips one bit of the sketch.
        most = (size[a] + size[b]) * (1 - threshold) / (1 + threshold) + 1e-6
        near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1) <= most
        pair = np.sort(np.stack([ids[a[near]], ids[b[near]]], 1), 1)
        found.append(pair)
        row = stop
    pairs, n = np.unique(np.concatenate(found), axis=0, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(n)], names=["a", "b", "n"])


def _sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """The parity of the number of hashes in each of 64 * SKETCH_WORDS cells."""
    bits = 64 * SKETCH_WORDS
    cell = (mix(hashes + np.uint64(99)) % np.uint64(bits)).astype(np.int64)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    odd = np.bincount(doc * bits + cell, minlength=bits * (len(first) - 1)).astype(np.uint8) & 1
    return pa.array([row.tobytes() for row in np.packbits(odd.reshape(-1, bits), axis=1)], pa.binary())


def _wide_sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """The same parities in at least as many cells as a set has hashes, for sets that
    fill the cells of the short sketch; empty for others."""
    out = []
    for begin, end in zip(first[:-1], first[1:]):
        cells = 1 << int(end - begin - 1).bit_length() if end - begin > 64 * SKETCH_WORDS else 0
        cell = (mix(hashes[begin:end] + np.uint64(99)) % np.uint64(cells)).astype(np.int64) if cells else []
        out.append(np.packbits(np.bincount(cell, minlength=cells).astype(np.uint8) & 1).tobytes() if cells else b"")
    return pa.array(out, pa.binary())


def _differences(a: bytes, b: bytes) -> int:
    """In how many cells two sketches differ; the longer one is folded to the other's cells."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def shingle_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first index of each document): the sorted distinct ``n``-word
    shingles of every document; a document of fewer words has one shingle."""
    w = words_of(block)
    first = np.searchsorted(w.doc, np.arange(block.size + 1))
    count = np.diff(first)
    full = np.maximum(count - n + 1, 0)
    at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full) + np.repeat(first[:-1], full)
    value = np.zeros(len(at), np.uint64)
    for k in range(n):
        value = mix(value + w.hash[at + k] if len(at) else value)
    begin = np.concatenate([[0], np.cumsum(full)])
    parts = []
    for d in range(block.size):
        if full[d]:
            parts.append(np.unique(value[begin[d]:begin[d + 1]]))
        else:
            whole = np.full(min(count[d], 1), count[d], np.uint64)
            for h in w.hash[first[d]:first[d + 1]]:
                whole = mix(whole + h)
            parts.append(whole)
    return (np.concatenate(parts) if parts else value), np.cumsum([0, *map(len, parts)])


@lru_cache
def bands(threshold: float, largest: int) -> np.ndarray:
    """(smallest size, largest size, k, partitions, empty partitions allowed) by
    band.  The smaller set of a similar pair has its size in one step of the scale."""
    out, low = [], 1
    while low <= largest:
        top = max(low, int(low * 1.25) - 1)
        k = int(top * (1 - threshold) / threshold + 1e-9)
        partitions = k + COMMON
        for _ in range(20):
            empty = partitions * np.exp(-low / partitions)
            spare = int(np.ceil(empty + 2 * np.sqrt(empty)))
            partitions = k + COMMON + min(spare, k)
        out.append((low, int(top / threshold + 1e-9), k, partitions, min(spare, k)))
        low = top + 1
    return np.array(out, np.int64)


def _signatures(hashes: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(signature, document).  A set with more empty partitions than its band
    allows also gets signatures for those, so that two such sets still meet."""
    size = np.diff(first)
    table = bands(threshold, 1 << int(size.max(initial=1)).bit_length())
    mixed = mix(hashes ^ np.uint64(0x5DEECE66D))
    found, owner = [], []
    own = np.searchsorted(table[:, 0], size, "right") - 1
    for back in range(4):
        band = own - back
        fits = (size > 0) & (band >= 0) & (size <= table[band, 1]) & (table[band, 2] > 0)
        if not fits.any():
            continue
        doc = np.repeat(np.arange(len(size)), np.where(fits, size, 0))
        inside = np.repeat(fits, size)
        parts = table[band[doc], 3].astype(np.uint64)
        part = ((hashes[inside] >> np.uint64(32)) * parts) >> np.uint64(32)
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
        at = np.flatnonzero(new)
        code = lambda b, p: mix(b.astype(np.uint64) << np.uint64(32) | p.astype(np.uint64))
        found.append(mix(np.add.reduceat(mixed[inside], at) + code(band[doc[at]], part[at])))
        owner.append(doc[at])
        used = np.bincount(doc[at], minlength=len(size))
        for d in np.flatnonzero(fits & (table[band, 3] - used > table[band, 4])):
            mine = part[at[np.searchsorted(doc[at], d):np.searchsorted(doc[at], d, "right")]]
            gaps = np.setdiff1d(np.arange(table[band[d], 3]), mine.astype(np.int64))
            found.append(code(np.full(len(gaps), band[d] + (1 << 20)), gaps))
            owner.append(np.full(len(gaps), d))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owner)


def _longs(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (signature, set_id), keep those whose signature occurs
    with another set.  Only the last row is held between batches."""
    held = np.zeros((0, 2), np.int64)
    before = None
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate(
            [held, np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1)])
        if not len(rows):
            continue
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(1)
        rows = rows[new]
        same = np.zeros(len(rows) + 1, bool)
        same[1:-1] = rows[1:, 0] == rows[:-1, 0]
        same[0] = before is not None and before == rows[0, 0]
        stop = len(rows) if batch is None else len(rows) - 1
        keep = (same[:-1] | same[1:])[:stop]
        if stop:
            before = rows[stop - 1, 0]
        held = rows[stop:]
        out = rows[:stop][keep]
        yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["signature", "set_id"])
