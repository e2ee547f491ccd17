"""Remove passages that occur earlier in the corpus, byte by byte.

A passage of ``length`` bytes repeats if its suffix of the text agrees with an
earlier suffix on so many bytes.  Suffixes are compared one bucket at a time:

1. Every passage belongs to the smallest hash among its short substrings, so equal
   passages meet in one bucket, and neighbouring passages mostly share one.  Hashes
   that occur once in the corpus cannot repeat and are left out by a filter of
   fixed size.
2. In a bucket, suffixes are grouped by a few of their bytes.  Ties are resolved by
   names precomputed for a difference cover: positions chosen modulo ``PERIOD`` such
   that any two suffixes reach named positions after the same few bytes.  So only
   a third of the positions need a name, whatever the length of the ties.
3. The first suffix of each group of equal ones stays; the bytes under the others
   are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from touchline.llm.text import Block, annotate, blocks, mix, prefix_hashes, stored

SEED = 32  # bytes of the substrings whose smallest hash names a bucket
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 occurs between two of these
FILTER_BITS = 1 << 25
BUCKET_BYTES = 2 << 20


def remove_repeats(docs: DataFrame, length: int = 100, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, text_bytes, spans, kept) for every row: the size of the UTF-8 text,
    the removed byte ranges (start, end), and the bytes that are left.

    A byte is removed if it lies in a ``length``-byte string that also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    Strings are compared in the texts as given and never cross documents.  NULL is
    an empty text.  Rows with the same id and text are one document, and get the
    same result; different texts with one id are ordered by their hash.
    """
    if length < SEED + 2 * PERIOD + 16:
        raise ValueError(f"length must be at least {SEED + 2 * PERIOD + 16} bytes")
    spark = docs.sparkSession
    named = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    named = named.withColumn("version", F.xxhash64("text"))

    def keys(block: Block) -> list[pa.Array]:
        _, _, key, doc, recurs = _runs(block, length)
        # A run may also repeat itself: its key then counts twice.
        key, doc = np.repeat(key, 1 + recurs), np.repeat(doc, 1 + recurs)
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(block.size + 1)), pa.int32()),
                                         pa.array(key.view(np.int64)))]

    seen = annotate(named, [StructField("keys", ArrayType(LongType()))], keys, keep=[],
                    block_bytes=1 << 19).select(
        F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.pmod("key", F.lit(FILTER_BITS))
    words = stored(seen.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) % 64 as int))")).alias("bits"),
        F.sum("n").alias("n")), "repeated-keys").toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    repeated = spark.sparkContext.broadcast(table.view(np.uint64))
    total = int(words["n"].to_numpy().sum())
    parts = 1 + total * (length + (length - SEED) // 2) // BUCKET_BYTES

    sent = named.mapInArrow(lambda b: _contexts(b, length, repeated, parts),
                            "part int, ids binary, places binary, data binary")
    span = "doc_id long, version long, start long, end long"
    sent = stored(sent, "repeat-candidates")
    inside = sent.where("part < 0").mapInArrow(lambda b: _local_spans(b, length), span)
    across = sent.where("part >= 0").groupBy("part").applyInArrow(lambda t: _compare(t, length), span)
    spans = inside.unionAll(across).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    spans = stored(spans, "repeated-spans").withColumnsRenamed({"doc_id": "__id", "version": "__version"})
    # NULL ids are equal here, as everywhere in this operator.
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version"))
    joined = named.join(spans, same, "left")
    return joined.select("doc_id", "text", "found").mapInArrow(
        _cut_out, "doc_id long, text_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _runs(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """(first passage, end, key, document, recurs) of the runs of neighbouring
    passages with the same smallest substring hash.  ``recurs`` is 1 if a run goes
    on after a place of that hash, which it can only do by reaching another one."""
    n = len(block.data)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[:max(n - length + 1, 0)]
    if not len(ends):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none, none
    sums, inverse = prefix_hashes(block.data)
    low = hashes = mix((sums[SEED:] - sums[:-SEED]) * inverse[:n - SEED + 1])
    span, width = length - SEED + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:n - length + 1], low[span - width:span - width + n - length + 1])
    valid = np.arange(len(ends)) + length <= ends
    new = np.ones(len(ends) + 1, bool)
    new[1:-1] = (low[1:] != low[:-1]) | (ends[1:] != ends[:-1]) | (valid[1:] != valid[:-1])
    edge = np.flatnonzero(new)
    on = np.concatenate([[0], np.cumsum((hashes[:len(low)] == low) & ~new[1:])])
    first, stop = edge[:-1][valid[edge[:-1]]], edge[1:][valid[edge[:-1]]]
    return (first, stop, low[first], np.searchsorted(block.offsets, first, "right") - 1,
            (on[stop] > on[first]).astype(np.int64))


def _contexts(batches: Iterator[pa.RecordBatch], length: int, repeated, parts: int) -> Iterator[pa.RecordBatch]:
    """The text under each run whose key may repeat, by bucket.  Of equal runs in
    one block only the first is sent; the others are repeats already (part -1)."""
    table = repeated.value
    for batch in batches:
        for row, block in blocks(batch.column(1), 1 << 20):
            first, stop, key, doc, _ = _runs(block, length)
            bit = key.view(np.int64) % FILTER_BITS
            may = table[bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1) == 1
            first, stop, key, doc = first[may], stop[may], key[may], doc[may]
            ids = np.stack([np.array(batch.column(0).slice(row, block.size).fill_null(-2**63)),
                            np.array(batch.column(2).slice(row, block.size))], 1)
            order = np.lexsort((first, ids[doc, 1], ids[doc, 0]))
            first, stop, key, doc = first[order], stop[order], key[order], doc[order]
            sums, inverse = prefix_hashes(block.data)
            content = mix((sums[stop + length - 1] - sums[first]) * inverse[first] + mix(key))
            _, once, of = np.unique(content, return_index=True, return_inverse=True)
            start = first - block.offsets[doc]
            again = once[of] != np.arange(len(first))
            itself = again & (ids[doc] == ids[doc[once[of]]]).all(1) & (start == start[once[of]])
            # Smallest hashes are small numbers; scrambled, they fill all buckets alike.
            part = ((mix(key) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            part[again] = -1
            by = np.argsort(part, kind="stable")
            by = by[~itself[by]]
            rows = []
            for mine in np.split(by, np.flatnonzero(np.diff(part[by])) + 1) if len(by) else ():
                text = b"" if again[mine[0]] else b"".join(
                    block.data[a:b].tobytes() for a, b in zip(first[mine], stop[mine] + length - 1))
                places = np.stack([start[mine], stop[mine] - first[mine]], 1).astype(np.int32)
                rows.append((int(part[mine[0]]), ids[doc[mine]].tobytes(), places.tobytes(), text))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int32(), *[pa.binary()] * 3))], names=["part", "ids", "places", "data"])


def _places(table) -> tuple[np.ndarray, np.ndarray]:
    join = lambda c, t, k: np.frombuffer(b"".join(table.column(c).to_pylist()), t).reshape(-1, k)
    return join("ids", np.int64, 2), join("places", np.int32, 2).astype(np.int64)


def _spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict:
    return {"doc_id": pa.array(ids[:, 0], mask=ids[:, 0] == -2**63), "version": pa.array(ids[:, 1]),
            "start": pa.array(start), "end": pa.array(end)}


def _local_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = _places(batch)
        yield pa.RecordBatch.from_pydict(_spans(ids, at[:, 0], at.sum(1) + length - 1))


def _compare(table: pa.Table, length: int) -> pa.Table:
    """The bytes under the passages of one bucket that equal an earlier one."""
    ids, at = _places(table)
    text = np.frombuffer(b"".join(table.column("data").to_pylist()) + bytes(PERIOD + 8), np.uint8)
    offset = np.concatenate([[0], np.cumsum(at[:, 1] + length - 1)])[:-1]
    order = np.lexsort((at[:, 0], ids[:, 1], ids[:, 0]))
    ids, at, offset = ids[order], at[order], offset[order]
    run = np.repeat(np.arange(len(at)), at[:, 1])
    inside = np.arange(len(run)) - np.repeat(np.cumsum(at[:, 1]) - at[:, 1], at[:, 1])
    # Suffixes in the order of the corpus: the smallest index is the earliest.
    suffix = offset[run] + inside
    word = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    names = _cover_names(word, len(text), length)
    group = mix(word[suffix] + mix(word[suffix + length // 2] + mix(word[suffix + length - 8])))
    repeat, left = np.zeros(len(suffix), bool), np.arange(len(suffix))
    while len(left):
        by = np.argsort(group[left])
        ordered, value = left[by], group[left[by]]
        begin = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        size = np.diff(np.append(begin, len(ordered)))
        earliest = np.repeat(np.minimum.reduceat(ordered, begin), size)
        several = (np.repeat(size, size) > 1) & (ordered != earliest)
        ordered, earliest = ordered[several], earliest[several]
        same = _equal(word, names, suffix[ordered], suffix[earliest], length)
        # A document is no copy of itself, also if two rows hold it.
        a, b = run[ordered], run[earliest]
        itself = (ids[a] == ids[b]).all(1) & (at[a, 0] + inside[ordered] == at[b, 0] + inside[earliest])
        repeat[ordered[same & ~itself]] = True
        left = ordered[~same]
    hit = np.flatnonzero(repeat)
    new = np.ones(len(hit) + 1, bool)
    new[1:-1] = (np.diff(hit) != 1) | (np.diff(run[hit]) != 0)
    edge = np.flatnonzero(new)
    first, last = hit[edge[:-1]], hit[edge[1:] - 1] if len(hit) else hit
    start = at[run[first], 0] + inside[first]
    return pa.table(_spans(ids[run[first]], start, start + last - first + length))


def _cover_names(word: np.ndarray, n: int, length: int) -> np.ndarray:
    """A name for the middle part of the passages at every cover position: equal
    names mean equal bytes.  Index: 4 * (position // PERIOD) + place in COVER."""
    size = length - 2 * PERIOD + 4
    position = (np.arange(0, n, PERIOD)[:, None] + np.array(COVER)).ravel()
    last = len(word) - 1
    name = np.zeros(len(position), np.uint64)
    for step in [*range(0, size - 8, 8), size - 8]:
        name = mix(name + word[np.minimum(position + step, last)])
    return name


_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_PLACE = np.searchsorted(COVER, np.arange(PERIOD))
# Bytes after which suffixes with these two residues both stand on the cover.
_SHIFT = np.array([[next(d for d in range(PERIOD) if _IN_COVER[(a + d) % PERIOD] and _IN_COVER[(b + d) % PERIOD])
                    for b in range(PERIOD)] for a in range(PERIOD)])


def _equal(word: np.ndarray, names: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the passages at ``a`` and ``b`` agree: their first 16 and last 24
    bytes directly, everything between by the names at the next common cover place."""
    shift = _SHIFT[a % PERIOD, b % PERIOD]
    name = lambda x: names[4 * (x // PERIOD) + _PLACE[x % PERIOD]]
    same = name(a + shift) == name(b + shift)
    for step in (0, 8, length - 24, length - 16, length - 8):
        same &= word[a + step] == word[b + step]
    return same


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for raw, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            sizes.append(len(raw))
            spans.append([{"start": a, "end": b} for a, b in merged])
            edges = [0, *[x for s in merged for x in s], len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], names=["doc_id", "text_bytes", "spans", "kept"])
