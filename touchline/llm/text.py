"""Vectorised text work inside Spark tasks.

Documents reach Python as Arrow batches.  ``annotate`` cuts each batch into
blocks of bounded size, hands the UTF-8 bytes of a block to a function as one
numpy array with document offsets, and appends the columns it returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from touchline.session import work_dir

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that belong to a word: everything but ASCII white space, or only
# letters, digits and non-ASCII characters.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240531).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Block(NamedTuple):
    """UTF-8 bytes of consecutive documents; document i is data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block: byte range, owning document and a 64-bit hash each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """(first row, block) over a string column; NULL counts as empty.  A document
    larger than ``max_bytes`` is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield row, Block(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def annotate(df: DataFrame, fields: Sequence[StructField], fn: Callable[[Block], Sequence[pa.Array]],
             text: str = "text", keep: Sequence[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``df`` (or its columns ``keep``) with the columns ``fn`` computes from each text.

    ``fn`` returns one array per field, with a value for every document of the
    block.  An input column named like a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    inputs = df.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*inputs.schema.fields, *fields])
    if text in kept and dict(inputs.dtypes)[text] == "string":
        at = kept.index(text)
    else:
        at = len(kept)
        inputs = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    added_types = [f.type for f in to_arrow_schema(StructType(list(fields)))]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(at), block_bytes):
                part = batch.slice(row, block.size)
                added = [a.cast(t) if isinstance(a, pa.Array) else pa.array(a, t)
                         for a, t in zip(fn(block), added_types)]
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in range(len(kept))], *added], names=names)

    return inputs.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and ranges of them are spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse powers): the hash of data[s:e] is (sums[e] - sums[s]) * inverse[s]."""
    size = max(BLOCK_BYTES + 1, 1 << int(len(data) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    return sums, inverse


def words_of(block: Block, member: np.ndarray = NON_SPACE) -> Words:
    """Words of lower-cased (A-Z only) texts: maximal runs of ``member`` bytes
    that never cross documents."""
    data = LOWER[block.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = member[data]
    first = np.zeros(len(data) + 1, bool)
    first[block.offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | first))
    end = np.flatnonzero(before & (~inside | first))
    sums, inverse = prefix_hashes(data)
    doc = np.searchsorted(block.offsets, start, "right") - 1
    return Words(start, end, doc, mix((sums[end] - sums[start]) * inverse[start]))


def per_document(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` by document."""
    return np.bincount(doc, values, n) if len(doc) else np.zeros(n)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps start
    from the files, also after executors are lost, and Spark knows their size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
