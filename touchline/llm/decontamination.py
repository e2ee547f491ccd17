"""Find and remove documents that contain benchmark passages word for word.

Each block of documents gets a suffix array over its words: positions are ranked
by their first 1, 2, 4, 8... words (prefix doubling).  Every benchmark suffix is
then looked up by binary search, and neighbouring hits are joined into the
longest verbatim matches with their places.  The corpus is read once and never
shuffled; only the benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from touchline.llm.text import ALPHANUMERIC, Block, annotate, words_of

MATCH = StructType([StructField("item_id", StringType()), StructField("item_start", IntegerType()),
                    StructField("doc_start", IntegerType()), StructField("n_words", IntegerType())])


def find_matches(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", keep: list[str] | None = None, block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: the longest runs of at least
    ``window`` words shared with an item (an item with fewer words must occur
    whole), each with the item, the places in item and document, and the length.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  NULL or empty texts have no words and no matches; so have items
    without words.  The benchmark is sent to the tasks in blocks of about
    ``block_bytes`` of text, with one pass over the block of documents for each.
    """
    spark = docs.sparkSession
    out, found = docs, []
    for i, part in enumerate(_item_blocks(items, item_id, item_text, block_bytes)):
        shared = spark.sparkContext.broadcast(part)
        found.append(f"__matches{i}")
        first = [StructField("n_words", LongType())] if i == 0 else []
        names = [*(keep or docs.columns), *(["n_words"] if i else []), *found[:-1]]
        names = list(dict.fromkeys(c for c in names if c != text)) + [text]
        out = annotate(out, [*first, StructField(found[-1], ArrayType(MATCH))],
                       _matcher(shared, window, bool(first)), text, names)
    wanted = [c for c in (keep or docs.columns) if c not in ("n_words", "matches")]
    return out.select(*[F.col(f"`{c}`") for c in wanted], "n_words", F.concat(*found).alias("matches"))


def hit_words(matches: Column) -> Column:
    """Number of document words covered by at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("a"), (m["doc_start"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], acc["to"]))).cast("long").alias("n"),
        F.greatest(acc["to"], s["b"]).alias("to")), lambda acc: acc["n"])


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, unchanged."""
    return find_matches(docs, items, window).where(F.size("matches") == 0).select(*docs.columns)


def _item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[tuple]:
    """(item ids, first word of each item, word hashes), at least one block."""
    ids, texts, size = [], [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator()
    for key, value in rows:
        ids.append(key)
        texts.append((value or "").encode())
        size += len(texts[-1])
        if size >= block_bytes:
            yield _tokenised(ids, texts)
            ids, texts, size = [], [], 0
    if ids or not size:
        yield _tokenised(ids, texts)


def _tokenised(ids: list, texts: list[bytes]) -> tuple:
    offsets = np.cumsum([0, *map(len, texts)])
    w = words_of(Block(np.frombuffer(b"".join(texts), np.uint8), offsets), ALPHANUMERIC)
    return ids, np.searchsorted(w.doc, np.arange(len(ids) + 1)), w.hash


def _matcher(shared, window: int, count_words: bool):
    def run(block: Block) -> list:
        ids, first, item_words = shared.value
        w = words_of(block, ALPHANUMERIC)
        found: list[list] = [[] for _ in range(block.size)]
        doc_first = np.searchsorted(w.doc, np.arange(block.size + 1))
        for item, at, pos, length in zip(*_longest(w.hash, w.doc, item_words, first, window)):
            doc = int(w.doc[pos])
            found[doc].append((ids[item], int(at), int(pos - doc_first[doc]), int(length)))
        keys = [f.name for f in MATCH]
        matches = pa.array([[dict(zip(keys, m)) for m in ms] for ms in found],
                           pa.list_(pa.struct([("item_id", pa.string()), *[(k, pa.int32()) for k in keys[1:]]])))
        return [pa.array(np.diff(doc_first)), matches] if count_words else [matches]

    return run


def _longest(text: np.ndarray, doc: np.ndarray, items: np.ndarray, first: np.ndarray, window: int) -> list[np.ndarray]:
    """(item, start in item, position in text, words) of the longest common runs."""
    lengths = np.diff(first)
    item_of = np.repeat(np.arange(len(lengths)), lengths)
    need = np.minimum(lengths, window)[item_of]
    start = np.arange(len(items)) - first[:-1][item_of] if len(items) else np.zeros(0, int)
    whole = start + need <= lengths[item_of] if len(items) else np.zeros(0, bool)
    hits = [np.zeros((0, 2), np.int64)]
    if len(text) and whole.any():
        # A separator after every document keeps matches inside it.
        place = np.arange(len(text)) + doc
        known, rank = np.unique(text, return_inverse=True)
        ranks = np.zeros(int(place[-1]) + 2, np.int64)
        ranks[place] = rank + 1
        queries = _rank(known, items) + 1
        back = np.zeros(len(ranks), np.int64)
        back[place] = np.arange(len(text))
        for width, longest in _doublings(int(need.max())):
            for n in np.unique(need[(need >= width) & (need < longest)]):
                hits.append(_search(ranks, queries, np.flatnonzero(whole & (need == n)), int(n) - width, back))
            if longest <= need.max():
                keys = ranks * (len(ranks) + 1) + _shift(ranks, width)
                sought = np.where((queries > 0) & (_shift(queries, width) > 0),
                                  queries * (len(ranks) + 1) + _shift(queries, width), -1)
                keys[(ranks == 0) | (_shift(ranks, width) == 0)] = 0
                known, rank = np.unique(keys, return_inverse=True)
                base = 0 if known[0] == 0 else 1
                ranks, queries = rank + base, np.maximum(_rank(known, sought) + base, 0)
    query, pos = np.concatenate(hits).T
    # Hits on one diagonal of (item, text) that follow each other are one match.
    order = np.lexsort((pos, pos - query))
    query, pos = query[order], pos[order]
    item = item_of[query]
    new = np.ones(len(pos), bool)
    new[1:] = (np.diff(pos) != 1) | (np.diff(query) != 1) | (np.diff(item) != 0) | (np.diff(doc[pos]) != 0)
    head = np.flatnonzero(new)
    runs = np.diff(np.append(head, len(pos)))
    return [item[head], start[query[head]], pos[head], runs - 1 + need[query[head]]]


def _doublings(longest: int) -> Iterator[tuple[int, int]]:
    width = 1
    while width <= longest:
        yield width, 2 * width
        width *= 2


def _rank(known: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted ``known``, -1 where it is missing."""
    at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    return np.where(known[at] == sought, at, -1)


def _shift(x: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros_like(x)
    out[:len(x) - n] = x[n:]
    return out


def _search(ranks: np.ndarray, queries: np.ndarray, wanted: np.ndarray, extra: int, back: np.ndarray) -> np.ndarray:
    """(query, text position) of every place where the wanted suffixes occur: the
    ranks of two overlapping word runs, ``extra`` words apart, must both agree."""
    wanted = wanted[(queries[wanted] > 0) & (_shift(queries, extra)[wanted] > 0)]
    sought = np.zeros(int(ranks.max()) + 1, bool)
    sought[queries[wanted]] = True
    places = np.flatnonzero(sought[ranks] & (_shift(ranks, extra) > 0))
    scale = len(ranks) + 1
    keys = ranks[places] * scale + _shift(ranks, extra)[places]
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    goal = queries[wanted] * scale + _shift(queries, extra)[wanted]
    low, high = np.searchsorted(keys, goal, "left"), np.searchsorted(keys, goal, "right")
    n = high - low
    index = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.stack([np.repeat(wanted, n), back[places[index]]], 1)
