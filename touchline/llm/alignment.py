"""How the tokens of two tokenizers correspond, in each text and over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a group closes; the tokens
of a group belong together.  A part of a text yields a fragment: its tokens up to the
first common end, which may go on from the part before, the groups closed inside, and the
tokens after the last common end.  Fragments join in any order of brackets, so very long
texts are cut into parts for several tasks and put together in a tree.

Tokenizers see one stretch of text at a time.  Neither joins characters across a single
space between visible ones, so a stretch between two such spaces has the same tokens
alone as within its text, and is encoded once however often it occurs.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.text import stored

BETWEEN = re.compile(r"(?<=[!-~À-ÿ]) (?=[!-~À-ÿ])")
PART_CHARS = 1 << 16
BLOCK_CHARS = 1 << 20
BLOCK_TEXTS = 1 << 14
REMEMBERED = 250_000
FAN_IN = 16
ID_BITS = 24
LARGE_GROUP = 1024

FRAGMENT = ("cut boolean, exact boolean, first_a array<int>, first_b array<int>, last_a array<int>, last_b array<int>, "
            "groups string, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>")
ALIGNED = ("block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, "
           "times array<long>")


class Fragment(NamedTuple):
    """Tokens of a part of a text.  ``first`` and ``last`` are the open ends; without a
    common end (``cut``) all tokens are in ``first``.  ``pairs`` and ``times`` hold the
    token pairs linked by the closed ``groups``."""

    cut: bool = False
    exact: bool = True
    first_a: Sequence[int] = ()
    first_b: Sequence[int] = ()
    last_a: Sequence[int] = ()
    last_b: Sequence[int] = ()
    groups: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: Sequence[int] = ()
    times: Sequence[int] = ()


TEXT_START = Fragment(cut=True)


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring parts.  Associative; ``Fragment()`` is neutral."""
    total = dict(exact=x.exact and y.exact, n_a=x.n_a + y.n_a, n_b=x.n_b + y.n_b)
    if not x.cut:
        return y._replace(first_a=[*x.first_a, *y.first_a], first_b=[*x.first_b, *y.first_b], **total)
    a, b = [*x.last_a, *y.first_a], [*x.last_b, *y.first_b]
    if not y.cut:
        return x._replace(last_a=a, last_b=b, **total)
    middle = [(a, b)] if a or b else []
    links = [group_links(*g) for g in middle]
    return Fragment(True, first_a=x.first_a, first_b=x.first_b, last_a=y.last_a, last_b=y.last_b,
                    groups=";".join(filter(None, [x.groups, *[group_text(*g) for g in middle], y.groups])),
                    n_groups=x.n_groups + len(middle) + y.n_groups,
                    pairs=np.concatenate([np.asarray(p, np.int64) for p in (x.pairs, *[k[0] for k in links], y.pairs)]),
                    times=np.concatenate([np.asarray(t, np.int64) for t in (x.times, *[k[1] for k in links], y.times)]),
                    **total)


def group_text(a: Sequence[int], b: Sequence[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def group_links(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int]]:
    """(pairs of ids as one number, how often each is linked) within a group."""
    first, second = Counter(a), Counter(b)
    return [i << ID_BITS | j for i in first for j in second], [m * n for m in first.values() for n in second.values()]


class Tokens(NamedTuple):
    """Tokens of several texts: the id, the text, and whether a group closes with it."""

    id: np.ndarray
    text: np.ndarray
    closes: np.ndarray

    def group(self) -> np.ndarray:
        return np.cumsum(self.closes) - self.closes

    def where(self, mask: np.ndarray) -> Tokens:
        return Tokens(*[column[mask] for column in self])


class Encoded(NamedTuple):
    """Encoded stretches: tokens of stretch i are ids[first[i]:first[i + 1]]."""

    ids: np.ndarray = np.zeros(0, np.int64)
    closes: np.ndarray = np.zeros(0, bool)
    first: np.ndarray = np.zeros(1, np.int64)

    def extended(self, ids: np.ndarray, closes: np.ndarray, sizes: list[int]) -> Encoded:
        return Encoded(np.concatenate([self.ids, ids]), np.concatenate([self.closes, closes]),
                       np.concatenate([self.first, self.first[-1] + np.cumsum(sizes, dtype=np.int64)]))

    def tokens(self, stretch: np.ndarray, text: np.ndarray) -> Tokens:
        size = np.diff(self.first)[stretch]
        at = _ranges(self.first[stretch], size)
        return Tokens(self.ids[at], np.repeat(text, size), self.closes[at])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] numbers, then the same for start[1], ..."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Aligner:
    """Encodes texts with a byte-level BPE (``a``) and a piece model (``b``)."""

    def __init__(self, a: str, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers
        self.a = tokenizers.Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        spelling = {c: bytes([i]) for i, c in enumerate(_byte_letters())}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = b"".join(spelling.get(c, c.encode()) for c in token)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        # Each id as text, followed by what comes after it: inside a group or at its end.
        written = lambda n, marks: np.array([[f"{i}{m}" for i in range(n)] for m in marks], object)
        self.a_text, self.b_text = written(len(self.a_bytes), ",|"), written(len(self.b_bytes), ",;")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.in_a, self.in_b = Encoded(), Encoded()

    def _learn(self, new: list[str]) -> None:
        """Encode stretches and find where tokens of both tokenizers end."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in new], add_special_tokens=False)]
        b = self.b.encode(new, num_threads=1)
        restored = lambda rows, spelled: b"".join(map(spelled.__getitem__, chain.from_iterable(rows)))
        exact = np.ones(len(new), bool)
        raw = (" " + " ".join(new)).encode()
        if restored(a, self.a_bytes) != raw or restored(b, self.b_bytes) != raw:
            exact[:] = [restored([x], self.a_bytes) == restored([y], self.b_bytes) == (" " + s).encode()
                        for s, x, y in zip(new, a, b)]
            a, b = ([r if e else [] for r, e in zip(rows, exact)] for rows in (a, b))
        ids = [np.fromiter(chain.from_iterable(rows), np.int64) for rows in (a, b)]
        ends = [np.cumsum(np.array([*map(len, spelled)])[i]) for i, spelled in zip(ids, (self.a_bytes, self.b_bytes))]
        self.in_a = self.in_a.extended(ids[0], np.isin(ends[0], ends[1]), [*map(len, a)])
        self.in_b = self.in_b.extended(ids[1], np.isin(ends[1], ends[0]), [*map(len, b)])
        self.exact = np.concatenate([self.exact, exact])
        self.known.update(zip(new, range(len(self.known), len(self.exact))))

    def tokens(self, texts: Sequence[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """(whether each text is restored, tokens of a, tokens of b).  Texts that are not
        restored have no tokens.  A text may start where :data:`BETWEEN` cuts."""
        cut = [BETWEEN.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        if new:
            self._learn(new)
        text = np.repeat(np.arange(len(texts)), [*map(len, cut)])
        stretch = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, len(text))
        exact = np.ones(len(texts), bool)
        exact[text[~self.exact[stretch]]] = False
        kept = exact[text]
        return exact, self.in_a.tokens(stretch[kept], text[kept]), self.in_b.tokens(stretch[kept], text[kept])

    def groups(self, a: Tokens, b: Tokens, n: int) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For ``n`` texts: number of groups, the groups as text, and the linked pairs as
        (index of the first pair of each text, pairs, how often each is linked)."""
        of_a, of_b = a.group(), b.group()
        size_a, size_b = (np.bincount(g, minlength=int(a.closes.sum())) for g in (of_a, of_b))
        start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        # The tokens in writing order: those of a, then those of b, group by group.
        pieces = np.empty(len(a.id) + len(b.id), object)
        pieces[np.arange(len(a.id)) + start_b[of_a]] = self.a_text[a.closes.astype(int), a.id]
        pieces[np.arange(len(b.id)) + (start_a + size_a)[of_b]] = self.b_text[b.closes.astype(int), b.id]
        ends = np.cumsum(np.bincount(a.text, minlength=n) + np.bincount(b.text, minlength=n))
        written = ["".join(pieces[i:j].tolist())[:-1] for i, j in zip([0, *ends], ends)]

        large = size_a * size_b > LARGE_GROUP
        size = np.where(large, 0, size_b)[of_a]
        other = b.id[_ranges(start_b[of_a], size)]
        keys, times = np.unique(np.repeat(a.text << 2 * ID_BITS | a.id << ID_BITS, size) | other, return_counts=True)
        for g in np.flatnonzero(large):
            i, j = start_a[g], start_b[g]
            more, often = group_links(a.id[i:i + size_a[g]].tolist(), b.id[j:j + size_b[g]].tolist())
            keys = np.concatenate([keys, np.array(more) | a.text[i] << 2 * ID_BITS])
            times = np.concatenate([times, often])
        if large.any():
            keys, times = summed(keys, times)
        first = np.searchsorted(keys, np.arange(n + 1) << 2 * ID_BITS)
        return (np.bincount(a.text[a.closes], minlength=n), written,
                [first, keys & ((1 << 2 * ID_BITS) - 1), times])

    def fragments(self, texts: Sequence[str]) -> Iterator[Fragment]:
        """One fragment for each part of a text."""
        exact, a, b = self.tokens(texts)
        size_a, size_b = (np.bincount(t.text, minlength=len(texts)) for t in (a, b))
        # The first group of a part may go on from the part before.
        opens = lambda t, size: t.group() == t.group()[np.minimum(np.cumsum(size) - size, len(t.id) - 1)][t.text]
        first_a, first_b = opens(a, size_a), opens(b, size_b)
        n_groups, written, (first, pairs, times) = self.groups(a.where(~first_a), b.where(~first_b), len(texts))
        for i in range(len(texts)):
            links = slice(first[i], first[i + 1])
            yield Fragment(bool(size_a[i]), bool(exact[i]), a.id[first_a & (a.text == i)], b.id[first_b & (b.text == i)],
                           groups=written[i], n_a=int(size_a[i]), n_b=int(size_b[i]), n_groups=int(n_groups[i]),
                           pairs=pairs[links], times=times[links])

    def results(self, texts: Sequence[str]) -> list:
        """The columns of :data:`ALIGNED` after ``block``, for whole texts."""
        _, a, b = self.tokens(texts)
        n_groups, written, (first, pairs, times) = self.groups(a, b, len(texts))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))
        total = np.concatenate([[0], np.cumsum(times)])[first]
        return [np.bincount(a.text, minlength=len(texts)), np.bincount(b.text, minlength=len(texts)), n_groups,
                np.diff(total), [_digest(w) for w in written], lists(pairs), lists(times)]


def summed(pairs: Sequence[int], times: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sum of their times."""
    distinct, place = np.unique(np.asarray(pairs, np.int64), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, times)
    return distinct, total


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is
    printable, otherwise the next unused one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(i if i in printable else next(others)) for i in range(256)]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    ``a_file`` is a byte-level BPE of the tokenizers library, which gets a space before the
    text; ``b_file`` a piece model, which adds its own.  Both are read here and sent to the
    tasks.  A link is a pair of tokens in one group.  Its count is the number of rows that
    link the same two ids; ``count_sum`` adds the counts of all links, and ``n_best`` are
    the links whose count is the highest of their A id.  Texts that are NULL, empty or not
    restored by both tokenizers have no tokens.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    named = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > PART_CHARS
    aligned = _map_rows(named.where(~is_long), ALIGNED, lambda texts: (
        None, [np.full(len(texts), secrets.randbits(62)), *_aligner(*models.value).results(texts)]))
    aligned = stored(aligned.unionAll(_align_long(named.where(is_long), models)), "aligned")

    # Count pairs once for each block of texts, so that only distinct ones move.
    seen = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count(F.lit(1)).alias("n")), "seen-pairs")
    counts = seen.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", ID_BITS))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = seen.select("block", "pair").join(counts, "pair")
    result = StructType([f for f in aligned.schema if f.name not in ("block", "pairs", "times")]).add(
        "n_best", "long").add("count_sum", "long")

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("pair").to_numpy())
        ids, n, best = (pairs.column(c).to_numpy()[order] for c in ("pair", "n", "best"))
        linked, times = texts.column("pairs").combine_chunks(), texts.column("times").combine_chunks()
        at, weight = np.searchsorted(ids, linked.flatten().to_numpy()), times.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(linked).to_numpy())])
        per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])
        known = texts.select([f.name for f in result][:-2])
        return known.append_column("n_best", pa.array(per_text(weight * best[at]))).append_column(
            "count_sum", pa.array(per_text(weight * n[at])))

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(weigh, result).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _align_long(docs: DataFrame, models) -> DataFrame:
    """Results of long texts: parts are encoded in separate tasks, then fragments of
    neighbouring parts are joined, :data:`FAN_IN` at a time, until one is left."""
    def cut(texts: list[str]) -> tuple[np.ndarray, list]:
        owner, part, pieces = [], [], []
        for i, text in enumerate(texts):
            start, n = 0, 0
            while start is not None:
                space = BETWEEN.search(text, start + PART_CHARS)
                owner.append(i)
                part.append(n)
                pieces.append(text[start:space.start() if space else None])
                start, n = space.end() if space else None, n + 1
        return np.array(owner, np.int64), [part, pieces]

    def encode(texts: list[str]) -> tuple[None, list]:
        return None, list(zip(*_aligner(*models.value).fragments(texts)))

    keyed = docs.withColumn("row", F.monotonically_increasing_id())
    parts = stored(_map_rows(keyed, "part long, piece string", cut), "text-parts").withColumnRenamed("piece", "text")
    last = parts.agg(F.max("part")).first()[0] or 0
    fragments = stored(_map_rows(parts.repartition("row", "part"), FRAGMENT, encode), "fragments")
    names = list(Fragment._fields)

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        whole = reduce(joined, (Fragment(**{k: r[k] for k in names}) for r in rows))
        out = rows[0] | whole._asdict() | {"part": rows[0]["part"] // FAN_IN}
        return pa.Table.from_pylist([out], table.schema)
    while last:
        group = F.floor(F.col("part") / FAN_IN)
        fragments = stored(fragments.groupBy("row", group.alias("group")).applyInArrow(join, fragments.schema), "fragments")
        last //= FAN_IN

    fields = _arrow(ALIGNED)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                result = text_result(Fragment(**{k: row[k] for k in names}))
                yield pa.RecordBatch.from_pylist([{"doc_id": row["doc_id"], "block": secrets.randbits(62), **result}],
                                                 pa.schema([batch.schema.field("doc_id"), *fields]))
    return fragments.mapInArrow(finish, StructType([fragments.schema["doc_id"], *StructType.fromDDL(ALIGNED)]))


def text_result(fragment: Fragment) -> dict:
    """The columns of a whole text.  Its start and its end are common ends."""
    whole = joined(TEXT_START, fragment)
    if not whole.exact or not whole.n_a:
        return dict(n_a=0, n_b=0, n_groups=0, n_links=0, groups_sha256="", pairs=[], times=[])
    pairs, times = summed(whole.pairs, whole.times)
    return dict(n_a=whole.n_a, n_b=whole.n_b, n_groups=whole.n_groups, n_links=int(times.sum()),
                groups_sha256=_digest(whole.groups), pairs=pairs, times=times)


def _arrow(ddl: str) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_schema
    return list(to_arrow_schema(StructType.fromDDL(ddl)))


def _map_rows(df: DataFrame, ddl: str, fn: Callable[[list[str]], tuple[np.ndarray | None, list]]) -> DataFrame:
    """``df`` without its text, with new columns.  ``fn`` gets the texts of a block and
    returns the values and which text each row belongs to (None: one row for each text)."""
    kept = [c for c in df.columns if c != "text"]
    fields = _arrow(ddl)
    schema = StructType([*df.select(*kept).schema, *StructType.fromDDL(ddl)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.utf8_length(batch.column(len(kept))).fill_null(0).to_numpy(zero_copy_only=False)
            ends, start = np.cumsum(sizes), 0
            while start < len(ends):
                stop = int(np.searchsorted(ends, ends[start] - sizes[start] + BLOCK_CHARS, "right"))
                stop = min(max(stop, start + 1), start + BLOCK_TEXTS)
                owner, columns = fn([t or "" for t in batch.column(len(kept)).slice(start, stop - start).to_pylist()])
                part = batch.slice(start, stop - start)
                part = part if owner is None else part.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)],
                     *[c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, fields)]],
                    names=[f.name for f in schema])
                start = stop
    return df.select(*kept, "text").mapInArrow(run, schema)
