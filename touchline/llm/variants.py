"""Spelling variants: words of a corpus that are one letter apart, and their usual form.

Words of one length are indexed by bits: for every position and letter, the set of words
with that letter there.  A looked-up word is read letter by letter, and two sets of words
are followed at once, those without an error so far and those with one, whose letters may
have moved by one place.  One operation on 64-bit numbers advances 64 words.

Words one letter apart share their first or their last half.  They only meet in blocks of
words with equal halves, so the work grows with the vocabulary, not with its square.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import stored

WORD = r"[a-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK = 1024
QUERIES = 1 << 16


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters of at least ``shortest`` letters that occur at
    least ``least`` times in all texts.  Only A-Z is lower-cased.  NULL has no words."""
    lower = F.translate(F.col(f"`{text}`").cast("string"), UPPER, UPPER.lower())
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"{WORD}{{{shortest},}}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of :func:`word_counts`.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.  The
    most frequent of them (of equal ones the first in code-point order) is the word's
    ``form`` if it is at least ``times`` as frequent as the word; following forms leads
    to the ``root``, the word itself if it has no form.
    """
    words = stored(word_counts(docs, text, shortest, least), "words")
    near = near_words(words)
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form["word"].alias("form"),
        form["n"].alias("form_n")), "forms")
    return found.join(_roots(found, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for the rows (word, n) that have words one letter away;
    ``best`` is the most frequent of those, as (word, n).  Words are distinct."""
    length = F.length("word")
    largest = words.groupBy(length).count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, math.ceil(largest / BLOCK))

    def halves(target) -> DataFrame:
        """Each word under its first and its last half, as words of ``target`` letters are cut."""
        first = F.floor(target / 2).cast("int")
        half = lambda side, value: F.struct(F.lit(side).alias("side"), value.alias("half"))
        cut = F.explode(F.array(half(0, F.left("word", first)), half(1, F.right("word", target - first)))).alias("cut")
        return words.select("word", "n", target.alias("length"), cut).select(
            "word", "n", "length", "cut.side", F.pmod(F.xxhash64("cut.half"), F.lit(buckets)).alias("bucket"))
    key = ["length", "side", "bucket"]
    index = halves(length)
    wanted = halves(length - 1).unionAll(halves(length)).unionAll(halves(length + 1))
    # A large block is cut into squares of indexed and looked-up words.
    sizes = index.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).select(
        *key, F.ceil(F.col("size") / BLOCK).cast("int").alias("rows"),
        F.ceil(3 * F.col("size") / QUERIES).cast("int").alias("columns"))
    own = lambda n: F.pmod(F.xxhash64("word"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    square = lambda df, row, column, indexed: df.join(sizes, key).withColumn("row", row).withColumn(
        "column", column).select(*key, "row", "column", "word", "n", F.lit(indexed).alias("indexed"))
    blocks = square(index, own("rows"), every("columns"), True).unionAll(
        square(wanted, every("rows"), own("columns"), False))
    # By the whole key, so that the squares of one block spread over tasks.
    place = [*key, "row", "column"]
    found = blocks.repartition(*place).groupBy(*place).applyInArrow(
        _look_up, "word string, near long, other string, n long")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("other").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.struct(F.col("b.word").alias("word"), (-F.col("b.n")).alias("n")).alias("best"))


def _roots(found: DataFrame, times: int) -> DataFrame:
    """(word, root) of the words with a form.  Each round doubles the steps taken; a form
    is ``times`` as frequent as its word, which bounds how many there are."""
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    low, high = found.agg(F.min("n"), F.max("n")).first()
    steps = math.log(high / low, times) if low else 0
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "roots")
    return roots


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def _look_up(block: pa.Table) -> pa.Table:
    """For every looked-up word, how many indexed words are near it, and the first one
    by frequency and spelling."""
    side, length = block.column("side")[0].as_py(), block.column("length")[0].as_py()
    indexed = block.column("indexed").to_numpy()
    words, n = np.array(block.column("word").to_pylist(), object), block.column("n").to_numpy()
    known = sorted(np.flatnonzero(indexed), key=lambda i: (-n[i], words[i]))
    asked = np.flatnonzero(~indexed)
    result: list[tuple] = []
    if known and len(asked):
        tables = position_index(_letters(list(words[known])))
        sizes = np.array([len(w) for w in words[asked]])
        step = max(1, QUERIES // tables[0][1].shape[1])
        for size in np.unique(sizes):
            group = asked[sizes == size]
            for at in range(0, len(group), step):
                part = group[at:at + step]
                near = one_letter_away(tables, _letters(list(words[part])), length // 2, side == 0)
                count = np.bitwise_count(near).sum(1, dtype=np.int64)
                cell = (near != 0).argmax(1)
                value = near[np.arange(len(part)), cell]
                bit = np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))
                hit = np.flatnonzero(count)
                first = np.array(known)[cell[hit] * 64 + bit[hit]]
                result += zip(words[part[hit]], count[hit], words[first], n[first])
    columns = list(zip(*result)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                    names=["word", "near", "other", "n"])


def position_index(letters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per position: the letters that occur there, and for each the set of words that have
    it, as bits; the last set is empty, for all other letters."""
    cells = -(-len(letters) // 64)
    out = []
    for column in letters.T:
        alphabet = np.unique(column)
        bits = np.zeros((len(alphabet) + 1, cells * 64), bool)
        bits[:-1, :len(column)] = alphabet[:, None] == column
        out.append((alphabet, np.packbits(bits, axis=1, bitorder="little").view(np.uint64)))
    return out


def one_letter_away(tables: list, asked: np.ndarray, half: int, same_half: bool) -> np.ndarray:
    """The indexed words one letter away from each asked word, as bits.  Only those that
    share the first ``half`` letters with it are given, or only the others."""
    length, size = len(tables), asked.shape[1]

    def having(position: int, i: int) -> np.ndarray:
        """Words whose letter at ``position`` is letter ``i`` of the asked word."""
        alphabet, sets = tables[position]
        at = np.minimum(np.searchsorted(alphabet, asked[:, i]), len(alphabet) - 1)
        return sets[np.where(alphabet[at] == asked[:, i], at, len(alphabet))]
    # All indexed words: each has some letter at the first position.
    exact = np.repeat(np.bitwise_or.reduce(tables[0][1], axis=0)[None], len(asked), 0)
    one = exact if size < length else np.zeros_like(exact)
    begins_alike = exact
    for i in range(size):
        same = exact & having(i, i) if i < length else np.zeros_like(exact)
        if size == length:
            one = (one & having(i, i)) | (exact & ~same)
        elif size < length:
            one = (one & having(i + 1, i)) | same
        else:
            one = (one & having(i - 1, i) if i else one) | exact
        exact = same
        if i + 1 == half:
            begins_alike = exact
    return one & begins_alike if same_half else one & ~begins_alike
