"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, n: int) -> Column:
    """A stable fold number (0 to n - 1) from the CRC-32 of the id's text."""
    return F.crc32(doc_id.cast("string")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int, learn: Column | None = None
                    ) -> tuple[DataFrame, dict[int, float]]:
    """(documents with a ``label`` column of 0 or 1, weight of a row by label).

    Up to ``rows`` documents of each class are taken in the order of a hash of
    their id, from rows where ``learn`` holds; NULL labels are left out.  The
    weights restore the classes' true shares.
    """
    known = labels.where(F.col(target).isin(0, 1)).select("doc_id", F.col(target).cast("int").alias("label"))
    known = known if learn is None else known.where(learn)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = reduce(DataFrame.unionAll, [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
                                         .limit(rows) for y in (0, 1)])
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # At most 2 * rows ids and labels: a bounded side.
    return (texts.join(F.broadcast(picked), "doc_id"),
            {y: n / min(n, rows) for y, n in counts.items()})
