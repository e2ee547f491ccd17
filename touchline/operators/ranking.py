"""Latest row per key, top-k reports and recent-result strings.

Row-number filters (``row_number() <= k``) let Spark insert a group limit on
both sides of the shuffle, so a key with many rows ships at most ``k`` rows
per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def rank_within(df: DataFrame, keys: Sequence[str], order: OrderSpec, name: str = "rn") -> DataFrame:
    """Add a 1-based row number within each key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def first_k_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec, k: int,
                    name: str = "rn") -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered in ``name``."""
    return rank_within(df, keys, order, name).where(F.col(name) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """One row per key: the first in ``order`` (give descending columns for "newest")."""
    return first_k_per_key(df, keys, order, 1, "_rn").drop("_rn")


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    The limit runs as a distributed take-ordered; numbering then touches only
    ``k`` rows.
    """
    cols = _cols(order)
    limited = df.orderBy(*cols).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank 1..k."""
    return first_k_per_key(df, group, order, k, rank_col)


def restrict_to_top(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Rows of the ``k`` keys with the largest summed ``measure`` (ties: key ascending).

    A left-semi join against the ``k`` chosen keys; the key list is ``k`` rows,
    so Spark broadcasts it.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias("_total"))
    chosen = top_k(totals, [F.col("_total").desc(), F.col(key).asc()], k).select(key)
    return df.join(F.broadcast(chosen), key, "left_semi")


def ordered_string(rank: Column, value: Column, sep: str) -> Column:
    """Aggregate: ``value`` joined by ``sep`` in ascending ``rank``.

    Only rows that survived a ``row_number() <= n`` filter should reach it, so
    each list holds at most ``n`` entries.
    """
    items = F.array_sort(F.collect_list(F.struct(rank.alias("r"), value.alias("v"))))
    return F.array_join(F.transform(items, lambda s: s["v"]), sep)
