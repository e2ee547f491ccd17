"""Running sums over a global order, computed in parallel.

A window ordered over a whole table runs in one task.  Instead the rows are
range-partitioned on the order, summed within each partition, and each
partition's offset (the totals of all earlier partitions) is added from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.sinks import stored


def global_running_sums(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                        partitions: int | None = None) -> DataFrame:
    """Add ``cum_<col>`` = sum of ``col`` over all rows up to and including
    this one in ``order`` (which must be a total order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The bounds of the ranges come from a sample, so they differ each time they are
    # computed.  Rows and partition totals must see the same ranges: write them once.
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "running-sums")
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        ranged = ranged.withColumn(f"_in_{c}", F.sum(c).over(within))
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    # One row per partition: bounded by the partition count.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    out = ranged.join(F.broadcast(offsets), "_pid", "inner")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.col(f"_in_{c}"))
    return out.drop("_pid", *[f"_in_{c}" for c in cols], *[f"_o_{c}" for c in cols])


def ordinals(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
             partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, which must be total."""
    numbered = global_running_sums(df.withColumn("_one", F.lit(1)), order, ["_one"], partitions)
    return numbered.withColumn(name, F.col("cum__one").cast("long")).drop("_one", "cum__one")


def ordinals_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "ordinal",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group
    in ``order`` (which must be total within a group).

    A row-number window puts every group in one task; here the rows are
    range-partitioned on ``keys`` + ``order`` (a large group spans several
    partitions), counted cumulatively, and each group's first count comes from
    a per-group aggregate.
    """
    ones = df.withColumn("_one", F.lit(1))
    cum = global_running_sums(ones, [*[F.col(k) for k in keys], *order], ["_one"], partitions)
    first = cum.groupBy(*keys).agg(F.min("cum__one").alias("_first"))
    out = cum.join(first, list(keys), "inner")
    return out.withColumn(name, (F.col("cum__one") - F.col("_first") + 1).cast("long")).drop(
        "_one", "cum__one", "_first")
