"""Distribution operators: histograms, box-plot summaries, frequency tables and
running totals.  Each returns a table; nothing is plotted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.prefix import global_running_sums
from touchline.operators.ranking import top_k


def _attach(df: DataFrame, per_group: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Add the per-group columns ``cols`` of ``per_group`` (one row per group)
    to every row of ``df``: an equi-join on the group keys, or scalar
    subqueries when there are no groups."""
    if by:
        return df.join(per_group.select(*by, *cols), by, "inner")
    return df.select("*", *[per_group.select(c).scalar().alias(c) for c in cols])


def histogram(df: DataFrame, value: str, bins: int | Column, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``value`` over its ``[min, max]`` per group.

    Bins are 1-based with ``lower`` and ``upper`` edges; the last bin is
    closed so the maximum falls in it, and empty bins are listed with count 0.
    When ``min = max`` there is a single bin holding every row.  ``bins`` may
    be a column expression over ``by`` (different bin counts per group).
    NULL values are ignored.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull())
    bounds = vals.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    nb = bins if isinstance(bins, Column) else F.lit(bins)
    bounds = (bounds.withColumn("_n", F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(nb).cast("int"))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_n")))
    binned = _attach(vals, bounds, by, ["_lo", "_n", "_w"])
    binned = binned.withColumn(
        "bin",
        F.when(F.col("_w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.col("_n"))))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*by, "_lo", "_hi", "_n", "_w", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).cast("double").alias("lower"),
        F.when(F.col("bin") == F.col("_n"), F.col("_hi"))
         .otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def exact_quantiles(df: DataFrame, value: str, shares: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``value`` per group, as ``q0``, ``q1``, ... in the order of
    ``shares``, with linear interpolation.  NULL values are ignored.

    The distinct values are counted and ranked by running sums over ranges of
    them, so a group with any number of values is spread over many tasks.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = global_running_sums(counts, [F.col(c) for c in [*by, value]], ["_c"])
    groups = ranked.groupBy(*by).agg(F.sum("_c").alias("_n"), F.max("cum__c").alias("_end"))
    ranked = _attach(ranked, groups, by, ["_n", "_end"])
    reached = F.col("cum__c") - F.col("_end") + F.col("_n")
    place = [F.lit(float(s)) * (F.col("_n") - 1) for s in shares]
    found = ranked.groupBy(*by).agg(F.max("_n").alias("_n"), *[
        F.min(F.when(reached > side(p), F.col(value))).cast("double").alias(f"_{name}{i}")
        for i, p in enumerate(place) for name, side in (("low", F.floor), ("high", F.ceil))])
    between = lambda i, p: F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        (F.ceil(p) - p) * F.col(f"_low{i}") + (p - F.floor(p)) * F.col(f"_high{i}"))
    return found.select(*by, *[between(i, p).alias(f"q{i}") for i, p in enumerate(place)])


def distribution_summary(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """The numbers behind a box plot, per group.

    ``n, mean, min, q1, median, q3, max`` (exact percentiles with linear
    interpolation), ``whisker_low``/``whisker_high`` = the most extreme values
    within 1.5 IQR of the quartiles, and ``outliers`` = values beyond them.
    NULL values are ignored.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = exact_quantiles(vals, value, [0.25, 0.5, 0.75], by).select(
        *by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    stats = _attach(stats, quartiles, by, ["q1", "median", "q3"])
    stats = (stats.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
             .withColumn("_hf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    joined = _attach(vals, stats, by, ["_lf", "_hf"])
    inside = (F.col(value) >= F.col("_lf")) & (F.col(value) <= F.col("_hf"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_low"),
        F.max(F.when(inside, F.col(value))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    stat_cols = ["n", "mean", "min", "q1", "median", "q3", "max"]
    out = _attach(whiskers, stats, by, stat_cols)
    return out.select(*by, F.col("n").cast("bigint"), *[F.col(c).cast("double") for c in
                      ("mean", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high")],
                      F.col("outliers").cast("bigint"))


def value_counts(df: DataFrame, cols: Sequence[str], k: int | None = None,
                 count_col: str = "count", nulls_last: bool = True) -> DataFrame:
    """Frequency of each combination of ``cols``, most frequent first.

    Ties are broken by the values ascending (NULL last).  With ``k`` the first
    ``k`` rows are kept and numbered in ``rank``.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    order = [F.col(count_col).desc()] + [
        F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc() for c in cols]
    if k is None:
        return counts.orderBy(*order)
    return top_k(counts, order, k)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` by their cumulative sums within ``keys`` in ``order``
    (the current row included)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.sum(c).over(w))
    return out


def table_profile(df: DataFrame, distinct_cols: Sequence[str] = (), range_cols: Sequence[str] = (),
                  predicates: dict[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Profile of a table as ``(column_name, stat, value)`` rows from one
    aggregation pass: ``rows``; ``nulls`` of every column; exact ``distinct``
    counts (NULL not counted) of ``distinct_cols``; ``min`` and ``max`` of
    ``range_cols``; and for each ``stat -> (column, condition)`` in
    ``predicates`` the number of rows meeting the condition."""
    specs: list[tuple[str, str, Column]] = [("*", "rows", F.count(F.lit(1)))]
    specs += [(c, "nulls", F.count_if(F.col(f"`{c}`").isNull())) for c in df.columns]
    specs += [(c, "distinct", F.count_distinct(F.col(f"`{c}`"))) for c in distinct_cols]
    for c in range_cols:
        specs += [(c, "min", F.min(F.col(f"`{c}`"))), (c, "max", F.max(F.col(f"`{c}`")))]
    for stat, (c, cond) in (predicates or {}).items():
        specs.append((c, stat, F.count_if(cond)))
    one = df.agg(*[expr.cast("double").alias(f"s{i}") for i, (_, _, expr) in enumerate(specs)])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("stat"),
                                 F.col(f"s{i}").alias("value")) for i, (c, s, _) in enumerate(specs)])
    return one.select(F.inline(stacked))


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a given order (a stable sample for reports)."""
    return df.orderBy(*order).limit(n)
