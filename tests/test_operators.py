"""Generic operators against brute-force computations on made-up numbers."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators.prefix import global_running_sums
from touchline.operators.stats import distribution_summary, exact_quantiles, histogram


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.0, 9.0, 10.0, None]], "v double")
    h = {r.bin: r for r in histogram(df, "v", 5).collect()}
    assert [h[b]["count"] for b in range(1, 6)] == [3, 0, 0, 0, 2]
    assert h[5].upper == 10.0 and h[1].lower == 0.0
    same = histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 5).collect()
    assert len(same) == 1 and same[0]["count"] == 2


def _quartiles(vals):
    return [float(np.percentile(vals, q, method="linear")) for q in (25, 50, 75)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=40))
def test_distribution_summary_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    r = distribution_summary(df, "v").collect()[0]
    q1, med, q3 = _quartiles(values)
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    assert r.whisker_low == min(inside) and r.whisker_high == max(inside)
    assert r.outliers == len(values) - len(inside) and r.n == len(values)


def test_quantiles_of_a_large_group(spark):
    """A million distinct values in one group, a few in another."""
    big = spark.range(1_000_000).select(F.lit("big").alias("g"), (F.col("id") * 7919 % 1_000_003 / 8).alias("v"))
    df = big.unionAll(spark.createDataFrame([("small", v) for v in (3.0, None, 1.0, 2.0, 2.0)], "g string, v double"))
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, "v", [0.1, 0.5], ["g"]).collect()}
    values = np.arange(1_000_000) * 7919 % 1_000_003 / 8
    assert got["big"] == pytest.approx(tuple(np.quantile(values, [0.1, 0.5])), rel=1e-12)
    assert got["small"] == pytest.approx((1.3, 2.0))


def test_global_running_sums_match_cumsum(spark):
    vals = list(range(1, 200))
    df = spark.createDataFrame([(i, i % 7) for i in vals], "k long, x long")
    out = global_running_sums(df, [F.col("k").asc()], ["x"], partitions=5).orderBy("k").collect()
    assert [r.cum_x for r in out] == list(np.cumsum([i % 7 for i in vals]))


def test_ordinals_within_match_row_number(spark):
    from pyspark.sql import Window
    from touchline.operators.prefix import ordinals_within
    # One group holds more than a third of the rows, the rest are small.
    rows_ = [(0 if i % 3 else i % 17, i) for i in range(600)]
    df = spark.createDataFrame(rows_, "g long, t long")
    got = ordinals_within(df, ["g"], [F.col("t").asc()], "o", partitions=6)
    want = df.withColumn("o", F.row_number().over(Window.partitionBy("g").orderBy("t")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ordinals_of_many_rows_equal_a_window(spark):
    from pyspark.sql import Window

    from touchline.operators.prefix import ordinals_within
    df = spark.range(60_000).selectExpr("id % 7 AS g", "hash(id, 3) AS t", "id", "repeat('x', int(id % 30)) AS extra")
    got = ordinals_within(df, ["g"], [F.col("t"), F.col("id")], "o", partitions=12)
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("g").orderBy("t", "id"))).select("id", "w")
    assert got.join(want, "id").where("o = w").count() == 60_000
