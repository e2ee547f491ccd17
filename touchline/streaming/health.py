"""Health of the live feed: how complete, how punctual and how well-formed it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.prefix import ordinals_within

PERCENTILES = (50, 95, 99)


def is_valid_record(raw_json: str = "raw_json") -> Column:
    """Whether the text is a JSON object whose shot xG, if any, lies within [0, 1]."""
    is_object = F.from_json(F.col(raw_json), "map<string,string>").isNotNull()
    xg = F.get_json_object(raw_json, "$.shot.statsbomb_xg")
    return is_object & (xg.isNull() | F.coalesce(xg.try_cast("double").between(0, 1), F.lit(False)))


def newest_before(events: DataFrame) -> DataFrame:
    """Per landing time: ``newest``, the greatest event time of all records that
    landed strictly earlier (NULL for the first).

    The running maximum is taken within each minute of landing and carried over from
    a table with one row per minute, so no task orders the whole feed.
    """
    landed = (events.groupBy("landed_at").agg(F.max("event_time").alias("latest"))
              .withColumn("slot", F.date_trunc("minute", "landed_at")))
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    slots = landed.groupBy("slot").agg(F.max("latest").alias("latest")).select(
        "slot", F.max("latest").over(before(Window.orderBy("slot"))).alias("carried"))
    within = F.max("latest").over(before(Window.partitionBy("slot").orderBy("landed_at")))
    return (landed.withColumn("within", within).join(slots, "slot")
            .select("landed_at", F.greatest("within", "carried").alias("newest")))


def delay_percentiles(events: DataFrame) -> DataFrame:
    """Per match: the smallest delivery delay in seconds that 50, 95 and 99 percent of
    its records do not exceed."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("event_time")) / 1e6
    delays = events.select("match_id", delay.alias("delay")).where(F.col("delay").isNotNull())
    ranked = ordinals_within(delays, ["match_id"], [F.col("delay")], "i")
    ranked = ranked.join(ranked.groupBy("match_id").agg(F.max("i").alias("n")), "match_id")
    return ranked.groupBy("match_id").agg(*[
        F.min(F.when(F.col("i") * 100 >= F.col("n") * p, F.col("delay"))).alias(f"delay_p{p}") for p in PERCENTILES])


def feed_health(events: DataFrame, late_after: str = "10 minutes", max_delay: float = 5.0,
                min_valid_pct: float = 99.5) -> DataFrame:
    """Per match: records, re-sent and late ones, delay percentiles and the share of
    valid records.  A record is late when it is older by more than ``late_after`` than
    the newest event that had landed before it, in any match."""
    aged = events.join(newest_before(events), "landed_at", "left")
    late = F.col("event_time") < F.col("newest") - F.expr(f"INTERVAL {late_after}")
    counts = aged.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("event_id").alias("events"),
        F.count_if(late).alias("late"), (100 * F.avg(is_valid_record().cast("double"))).alias("valid_pct"))
    healthy = (F.col("delay_p95") < max_delay) & (F.col("valid_pct") > min_valid_pct)
    return counts.join(delay_percentiles(events), "match_id", "left").select(
        "match_id", "records", (F.col("records") - F.col("events")).alias("resent"), "late",
        *[f"delay_p{p}" for p in PERCENTILES], "valid_pct", healthy.alias("healthy"))
