"""Incremental maintenance: merging event batches into a stored event table
and refreshing player career totals after new event files arrive.

Stored tables are partitioned by a hash bucket of ``match_id`` (not by match,
which would make one tiny folder per match).  A refresh reads only the buckets
that the new rows touch, cuts the lineage with ``checkpoint()`` (the merged
rows are written to the shared checkpoint folder first), and then replaces
just those buckets with a dynamic partition overwrite.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans.base import clean_events
from touchline.plans.players import career_from_match_totals, player_match_totals
from touchline.session import checkpoint_root
from touchline.sources.raw import read_if_exists
from touchline.sources.sinks import stored

log = logging.getLogger("touchline")

BUCKETS = 64
EVENT_KEY = ["match_id", "event_id"]


def match_bucket(buckets: int = BUCKETS) -> F.Column:
    """Storage bucket of a match id."""
    return F.pmod(F.xxhash64(F.col("match_id")), F.lit(buckets)).cast("int")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def _touched(df: DataFrame) -> list[int]:
    """Distinct buckets of ``df``: at most ``BUCKETS`` small integers."""
    return sorted(r["bucket"] for r in df.select("bucket").distinct().collect())


def _replace_buckets(df: DataFrame, path: str) -> None:
    """Each bucket gets few files, whatever the number of tasks that hold its rows."""
    (df.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


@dataclass
class MergeReport:
    inserted: int
    updated: int
    rejected: int


def upsert_events(spark: SparkSession, target: str, updates: DataFrame,
                  buckets: int = BUCKETS) -> MergeReport:
    """Merge ``updates`` into the event table at ``target`` by ``(match_id,
    event_id)``: the update's row wins where both have a key; a key repeated
    within the updates keeps one of its rows.  Rows without ``match_id`` are
    rejected.  Running the same merge twice leaves the same table."""
    rejected = updates.where(F.col("match_id").isNull()).count()
    # Stored, as the merge and its report read the updates several times.
    valid = stored(updates.where(F.col("match_id").isNotNull()).dropDuplicates(EVENT_KEY)
                   .withColumn("bucket", match_bucket(buckets)), "event_updates")
    schema = valid.schema
    touched = _touched(valid)
    existing = _read_or_empty(spark, target, schema).where(F.col("bucket").isin(touched))
    existing = existing.select(*schema.fieldNames())
    merged = stored(existing.join(valid.select(*EVENT_KEY), EVENT_KEY, "left_anti").unionByName(valid), "merged_events")
    total = valid.count()
    # Every stored event that is not in the merged rows beside the updates was replaced by one.
    hits = existing.count() + total - merged.count()
    if touched:
        _replace_buckets(merged, target)
    report = MergeReport(inserted=total - hits, updated=hits, rejected=rejected)
    log.info("merged events into %s: %s", target, report)
    return report


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """The stored event table without its bucket column."""
    return spark.read.parquet(target).drop("bucket")


# --------------------------------------------------------------------------- career totals

_STORE_EVENT_COLUMNS = ["match_id", "event_id", "event_type", "player_id", "player_name", "shot_xg",
                        "shot_outcome", "bucket"]


def refresh_career(spark: SparkSession, store: str, new_raw_events: DataFrame,
                   buckets: int = BUCKETS) -> DataFrame:
    """Fold new raw event files into the career store below ``store`` and
    return the current career totals.

    The store keeps each event once (``events``), per-match partial totals
    per player (``partials``) and the career table (``career``).  Matches in
    the new files are rebuilt from all their stored events, so re-delivered
    or repeated events still count once, and only players with a rebuilt
    match get new career rows.  The result equals a full rebuild over all
    files processed so far, however they were split into runs.
    """
    checkpoint_root(spark)
    new = (clean_events(new_raw_events).withColumn("bucket", match_bucket(buckets))
           .select(*_STORE_EVENT_COLUMNS))
    touched = _touched(new)
    if not touched:
        return current_career(spark, store)
    events = _read_or_empty(spark, f"{store}/events", new.schema).select(*_STORE_EVENT_COLUMNS)
    merged = (events.where(F.col("bucket").isin(touched)).unionByName(new)
              .dropDuplicates(EVENT_KEY).checkpoint())
    partial_schema = player_match_totals(merged).withColumn("bucket", F.lit(0)).schema
    old_partials = _read_or_empty(spark, f"{store}/partials", partial_schema).where(
        F.col("bucket").isin(touched))
    fresh = player_match_totals(merged).join(merged.select("match_id", "bucket").distinct(), "match_id")
    fresh = fresh.checkpoint()
    affected = (old_partials.select("player_id").unionByName(fresh.select("player_id"))
                .distinct().checkpoint())
    _replace_buckets(merged, f"{store}/events")
    _replace_buckets(fresh.select(*partial_schema.fieldNames()), f"{store}/partials")
    partials = spark.read.parquet(f"{store}/partials")
    changed = career_from_match_totals(partials.join(affected, "player_id", "left_semi"))
    old = current_career(spark, store, changed.schema)
    career = old.join(changed.select("player_id"), "player_id", "left_anti").unionByName(changed)
    # Each refresh writes a new version; readers take the newest, so a failed
    # write never leaves a half-replaced table behind.
    career.write.mode("overwrite").parquet(f"{store}/career/v={time.time_ns()}")
    return current_career(spark, store, changed.schema)


def current_career(spark: SparkSession, store: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest career version of a store (empty with ``schema`` when none)."""
    versions = read_if_exists(spark, f"{store}/career")
    if versions is None:
        return spark.createDataFrame([], schema)
    newest = versions.agg(F.max("v")).first()[0]
    return spark.read.parquet(f"{store}/career/v={newest}")

