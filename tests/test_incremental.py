"""Incremental refreshes and merges on made-up events."""

from __future__ import annotations

import rows
from touchline.plans import incremental, players
from touchline.plans.ingest import ingest_events


def deliveries(spark):
    first = rows.events(spark, [rows.event(1, "a", 5, 1, 11, "Shot", 0.5, "Goal"),
                                rows.event(1, "b", 6, 1, 12, "Pressure"),
                                rows.event(2, "c", 7, 2, 21, "Shot", 0.25, "Saved")])
    second = rows.events(spark, [rows.event(1, "a", 5, 1, 11, "Shot", 0.5, "Goal",
                                            path="/zone/other/1.json"),    # same event again
                                 rows.event(3, "d", 8, 1, 11, "Shot", 0.125, "Goal"),
                                 rows.event(2, "e", 9, 2, 21, "Dribble")])
    return first, second


def test_refresh_equals_full_build_and_is_idempotent(spark, scratch):
    first, second = deliveries(spark)
    store = f"{scratch}/store"
    incremental.refresh_career(spark, store, first, buckets=4)
    got = incremental.refresh_career(spark, store, second, buckets=4)
    full = players.player_career_stats(first.unionByName(second)).select(got.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    again = incremental.refresh_career(spark, store, second, buckets=4)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_upsert_counts_and_idempotence(spark, scratch):
    first, second = deliveries(spark)
    cols = ["match_id", "event_id", "index", "minute", "event_type_name", "player_id"]
    target = f"{scratch}/events"
    r1 = incremental.upsert_events(spark, target, ingest_events(first).select(*cols), buckets=4)
    assert (r1.inserted, r1.updated, r1.rejected) == (3, 0, 0)
    bad = rows.events(spark, [rows.event(9, "z", 1, 1, 11, "Pass", path="/zone/events/9 (1).json")])
    r2 = incremental.upsert_events(spark, target, ingest_events(second.unionByName(bad)).select(*cols), buckets=4)
    assert (r2.inserted, r2.updated, r2.rejected) == (2, 1, 1)
    before = sorted(map(tuple, incremental.read_events(spark, target).select(*cols).collect()))
    r3 = incremental.upsert_events(spark, target, ingest_events(second).select(*cols), buckets=4)
    assert (r3.inserted, r3.updated) == (0, 3)
    after = sorted(map(tuple, incremental.read_events(spark, target).select(*cols).collect()))
    assert len(after) == 5 and after == before


def test_a_bucket_gets_few_files_however_many_tasks_hold_its_rows(spark, scratch):
    events = spark.range(400).selectExpr("id % 40 AS match_id", "cast(id AS string) AS event_id", "0 AS minute")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for inserted, updated in ((400, 0), (0, 400)):
            report = incremental.upsert_events(spark, f"{scratch}/events", events, buckets=2)
            assert (report.inserted, report.updated) == (inserted, updated)
    finally:
        spark.conf.set(setting, before)
    stored = incremental.read_events(spark, f"{scratch}/events")
    assert stored.count() == 400 and len(stored.inputFiles()) == 2
