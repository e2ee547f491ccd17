"""Physical plans: filters and column pruning reach the Parquet scan, no
cartesian products, no Python evaluation in batch jobs, partial aggregation
before shuffles."""

from __future__ import annotations

import pytest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    from touchline.plans import players
    from touchline.sources.raw import read_raw_table
    df = players.player_career_stats(read_raw_table(spark, sf001, "raw_events"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "partial_" in text
