"""Possession sequences: how each spell of possession in a match went.

Every event carries the number of the possession it belongs to and the team
in possession.  One aggregate per ``(match_id, possession)`` gives the spell's
team, length in events and passes, its span on the match clock and whether
the team in possession finished it with a shot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.base import PASS, XG_DECIMAL, clean_events, shot_flags, xg_total


def possession_sequences(raw_events: DataFrame) -> DataFrame:
    """One row per match and possession number: ``team_id`` (the team in
    possession; the greatest id if records disagree), ``events``, ``passes``
    by that team, ``start_second``/``end_second`` on the match clock
    (``minute * 60 + second``), ``shots`` and ``xg`` of that team, and
    ``ended_with_shot`` (the team's last event in the spell is a shot).
    Events without a possession number are left out."""
    ev = shot_flags(clean_events(raw_events).where(F.col("possession").isNotNull()))
    clock = (F.col("minute") * 60 + F.col("second")).cast("long")
    own = F.col("team_id") == F.col("possession_team_id")
    order = F.struct(F.coalesce(F.col("period"), F.lit(0)), F.coalesce(F.col("index"), F.lit(0)))
    per = ev.groupBy("match_id", "possession").agg(
        F.max("possession_team_id").alias("team_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(own & (F.col("event_type") == PASS)).alias("passes"),
        F.min(clock).alias("start_second"), F.max(clock).alias("end_second"),
        F.count_if(own & F.col("is_shot")).alias("shots"),
        F.sum(F.when(own, F.col("xg")).cast(XG_DECIMAL)).alias("xg"),
        F.max_by(F.col("is_shot"), F.when(own, order)).alias("last_own_is_shot"))
    return per.select(
        "match_id", F.col("possession").cast("int"), F.col("team_id").cast("int"),
        F.col("events").cast("bigint"), F.col("passes").cast("bigint"),
        "start_second", "end_second", F.col("shots").cast("bigint"), xg_total("xg").alias("xg"),
        F.coalesce(F.col("last_own_is_shot"), F.lit(False)).alias("ended_with_shot"))
