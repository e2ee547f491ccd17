"""Goalkeeper records: the shots faced while in goal, and what came of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import file_stem_id
from touchline.plans.base import SHOT, clean_events, flat_events, shot_flags, xg_total

GOALKEEPER = "Goalkeeper"


def _earlier(a: Column, b: Column) -> Column:
    """Whether time ``a`` (period, clock) lies before ``b``.  The clock only matters
    within one period, so a shot without one still counts where its period decides."""
    return (a["period"] < b["period"]) | ((a["period"] == b["period"]) & (a["clock"] < b["clock"]))


def _time(period: Column, clock: Column) -> Column:
    return F.struct(period.alias("period"), clock.alias("clock"))


def _open(t: Column) -> Column:
    return t["period"].isNull() | t["clock"].isNull()


def _seconds(text: Column) -> Column:
    """Seconds of a clock text ``mm:ss``; NULL when it is missing or malformed."""
    part = F.split(text, ":")
    return F.get(part, F.lit(0)).try_cast("bigint") * 60 + F.floor(F.get(part, F.lit(1)).try_cast("double"))


def goalkeeper_spells(raw_lineups: DataFrame) -> DataFrame:
    """Per match and player listed in goal: ``spells``, an array of team, start
    (inclusive) and end (exclusive).  A NULL bound is open."""
    listed = raw_lineups.select(file_stem_id("source_file").alias("match_id"), "team_id",
                                F.explode("lineup").alias("p"))
    spells = (listed.where(F.col("match_id").isNotNull() & F.col("p.player_id").isNotNull())
              .select("match_id", "team_id", F.col("p.player_id").alias("player_id"),
                      F.explode("p.positions").alias("s"))
              .where(F.col("s.position") == GOALKEEPER))
    return spells.groupBy("match_id", "player_id").agg(F.collect_set(F.struct(
        "team_id", _time(F.col("s.from_period"), _seconds(F.col("s.from"))).alias("start"),
        _time(F.col("s.to_period"), _seconds(F.col("s.to"))).alias("end"))).alias("spells"))


def goalkeeper_stats(raw_events: DataFrame, raw_lineups: DataFrame) -> DataFrame:
    """One row per player who was in goal in a match with events.

    A goalkeeper faces the shots of the other team between the start and the end of
    a spell, shoot-outs left out.  Own goals are not shots.  A clean sheet is a
    match without a goal conceded by the player.
    """
    played = flat_events(raw_events).select("match_id").distinct()
    spells = goalkeeper_spells(raw_lineups).join(played, "match_id", "left_semi")
    shots = shot_flags(clean_events(raw_events, [SHOT]).where(F.col("period").between(1, 4))).select(
        "match_id", F.col("team_id").alias("shooting_team"), "shot_outcome", "is_goal", "xg",
        _time(F.col("period"), F.col("minute") * 60 + F.col("second")).alias("at"))
    in_goal = F.exists("spells", lambda s: (s["team_id"] != F.col("shooting_team"))
                       & (_open(s["start"]) | ~_earlier(F.col("at"), s["start"]))
                       & (_open(s["end"]) | _earlier(F.col("at"), s["end"])))
    faced = (spells.join(shots, "match_id").where(in_goal).groupBy("match_id", "player_id")
             .agg(F.count(F.lit(1)).alias("shots"), F.count_if(F.col("shot_outcome").startswith("Saved")).alias("saves"),
                  F.count_if("is_goal").alias("goals"), F.sum("xg").alias("xg")))
    per_match = spells.select("match_id", "player_id").join(faced, ["match_id", "player_id"], "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    out = per_match.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
        F.count(F.lit(1)).alias("matches"), total("shots").alias("shots_faced"), total("saves").alias("saves"),
        total("goals").alias("goals_conceded"),
        F.count_if(F.coalesce(F.col("goals"), F.lit(0)) == 0).alias("clean_sheets"),
        xg_total(F.sum("xg")).alias("xg_faced"))
    return out.withColumn("xg_prevented", F.col("xg_faced") - F.col("goals_conceded"))
