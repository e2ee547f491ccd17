"""Cleaned inputs shared by the jobs.

* :func:`clean_events` – one row per ``(match_id, event id)`` from event files
  named ``{match_id}.json``, without corrupt rows, flattened to typed columns.
* :func:`latest_matches` – one row per match, the record with the newest
  ``last_updated``; :func:`scored_matches` keeps those with both scores.
* :func:`lineup_listings` / :func:`match_opponents` – who was listed for which
  team in which match, and each listed player's opponents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import element, file_stem_id
from touchline.operators.ranking import latest_per_key

SHOT, GOAL, PASS = "Shot", "Goal", "Pass"
PRESSURE, DRIBBLE, FOUL, RED_CARD = "Pressure", "Dribble", "Foul Committed", "Red Card"


def flat_events(raw_events: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Events with typed columns, repeats included; only those of ``types``, if given.

    Drops corrupt rows and files whose name is not ``{digits}.json`` (a
    re-delivered copy such as ``123 (1).json`` repeats the original file).

    Columns: match_id, event_id, index, period, minute, second, timestamp,
    event_type, team_id, team_name, player_id, player_name, x, y, located,
    shot_xg, shot_outcome, card, pass_end_x, pass_end_y, possession_team_name,
    possession_team_id, possession.
    """
    wanted = F.col("corrupt_record").isNull()
    if types:
        wanted &= F.col("type.name").isin(types)
    return (raw_events
            .where(wanted)
            .select(
                file_stem_id("source_file").alias("match_id"),
                F.col("id").alias("event_id"),
                "index", "period", "minute", "second", "timestamp",
                F.col("type.name").alias("event_type"),
                F.col("team.id").alias("team_id"), F.col("team.name").alias("team_name"),
                F.col("player.id").alias("player_id"), F.col("player.name").alias("player_name"),
                element("location", 0).alias("x"), element("location", 1).alias("y"),
                F.coalesce(F.size("location") >= 2, F.lit(False)).alias("located"),
                F.col("shot.statsbomb_xg").alias("shot_xg"),
                F.col("shot.outcome.name").alias("shot_outcome"),
                F.col("foul_committed.card.name").alias("card"),
                element("pass.end_location", 0).alias("pass_end_x"),
                element("pass.end_location", 1).alias("pass_end_y"),
                F.col("possession_team.name").alias("possession_team_name"),
                F.col("possession_team.id").alias("possession_team_id"), "possession")
            .where(F.col("match_id").isNotNull()))


def clean_events(raw_events: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Analysis-ready events: :func:`flat_events`, each event once.

    Copies of one event in a file are identical, so any survivor will do;
    the de-duplication is an aggregate, which collapses copies map-side
    before the shuffle even when one event is repeated very often.  Name the
    ``types`` a job needs, so that no others are shuffled.
    """
    return flat_events(raw_events, types).dropDuplicates(["match_id", "event_id"])


XG_DECIMAL = "decimal(38,18)"


def shot_flags(ev: DataFrame) -> DataFrame:
    """Add ``is_shot``, ``is_goal`` (a shot with outcome ``Goal``, any period)
    and ``xg`` (shot xG with NULL as 0; NULL on other events).

    ``xg`` is a decimal so that sums are exact and the same in any order or
    partitioning (incremental and full builds agree to the last digit); sums
    are turned back into doubles by :func:`xg_total`.
    """
    is_shot = F.coalesce(F.col("event_type") == SHOT, F.lit(False))
    xg = F.coalesce(F.col("shot_xg"), F.lit(0.0)).try_cast(XG_DECIMAL)
    return (ev.withColumn("is_shot", is_shot)
            .withColumn("is_goal", is_shot & F.coalesce(F.col("shot_outcome") == GOAL, F.lit(False)))
            .withColumn("xg", F.when(is_shot, xg)))


def xg_total(c: str | F.Column) -> F.Column:
    """A sum of decimal xG as a double, 0.0 when there is nothing to sum."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast("double")


def latest_matches(raw_matches: DataFrame) -> DataFrame:
    """One row per ``match_id``: the record with the newest ``last_updated``.

    Equal timestamps are broken by a hash of the whole record, so the choice
    never depends on input order.  Adds flat team columns.
    """
    order = [F.col("last_updated").desc_nulls_last(),
             F.xxhash64(*[F.col(c) for c in raw_matches.columns]).desc()]
    latest = latest_per_key(raw_matches, ["match_id"], order)
    return latest.select(
        "*",
        F.col("home_team.home_team_id").alias("home_id"),
        F.col("home_team.home_team_name").alias("home_name"),
        F.col("away_team.away_team_id").alias("away_id"),
        F.col("away_team.away_team_name").alias("away_name"))


def scored_matches(raw_matches: DataFrame) -> DataFrame:
    """Latest match records with both scores present."""
    return latest_matches(raw_matches).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def lineup_listings(raw_lineups: DataFrame) -> DataFrame:
    """Distinct ``(match_id, team_id, player_id)`` listings with the team name.

    The match id is the lineup file name; players come from the ``lineup``
    array (a NULL or empty lineup lists nobody).
    """
    return (raw_lineups
            .select(file_stem_id("source_file").alias("match_id"), "team_id", "team_name",
                    F.explode("lineup.player_id").alias("player_id"))
            .where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
            .groupBy("match_id", "team_id", "player_id")
            .agg(F.max("team_name").alias("team_name")))


def match_opponents(raw_lineups: DataFrame) -> DataFrame:
    """``(match_id, player_id, opponent_team_id, opponent_team_name)``: every
    other team listed in the match, for each listed player.

    Teams per match are few, so the join on ``match_id`` pairs each listing
    with one or two team rows.
    """
    listed = lineup_listings(raw_lineups)
    teams = (raw_lineups
             .select(file_stem_id("source_file").alias("match_id"),
                     F.col("team_id").alias("opponent_team_id"),
                     F.col("team_name").alias("opponent_team_name"))
             .where(F.col("match_id").isNotNull())
             .groupBy("match_id", "opponent_team_id")
             .agg(F.max("opponent_team_name").alias("opponent_team_name")))
    pairs = listed.join(teams, "match_id").where(F.col("team_id") != F.col("opponent_team_id"))
    return (pairs.groupBy("match_id", "player_id", "opponent_team_id")
            .agg(F.max("opponent_team_name").alias("opponent_team_name")))
