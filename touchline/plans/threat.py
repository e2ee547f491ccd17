"""Expected threat: how likely possession in a zone of the pitch ends in a goal.

The value of a zone is the mean value of the actions that start there: a shot
is worth 1 if it scores and 0 if not, any other action is worth the zone of the
possession's next action.  Spark reduces all events to counts of moves between
zones; what is left is one small system of equations, whose size depends on the
grid and not on the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import PITCH_LENGTH, PITCH_WIDTH
from touchline.plans.base import DRIBBLE, GOAL, PASS, SHOT, clean_events

ZONES_X, ZONES_Y = 16, 12
ACTIONS = [PASS, "Carry", DRIBBLE, SHOT]


def _zone(c: str, zones: int, length: float) -> Column:
    return F.least(F.greatest(F.floor(F.col(c) * zones / length), F.lit(0)), F.lit(zones - 1))


def zone_moves(raw_events: DataFrame) -> DataFrame:
    """``(zone, next_zone, actions, shots, goals)``: how often an action of a zone was
    followed by one of ``next_zone`` (NULL for shots and for a possession's last
    action).  At most one row per pair of zones."""
    ev = clean_events(raw_events, ACTIONS).where(
        F.col("period").between(1, 4) & (F.col("team_id") == F.col("possession_team_id"))
        & F.col("index").isNotNull() & F.col("possession").isNotNull()
        & F.col("x").isNotNull() & F.col("y").isNotNull())
    zone = _zone("x", ZONES_X, PITCH_LENGTH) * ZONES_Y + _zone("y", ZONES_Y, PITCH_WIDTH)
    ev = ev.select("match_id", "possession", "index", "event_id", zone.cast("int").alias("zone"),
                   (F.col("event_type") == SHOT).alias("is_shot"),
                   F.coalesce(F.col("shot_outcome") == GOAL, F.lit(False)).alias("scored"))
    following = F.lead("zone").over(Window.partitionBy("match_id", "possession").orderBy("index", "event_id"))
    return (ev.withColumn("next_zone", following)
            .withColumn("next_zone", F.when(~F.col("is_shot"), F.col("next_zone")))
            .groupBy("zone", "next_zone")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_if("is_shot").alias("shots"),
                 F.count_if(F.col("is_shot") & F.col("scored")).alias("goals")))


def solve_threat(moves: pd.DataFrame) -> pd.DataFrame:
    """Threat of every zone with actions, from the counts of :func:`zone_moves`.

    Zones from which no goal can be reached are worth 0.  From all others play
    ends sooner or later, so their equations have exactly one solution.
    """
    n = ZONES_X * ZONES_Y
    per_zone = moves.groupby("zone")[["actions", "shots", "goals"]].sum().reindex(range(n), fill_value=0)
    actions = per_zone["actions"].to_numpy(float)
    inner = moves[moves["next_zone"].notna()]
    step = np.zeros((n, n))
    step[inner["zone"].to_numpy(int), inner["next_zone"].to_numpy(int)] = inner["actions"]
    step /= np.maximum(actions, 1)[:, None]
    scored = per_zone["goals"].to_numpy(float) / np.maximum(actions, 1)
    live = scored > 0
    while True:
        wider = live | (step[:, live].sum(axis=1) > 0)
        if (wider == live).all():
            break
        live = wider
    threat = np.zeros(n)
    threat[live] = np.linalg.solve(np.eye(int(live.sum())) - step[np.ix_(live, live)], scored[live])
    out = pd.DataFrame({"zone": np.arange(n), "actions": per_zone["actions"].to_numpy("int64"),
                        "shots": per_zone["shots"].to_numpy("int64"), "threat": threat})
    return out[out["actions"] > 0]


def expected_threat_grid(raw_events: DataFrame) -> DataFrame:
    """Threat of all 192 pitch zones with their numbers of actions and shots;
    zones without actions have threat 0."""
    solved = zone_moves(raw_events).groupBy(F.lit(0).alias("grid")).applyInPandas(
        solve_threat, "zone int, actions bigint, shots bigint, threat double")
    zones = raw_events.sparkSession.range(ZONES_X * ZONES_Y).select(F.col("id").cast("int").alias("zone"))
    return zones.join(solved, "zone", "left").select(
        F.floor(F.col("zone") / ZONES_Y).cast("int").alias("zone_x"), (F.col("zone") % ZONES_Y).alias("zone_y"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
          for c, t in (("actions", "bigint"), ("shots", "bigint"), ("threat", "double"))])
