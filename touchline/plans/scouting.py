"""Players who shoot and pass from the same parts of the pitch."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import first_k_per_key
from touchline.plans.base import PASS, SHOT, clean_events
from touchline.sources.sinks import stored

ZONE_SIZE, ZONES_LONG, ZONES_WIDE = 20, 6, 4
ZONES = ZONES_LONG * ZONES_WIDE


def player_zone_counts(raw_events: DataFrame) -> DataFrame:
    """Per player: located shots in each pitch zone, then located passes in each."""
    ev = clean_events(raw_events, [SHOT, PASS]).where(
        F.col("player_id").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    at = lambda c, n: F.least(F.greatest(F.floor(F.col(c) / ZONE_SIZE), F.lit(0)), F.lit(n - 1))
    zone = at("x", ZONES_LONG) * ZONES_WIDE + at("y", ZONES_WIDE)
    place = zone + F.when(F.col("event_type") == PASS, ZONES).otherwise(0)
    return (ev.select(F.col("player_id").cast("bigint"), place.alias("place")).groupBy("player_id")
            .agg(F.array(*[F.count_if(F.col("place") == i) for i in range(2 * ZONES)]).alias("counts")))


def _profiles(counts: pd.Series) -> np.ndarray:
    """Unit vectors of the share of shots, then of passes, in each zone."""
    by_type = np.stack(counts.to_numpy()).astype(float).reshape(len(counts), 2, ZONES)
    shares = (by_type / np.maximum(by_type.sum(axis=2, keepdims=True), 1)).reshape(len(counts), -1)
    return shares / np.linalg.norm(shares, axis=1, keepdims=True)


def similar_players(raw_events: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """For every player, the ``k`` others with the most similar profile by cosine (to 12
    decimals, lowest ids first among equals); players with nothing in common are left out.

    Profiles are compared exactly, block against block of about ``block`` players.  A
    task holds two blocks and returns at most ``k`` rows per player, so only the small
    profiles travel and never the pairs.
    """
    def nearest(players: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if players.empty or others.empty:
            return pd.DataFrame({"player_id": [], "similar_player_id": [], "similarity": []})
        others = others.sort_values("player_id")
        # Rounded, since the last digits depend on the shape of the blocks.
        cosine = np.round(_profiles(players["counts"]) @ _profiles(others["counts"]).T, 12)
        ids, other_ids = players["player_id"].to_numpy(), others["player_id"].to_numpy()
        cosine[ids[:, None] == other_ids[None, :]] = 0
        best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"player_id": np.repeat(ids, best.shape[1]), "similar_player_id": other_ids[best].ravel(),
                              "similarity": np.take_along_axis(cosine, best, axis=1).ravel()})
        return found[found["similarity"] > 0]

    profiles = stored(player_zone_counts(raw_events), "player-zones")
    blocks = max(1, math.ceil(profiles.count() / block))
    own = F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    side = lambda a, b: profiles.select("player_id", "counts", a.alias("block"), b.alias("other"))
    pair = ["block", "other"]
    found = (side(own, every).groupBy(*pair).cogroup(side(every, own).groupBy(*pair))
             .applyInPandas(nearest, "player_id long, similar_player_id long, similarity double"))
    top = first_k_per_key(found, ["player_id"], [F.col("similarity").desc(), F.col("similar_player_id")], k, "rank")
    return top.select("player_id", F.col("rank").cast("int"), "similar_player_id", "similarity")
