"""Minute-by-minute match states, the training data of the win model.

One row per scored match and minute 0..95 with cumulative goals, xG and shots
per side up to and including that minute.  Instead of a range join of the
minute grid against every incident ("all incidents at or before this
minute"), incidents are counted per ``(match, minute)`` first, unioned with
zero rows for the whole grid, and accumulated with a running-sum window over
the 96 rows of each match.  Work is linear in events and the window partition
is bounded by the grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import final_outcome
from touchline.operators.stats import running_totals
from touchline.plans.base import FOUL, RED_CARD, SHOT, clean_events, scored_matches, shot_flags, xg_total
from touchline.plans.teams import team_form_points

LAST_MINUTE = 95

FEATURES = ["minute", "current_score_diff", "home_xg_so_far", "away_xg_so_far", "home_shots",
            "away_shots", "home_red_cards", "away_red_cards", "home_form_pts", "away_form_pts"]

_COUNTS = ["hg", "ag", "hx", "ax", "hs", "as_", "hr", "ar"]


def match_minute_grid(matches: DataFrame, last_minute: int = LAST_MINUTE) -> DataFrame:
    """``(match_id, minute)`` for minutes 0..``last_minute`` of each match."""
    return matches.select("match_id", F.explode(F.sequence(F.lit(0), F.lit(last_minute))).alias("minute"))


def minute_incidents(events: DataFrame, matches: DataFrame, last_minute: int | None = LAST_MINUTE,
                     max_period: int | None = None) -> DataFrame:
    """Per ``(match_id, minute)``: home and away goals, xG, shots and red cards
    in that minute.  Events of teams other than the two sides, NULL minutes
    and minutes past the grid (when ``last_minute`` is given) are ignored."""
    ev = shot_flags(events).where(F.col("minute").isNotNull())
    if last_minute is not None:
        ev = ev.where(F.col("minute") <= last_minute)
    if max_period is not None:
        ev = ev.where(F.col("period") <= max_period)
    red = F.coalesce((F.col("event_type") == FOUL) & (F.col("card") == RED_CARD), F.lit(False))
    per = ev.groupBy("match_id", "minute", "team_id").agg(
        F.count_if("is_goal").alias("g"), F.sum("xg").alias("x"),
        F.count_if("is_shot").alias("s"), F.count_if(red).alias("r"))
    sides = matches.select("match_id", "home_id", "away_id")
    per = per.join(sides, "match_id", "inner")
    home, away = F.col("team_id") == F.col("home_id"), F.col("team_id") == F.col("away_id")
    pick = lambda cond, c: F.when(cond, F.col(c)).otherwise(0)
    return per.where(home | away).select(
        "match_id", F.col("minute").cast("int").alias("minute"),
        pick(home, "g").alias("hg"), pick(away, "g").alias("ag"),
        F.when(home, xg_total("x")).otherwise(0.0).alias("hx"),
        F.when(away, xg_total("x")).otherwise(0.0).alias("ax"),
        pick(home, "s").alias("hs"), pick(away, "s").alias("as_"),
        pick(home, "r").alias("hr"), pick(away, "r").alias("ar"))


def cumulative_states(grid: DataFrame, incidents: DataFrame) -> DataFrame:
    """Running totals of the incident counts over each match's grid."""
    zeros = grid.select("match_id", F.col("minute").cast("int"),
                        *[F.lit(0.0 if c in ("hx", "ax") else 0).cast(
                            "double" if c in ("hx", "ax") else "bigint").alias(c) for c in _COUNTS])
    inc = incidents.select("match_id", "minute", *[F.col(c).cast(
        "double" if c in ("hx", "ax") else "bigint").alias(c) for c in _COUNTS])
    per_minute = zeros.unionByName(inc).groupBy("match_id", "minute").agg(
        *[F.sum(c).alias(c) for c in _COUNTS])
    return running_totals(per_minute, ["match_id"], ["minute"], _COUNTS)


def training_match_states(raw_matches: DataFrame, raw_events: DataFrame,
                          last_minute: int = LAST_MINUTE, max_period: int | None = None) -> DataFrame:
    """Match states with red cards and form left at 0 (the model's base features)."""
    return _states(raw_matches, raw_events, last_minute, max_period, with_cards_and_form=False)


def match_states_with_cards_and_form(raw_matches: DataFrame, raw_events: DataFrame,
                                     last_minute: int = LAST_MINUTE) -> DataFrame:
    """Match states whose red cards are counted from ``Foul Committed`` events
    with a ``Red Card`` and whose form points come from each side's five
    previous scored matches."""
    return _states(raw_matches, raw_events, last_minute, None, with_cards_and_form=True)


def _states(raw_matches: DataFrame, raw_events: DataFrame, last_minute: int,
            max_period: int | None, with_cards_and_form: bool) -> DataFrame:
    matches = scored_matches(raw_matches)
    grid = match_minute_grid(matches, last_minute)
    incidents = minute_incidents(clean_events(raw_events, [SHOT, FOUL]), matches, last_minute, max_period)
    states = cumulative_states(grid, incidents)
    labels = matches.select("match_id", "home_id", "away_id",
                            final_outcome("home_score", "away_score").alias("final_outcome"))
    out = states.join(labels, "match_id", "inner")
    if with_cards_and_form:
        form = team_form_points(raw_matches).select("match_id", "team_id", "form_pts")
        hf = form.select("match_id", F.col("team_id").cast("bigint").alias("home_id"),
                         F.col("form_pts").alias("home_form_pts"))
        af = form.select("match_id", F.col("team_id").cast("bigint").alias("away_id"),
                         F.col("form_pts").alias("away_form_pts"))
        out = out.join(hf, ["match_id", "home_id"], "left").join(af, ["match_id", "away_id"], "left")
        red_home, red_away = F.col("hr"), F.col("ar")
        form_home = F.coalesce(F.col("home_form_pts"), F.lit(0))
        form_away = F.coalesce(F.col("away_form_pts"), F.lit(0))
    else:
        red_home = red_away = form_home = form_away = F.lit(0)
    return out.select(
        F.col("match_id").cast("bigint"), F.col("minute").cast("int"),
        (F.col("hg") - F.col("ag")).cast("bigint").alias("current_score_diff"),
        F.col("hx").cast("double").alias("home_xg_so_far"), F.col("ax").cast("double").alias("away_xg_so_far"),
        F.col("hs").cast("bigint").alias("home_shots"), F.col("as_").cast("bigint").alias("away_shots"),
        red_home.cast("int").alias("home_red_cards"), red_away.cast("int").alias("away_red_cards"),
        form_home.cast("int").alias("home_form_pts"), form_away.cast("int").alias("away_form_pts"),
        "final_outcome")


def outcome_feature_summary(states: DataFrame) -> DataFrame:
    """Per final outcome: number of states and mean score difference, home xG
    and away xG (2 decimals)."""
    return states.groupBy("final_outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.round(F.avg("current_score_diff"), 2).cast("double").alias("avg_score_diff"),
        F.round(F.avg("home_xg_so_far"), 2).cast("double").alias("avg_home_xg"),
        F.round(F.avg("away_xg_so_far"), 2).cast("double").alias("avg_away_xg"))
