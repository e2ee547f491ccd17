"""Pitch analytics for every match at once: touch heat maps, pass networks,
shot maps and shot summaries, as tables (drawing is left to the reader).

Receiver inference is a nearest-neighbour join.  Key passers (nodes) are few
per team and match; each node is copied into the 3 x 3 block of grid cells
(of the search radius) around its own cell, and each pass is joined only to
the nodes registered for its end cell.  Every node within the radius is
found, and a pass never meets nodes farther than two cells away, so the
candidate count stays bounded however many passes a team makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import PITCH_LENGTH, PITCH_WIDTH, hex_cell
from touchline.plans.base import (GOAL, PASS, SHOT, XG_DECIMAL, clean_events, latest_matches,
                                  shot_flags, xg_total)
from touchline.sources.sinks import stored


def touch_heatmap(raw_events: DataFrame, nx: int = 15, ny: int = 15) -> DataFrame:
    """Located events (any type) per match, player and hexagonal cell."""
    ev = clean_events(raw_events).where(F.col("player_id").isNotNull() & F.col("located"))
    cu, cv = hex_cell(F.col("x"), F.col("y"), nx, ny)
    return (ev.select("match_id", "player_id", cu.alias("cell_u"), cv.alias("cell_v"))
            .groupBy("match_id", "player_id", "cell_u", "cell_v").agg(F.count(F.lit(1)).alias("touches"))
            .select("match_id", F.col("player_id").cast("int"), "cell_u", "cell_v",
                    F.col("touches").cast("bigint")))


def in_network(max_period: int = 2) -> Column:
    """Whether an event is a player's pass in regular time with a start x and an end x."""
    return ((F.col("event_type") == PASS) & (F.col("period") <= max_period)
            & F.col("x").isNotNull() & F.col("pass_end_x").isNotNull() & F.col("player_id").isNotNull())


def pass_network_nodes_from(events: DataFrame, min_passes: int = 10, max_period: int = 2) -> DataFrame:
    """Key passers per match and team with mean pass start and pass count."""
    passed = in_network(max_period)
    per = events.where(F.col("player_id").isNotNull()).groupBy("match_id", "team_id", "player_id").agg(
        F.count_if(passed).alias("pass_count"), F.avg(F.when(passed, F.col("x"))).alias("avg_x"),
        F.avg(F.when(passed, F.col("y"))).alias("avg_y"), F.max("player_name").alias("player_name"))
    # The name comes from all of a player's events in the match, passes or not.
    name = F.max("player_name").over(Window.partitionBy("match_id", "player_id"))
    return per.withColumn("player_name", name).where(F.col("pass_count") >= min_passes).select(
        "match_id", F.col("team_id").cast("int"), F.col("player_id").cast("int"), "player_name",
        F.col("pass_count").cast("bigint"), F.col("avg_x").cast("double"), F.col("avg_y").cast("double"))


def pass_network_nodes(raw_events: DataFrame, min_passes: int = 10, max_period: int = 2) -> DataFrame:
    """Key passers of each team in each match (``pass_count >= min_passes``)."""
    return pass_network_nodes_from(clean_events(raw_events), min_passes, max_period)


def infer_receivers(passes: DataFrame, nodes: DataFrame, radius: float = 15.0) -> DataFrame:
    """Receiver of each pass by a node player: the nearest other node of the
    same match and team to the pass end, strictly within ``radius``; ties go
    to the smaller name, then id.  Passes without a candidate are dropped."""
    cell = lambda c: F.floor(F.col(c) / radius).cast("long")
    by_passer = nodes.select("match_id", "team_id", F.col("player_id").alias("passer_id"))
    p = (passes.withColumn("team_id", F.col("team_id").cast("int"))
         .withColumn("passer_id", F.col("player_id").cast("int"))
         .join(by_passer, ["match_id", "team_id", "passer_id"], "left_semi")
         .where(F.col("pass_end_y").isNotNull())
         .select("match_id", "team_id", "event_id", "passer_id", "pass_end_x", "pass_end_y",
                 cell("pass_end_x").alias("cx"), cell("pass_end_y").alias("cy")))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    n = (nodes.where(F.col("avg_y").isNotNull())
         .select("match_id", "team_id", F.col("player_id").alias("receiver_id"), "player_name",
                 "avg_x", "avg_y", cell("avg_x").alias("ncx"), cell("avg_y").alias("ncy"),
                 F.explode(offsets).alias("o"))
         .select("match_id", "team_id", "receiver_id", "player_name", "avg_x", "avg_y",
                 (F.col("ncx") + F.col("o.dx")).alias("cx"), (F.col("ncy") + F.col("o.dy")).alias("cy")))
    cand = p.join(n, ["match_id", "team_id", "cx", "cy"], "inner").where(F.col("receiver_id") != F.col("passer_id"))
    dist = F.sqrt((F.col("pass_end_x") - F.col("avg_x")) ** 2 + (F.col("pass_end_y") - F.col("avg_y")) ** 2)
    cand = cand.withColumn("distance", dist).where(F.col("distance") < radius)
    best = cand.groupBy("match_id", "team_id", "event_id", "passer_id").agg(
        F.min(F.struct("distance", "player_name", "receiver_id")).alias("b"))
    return best.select("match_id", "team_id", "event_id", "passer_id",
                       F.col("b.receiver_id").alias("receiver_id"), F.col("b.distance").alias("distance"))


def pass_receivers(raw_events: DataFrame, min_passes: int = 10, radius: float = 15.0) -> DataFrame:
    """Inferred receiver of every key player's pass."""
    nodes = stored(pass_network_nodes(raw_events, min_passes), "pass-nodes")
    return infer_receivers(clean_events(raw_events, [PASS]).where(in_network()), nodes, radius)


def pass_network_edges(raw_events: DataFrame, min_passes: int = 10, min_count: int = 3,
                       radius: float = 15.0) -> DataFrame:
    """Directed passer-to-receiver counts (``>= min_count``) with both node positions."""
    nodes = stored(pass_network_nodes(raw_events, min_passes), "pass-nodes")
    rec = infer_receivers(clean_events(raw_events, [PASS]).where(in_network()), nodes, radius)
    edges = (rec.groupBy("match_id", "team_id", "passer_id", "receiver_id")
             .agg(F.count(F.lit(1)).alias("passes")).where(F.col("passes") >= min_count))
    pos = nodes.select("match_id", "team_id", "player_id", "avg_x", "avg_y")
    src = pos.select("match_id", "team_id", F.col("player_id").alias("passer_id"),
                     F.col("avg_x").alias("passer_x"), F.col("avg_y").alias("passer_y"))
    dst = pos.select("match_id", "team_id", F.col("player_id").alias("receiver_id"),
                     F.col("avg_x").alias("receiver_x"), F.col("avg_y").alias("receiver_y"))
    out = edges.join(src, ["match_id", "team_id", "passer_id"]).join(dst, ["match_id", "team_id", "receiver_id"])
    return out.select("match_id", "team_id", "passer_id", "receiver_id", F.col("passes").cast("bigint"),
                      "passer_x", "passer_y", "receiver_x", "receiver_y")


def shot_map(raw_events: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Every located shot with an xG: goal flag, plot position with the away
    side mirrored to ``(120 - x, 80 - y)`` and marker weight ``1400 * xG``."""
    ev = clean_events(raw_events, [SHOT]).where(F.col("located") & F.col("shot_xg").isNotNull())
    sides = latest_matches(raw_matches).select("match_id", "away_id")
    shots = ev.join(sides, "match_id", "left")
    away = F.coalesce(F.col("team_id") == F.col("away_id"), F.lit(False))
    return shots.select(
        "match_id", "event_id", F.col("team_id").cast("int"), F.col("player_id").cast("int"),
        F.col("period").cast("int"), F.col("minute").cast("int"), "x", "y", F.col("shot_xg").alias("xg"),
        F.coalesce(F.col("shot_outcome") == GOAL, F.lit(False)).alias("is_goal"),
        F.when(away, PITCH_LENGTH - F.col("x")).otherwise(F.col("x")).alias("plot_x"),
        F.when(away, PITCH_WIDTH - F.col("y")).otherwise(F.col("y")).alias("plot_y"),
        (F.lit(1400.0) * F.col("shot_xg")).alias("weight"))


def team_shot_summary(shots: DataFrame) -> DataFrame:
    """Per match and team: shots, goals, xG and xG per shot."""
    agg = shots.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shots"), F.count_if("is_goal").cast("bigint").alias("goals"),
        xg_total(F.sum(F.col("xg").try_cast(XG_DECIMAL))).alias("xg"))
    return agg.withColumn("xg_per_shot", F.col("xg") / F.col("shots"))


def match_xg_gap(summary: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Per match: home and away xG, their absolute gap and the team that
    created more (a tie goes to the away team)."""
    sides = latest_matches(raw_matches).select("match_id", "home_id", "away_id")
    per = summary.join(sides, "match_id", "inner")
    agg = per.groupBy("match_id", "home_id", "away_id").agg(
        F.sum(F.when(F.col("team_id") == F.col("home_id"), F.col("xg")).otherwise(0.0)).alias("home_xg"),
        F.sum(F.when(F.col("team_id") == F.col("away_id"), F.col("xg")).otherwise(0.0)).alias("away_xg"))
    return agg.select(
        "match_id", F.col("home_xg").cast("double"), F.col("away_xg").cast("double"),
        F.abs(F.col("home_xg") - F.col("away_xg")).cast("double").alias("xg_gap"),
        F.when(F.col("home_xg") > F.col("away_xg"), F.col("home_id")).otherwise(F.col("away_id"))
         .cast("bigint").alias("higher_xg_team_id"))


def player_match_summary(raw_events: DataFrame) -> DataFrame:
    """Per match and player: shots, goals, xG and located touches."""
    ev = shot_flags(clean_events(raw_events).where(F.col("player_id").isNotNull()))
    agg = ev.groupBy("match_id", "player_id").agg(
        F.count_if("is_shot").alias("shots"), F.count_if("is_goal").alias("goals"),
        F.sum("xg").alias("xg"), F.count_if("located").alias("touches"))
    return agg.select("match_id", F.col("player_id").cast("int"), F.col("shots").cast("bigint"),
                      F.col("goals").cast("bigint"), xg_total("xg").alias("xg"), F.col("touches").cast("bigint"))



def team_xg_table(raw_events: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Per competition, season (from the match file name) and team: scored
    matches played and, per match, xG for and against, their difference and
    goals for and against.  xG sums every shot of the two sides (NULL as 0)."""
    from touchline.functions.columns import file_stem_id
    from touchline.plans.base import scored_matches
    m = scored_matches(raw_matches).select(
        "match_id", F.col("competition.competition_name").alias("competition_name"),
        file_stem_id("source_file", "int").alias("season_id"), "home_id", "away_id", "home_score", "away_score")
    shots = shot_flags(clean_events(raw_events, [SHOT]))
    per_team = shots.groupBy("match_id", "team_id").agg(F.sum("xg").alias("xg"))
    sides = m.select("match_id", "competition_name", "season_id", F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("away_id").alias("opponent_id"),
                 F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.col("away_id").alias("team_id"), F.col("home_id").alias("opponent_id"),
                 F.col("away_score").alias("gf"), F.col("home_score").alias("ga")))))
    xg_for = per_team.select("match_id", "team_id", F.col("xg").alias("xg_for"))
    xg_against = per_team.select("match_id", F.col("team_id").alias("opponent_id"), F.col("xg").alias("xg_against"))
    rows = (sides.join(xg_for, ["match_id", "team_id"], "left")
            .join(xg_against, ["match_id", "opponent_id"], "left"))
    agg = rows.groupBy("competition_name", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.coalesce(F.col("xg_for"), F.lit(0).cast(XG_DECIMAL))).alias("xf"),
        F.sum(F.coalesce(F.col("xg_against"), F.lit(0).cast(XG_DECIMAL))).alias("xa"),
        F.sum("gf").alias("gf"), F.sum("ga").alias("ga"))
    n = F.col("matches").cast("double")
    return agg.select(
        "competition_name", "season_id", F.col("team_id").cast("int"), F.col("matches").cast("bigint"),
        (xg_total("xf") / n).alias("xg_for_per_match"), (xg_total("xa") / n).alias("xg_against_per_match"),
        ((xg_total("xf") - xg_total("xa")) / n).alias("xg_diff_per_match"),
        (F.col("gf") / n).alias("goals_for_per_match"), (F.col("ga") / n).alias("goals_against_per_match"))
