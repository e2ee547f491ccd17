"""Player tables and the reports built on them.

``player_career_stats`` and ``player_vs_team`` are the two silver tables; the
rest are reports over them (leaderboards, finishing, matchup analyses).  Both
tables aggregate per ``(match_id, player_id)`` first, so the shuffles carry
one partial row per player and match instead of every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import last_token, ratio, round_half_away
from touchline.operators.prefix import ordinals, ordinals_within
from touchline.operators.ranking import top_k
from touchline.operators.stats import distribution_summary, histogram
from touchline.plans.base import (DRIBBLE, PASS, PRESSURE, clean_events, latest_matches, lineup_listings,
                                  match_opponents, shot_flags, xg_total)


# --------------------------------------------------------------------------- silver tables

def player_match_totals(events: DataFrame) -> DataFrame:
    """Per ``(match_id, player_id)``: shots, goals, xG, pressures, dribbles,
    passes and the greatest name, from :func:`clean_events` rows with a player."""
    ev = shot_flags(events.where(F.col("player_id").isNotNull()))
    return ev.groupBy("match_id", "player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count_if("is_shot").alias("shots"),
        F.count_if("is_goal").alias("goals"),
        F.sum("xg").alias("xg"),
        F.count_if(F.col("event_type") == PRESSURE).alias("pressures"),
        F.count_if(F.col("event_type") == DRIBBLE).alias("dribbles"),
        F.count_if(F.col("event_type") == PASS).alias("passes"))


def career_from_match_totals(mt: DataFrame) -> DataFrame:
    """Career totals per player from per-match partial totals (no run time)."""
    agg = mt.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("total_matches"),
        F.sum("shots").alias("total_shots"),
        F.sum("goals").alias("total_goals"),
        F.sum("xg").alias("total_xg"),
        F.sum("pressures").alias("total_pressures"),
        F.sum("dribbles").alias("total_dribbles"))
    return agg.select(
        F.col("player_id").cast("int"), "player_name",
        F.col("total_matches").cast("int"), F.col("total_shots").cast("int"),
        F.col("total_goals").cast("int"), xg_total("total_xg").alias("total_xg"),
        F.coalesce(ratio(xg_total("total_xg"), "total_shots"), F.lit(0.0)).alias("avg_xg_per_shot"),
        F.coalesce(ratio("total_goals", "total_shots", 100.0), F.lit(0.0)).alias("shot_conversion_pct"),
        F.col("total_pressures").cast("int"), F.col("total_dribbles").cast("int"))


def player_career_stats(raw_events: DataFrame) -> DataFrame:
    """Career shooting and activity totals per player.

    A goal is a ``Shot`` with outcome ``Goal`` in any period (shoot-outs
    included, own goals are not shots); xG counts NULL as 0; both ratios are
    0.0 for a player without shots.  ``last_updated`` is the run time.
    """
    career = career_from_match_totals(player_match_totals(clean_events(raw_events)))
    return career.withColumn("last_updated", F.current_timestamp())


def player_vs_team(raw_events: DataFrame, raw_lineups: DataFrame) -> DataFrame:
    """Goals, shots and xG of each player against each opposing team.

    Only events of players listed in that match's lineup count; the opponent
    is every other team listed in the match.  ``total_appearances`` counts
    matches in which the player has an event against that opponent.
    """
    mt = player_match_totals(clean_events(raw_events))
    opp = match_opponents(raw_lineups)
    joined = mt.join(opp, ["match_id", "player_id"], "inner")
    agg = joined.groupBy("player_id", "opponent_team_id").agg(
        F.max("player_name").alias("player_name"),
        F.max("opponent_team_name").alias("opponent_team_name"),
        F.count(F.lit(1)).alias("total_appearances"),
        F.sum("goals").alias("goals"), F.sum("shots").alias("shots"), F.sum("xg").alias("xg"))
    # One name per player across all of their opponents.
    name = F.max("player_name").over(Window.partitionBy("player_id"))
    return agg.select(
        F.col("player_id").cast("int"), name.alias("player_name"),
        F.col("opponent_team_id").cast("int"), "opponent_team_name",
        F.col("total_appearances").cast("int"), F.col("goals").cast("int"),
        F.col("shots").cast("int"), xg_total("xg").alias("xg"),
        F.current_timestamp().alias("last_updated"))


def extended_player_stats(raw_events: DataFrame, raw_lineups: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Passes, shots, goals, conversion and last match date per player (with
    ``opponent_team_id`` NULL) and per player and opponent, from events of
    players listed in the match's lineup.  Assists are not derivable from
    the event fields used here and are left out."""
    mt = player_match_totals(clean_events(raw_events))
    dates = latest_matches(raw_matches).select("match_id", "match_date")
    listed = lineup_listings(raw_lineups).select("match_id", "player_id").distinct()
    mt = mt.join(listed, ["match_id", "player_id"], "left_semi").join(dates, "match_id", "left")
    per_opp = mt.join(match_opponents(raw_lineups).drop("opponent_team_name"), ["match_id", "player_id"])

    def totals(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("passes").alias("passes"), F.sum("shots").alias("shots"),
                                     F.sum("goals").alias("goals"), F.max("match_date").alias("last_match_date"))
    overall = totals(mt, ["player_id"]).withColumn("opponent_team_id", F.lit(None).cast("bigint"))
    rows = overall.unionByName(totals(per_opp, ["player_id", "opponent_team_id"]))
    return rows.select(F.col("player_id").cast("int"), F.col("opponent_team_id").cast("int"),
                       *[F.col(c).cast("bigint") for c in ("passes", "shots", "goals")],
                       ratio("goals", "shots", 100.0).alias("conversion_pct"), "last_match_date")


# --------------------------------------------------------------------------- career reports

def player_leaderboard(career: DataFrame, measure: str = "total_goals", k: int = 10) -> DataFrame:
    """Top ``k`` players by ``measure`` (ties: player_id), rounded for reporting."""
    top = top_k(career, [F.col(measure).desc(), F.col("player_id").asc()], k)
    return top.select(
        F.col("rank").cast("int"), "player_id", "player_name", "total_matches", "total_goals",
        "total_shots", round_half_away("total_xg", 2).alias("total_xg"),
        round_half_away("avg_xg_per_shot", 3).alias("avg_xg_per_shot"),
        round_half_away("shot_conversion_pct", 1).alias("shot_conversion_pct"))


def finishing_metrics(career: DataFrame, min_xg: float = 5.0, min_goals: int = 5) -> DataFrame:
    """Players with ``total_xg >= min_xg`` and ``total_goals >= min_goals``, with
    goals minus xG and goals per xG (2 decimals)."""
    rows = career.where((F.col("total_xg") >= min_xg) & (F.col("total_goals") >= min_goals))
    return rows.select(
        "player_id", "player_name", "total_goals", "total_xg", "total_shots",
        round_half_away(F.col("total_goals") - F.col("total_xg"), 2).alias("finishing_diff"),
        round_half_away(ratio("total_goals", "total_xg"), 2).alias("goal_per_xg"))


def finishing_extremes(finishing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best and ``k`` worst finishers by ``finishing_diff``."""
    cols = ["player_id", "player_name", "finishing_diff", "total_goals", "total_xg"]
    best = top_k(finishing, [F.col("finishing_diff").desc(), F.col("player_id").asc()], k)
    worst = top_k(finishing, [F.col("finishing_diff").asc(), F.col("player_id").asc()], k)
    tag = lambda df, t: df.select(F.lit(t).alias("tag"), F.col("rank").cast("int"), *cols)
    return tag(best, "best").unionByName(tag(worst, "worst"))


def clinical_finishers(finishing: DataFrame, min_goals: int = 30, k: int = 15) -> DataFrame:
    """Highest goals per xG among players with ``total_goals >= min_goals``."""
    rows = finishing.where(F.col("total_goals") >= min_goals)
    top = top_k(rows, [F.col("goal_per_xg").desc_nulls_last(), F.col("player_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "player_id", "player_name", "total_goals",
                      "total_xg", "goal_per_xg")


def efficiency_leaderboards(career: DataFrame, k: int = 20) -> DataFrame:
    """Goals among players with more than 50 shots, conversion among those with
    at least 50, and goals minus xG among those with at least 100."""
    def board(name: str, rows: DataFrame, value: Column, extra: Column) -> DataFrame:
        scored = rows.select("player_id", "player_name", value.cast("double").alias("value"),
                             extra.cast("double").alias("extra"))
        top = top_k(scored, [F.col("value").desc_nulls_last(), F.col("player_id").asc()], k)
        return top.select(F.lit(name).alias("board"), F.col("rank").cast("int"), "player_id",
                          "player_name", "value", "extra")
    over = F.col("total_goals") - F.col("total_xg")
    return (board("goals", career.where(F.col("total_shots") > 50), F.col("total_goals"), F.lit(None))
            .unionByName(board("conversion", career.where(F.col("total_shots") >= 50),
                               F.col("shot_conversion_pct"), F.lit(None)))
            .unionByName(board("overperformance", career.where(F.col("total_shots") >= 100), over,
                               ratio(over, "total_shots", 100.0))))


# --------------------------------------------------------------------------- matchup reports

def matchup_metrics(pvt: DataFrame, min_shots: int = 20, min_apps: int = 3) -> DataFrame:
    """Player-versus-opponent rows with enough shots and appearances, with
    conversion (percent, 2 dp), xG per shot (3 dp), goals minus xG (2 dp) and
    goals per match; each ratio is NULL when its divisor is 0."""
    rows = pvt.where((F.col("shots") >= min_shots) & (F.col("total_appearances") >= min_apps))
    return rows.select(
        "player_id", "player_name", "opponent_team_id", "opponent_team_name",
        "total_appearances", "goals", "shots", "xg",
        round_half_away(ratio("goals", "shots", 100.0), 2).alias("shot_conversion"),
        round_half_away(ratio("xg", "shots"), 3).alias("xg_per_shot"),
        round_half_away(F.col("goals") - F.col("xg"), 2).alias("goals_minus_xg"),
        ratio("goals", "total_appearances").alias("goals_per_match"))


def player_opponent_matrix(matchups: DataFrame, players: int = 10, opponents: int = 10,
                           focus: str | None = None, cap: int = 3) -> DataFrame:
    """Summed goals of the top scorers against the most scored-against
    opponents, in long form with 0 for pairs without a row.  With ``focus``, only
    the ``cap`` best rows of that player count for the ranking of the scorers."""
    pair = matchups.groupBy("player_id", "opponent_team_id").agg(F.sum("goals").alias("goals"))
    ranked = pair
    if focus is not None:
        is_focus = cohort(focus) == "focus"
        order = [F.col("goals").desc(), F.col("player_id").asc(), F.col("opponent_team_id").asc()]
        ranked = (top_k(matchups.where(is_focus), order, cap).select("player_id", "goals")
                  .unionByName(matchups.where(~is_focus).select("player_id", "goals")))
    top_p = top_k(ranked.groupBy("player_id").agg(F.sum("goals").alias("g")),
                  [F.col("g").desc(), F.col("player_id").asc()], players).select("player_id")
    top_o = top_k(pair.groupBy("opponent_team_id").agg(F.sum("goals").alias("g")),
                  [F.col("g").desc(), F.col("opponent_team_id").asc()], opponents).select("opponent_team_id")
    # Both lists hold at most ``players`` and ``opponents`` ids; one row with
    # the two lists is exploded into the bounded grid.
    lists = (top_p.select(F.col("player_id").alias("p"), F.lit(None).alias("o"))
             .unionByName(top_o.select(F.lit(None).alias("p"), F.col("opponent_team_id").alias("o")))
             .agg(F.collect_list("p").alias("ps"), F.collect_list("o").alias("os")))
    grid = (lists.select(F.explode("ps").alias("player_id"), "os")
            .select("player_id", F.explode("os").alias("opponent_team_id")))
    out = grid.join(pair, ["player_id", "opponent_team_id"], "left")
    return out.select("player_id", "opponent_team_id",
                      F.coalesce(F.col("goals"), F.lit(0)).cast("bigint").alias("goals"))


def opponent_shot_breakdown(matchups: DataFrame, k: int = 10) -> DataFrame:
    """For the ``k`` opponents facing most shots: shots, goals and misses."""
    per = matchups.groupBy("opponent_team_id").agg(
        F.sum("shots").cast("bigint").alias("shots"), F.sum("goals").cast("bigint").alias("goals"))
    per = per.withColumn("missed", F.col("shots") - F.col("goals"))
    top = top_k(per, [F.col("shots").desc(), F.col("opponent_team_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "opponent_team_id", "shots", "goals", "missed")


def cohort(focus: str) -> Column:
    """``focus`` when the player name contains the text (case-sensitive), else ``rest``."""
    return F.when(F.coalesce(F.col("player_name").contains(focus), F.lit(False)),
                  F.lit("focus")).otherwise(F.lit("rest"))


def cohort_goals_comparison(matchups: DataFrame, focus: str, focus_bins: int = 15,
                            rest_bins: int = 30) -> DataFrame:
    """Mean and equal-width histogram of goals per match, focus player against
    everyone else."""
    rows = matchups.withColumn("cohort", cohort(focus))
    means = rows.groupBy("cohort").agg(F.avg("goals_per_match").alias("value")).select(
        "cohort", F.lit("mean").alias("kind"), F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("bigint").alias("count"), F.col("value").cast("double"))
    bins = F.when(F.col("cohort") == "focus", F.lit(focus_bins)).otherwise(F.lit(rest_bins))
    hist = histogram(rows, "goals_per_match", bins, ["cohort"]).select(
        "cohort", F.lit("bin").alias("kind"), "bin", "lower", "upper", "count",
        F.lit(None).cast("double").alias("value"))
    return means.unionByName(hist)


def scorer_consistency(matchups: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scorers ordered by their median goals minus xG across opponents."""
    per = matchups.groupBy("player_id").agg(
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.median("goals_minus_xg").cast("double").alias("median_goals_minus_xg"))
    chosen = top_k(per, [F.col("total_goals").desc(), F.col("player_id").asc()], k)
    ordered = top_k(chosen.drop("rank"),
                    [F.col("median_goals_minus_xg").desc_nulls_last(), F.col("player_id").asc()], k)
    return ordered.select(F.col("rank").cast("int"), "player_id", "total_goals", "median_goals_minus_xg")


def favourite_opponents(matchups: DataFrame, focus: str) -> DataFrame:
    """The focus player's matchup rows, most goals first."""
    rows = matchups.where(cohort(focus) == "focus")
    order = [F.col("goals").desc(), F.col("opponent_team_id").asc(), F.col("player_id").asc()]
    return ordinals(rows, order, "rank").select(
        F.col("rank").cast("int"), "player_id", "opponent_team_id", "opponent_team_name", "goals", "shots",
        "xg_per_shot")


def capped_matchup_top(matchups: DataFrame, focus: str, cap: int = 4, k: int = 20) -> DataFrame:
    """The ``cap`` best focus rows plus the ``k - cap`` best other rows by goals,
    labelled ``"<last name> vs <opponent>"``."""
    rows = matchups.withColumn("is_focus", cohort(focus) == "focus")
    order = [F.col("goals").desc(), F.col("player_id").asc(), F.col("opponent_team_id").asc()]
    picked = (top_k(rows.where("is_focus"), order, cap)
              .unionByName(top_k(rows.where(~F.col("is_focus")), order, k - cap)))
    return picked.select(
        "player_id", "opponent_team_id", "goals", "is_focus",
        F.concat(last_token("player_name"), F.lit(" vs "), F.col("opponent_team_name")).alias("label"))


def matchup_standouts(matchups: DataFrame) -> DataFrame:
    """Five lists: xG over-performers (``goals_minus_xg > 5``), the top 10 by
    the same measure, best converters with 30+ shots, top scorers and the
    most-shot-at opponents."""
    def rank(name: str, rows: DataFrame, value: Column, k: int, ties: list[str]) -> DataFrame:
        r = rows.withColumn("value", value.cast("double"))
        top = top_k(r, [F.col("value").desc_nulls_last()] + [F.col(c).asc() for c in ties], k)
        return top.select(F.lit(name).alias("list"), F.col("rank").cast("int"),
                          F.col("player_id").cast("int"), F.col("opponent_team_id").cast("int"),
                          "value")
    pair_ties = ["player_id", "opponent_team_id"]
    scorers = (matchups.groupBy("player_id").agg(F.sum("goals").alias("g"))
               .withColumn("opponent_team_id", F.lit(None).cast("int")))
    shot_at = (matchups.groupBy("opponent_team_id").agg(F.sum("shots").alias("s"))
               .withColumn("player_id", F.lit(None).cast("int")))
    return (rank("over_xg", matchups.where(F.col("goals_minus_xg") > 5), F.col("goals_minus_xg"), 5, pair_ties)
            .unionByName(rank("top_over_xg", matchups, F.col("goals_minus_xg"), 10, pair_ties))
            .unionByName(rank("conversion", matchups.where(F.col("shots") >= 30),
                              F.col("shot_conversion"), 5, pair_ties))
            .unionByName(rank("scorers", scorers, F.col("g"), 5, ["player_id"]))
            .unionByName(rank("shot_at", shot_at, F.col("s"), 5, ["opponent_team_id"])))


def top_matchups(pvt: DataFrame) -> DataFrame:
    """Most goals by one player against one opponent: 20 overall, 10 with two
    or more appearances, 20 with three or more; with per-match and per-shot
    rates."""
    rows = pvt.select("player_id", "opponent_team_id", "goals", "total_appearances",
                      ratio("goals", "total_appearances").alias("goals_per_match"),
                      ratio("goals", "shots").alias("goals_per_shot"))
    order = [F.col("goals").desc(), F.col("player_id").asc(), F.col("opponent_team_id").asc()]

    def lst(name: str, df: DataFrame, k: int) -> DataFrame:
        return top_k(df, order, k).select(F.lit(name).alias("list"), F.col("rank").cast("int"),
                                          "player_id", "opponent_team_id", "goals",
                                          "goals_per_match", "goals_per_shot")
    return (lst("all", rows, 20)
            .unionByName(lst("apps2", rows.where(F.col("total_appearances") >= 2), 10))
            .unionByName(lst("apps3", rows.where(F.col("total_appearances") >= 3), 20)))


# Right-closed shot-volume bands: (label, lower bound exclusive, upper bound inclusive).
SHOT_VOLUME_BANDS = [("20-30", 0, 30), ("31-50", 30, 50), ("51-100", 50, 100), ("100+", 100, 500)]


def shot_volume_band(shots: Column) -> Column:
    """Band label of a shot count; NULL outside ``(0, 500]``."""
    expr = None
    for label, lo, hi in SHOT_VOLUME_BANDS:
        cond = (shots > lo) & (shots <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def xg_per_shot_by_volume_band(matchups: DataFrame) -> DataFrame:
    """Box-plot numbers of xG per shot per shot-volume band."""
    rows = matchups.withColumn("band", shot_volume_band(F.col("shots"))).where(F.col("band").isNotNull())
    return distribution_summary(rows, "xg_per_shot", ["band"]).select(
        "band", "n", "mean", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high",
        "outliers")


def top_scorer_name(matchups: DataFrame) -> DataFrame:
    """One-row frame with the name of the player with most matchup goals
    (ties: player_id); a default focus for the cohort reports."""
    per = matchups.groupBy("player_id").agg(F.sum("goals").alias("g"), F.max("player_name").alias("name"))
    return top_k(per, [F.col("g").desc(), F.col("player_id").asc()], 1).select("name")



def player_form_trend(raw_events: DataFrame, raw_matches: DataFrame, n: int = 5) -> DataFrame:
    """For every match of a player (with a match record): shots, goals and xG
    over that match and the player's ``n - 1`` previous ones, in match-date
    order, to show whose finishing is improving or fading.  Positions in a
    player's history come from a distributed ordinal, so a player with a very
    long career is spread over many tasks."""
    mt = player_match_totals(clean_events(raw_events))
    dated = mt.join(latest_matches(raw_matches).select("match_id", "match_date"), "match_id", "inner")
    ranked = ordinals_within(dated, ["player_id"], [F.col("match_date").asc(), F.col("match_id").asc()], "i")
    sent = ranked.select("player_id", "shots", "goals", "xg",
                         F.explode(F.sequence(F.col("i"), F.col("i") + n - 1)).alias("i"))
    window = sent.groupBy("player_id", "i").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("shots").alias("shots"), F.sum("goals").alias("goals"),
        F.sum("xg").alias("xg"))
    out = ranked.select("player_id", "i", "match_id", "match_date").join(window, ["player_id", "i"], "inner")
    return out.select(F.col("player_id").cast("int"), "match_id", "match_date", F.col("matches").cast("int"),
                      F.col("shots").cast("bigint"), F.col("goals").cast("bigint"), xg_total("xg").alias("xg"))


def player_career_history(raw_events: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Career totals of every player as they stood after each of their match days.

    A row is valid from its date until the player's next one, which is excluded;
    the current row has no end.  Events of matches without a match record have no
    date and do not count.
    """
    dates = latest_matches(raw_matches).select("match_id", F.col("match_date").alias("valid_from"))
    days = (player_match_totals(clean_events(raw_events)).join(dates, "match_id")
            .groupBy("player_id", "valid_from")
            .agg(F.count(F.lit(1)).alias("total_matches"), F.sum("shots").alias("total_shots"),
                 F.sum("goals").alias("total_goals"), F.sum("xg").alias("total_xg")))
    career = Window.partitionBy("player_id").orderBy("valid_from")
    so_far = career.rowsBetween(Window.unboundedPreceding, 0)
    valid_to = F.lead("valid_from").over(career)
    return days.select(
        F.col("player_id").cast("bigint"), "valid_from", valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *[F.sum(c).over(so_far).alias(c) for c in ("total_matches", "total_shots", "total_goals")],
        xg_total(F.sum("total_xg").over(so_far)).alias("total_xg"))
