"""Team tables: five-match form, head-to-head records and their extensions.

Each scored match is read once and turned into two rows (one per team view)
with ``inline`` over an array of two structs, instead of a union of two scans.
"Newest first" is always ``match_date`` then ``match_id``, descending, so the
order is total even when a team plays twice on one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import points, result_code
from touchline.operators.prefix import ordinals, ordinals_within
from touchline.operators.ranking import first_k_per_key, ordered_string
from touchline.plans.base import scored_matches



def newest_first() -> list:
    """Match order, newest first: date then id, descending."""
    return [F.col("match_date").desc(), F.col("match_id").desc()]


def oldest_first() -> list:
    """Match order, oldest first: date then id, ascending."""
    return [F.col("match_date").asc(), F.col("match_id").asc()]


def team_matches(raw_matches: DataFrame) -> DataFrame:
    """One row per scored match and team: ``match_id, match_date, team_id,
    team_name, opponent_id, opponent_name, is_home, goals_for, goals_against, result``
    (``W``/``D``/``L``)."""
    m = scored_matches(raw_matches)
    home = F.struct(F.col("home_id").alias("team_id"), F.col("home_name").alias("team_name"),
                    F.col("away_id").alias("opponent_id"), F.col("away_name").alias("opponent_name"),
                    F.lit(True).alias("is_home"),
                    F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"))
    away = F.struct(F.col("away_id").alias("team_id"), F.col("away_name").alias("team_name"),
                    F.col("home_id").alias("opponent_id"), F.col("home_name").alias("opponent_name"),
                    F.lit(False).alias("is_home"),
                    F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against"))
    tm = m.select("match_id", "match_date", F.inline(F.array(home, away)))
    return tm.withColumn("result", result_code("goals_for", "goals_against"))


def directed_pairings(raw_matches: DataFrame) -> DataFrame:
    """One row per scored match and team view: ``team_a_*``, ``team_b_*``,
    goals of each side and the result ``A``, ``D`` or ``B`` for team A."""
    tm = team_matches(raw_matches)
    return tm.select(
        "match_id", "match_date",
        F.col("team_id").alias("team_a_id"), F.col("team_name").alias("team_a_name"),
        F.col("opponent_id").alias("team_b_id"), F.col("opponent_name").alias("team_b_name"),
        F.col("goals_for").alias("team_a_goals"), F.col("goals_against").alias("team_b_goals"),
        result_code("goals_for", "goals_against", "A", "D", "B").alias("result"))


def rolling_form(team_matches_df: DataFrame, n: int = 5) -> DataFrame:
    """For every team-match: matches, wins, draws, losses, goals for and
    against over that match and the ``n - 1`` before it (positions from a
    distributed ordinal, as in :func:`team_form_points`)."""
    ranked = ordinals_within(team_matches_df, ["team_id"], oldest_first(), "i")
    sent = ranked.select("team_id", "result", "goals_for", "goals_against",
                         F.explode(F.sequence(F.col("i"), F.col("i") + n - 1)).alias("i"))
    got = sent.groupBy("team_id", "i").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"), F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
    return ranked.select("match_id", "match_date", "team_id", "team_name", "i").join(
        got, ["team_id", "i"], "inner").drop("i")


def team_form(raw_matches: DataFrame, n: int = 5) -> DataFrame:
    """Each team's record over its latest ``n`` scored matches.

    Only the latest ``n`` rows per team survive the row-number filter (Spark
    limits them per partition before the shuffle), so a club that played a
    great many matches costs no more than one that played five.
    """
    latest = first_k_per_key(team_matches(raw_matches), ["team_id"], newest_first(), n)
    agg = latest.groupBy("team_id").agg(
        F.min_by("team_name", "rn").alias("team_name"),
        F.count_if(F.col("result") == "W").alias("w"),
        F.count_if(F.col("result") == "D").alias("d"),
        F.count_if(F.col("result") == "L").alias("l"),
        F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"),
        ordered_string(F.col("rn"), F.col("result"), " ").alias("form_string"))
    return agg.select(
        F.col("team_id").cast("int"), "team_name",
        F.col("w").cast("int").alias("last5_wins"), F.col("d").cast("int").alias("last5_draws"),
        F.col("l").cast("int").alias("last5_losses"),
        F.col("gf").cast("int").alias("last5_goals_scored"),
        F.col("ga").cast("int").alias("last5_goals_conceded"),
        "form_string", F.current_timestamp().alias("last_updated"))


def form_table(form: DataFrame) -> DataFrame:
    """All teams ordered by wins, then goals scored (descending), then id."""
    order = [F.col("last5_wins").desc(), F.col("last5_goals_scored").desc(), F.col("team_id").asc()]
    return ordinals(form, order, "position").select(
        F.col("position").cast("int"), "team_id", "team_name", "last5_wins", "last5_draws", "last5_losses",
        "last5_goals_scored", "last5_goals_conceded", "form_string")


def h2h_records(raw_matches: DataFrame, n: int = 5) -> DataFrame:
    """Head-to-head record of every ordered team pair that met in a scored match.

    Totals over all meetings plus the last ``n`` results (newest first, joined
    by ``,``) and the names written in the newest meeting.  Every pair appears
    in both directions.  Totals are a plain aggregate (combined map-side) and
    only the newest ``n`` meetings per pair pass the row-number filter, so a
    pair that met very often is no hot spot.
    """
    pairs = directed_pairings(raw_matches)
    keys = ["team_a_id", "team_b_id"]
    totals = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_meetings"),
        F.count_if(F.col("result") == "A").alias("team_a_wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "B").alias("team_b_wins"),
        F.sum("team_a_goals").alias("team_a_goals"), F.sum("team_b_goals").alias("team_b_goals"))
    recent = first_k_per_key(pairs, keys, newest_first(), n).groupBy(*keys).agg(
        F.min_by("team_a_name", "rn").alias("team_a_name"),
        F.min_by("team_b_name", "rn").alias("team_b_name"),
        ordered_string(F.col("rn"), F.col("result"), ",").alias("last_5_results"))
    out = totals.join(recent, keys, "inner")
    return out.select(
        F.col("team_a_id").cast("int"), "team_a_name", F.col("team_b_id").cast("int"), "team_b_name",
        *[F.col(c).cast("int") for c in ("total_meetings", "team_a_wins", "draws", "team_b_wins",
                                         "team_a_goals", "team_b_goals")],
        "last_5_results", F.current_timestamp().alias("last_updated"))


def h2h_streaks(raw_matches: DataFrame) -> DataFrame:
    """Goals per meeting and each side's longest run of consecutive wins
    against the other, per ordered pair.

    Gaps and islands with distributed ordinals: a meeting's position among
    all the pair's meetings minus its position among the side's wins is
    constant along a run of wins, so runs are groups of an aggregate.
    """
    pairs = directed_pairings(raw_matches)
    keys = ["team_a_id", "team_b_id"]
    ranked = ordinals_within(pairs, keys, oldest_first(), "i")

    def longest(code: str, name: str) -> DataFrame:
        won = ordinals_within(ranked.where(F.col("result") == code), keys, oldest_first(), "j")
        runs = won.groupBy(*keys, (F.col("i") - F.col("j")).alias("island")).agg(F.count(F.lit(1)).alias("n"))
        return runs.groupBy(*keys).agg(F.max("n").alias(name))
    totals = pairs.groupBy(*keys).agg(
        (F.sum(F.col("team_a_goals") + F.col("team_b_goals")) / F.count(F.lit(1))).alias("gpm"))
    out = totals.join(longest("A", "a_streak"), keys, "left").join(longest("B", "b_streak"), keys, "left")
    return out.select(
        F.col("team_a_id").cast("int"), F.col("team_b_id").cast("int"),
        F.col("gpm").cast("double").alias("goals_per_meeting"),
        F.coalesce("a_streak", F.lit(0)).cast("int").alias("team_a_longest_win_streak"),
        F.coalesce("b_streak", F.lit(0)).cast("int").alias("team_b_longest_win_streak"))


def team_form_points(raw_matches: DataFrame, n: int = 5) -> DataFrame:
    """Points (3/1/0) each team took from its ``n`` previous scored matches
    before every match it plays, and how many matches were counted.

    Each team-match gets its position in the team's history (a distributed
    ordinal, so a club with a very long history is spread over many tasks);
    its points are then sent to the team's next ``n`` positions and summed
    there.
    """
    tm = team_matches(raw_matches).withColumn("pts", points("result"))
    ranked = ordinals_within(tm, ["team_id"], oldest_first(), "i")
    sent = ranked.select("team_id", "pts", F.explode(F.sequence(F.col("i") + 1, F.col("i") + n)).alias("i"))
    got = sent.groupBy("team_id", "i").agg(F.sum("pts").alias("form_pts"), F.count(F.lit(1)).alias("prior"))
    out = ranked.join(got, ["team_id", "i"], "left")
    return out.select(
        "match_id", F.col("team_id").cast("int"),
        F.coalesce(F.col("form_pts"), F.lit(0)).cast("int").alias("form_pts"),
        F.coalesce(F.col("prior"), F.lit(0)).cast("int").alias("prior_matches"))


def extended_team_form(raw_matches: DataFrame, as_of: str | None = None) -> DataFrame:
    """Richer form as of a date: last-5 and last-10 win rates, goal averages and
    difference over the last 10, win rates over the last 10 home and last 10
    away matches, and the current streak (result of the newest match and how
    many consecutive newest matches share it).

    Only row-number filters (limited per partition before the shuffle) and
    aggregates are used, so a club with a very long history is no hot spot:
    the streak is the count of matches newer than the newest one with a
    different result.
    """
    tm = team_matches(raw_matches)
    if as_of is not None:
        tm = tm.where(F.col("match_date") <= F.lit(as_of))
    when = F.struct("match_date", "match_id")
    win = (F.col("result") == "W").cast("double")
    last10 = first_k_per_key(tm, ["team_id"], newest_first(), 10)
    recent = last10.groupBy("team_id").agg(
        F.avg(F.when(F.col("rn") <= 5, win)).alias("last5_win_rate"),
        F.avg(win).alias("last10_win_rate"),
        F.avg("goals_for").alias("last10_goals_for_avg"),
        F.avg("goals_against").alias("last10_goals_against_avg"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("last10_goal_diff"),
        F.max_by("result", when).alias("streak_type"))
    venue = first_k_per_key(tm, ["team_id", "is_home"], newest_first(), 10).groupBy("team_id").agg(
        F.avg(F.when(F.col("is_home"), win)).alias("home_win_rate"),
        F.avg(F.when(~F.col("is_home"), win)).alias("away_win_rate"))
    typed = tm.join(recent.select("team_id", "streak_type"), "team_id", "inner")
    breaks = (typed.where(F.col("result") != F.col("streak_type"))
              .groupBy("team_id").agg(F.max(when).alias("_break")))
    streak = (typed.join(breaks, "team_id", "left")
              .where(F.col("_break").isNull() | (when > F.col("_break")))
              .groupBy("team_id").agg(F.count(F.lit(1)).alias("streak_length")))
    out = recent.join(venue, "team_id", "left").join(streak, "team_id", "left")
    return out.select(
        F.col("team_id").cast("int"), *[F.col(c).cast("double") for c in (
            "last5_win_rate", "last10_win_rate", "last10_goals_for_avg", "last10_goals_against_avg")],
        F.col("last10_goal_diff").cast("int"),
        F.col("home_win_rate").cast("double"), F.col("away_win_rate").cast("double"),
        "streak_type", F.col("streak_length").cast("int"))
