"""Reports over the head-to-head table, mostly by league.

The league of a team is looked up by its head-to-head name in a mapping
table ``(team_name, league)``; names must match exactly and unmapped teams
count as ``Other``.  The mapping is a dimension with one row per team name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import ratio, round_half_away
from touchline.operators.ranking import top_k, top_k_per_group
from touchline.operators.stats import distribution_summary, histogram

OTHER = "Other"


def all_team_names(h2h: DataFrame) -> DataFrame:
    """Distinct names across both sides of the head-to-head table."""
    return (h2h.select(F.col("team_a_name").alias("team_name"))
            .unionByName(h2h.select(F.col("team_b_name").alias("team_name")))
            .distinct())


def team_league_assignment(h2h: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each head-to-head team name with its league, ``Other`` when unmapped."""
    names = all_team_names(h2h)
    mapping = leagues.select("team_name", "league").dropDuplicates(["team_name"])
    return names.join(mapping, "team_name", "left").select(
        "team_name", F.coalesce(F.col("league"), F.lit(OTHER)).alias("league"))


def with_leagues(h2h: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``league_a`` and ``league_b`` (``Other`` when unmapped)."""
    mapping = leagues.select("team_name", "league").dropDuplicates(["team_name"])
    a = mapping.select(F.col("team_name").alias("team_a_name"), F.col("league").alias("league_a"))
    b = mapping.select(F.col("team_name").alias("team_b_name"), F.col("league").alias("league_b"))
    out = h2h.join(a, "team_a_name", "left").join(b, "team_b_name", "left")
    return (out.withColumn("league_a", F.coalesce("league_a", F.lit(OTHER)))
            .withColumn("league_b", F.coalesce("league_b", F.lit(OTHER))))


def frequent_pairs(h2h: DataFrame, leagues: DataFrame, min_meetings: int = 5) -> DataFrame:
    """Pairs seen from the lower id (``team_a_id < team_b_id``) with enough
    meetings, with team A's league in ``league`` (cross-league pairs count)."""
    rows = with_leagues(h2h, leagues).where(
        (F.col("team_a_id") < F.col("team_b_id")) & (F.col("total_meetings") >= min_meetings))
    return rows.withColumn("league", F.col("league_a"))


def outcome_pcts(df: DataFrame) -> DataFrame:
    """Add win, draw and loss percentages of team A (1 decimal)."""
    return (df.withColumn("win_pct", round_half_away(ratio("team_a_wins", "total_meetings", 100.0), 1))
            .withColumn("draw_pct", round_half_away(ratio("draws", "total_meetings", 100.0), 1))
            .withColumn("loss_pct", round_half_away(ratio("team_b_wins", "total_meetings", 100.0), 1)))


def league_competitiveness(h2h: DataFrame, leagues: DataFrame, min_meetings: int = 5) -> DataFrame:
    """Per league of team A: pair count and mean (rounded) win and draw rates."""
    rows = outcome_pcts(frequent_pairs(h2h, leagues, min_meetings))
    return rows.groupBy("league").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("win_pct").cast("double").alias("avg_win_pct"),
        F.avg("draw_pct").cast("double").alias("avg_draw_pct"))


def goal_rates(df: DataFrame) -> DataFrame:
    """Add total, scored and conceded goals per meeting (2 decimals)."""
    total = F.col("team_a_goals") + F.col("team_b_goals")
    return (df.withColumn("total_gpm", round_half_away(ratio(total, "total_meetings"), 2))
            .withColumn("scored_gpm", round_half_away(ratio("team_a_goals", "total_meetings"), 2))
            .withColumn("conceded_gpm", round_half_away(ratio("team_b_goals", "total_meetings"), 2)))


def league_goal_patterns(h2h: DataFrame, leagues: DataFrame, min_meetings: int = 5) -> DataFrame:
    """Per league of team A: mean goals per meeting (total, scored, conceded)."""
    rows = goal_rates(frequent_pairs(h2h, leagues, min_meetings))
    return rows.groupBy("league").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("total_gpm").cast("double").alias("avg_total_goals"),
        F.avg("scored_gpm").cast("double").alias("avg_goals_scored"),
        F.avg("conceded_gpm").cast("double").alias("avg_goals_conceded"))


def league_win_rate_distribution(h2h: DataFrame, leagues: DataFrame,
                                 min_meetings: int = 5) -> DataFrame:
    """Box-plot numbers of pair win rate and goals per meeting by league."""
    rows = goal_rates(outcome_pcts(frequent_pairs(h2h, leagues, min_meetings)))
    long = rows.select("league", F.inline(F.array(
        F.struct(F.lit("win_pct").alias("measure"), F.col("win_pct").alias("value")),
        F.struct(F.lit("goals_per_meeting").alias("measure"), F.col("total_gpm").alias("value")))))
    return distribution_summary(long, "value", ["league", "measure"])


def top_rivalries_by_league(h2h: DataFrame, leagues: DataFrame, k: int = 3,
                            min_meetings: int = 5) -> DataFrame:
    """Per league, the ``k`` most-played pairs within it (both teams mapped to
    the same league, not ``Other``)."""
    rows = with_leagues(h2h, leagues).where(
        (F.col("team_a_id") < F.col("team_b_id")) & (F.col("league_a") == F.col("league_b"))
        & (F.col("league_a") != OTHER) & (F.col("total_meetings") >= min_meetings))
    rows = rows.withColumn("league", F.col("league_a"))
    ranked = top_k_per_group(rows, ["league"], [F.col("total_meetings").desc(), F.col("team_a_id").asc(),
                                                F.col("team_b_id").asc()], k)
    return ranked.select(
        "league", F.col("rank").cast("int"), "team_a_id", "team_b_id",
        F.concat(F.col("team_a_name"), F.lit(" vs "), F.col("team_b_name")).alias("rivalry"),
        "total_meetings", (F.col("team_a_wins") + F.col("team_b_wins")).cast("int").alias("decisive"),
        "draws", round_half_away(ratio("draws", "total_meetings", 100.0), 1).alias("draw_pct"))


def pairs_within(h2h: DataFrame, leagues: DataFrame, league: str, min_meetings: int = 2) -> DataFrame:
    """Pairs (lower id first) with both names listed under ``league``."""
    rows = with_leagues(h2h, leagues)
    return rows.where((F.col("league_a") == league) & (F.col("league_b") == league)
                      & (F.col("team_a_id") < F.col("team_b_id"))
                      & (F.col("total_meetings") >= min_meetings))


def league_rivalries(h2h: DataFrame, leagues: DataFrame, league: str, k: int = 12,
                     min_meetings: int = 2) -> DataFrame:
    """The ``k`` most-played pairs within one league list, a row of their means
    and the pair with the highest draw rate."""
    rows = pairs_within(h2h, leagues, league, min_meetings)
    nums = ["total_meetings", "team_a_wins", "draws", "team_b_wins", "team_a_goals", "team_b_goals"]
    top = top_k(rows, [F.col("total_meetings").desc(), F.col("team_a_id").asc(),
                       F.col("team_b_id").asc()], k)
    top = top.select(F.lit("pair").alias("kind"), F.col("rank").cast("int"), "team_a_id", "team_b_id",
                     *[F.col(c).cast("double") for c in nums],
                     round_half_away(ratio("draws", "total_meetings", 100.0), 1).alias("draw_pct"))
    means = top.groupBy("kind").agg(*[F.avg(c).alias(c) for c in nums + ["draw_pct"]]).select(
        F.lit("mean").alias("kind"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("team_a_id"), F.lit(None).cast("int").alias("team_b_id"),
        *[F.col(c).cast("double") for c in nums + ["draw_pct"]])
    most = top_k(top.drop("kind"), [F.col("draw_pct").desc(), F.col("rank").asc()], 1, "_r")
    most = most.drop("_r").withColumn("kind", F.lit("most_draws")).select(top.columns)
    return top.unionByName(means).unionByName(most)


def rivalry_goal_profile(h2h: DataFrame, leagues: DataFrame, league: str,
                         min_meetings: int = 2) -> DataFrame:
    """Goals per meeting of pairs within one league list: per pair, mean,
    median, highest and lowest."""
    rows = pairs_within(h2h, leagues, league, min_meetings).select(
        "team_a_id", "team_b_id",
        ratio(F.col("team_a_goals") + F.col("team_b_goals"), "total_meetings").alias("goals_per_meeting"))
    pair = rows.select(F.lit("pair").alias("kind"), "*")
    summary = rows.agg(F.avg("goals_per_meeting").alias("mean"),
                       F.median("goals_per_meeting").alias("median"))
    stats = summary.select(F.inline(F.array(
        F.struct(F.lit("mean").alias("kind"), F.col("mean").alias("goals_per_meeting")),
        F.struct(F.lit("median").alias("kind"), F.col("median").alias("goals_per_meeting")))))
    stats = stats.where(F.col("goals_per_meeting").isNotNull()).select(
        "kind", F.lit(None).cast("int").alias("team_a_id"), F.lit(None).cast("int").alias("team_b_id"),
        F.col("goals_per_meeting").cast("double"))
    ties = [F.col("team_a_id").asc(), F.col("team_b_id").asc()]
    high = top_k(rows, [F.col("goals_per_meeting").desc()] + ties, 1).drop("rank")
    low = top_k(rows, [F.col("goals_per_meeting").asc()] + ties, 1).drop("rank")
    return (pair.unionByName(stats)
            .unionByName(high.select(F.lit("highest").alias("kind"), "team_a_id", "team_b_id", "goals_per_meeting"))
            .unionByName(low.select(F.lit("lowest").alias("kind"), "team_a_id", "team_b_id", "goals_per_meeting")))


def top_team_matrix(h2h: DataFrame, leagues: DataFrame, league: str, k: int = 6) -> DataFrame:
    """Win percentage and goal difference among the ``k`` teams of a league
    list with most wins against any opponent, one row per ordered pair of
    chosen teams; ``met`` is false (and both measures 0) for pairs that never
    met."""
    listed = leagues.where(F.col("league") == league).select(F.col("team_name").alias("team_a_name"))
    candidates = h2h.join(listed, "team_a_name", "left_semi").select("team_a_id").distinct()
    # Wins over all of a candidate's rows, whatever name they carry.
    wins = (h2h.join(candidates, "team_a_id", "left_semi")
            .groupBy("team_a_id").agg(F.sum("team_a_wins").alias("w")))
    chosen = top_k(wins, [F.col("w").desc(), F.col("team_a_id").asc()], k).select(
        F.col("team_a_id").alias("team_id"))
    # At most k chosen teams: one row with their list is exploded into the grid.
    ids = chosen.agg(F.collect_list("team_id").alias("ids"))
    grid = (ids.select(F.explode("ids").alias("team_a_id"), "ids")
            .select("team_a_id", F.explode("ids").alias("team_b_id"))
            .where(F.col("team_a_id") != F.col("team_b_id")))
    out = grid.join(h2h, ["team_a_id", "team_b_id"], "left")
    met = F.col("total_meetings").isNotNull()
    return out.select(
        F.col("team_a_id").cast("int"), F.col("team_b_id").cast("int"), met.alias("met"),
        F.when(met, ratio("team_a_wins", "total_meetings", 100.0)).otherwise(0.0).alias("win_pct"),
        F.when(met, F.col("team_a_goals") - F.col("team_b_goals")).otherwise(0).cast("int").alias("goal_diff"))


def league_samples(h2h: DataFrame, leagues: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with most meetings for each league (both teams in it) and
    for ``cross`` (two different mapped leagues)."""
    rows = with_leagues(h2h, leagues)
    group = (F.when(F.col("league_a") == F.col("league_b"), F.col("league_a"))
             .when((F.col("league_a") != OTHER) & (F.col("league_b") != OTHER), F.lit("cross")))
    rows = rows.withColumn("group", group).where(F.col("group").isNotNull() & (F.col("group") != OTHER))
    ranked = top_k_per_group(rows, ["group"], [F.col("total_meetings").desc(), F.col("team_a_id").asc(),
                                               F.col("team_b_id").asc()], k)
    return ranked.select("group", F.col("rank").cast("int"), "team_a_id", "team_b_id", "total_meetings",
                         "team_a_wins", "draws", "team_b_wins")


def h2h_outcome_rates(h2h: DataFrame, min_meetings: int = 5) -> DataFrame:
    """Win, draw and loss percentage per ordered pair with enough meetings,
    plus one row (ids NULL) holding their unweighted means."""
    rows = outcome_pcts(h2h.where(F.col("total_meetings") >= min_meetings)).select(
        "team_a_id", "team_b_id", "total_meetings", "win_pct", "draw_pct", "loss_pct")
    means = rows.agg(F.avg("win_pct").alias("win_pct"), F.avg("draw_pct").alias("draw_pct"),
                     F.avg("loss_pct").alias("loss_pct"), F.count(F.lit(1)).alias("_n"))
    means = means.where(F.col("_n") > 0).select(
        F.lit(None).cast("int").alias("team_a_id"), F.lit(None).cast("int").alias("team_b_id"),
        F.lit(None).cast("int").alias("total_meetings"),
        F.col("win_pct").cast("double"), F.col("draw_pct").cast("double"), F.col("loss_pct").cast("double"))
    return rows.unionByName(means)


def h2h_outcome_histogram(rates: DataFrame, streaks: DataFrame) -> DataFrame:
    """Equal-width histograms: 20 bins of win, draw and loss percentage and 15
    bins of goals per meeting, over the frequently meeting pairs."""
    pairs = rates.where(F.col("team_a_id").isNotNull())
    gpm = pairs.join(streaks.select("team_a_id", "team_b_id", "goals_per_meeting"),
                     ["team_a_id", "team_b_id"], "inner")
    long = pairs.select(F.inline(F.array(
        F.struct(F.lit("win_pct").alias("measure"), F.col("win_pct").cast("double").alias("value")),
        F.struct(F.lit("draw_pct").alias("measure"), F.col("draw_pct").cast("double").alias("value")),
        F.struct(F.lit("loss_pct").alias("measure"), F.col("loss_pct").cast("double").alias("value")))))
    long = long.unionByName(gpm.select(F.lit("goals_per_meeting").alias("measure"),
                                       F.col("goals_per_meeting").cast("double").alias("value")))
    bins = F.when(F.col("measure") == "goals_per_meeting", F.lit(15)).otherwise(F.lit(20))
    return histogram(long, "value", bins, ["measure"])


def team_dominance(h2h: DataFrame, latest_names: DataFrame, min_matches: int = 20,
                   k: int = 15) -> DataFrame:
    """Teams with at least ``min_matches`` meetings, totalled over all
    opponents, ordered by win percentage (ties: team id).

    ``latest_names`` maps ``team_id`` to the name written in the team's newest
    scored match (the ``team_form`` table has it).
    """
    totals = h2h.groupBy(F.col("team_a_id").alias("team_id")).agg(
        F.sum("total_meetings").cast("bigint").alias("meetings"),
        F.sum("team_a_wins").cast("bigint").alias("wins"),
        F.sum("draws").cast("bigint").alias("draws"),
        F.sum("team_b_wins").cast("bigint").alias("losses"))
    rows = (totals.where(F.col("meetings") >= min_matches)
            .join(latest_names.select("team_id", "team_name"), "team_id", "left")
            .withColumn("win_pct", round_half_away(ratio("wins", "meetings", 100.0), 1))
            .withColumn("draw_pct", round_half_away(ratio("draws", "meetings", 100.0), 1)))
    top = top_k(rows, [F.col("win_pct").desc(), F.col("team_id").asc()], k)
    return top.select(F.col("rank").cast("int"), F.col("team_id").cast("int"), "team_name", "meetings",
                      "wins", "draws", "losses", "win_pct", "draw_pct")


def most_played_pairs(h2h: DataFrame, min_meetings: int = 5, k: int = 20) -> DataFrame:
    """Ordered pairs with most meetings; both directions are separate rows."""
    rows = h2h.where(F.col("total_meetings") >= min_meetings)
    top = top_k(rows, [F.col("total_meetings").desc(), F.col("team_a_id").asc(),
                       F.col("team_b_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "team_a_id", "team_b_id", "total_meetings",
                      "team_a_wins", "draws", "team_b_wins")
