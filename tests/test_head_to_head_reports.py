"""Head-to-head, league, matchup and pass-network reports against results worked out
by hand.  Teams 1 and 2 met four times (2 wins, a draw and a loss for team 1, 4:3
goals); teams 1 and 3 met twice (a win each, 3:2).  All rows are made up."""

from __future__ import annotations

import pytest

import rows
from touchline.plans import leagues, pitch, players, teams


@pytest.fixture(scope="module")
def h2h(spark):
    return teams.h2h_records(rows.six_matches(spark)).cache()


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame([("Team 1", "A"), ("Team 2", "A"), ("Team 3", "B")], "team_name string, league string")


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_outcome_rates_and_histogram(spark, h2h):
    rates = leagues.h2h_outcome_rates(h2h, min_meetings=4)
    assert set(values(rates, "team_a_id", "team_b_id", "win_pct", "draw_pct", "loss_pct")) == {
        (1, 2, 50.0, 25.0, 25.0), (2, 1, 25.0, 25.0, 50.0), (None, None, 37.5, 25.0, 37.5)}
    bins = leagues.h2h_outcome_histogram(rates, teams.h2h_streaks(rows.six_matches(spark))).toPandas()
    wins = bins[bins.measure == "win_pct"].sort_values("bin")
    assert (wins.lower.min(), wins.upper.max()) == (25.0, 50.0)
    assert len(wins) == 20 and wins["count"].iloc[0] == wins["count"].iloc[-1] == 1 and wins["count"].sum() == 2
    assert bins[bins.measure == "goals_per_meeting"]["count"].sum() == 2


def test_dominance_and_most_played(spark, h2h):
    names = teams.team_form(rows.six_matches(spark))
    assert values(leagues.team_dominance(h2h, names, min_matches=4).orderBy("rank"), "rank", "team_name", "meetings",
                  "wins", "draws", "losses", "win_pct", "draw_pct") == [
        (1, "Team 1", 6, 3, 1, 2, 50.0, 16.7), (2, "Team 2", 4, 1, 1, 2, 25.0, 25.0)]
    top = leagues.most_played_pairs(h2h, min_meetings=2, k=3).orderBy("rank")
    assert values(top, "team_a_id", "team_b_id", "total_meetings") == [(1, 2, 4), (2, 1, 4), (1, 3, 2)]


def test_league_goals_and_win_rates(h2h, mapping):
    goals = leagues.league_goal_patterns(h2h, mapping, min_meetings=2)
    assert values(goals, "league", "pairs", "avg_total_goals", "avg_goals_scored", "avg_goals_conceded") == [
        ("A", 2, 2.125, 1.25, 0.875)]
    spread = leagues.league_win_rate_distribution(h2h, mapping, min_meetings=2)
    assert set(values(spread, "league", "measure", "n", "mean", "min", "max")) == {
        ("A", "win_pct", 2, 50.0, 50.0, 50.0), ("A", "goals_per_meeting", 2, 2.125, 1.75, 2.5)}


def test_rivalries(h2h, mapping):
    top = leagues.top_rivalries_by_league(h2h, mapping, min_meetings=2)
    assert values(top, "league", "rank", "rivalry", "total_meetings", "decisive", "draws", "draw_pct") == [
        ("A", 1, "Team 1 vs Team 2", 4, 3, 1, 25.0)]
    one = leagues.league_rivalries(h2h, mapping, "A")
    assert set(values(one, "kind", "team_a_id", "total_meetings", "team_a_goals", "draw_pct")) == {
        ("pair", 1, 4.0, 4.0, 25.0), ("mean", None, 4.0, 4.0, 25.0), ("most_draws", 1, 4.0, 4.0, 25.0)}
    profile = leagues.rivalry_goal_profile(h2h, mapping, "A")
    assert set(values(profile, "kind", "goals_per_meeting")) == {
        (k, 1.75) for k in ("pair", "mean", "median", "highest", "lowest")}


def test_top_matchups(spark):
    pvt = spark.createDataFrame([(7, 1, 5, 10, 1), (7, 2, 4, 8, 2), (8, 1, 4, 0, 4), (9, 1, 1, 4, 3)],
                                "player_id int, opponent_team_id int, goals int, shots int, total_appearances int")
    got = players.top_matchups(pvt).orderBy("list", "rank")
    assert values(got, "list", "rank", "player_id", "goals_per_match", "goals_per_shot") == [
        ("all", 1, 7, 5.0, 0.5), ("all", 2, 7, 2.0, 0.5), ("all", 3, 8, 1.0, None), ("all", 4, 9, 1 / 3, 0.25),
        ("apps2", 1, 7, 2.0, 0.5), ("apps2", 2, 8, 1.0, None), ("apps2", 3, 9, 1 / 3, 0.25),
        ("apps3", 1, 8, 1.0, None), ("apps3", 2, 9, 1 / 3, 0.25)]


def test_pass_network(spark):
    """Players 11 and 12 pass to each other; 13 has too few passes to be a node."""
    passes = lambda player, n, start, end: [
        rows.event(1, f"{player}-{i}", 5, 1, player, "Pass", loc=start, end=end) for i in range(n)]
    raw = rows.events(spark, passes(11, 10, (20.0, 40.0), (31.0, 40.0)) + passes(12, 12, (30.0, 40.0), (21.0, 40.0))
                      + passes(13, 9, (25.0, 40.0), (21.0, 40.0)))
    edges = pitch.pass_network_edges(raw)
    assert set(values(edges, "passer_id", "receiver_id", "passes", "passer_x", "receiver_x")) == {
        (11, 12, 10, 20.0, 30.0), (12, 11, 12, 30.0, 20.0)}
