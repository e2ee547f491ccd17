"""Small hand-computed cases: form, head-to-head, career totals, match states,
live state and receiver inference, plus the dirty-input cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import rows
from touchline.plans import base, pitch, players, states, teams


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_team_form_latest_five(spark):
    form = by(teams.team_form(rows.six_matches(spark)), "team_id")
    t1 = form[1]
    assert (t1["last5_wins"], t1["last5_draws"], t1["last5_losses"]) == (2, 1, 2)
    assert (t1["last5_goals_scored"], t1["last5_goals_conceded"]) == (5, 4)
    assert t1["form_string"] == "W L W L D"
    assert form[2]["form_string"] == "L W D L" and form[3]["form_string"] == "L W"


def test_h2h_records_both_directions(spark):
    h2h = {(r.team_a_id, r.team_b_id): r for r in teams.h2h_records(rows.six_matches(spark)).collect()}
    r12, r21 = h2h[(1, 2)], h2h[(2, 1)]
    assert (r12.total_meetings, r12.team_a_wins, r12.draws, r12.team_b_wins) == (4, 2, 1, 1)
    assert (r12.team_a_goals, r12.team_b_goals, r12.last_5_results) == (4, 3, "A,B,D,A")
    assert (r21.team_a_wins, r21.team_b_wins, r21.last_5_results) == (1, 2, "B,A,D,B")
    assert h2h[(1, 3)].last_5_results == "A,B" and h2h[(3, 1)].last_5_results == "B,A"


def test_career_totals(spark):
    career = by(players.player_career_stats(rows.match_one_events(spark)), "player_id")
    p11 = career[11]
    assert (p11["total_shots"], p11["total_goals"]) == (4, 2)
    assert p11["total_xg"] == pytest.approx(1.0) and p11["avg_xg_per_shot"] == pytest.approx(0.25)
    assert p11["shot_conversion_pct"] == pytest.approx(50.0)
    assert career[12]["total_shots"] == 0 and career[12]["avg_xg_per_shot"] == 0.0
    assert career[12]["shot_conversion_pct"] == 0.0 and career[12]["total_pressures"] == 1
    assert career[21]["shot_conversion_pct"] == pytest.approx(100.0)


def test_match_states(spark):
    m = rows.matches(spark, [rows.match(1, "2020-01-01", 1, 2, 2, 1)])
    st = {r.minute: r for r in states.training_match_states(m, rows.match_one_events(spark)).collect()}
    assert len(st) == 96
    pick = lambda r: (r.current_score_diff, r.home_xg_so_far, r.away_xg_so_far, r.home_shots, r.away_shots)
    assert pick(st[9]) == (0, 0.0, 0.0, 0, 0)
    assert pick(st[10]) == (1, 0.75, 0.0, 2, 0)
    assert pick(st[30]) == (0, 0.75, 0.125, 2, 1)
    assert pick(st[95]) == (0, 0.75, 0.125, 3, 1)
    assert st[95].final_outcome == "home_win" and st[95].away_red_cards == 0
    full = {r.minute: r for r in states.match_states_with_cards_and_form(m, rows.match_one_events(spark)).collect()}
    assert full[59].away_red_cards == 0 and full[60].away_red_cards == 1 and full[95].home_red_cards == 0


def test_match_without_events_gets_zero_states(spark):
    m = rows.matches(spark, [rows.match(1, "2020-01-01", 1, 2, 2, 1), rows.match(2, "2020-01-02", 2, 1, 0, 0)])
    st = states.training_match_states(m, rows.match_one_events(spark)).where("match_id = 2")
    assert st.count() == 96
    assert st.where("current_score_diff != 0 or home_shots != 0 or away_xg_so_far != 0").count() == 0


def test_receivers(spark):
    nodes = spark.createDataFrame(
        [(1, 1, 1, "A", 10, 10.0, 10.0), (1, 1, 2, "B", 10, 30.0, 10.0), (1, 1, 3, "C", 10, 30.0, 40.0)],
        "match_id bigint, team_id int, player_id int, player_name string, pass_count bigint, "
        "avg_x double, avg_y double")
    passes = spark.createDataFrame(
        [(1, "p1", 1, 1, 28.0, 12.0), (1, "p2", 1, 1, 45.0, 10.0), (1, "p3", 1, 1, 11.0, 10.0)],
        "match_id bigint, event_id string, team_id long, player_id long, pass_end_x double, pass_end_y double")
    got = {r.event_id: r.receiver_id for r in pitch.infer_receivers(passes, nodes).collect()}
    assert got == {"p1": 2}


def test_dirty_inputs(spark):
    ev = rows.events(spark, [
        rows.event(7, "x1", 5, 1, 11, "Shot", 0.5, "Goal"),
        rows.event(7, "x1", 5, 1, 11, "Shot", 0.5, "Goal"),                          # repeated in the file
        rows.event(7, "x1", 5, 1, 11, "Shot", 0.5, "Goal", path="/zone/events/7 (1).json"),  # re-delivery
        rows.event(7, "x2", 6, 1, None, "Pass"),                                     # team-level event
        rows.event(7, "x3", 7, 1, 11, "Pass", loc=[1.0]),                            # one-element location
        rows.corrupt("/zone/events/8.json"),                                         # truncated file
    ])
    clean = base.clean_events(ev)
    assert clean.count() == 3
    assert clean.where("event_id = 'x3'").collect()[0].y is None
    career = by(players.player_career_stats(ev), "player_id")
    assert career[11]["total_shots"] == 1 and career[11]["total_goals"] == 1


def test_latest_match_record_and_unscored(spark):
    m = rows.matches(spark, [
        rows.match(1, "2020-01-01", 1, 2, 0, 0, updated="2020-01-01T10:00:00.000"),
        rows.match(1, "2020-01-01", 1, 2, 2, 0, updated="2020-01-02T10:00:00.000"),  # corrected score
        rows.match(2, "2020-01-01", 1, 3, None, None),                              # not played
        rows.match(3, "2020-01-01", 3, 1, 1, 1),                                     # same date as match 1
    ])
    form = by(teams.team_form(m), "team_id")
    assert form[1]["form_string"] == "D W"   # match 3 is newer than match 1 on the same date (higher id)
    assert form[2]["last5_losses"] == 1
    assert base.scored_matches(m).count() == 2


def test_renamed_player_takes_greatest_name(spark):
    ev = rows.events(spark, [rows.event(1, "a", 1, 1, 11, "Pass", pname="Ana Silva"),
                             rows.event(2, "b", 1, 1, 11, "Pass", pname="ANA SILVA ")])
    assert players.player_career_stats(ev).collect()[0].player_name == "Ana Silva"


def test_player_vs_team_needs_lineup(spark):
    ev = rows.events(spark, [rows.event(1, "a", 1, 1, 11, "Shot", 0.5, "Goal"),
                             rows.event(1, "b", 2, 1, 12, "Shot", 0.5, "Goal")])      # 12 not listed
    lu = rows.lineups(spark, [rows.lineup(1, 1, [11]), rows.lineup(1, 2, [21]), rows.lineup(1, 3, [])])
    pvt = players.player_vs_team(ev, lu).collect()
    assert {(r.player_id, r.opponent_team_id) for r in pvt} == {(11, 2), (11, 3)}
    assert all(r.goals == 1 and r.total_appearances == 1 for r in pvt)


def test_shot_map_mirrors_away_side(spark):
    m = rows.matches(spark, [rows.match(1, "2020-01-01", 1, 2, 1, 0)])
    ev = rows.events(spark, [rows.event(1, "h", 10, 1, 11, "Shot", 0.1, "Goal", loc=[100.0, 30.0]),
                             rows.event(1, "a", 11, 2, 21, "Shot", 0.2, None, loc=[90.0, 20.0]),
                             rows.event(1, "n", 12, 2, 21, "Shot", None, None, loc=[90.0, 20.0])])
    got = by(pitch.shot_map(ev, m), "event_id")
    assert set(got) == {"h", "a"}
    assert (got["h"]["plot_x"], got["h"]["is_goal"]) == (100.0, True)
    assert (got["a"]["plot_x"], got["a"]["plot_y"], got["a"]["is_goal"]) == (30.0, 60.0, False)
    assert got["a"]["weight"] == pytest.approx(280.0)


def test_file_ids_never_fail(spark):
    df = spark.createDataFrame([("/z/matches/11/150.json",), ("/z/matches/x1/15a.json",),
                                ("/z/events/99999999999999999999.json",)], "source_file string")
    from touchline.functions.columns import competition_id_from_path, file_stem_id
    got = df.select(competition_id_from_path("source_file").alias("c"), file_stem_id("source_file").alias("m"),
                    F.lit(1)).collect()
    assert (got[0].c, got[0].m) == (11, 150)
    assert (got[1].c, got[1].m) == (None, None)
    assert got[2].m is None


def test_top_team_matrix_counts_wins_under_any_name(spark):
    from touchline.plans import leagues
    m = rows.matches(spark, [
        rows.match(1, "2020-01-01", 1, 2, 1, 0),
        rows.match(2, "2020-01-02", 1, 3, 2, 0, home_name="Old One"),   # team 1 under an old spelling
        rows.match(3, "2020-01-03", 1, 3, 3, 0, home_name="Old One"),
        rows.match(4, "2020-01-04", 2, 3, 1, 0),
    ])
    mapping = spark.createDataFrame([("Team 1", "North"), ("Team 2", "North"), ("Team 3", "North")],
                                    "team_name string, league string")
    got = {(r.team_a_id, r.team_b_id): r for r in
           leagues.top_team_matrix(teams.h2h_records(m), mapping, "North", k=2).collect()}
    # Team 1 has 3 wins in all (two under the old name), team 2 has 1, team 3 none.
    assert set(got) == {(1, 2), (2, 1)}
    assert got[(1, 2)].met and got[(1, 2)].win_pct == 100.0 and got[(1, 2)].goal_diff == 1


def test_possession_sequences(spark):
    from touchline.plans import possessions
    ev = rows.events(spark, [
        rows.event(1, "a", 1, 1, 11, "Pass", possession_team="Team 1", index=1),
        rows.event(1, "b", 1, 2, 21, "Pressure", possession_team="Team 1", index=2),
        rows.event(1, "c", 2, 1, 12, "Shot", 0.3, "Saved", possession_team="Team 1", index=3),
        rows.event(1, "d", 3, 2, 21, "Pass", possession_team="Team 2", index=4),
    ]).withColumn("possession", F.when(F.col("id") == "d", 2).otherwise(1).cast("long")) \
      .withColumn("possession_team", F.when(F.col("id") == "d", F.struct(F.lit(2).cast("long").alias("id"),
                                                                          F.lit("Team 2").alias("name")))
                  .otherwise(F.struct(F.lit(1).cast("long").alias("id"), F.lit("Team 1").alias("name"))))
    got = {r.possession: r for r in possessions.possession_sequences(ev).collect()}
    one = got[1]
    assert (one.team_id, one.events, one.passes, one.shots, one.ended_with_shot) == (1, 3, 1, 1, True)
    assert one.xg == pytest.approx(0.3) and (one.start_second, one.end_second) == (60, 120)
    assert got[2].team_id == 2 and got[2].ended_with_shot is False
