"""League tables, goalkeeper records, career history, expected threat and forecast
quality against small cases worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import rows
from touchline.plans import keepers, players, threat
from touchline.sources import schemas


def test_goalkeepers_face_shots_of_their_spell(spark):
    def keeper(pid, spell):
        return (pid, f"Player {pid}", None, pid, None, [], [(1, "Goalkeeper", *spell, None, None)])
    lineups = spark.createDataFrame([
        ("/zone/lineups/1.json", 1, "Team 1", [keeper(10, ("00:00", "60:00", 1, 2)), keeper(11, ("60:00", None, 2, None)),
                                               (12, "Player 12", None, 12, None, [], None)]),
        ("/zone/lineups/2.json", 1, "Team 1", [keeper(10, ("00:00", None, 1, None))]),
        ("/zone/lineups/2.json", 2, "Team 2", None)], schemas.RAW_LINEUP)
    shot = lambda eid, minute, team, xg, outcome, **k: rows.event(1, eid, minute, team, 20, "Shot", xg, outcome, **k)
    events = rows.events(spark, [
        shot("a", 10, 2, 0.25, "Goal"), shot("a", 10, 2, 0.25, "Goal"), shot("b", 59, 2, 0.125, "Saved Off Target"),
        shot("c", 60, 2, 0.5, "Saved"), shot("d", 70, 1, 0.5, "Goal"), shot("e", 120, 2, 0.75, "Goal", period=5),
        rows.corrupt("/zone/events/3.json")])
    got = {r.player_id: tuple(r)[1:] for r in keepers.goalkeeper_stats(events, lineups).collect()}
    assert got == {10: (1, 2, 1, 1, 0, 0.375, -0.625), 11: (1, 1, 1, 0, 1, 0.5, 0.5)}


def test_career_history_by_hand(spark):
    matches = rows.matches(spark, [rows.match(1, "2020-01-01", 1, 2, 0, 0), rows.match(2, "2020-01-05", 1, 2, 0, 0)])
    events = rows.events(spark, [
        rows.event(1, "a", 5, 1, 7, "Shot", 0.5, "Goal"), rows.event(2, "b", 5, 1, 7, "Shot", 0.25, "Saved"),
        rows.event(2, "c", 6, 1, 8, "Pass"), rows.event(3, "d", 6, 1, 7, "Pass")])
    got = players.player_career_history(events, matches).orderBy("player_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        (7, "2020-01-01", "2020-01-05", False, 1, 1, 1, 0.5), (7, "2020-01-05", None, True, 2, 2, 1, 0.75),
        (8, "2020-01-05", None, True, 1, 0, 0, 0.0)]


def test_threat_equations():
    # Zone 0 always leads to zone 1, where half of the shots score; zone 2 leads nowhere.
    moves = pd.DataFrame({"zone": [0, 1, 1, 2], "next_zone": [1, 0, None, 2], "actions": [4, 2, 2, 3],
                          "shots": [0, 0, 2, 0], "goals": [0, 0, 1, 0]})
    solved = threat.solve_threat(moves).set_index("zone")["threat"]
    assert solved.to_dict() == pytest.approx({0: 0.5, 1: 0.5, 2: 0.0})


def test_threat_of_a_move_before_a_goal(spark):
    made = [rows.event(1, "a", 5, 1, 7, "Pass", index=1, loc=[10.0, 10.0], possession_team="Team 1"),
            rows.event(1, "b", 5, 1, 7, "Shot", 0.5, "Goal", index=2, loc=[120.0, 80.0], possession_team="Team 1"),
            rows.event(1, "c", 5, 2, 9, "Pressure", index=3, loc=[10.0, 10.0], possession_team="Team 1")]
    grid = threat.expected_threat_grid(rows.events(spark, made)).collect()
    assert len(grid) == 192
    assert {(r.zone_x, r.zone_y): (r.actions, r.shots, r.threat) for r in grid if r.actions} == {
        (1, 1): (1, 0, 1.0), (15, 11): (1, 1, 1.0)}
    assert sum(r.threat for r in threat.expected_threat_grid(rows.events(spark, [])).collect()) == 0
