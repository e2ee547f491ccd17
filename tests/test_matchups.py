"""Matchup reports against pandas computations over the sf0.1 player-versus-
opponent rows, with thresholds low enough that every report has rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from touchline.plans import players
from touchline.sources.raw import read_raw_table


@pytest.fixture(scope="module")
def matchups(spark, sf01):
    pvt = players.player_vs_team(read_raw_table(spark, sf01, "raw_events"), read_raw_table(spark, sf01, "raw_lineups"))
    m = players.matchup_metrics(pvt.drop("last_updated"), min_shots=3, min_apps=1).cache()
    return m, m.toPandas()


def half_up(x, d):
    return float(pd.Series([x]).apply(lambda v: np.sign(v) * np.floor(abs(v) * 10 ** d + 0.5) / 10 ** d)[0])


def test_metrics_rows(matchups):
    _, pdf = matchups
    assert len(pdf) > 20 and (pdf.shots >= 3).all()
    for r in pdf.itertuples():
        assert r.shot_conversion == pytest.approx(half_up(100 * r.goals / r.shots, 2), abs=1e-9)
        assert r.goals_per_match == pytest.approx(r.goals / r.total_appearances)


def test_opponent_matrix(matchups):
    m, pdf = matchups
    got = players.player_opponent_matrix(m).toPandas()
    top_p = pdf.groupby("player_id").goals.sum().reset_index().sort_values(["goals", "player_id"],
                                                                          ascending=[False, True]).player_id[:10]
    top_o = pdf.groupby("opponent_team_id").goals.sum().reset_index().sort_values(
        ["goals", "opponent_team_id"], ascending=[False, True]).opponent_team_id[:10]
    assert set(got.player_id) == set(top_p) and set(got.opponent_team_id) == set(top_o)
    assert len(got) == len(top_p) * len(top_o)
    want = pdf.groupby(["player_id", "opponent_team_id"]).goals.sum()
    for r in got.itertuples():
        assert r.goals == want.get((r.player_id, r.opponent_team_id), 0)


def test_opponent_matrix_caps_the_focus_player_in_the_ranking_only(spark):
    # Made-up players: Ada scores 2 against each of five teams, Bea 7 and Cleo 1 against one.
    table = spark.createDataFrame([(1, "Ada", t, 2) for t in range(1, 6)] + [(2, "Bea", 1, 7), (3, "Cleo", 1, 1)],
                                  "player_id long, player_name string, opponent_team_id long, goals long")
    goals = lambda **kw: {(r.player_id, r.opponent_team_id): r.goals
                          for r in players.player_opponent_matrix(table, **kw).collect()}
    assert {p for p, _ in goals(players=1)} == {1}
    assert {p for p, _ in goals(players=1, focus="Ada")} == {2}
    both = goals(players=2, focus="Ada")
    assert sum(n for (p, _), n in both.items() if p == 1) == 10 and len(both) == 10


def test_shot_breakdown_and_consistency(matchups):
    m, pdf = matchups
    got = players.opponent_shot_breakdown(m).toPandas().sort_values("rank")
    per = pdf.groupby("opponent_team_id")[["shots", "goals"]].sum().reset_index()
    per = per.sort_values(["shots", "opponent_team_id"], ascending=[False, True]).head(10)
    assert list(got.opponent_team_id) == list(per.opponent_team_id)
    assert list(got.missed) == list(per.shots - per.goals)
    cons = players.scorer_consistency(m).toPandas().sort_values("rank")
    tot = pdf.groupby("player_id").agg(g=("goals", "sum"), med=("goals_minus_xg", "median")).reset_index()
    top = tot.sort_values(["g", "player_id"], ascending=[False, True]).head(10)
    top = top.sort_values(["med", "player_id"], ascending=[False, True])
    assert list(cons.player_id) == list(top.player_id)
    assert np.allclose(cons.median_goals_minus_xg, top.med)


def test_focus_reports(matchups):
    m, pdf = matchups
    focus = pdf.sort_values(["goals", "player_id"], ascending=[False, True]).player_name.iloc[0]
    fav = players.favourite_opponents(m, focus).toPandas().sort_values("rank")
    mine = pdf[pdf.player_name.str.contains(focus, regex=False)]
    mine = mine.sort_values(["goals", "opponent_team_id", "player_id"], ascending=[False, True, True])
    assert list(fav.opponent_team_id) == list(mine.opponent_team_id)
    capped = players.capped_matchup_top(m, focus, cap=4, k=20).toPandas()
    assert capped.is_focus.sum() == min(4, len(mine)) and len(capped) == min(4, len(mine)) + min(16, len(pdf) - len(mine))
    assert all(label.endswith(" vs " + opp) for label, opp in zip(
        capped.label, capped.merge(pdf, on=["player_id", "opponent_team_id"]).opponent_team_name))
    coh = players.cohort_goals_comparison(m, focus).toPandas()
    bins = coh[coh.kind == "bin"]
    assert bins[bins.cohort == "focus"]["count"].sum() == len(mine)
    assert bins[bins.cohort == "rest"]["count"].sum() == len(pdf) - len(mine)
    mean = coh[(coh.kind == "mean") & (coh.cohort == "rest")].value.iloc[0]
    assert mean == pytest.approx(pdf[~pdf.player_name.str.contains(focus, regex=False)].goals_per_match.mean())


def test_standouts_and_bands(matchups):
    m, pdf = matchups
    st = players.matchup_standouts(m).toPandas()
    top = pdf.sort_values(["goals_minus_xg", "player_id", "opponent_team_id"], ascending=[False, True, True]).head(10)
    got = st[st.list == "top_over_xg"].sort_values("rank")
    assert list(got.player_id) == list(top.player_id) and np.allclose(got.value, top.goals_minus_xg)
    bands = players.xg_per_shot_by_volume_band(m).toPandas()
    small = pdf[(pdf.shots > 0) & (pdf.shots <= 30)].xg_per_shot.dropna()
    row = bands[bands.band == "20-30"].iloc[0]
    assert row["n"] == len(small) and row["median"] == pytest.approx(float(np.percentile(small, 50)))
