"""Career and league reports against pandas computations on the sf0.1 tables."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.plans import leagues, players, teams
from touchline.sources.raw import read_raw_table


@pytest.fixture(scope="module")
def career(spark, sf01):
    c = players.player_career_stats(read_raw_table(spark, sf01, "raw_events")).drop("last_updated").cache()
    return c, c.toPandas()


def test_finishing_and_clinical(career):
    c, pdf = career
    fin = players.finishing_metrics(c, min_xg=1, min_goals=2)
    got = fin.toPandas().sort_values("player_id")
    want = pdf[(pdf.total_xg >= 1) & (pdf.total_goals >= 2)].sort_values("player_id")
    assert list(got.player_id) == list(want.player_id)
    assert np.allclose(got.finishing_diff, (want.total_goals - want.total_xg).round(2))
    ext = players.finishing_extremes(fin, 3).toPandas()
    best = got.sort_values(["finishing_diff", "player_id"], ascending=[False, True]).head(3)
    assert list(ext[ext.tag == "best"].sort_values("rank").player_id) == list(best.player_id)
    cl = players.clinical_finishers(fin, min_goals=3, k=5).toPandas().sort_values("rank")
    top = got[got.total_goals >= 3].sort_values(["goal_per_xg", "player_id"], ascending=[False, True]).head(5)
    assert list(cl.player_id) == list(top.player_id)


def test_efficiency_boards(career):
    c, pdf = career
    eff = players.efficiency_leaderboards(c, 20).toPandas()
    goals = pdf[pdf.total_shots > 50].sort_values(["total_goals", "player_id"], ascending=[False, True]).head(20)
    assert list(eff[eff.board == "goals"].sort_values("rank").player_id) == list(goals.player_id)
    over = pdf[pdf.total_shots >= 100].copy()
    over["v"] = over.total_goals - over.total_xg
    over = over.sort_values(["v", "player_id"], ascending=[False, True]).head(20)
    got = eff[eff.board == "overperformance"].sort_values("rank")
    assert list(got.player_id) == list(over.player_id)
    assert np.allclose(got.extra, over.v / over.total_shots * 100)


def test_league_reports(spark, sf01):
    h2h = teams.h2h_records(read_raw_table(spark, sf01, "raw_matches")).cache()
    mapping = read_raw_table(spark, sf01, "team_leagues")
    hp, mp = h2h.toPandas(), mapping.toPandas()
    league = dict(zip(mp.team_name, mp.league))
    hp["la"] = hp.team_a_name.map(league).fillna("Other")
    hp["lb"] = hp.team_b_name.map(league).fillna("Other")
    pairs = hp[(hp.team_a_id < hp.team_b_id) & (hp.total_meetings >= 5)].copy()
    pairs["win"] = (100 * pairs.team_a_wins / pairs.total_meetings).round(1)
    comp = leagues.league_competitiveness(h2h, mapping).toPandas().set_index("league")
    for lg, grp in pairs.groupby("la"):
        assert comp.loc[lg, "pairs"] == len(grp) and comp.loc[lg, "avg_win_pct"] == pytest.approx(grp.win.mean())
    samples = leagues.league_samples(h2h, mapping).toPandas()
    for grp_name, grp in samples.groupby("group"):
        if grp_name == "cross":
            cand = hp[(hp.la != hp.lb) & (hp.la != "Other") & (hp.lb != "Other")]
        else:
            cand = hp[(hp.la == grp_name) & (hp.lb == grp_name)]
        top = cand.sort_values(["total_meetings", "team_a_id", "team_b_id"], ascending=[False, True, True]).head(5)
        assert list(grp.sort_values("rank").team_a_id) == list(top.team_a_id)
    names = set(hp.team_a_name) | set(hp.team_b_name)
    assign = leagues.team_league_assignment(h2h, mapping).toPandas()
    assert set(assign.team_name) == names
    assert all(league.get(n, "Other") == lg for n, lg in zip(assign.team_name, assign.league))
