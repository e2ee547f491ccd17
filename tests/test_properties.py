"""Laws the tables must satisfy on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.plans import players, states, teams
from touchline.sources.raw import read_raw_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_h2h_totals_and_mirror(spark, tables):
    h2h = teams.h2h_records(read_raw_table(spark, tables, "raw_matches")).cache()
    assert h2h.where("team_a_wins + draws + team_b_wins != total_meetings").count() == 0
    a = h2h.alias("a")
    b = h2h.alias("b")
    mirror = a.join(b, (F.col("a.team_a_id") == F.col("b.team_b_id")) & (F.col("a.team_b_id") == F.col("b.team_a_id")))
    bad = mirror.where((F.col("a.team_a_wins") != F.col("b.team_b_wins")) | (F.col("a.draws") != F.col("b.draws"))
                       | (F.col("a.team_a_goals") != F.col("b.team_b_goals")))
    assert mirror.count() == h2h.count() and bad.count() == 0


def test_form_counts_at_most_five(spark, tables):
    form = teams.team_form(read_raw_table(spark, tables, "raw_matches"))
    n = F.col("last5_wins") + F.col("last5_draws") + F.col("last5_losses")
    assert form.where((n > 5) | (n < 1) | (F.size(F.split("form_string", " ")) != n)).count() == 0


def test_states_are_cumulative(spark, tables):
    st = states.training_match_states(read_raw_table(spark, tables, "raw_matches"),
                                      read_raw_table(spark, tables, "raw_events"))
    per = st.groupBy("match_id").count()
    assert per.where("count != 96").count() == 0
    w = Window.partitionBy("match_id").orderBy("minute")
    falls = st.select(*[(F.col(c) < F.lag(c).over(w)).alias(c) for c in
                        ("home_xg_so_far", "away_xg_so_far", "home_shots", "away_shots")])
    assert falls.where("home_xg_so_far or away_xg_so_far or home_shots or away_shots").count() == 0


def test_results_ignore_input_order(spark, tables):
    ev = read_raw_table(spark, tables, "raw_events")
    one = players.player_career_stats(ev).drop("last_updated")
    two = players.player_career_stats(ev.repartition(13, "id").sortWithinPartitions(F.rand(3))).drop("last_updated")
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_form_points_from_previous_matches(spark, tables):
    fp = teams.team_form_points(read_raw_table(spark, tables, "raw_matches"))
    assert fp.where("prior_matches < 0 or prior_matches > 5 or form_pts > 3 * prior_matches").count() == 0


def _random_matches(draw_rows):
    import rows
    out = []
    for i, (h, a, hs, as_, day) in enumerate(draw_rows):
        if h == a:
            continue
        out.append(rows.match(i + 1, f"2021-{1 + day // 28:02d}-{1 + day % 28:02d}", h, a, hs, as_))
    return out


def test_h2h_laws_on_generated_matches(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    import rows
    match_rows = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5), st.integers(0, 4) | st.none(),
                                    st.integers(0, 4), st.integers(0, 300)), min_size=1, max_size=25)

    @settings(max_examples=5, deadline=None)
    @given(match_rows)
    def check(generated):
        made = _random_matches(generated)          # made-up fixtures; a NULL home score means unplayed
        if not made:
            return
        m = rows.matches(spark, made)
        h2h = {(r.team_a_id, r.team_b_id): r for r in teams.h2h_records(m).collect()}
        for (a, b), r in h2h.items():
            assert r.team_a_wins + r.draws + r.team_b_wins == r.total_meetings
            mirror = h2h[(b, a)]
            assert (mirror.team_a_wins, mirror.team_b_goals) == (r.team_b_wins, r.team_a_goals)
            assert len(r.last_5_results.split(",")) == min(5, r.total_meetings)
        played = [x for x in made if x[7] is not None]
        assert sum(r.total_meetings for r in h2h.values()) == 2 * len(played)
        st_rows = states.training_match_states(m, rows.events(spark, [])).groupBy("match_id").count().collect()
        assert len(st_rows) == len(played) and all(r["count"] == 96 for r in st_rows)
    check()
