"""Path keys, rolling form, table profile and preview on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

import rows
from touchline.operators.stats import preview, table_profile
from touchline.plans import teams
from touchline.sources.raw import with_path_keys


def test_path_keys(spark):
    df = spark.createDataFrame([("/z/matches/11/150.json",), ("/z/matches/1x/150.json",)], "source_file string")
    got = with_path_keys(df, "matches").collect()
    assert (got[0].competition_id, got[0].season_id) == (11, 150)
    assert (got[1].competition_id, got[1].season_id) == (None, 150)
    ev = spark.createDataFrame([("/z/events/7.json",), ("/z/events/7 (1).json",)], "source_file string")
    assert [r.match_id for r in with_path_keys(ev, "events").collect()] == [7, None]


def test_rolling_form_counts_current_and_previous(spark):
    tm = teams.team_matches(rows.six_matches(spark))
    got = {(r.team_id, r.match_id): r for r in teams.rolling_form(tm, 5).collect()}
    newest = got[(1, 6)]
    assert (newest.matches, newest.wins, newest.draws, newest.losses) == (5, 2, 1, 2)
    oldest = got[(1, 1)]
    assert (oldest.matches, oldest.wins, oldest.goals_for, oldest.goals_against) == (1, 1, 2, 1)


def test_table_profile_and_preview(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, None, 5.0), (2, "b", None)], "k int, s string, x double")
    prof = {(r.column_name, r.stat): r.value for r in
            table_profile(df, ["k", "s"], ["x"], {"big": ("x", F.col("x") > 3)}).collect()}
    assert prof[("*", "rows")] == 3 and prof[("s", "nulls")] == 1 and prof[("k", "distinct")] == 2
    assert prof[("s", "distinct")] == 2 and (prof[("x", "min")], prof[("x", "max")]) == (2.0, 5.0)
    assert prof[("x", "big")] == 1
    assert [r.x for r in preview(df, 2, [F.col("x").desc_nulls_last()]).collect()] == [5.0, 2.0]
