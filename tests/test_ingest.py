"""Bronze ingest and validation on made-up raw rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

import rows
from touchline.plans import ingest, players
from touchline.sources import schemas


def test_raw_json_keeps_every_field(spark):
    ev = rows.events(spark, [rows.event(5, "e1", 3, 1, 11, "Shot", 0.2, "Goal", end=[100.0, 40.0])])
    ev = ev.withColumn("new_field", F.lit("kept"))          # a field this library does not know
    bronze = ingest.ingest_events(ev).collect()[0]
    body = json.loads(bronze.raw_json)
    assert body["new_field"] == "kept" and body["shot"]["statsbomb_xg"] == 0.2
    assert body["id"] == "e1" and "source_file" not in body
    assert (bronze.match_id, bronze.location_x, bronze.location_y) == (5, 50.0, 40.0)


def test_lineup_json_text(spark):
    lu = rows.lineups(spark, [rows.lineup(5, 1, [11, 12]), rows.lineup(5, 2, []), rows.lineup(5, 3, None)])
    lu = lu.withColumn("lineup", F.transform("lineup", lambda p: p.withField(
        "cards", F.when(p["player_id"] == 12, F.lit(None)).otherwise(p["cards"]))))
    out = {r.player_id: r for r in ingest.ingest_lineups(lu).collect()}
    assert set(out) == {11, 12}                               # empty and NULL lineups add nobody
    assert out[11].cards_json == "[]" and out[12].cards_json is None
    assert json.loads(out[11].raw_json)["player_id"] == 11
    assert ingest.players_with_cards(ingest.ingest_lineups(lu)).count() == 0


def test_quarantine_rules(spark):
    ev = rows.events(spark, [
        rows.event(5, "ok", 3, 1, 11, "Shot", 0.2, "Goal"),
        rows.event(5, "dup", 4, 1, 11, "Pass"),
        rows.event(5, "dup", 4, 1, 11, "Pass"),
        rows.event(5, "dup", 4, 1, 11, "Pass"),
        rows.event(5, "np", 5, 1, None, "Pass"),
        rows.event(5, "xg", 6, 1, 11, "Shot", 1.4, "Goal"),
        rows.event(5, "bp", 7, 1, 11, "Pass", path="/zone/events/5 (1).json"),
        rows.corrupt("/zone/events/6.json"),
    ])
    q = ingest.quarantine_bad_events(ev).collect()
    failed = sorted((r.id or "", tuple(r.failed)) for r in q)
    assert failed == [("", ("corrupt",)), ("bp", ("bad_path",)), ("dup", ("duplicate",)),
                      ("dup", ("duplicate",)), ("np", ("no_player",)), ("xg", ("xg_range",))]


def test_shootout_goals_count(spark):
    ev = rows.events(spark, [rows.event(5, "s1", 121, 1, 11, "Shot", 0.7, "Goal", period=5),
                             rows.event(5, "og", 30, 1, 11, "Own Goal For")])
    career = players.player_career_stats(ev).collect()[0]
    assert (career.total_shots, career.total_goals) == (1, 1)


def test_schemas_of_bronze_tables(spark):
    m = rows.matches(spark, [rows.match(1, "2020-01-01", 1, 2, 1, 0)])
    table = ingest.table_schema_rows(spark, {"matches": ingest.ingest_matches(m).schema})
    got = {r.column_name: r.data_type for r in table.collect()}
    assert got["competition_id"] == "int" and got["home_team"] == "struct<home_team_id:bigint,home_team_name:string>"
    assert len(got) == len(schemas.RAW_MATCH.fields) + 2


def test_passing_and_quarantined_events_make_up_the_input(spark, sf001):
    from touchline.plans import ingest
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    # Made-up case: one file's events are stored twice.
    some = raw.where("corrupt_record IS NULL").first()["source_file"]
    raw = raw.unionAll(raw.where(raw.source_file == some))
    bad = ingest.quarantine_bad_events(raw)
    good = ingest.passing_events(raw, bad)
    assert good.count() + bad.count() == raw.count()
    assert good.where(good.source_file == some).count() > 0
    rates = {r["rule"]: r["pass_rate"] for r in ingest.quarantine_pass_rates(raw, bad).collect()}
    assert set(rates) == {*ingest.RULES, "all"} and rates["duplicate"] < 1
