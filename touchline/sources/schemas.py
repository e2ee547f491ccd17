"""Explicit schemas of the raw records, the bronze tables and the live feed.

Fixed schemas avoid an inference scan and keep columns a small input lacks.
Raw readers still keep fields missing here: the event reader merges an
inferred schema with this one (see ``touchline.sources.raw``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ID_NAME = _struct(("id", L), ("name", S))

RAW_MATCH = _struct(
    ("source_file", S), ("match_id", L), ("match_date", S), ("kick_off", S),
    ("match_status", S), ("match_week", L), ("last_updated", S),
    ("home_score", L), ("away_score", L),
    ("home_team", _struct(("home_team_id", L), ("home_team_name", S))),
    ("away_team", _struct(("away_team_id", L), ("away_team_name", S))),
    ("competition", _struct(("competition_name", S), ("country_name", S))),
    ("competition_stage", ID_NAME), ("stadium", ID_NAME), ("referee", ID_NAME),
)

RAW_EVENT = _struct(
    ("source_file", S), ("id", S), ("index", L), ("period", L), ("timestamp", S),
    ("minute", L), ("second", L), ("type", ID_NAME), ("possession", L),
    ("possession_team", ID_NAME), ("play_pattern", ID_NAME), ("team", ID_NAME),
    ("player", ID_NAME), ("location", T.ArrayType(D)), ("duration", D),
    ("under_pressure", B),
    ("pass", _struct(("end_location", T.ArrayType(D)))),
    ("shot", _struct(("statsbomb_xg", D), ("outcome", _struct(("name", S))))),
    ("foul_committed", _struct(("card", _struct(("name", S))))),
    ("corrupt_record", S),
)

CARD = _struct(("card_type", S), ("period", L), ("reason", S), ("time", S))
POSITION = _struct(
    ("position_id", L), ("position", S), ("from", S), ("to", S),
    ("from_period", L), ("to_period", L), ("start_reason", S), ("end_reason", S),
)
LINEUP_PLAYER = _struct(
    ("player_id", L), ("player_name", S), ("player_nickname", S), ("jersey_number", L),
    ("country", ID_NAME), ("cards", T.ArrayType(CARD)), ("positions", T.ArrayType(POSITION)),
)
RAW_LINEUP = _struct(
    ("source_file", S), ("team_id", L), ("team_name", S), ("lineup", T.ArrayType(LINEUP_PLAYER)),
)

LIVE_EVENT = _struct(
    ("match_id", L), ("event_id", S), ("index", L), ("period", L), ("minute", L),
    ("second", L), ("timestamp", S), ("event_type_id", L), ("event_type_name", S),
    ("team_id", L), ("team_name", S), ("player_id", L), ("player_name", S),
    ("location_x", D), ("location_y", D), ("event_time", TS), ("raw_json", S),
    ("source_file", S), ("landed_at", TS),
)

# Narrow view of a raw event's JSON text: only the paths the jobs read.
EVENT_JSON_FIELDS = _struct(
    ("shot", _struct(("statsbomb_xg", D), ("outcome", _struct(("name", S))))),
    ("possession_team", ID_NAME),
    ("foul_committed", _struct(("card", _struct(("name", S))))),
)

BRONZE_EVENT_COLUMNS = [
    ("match_id", "bigint"), ("event_id", "string"), ("index", "int"), ("period", "int"),
    ("minute", "int"), ("second", "int"), ("timestamp", "string"), ("event_type_id", "int"),
    ("event_type_name", "string"), ("team_id", "int"), ("team_name", "string"),
    ("player_id", "int"), ("player_name", "string"), ("location_x", "double"),
    ("location_y", "double"), ("raw_json", "string"), ("ingestion_ts", "timestamp"),
]
