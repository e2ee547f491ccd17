"""Builders of small raw tables for tests.  Every name, id and number in them
is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import schemas


def match(mid: int, date: str, home: int, away: int, hs: int | None, as_: int | None,
          updated: str = "2020-01-01T00:00:00.000", home_name: str | None = None,
          away_name: str | None = None, path: str = "/zone/matches/11/150.json") -> tuple:
    return (path, mid, date, "15:00:00.000", "available" if hs is not None else "scheduled", 1, updated,
            hs, as_, (home, home_name or f"Team {home}"), (away, away_name or f"Team {away}"),
            ("Test League", "Testland"), (1, "Regular Season"), None, None)


def matches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_MATCH)


def event(mid: int, eid: str, minute: int | None, team: int | None, player: int | None, etype: str,
          xg: float | None = None, outcome: str | None = None, card: str | None = None,
          loc: list | None = (50.0, 40.0), period: int | None = None, end: list | None = None,
          pname: str | None = None, path: str | None = None, index: int = 0,
          possession_team: str | None = None) -> tuple:
    period = period if period is not None else (1 if (minute or 0) < 45 else 2)
    shot = (xg, (outcome,) if outcome else None) if etype == "Shot" else None
    foul = ((card,),) if card else None
    pas = (list(end),) if end is not None else None
    return (path or f"/zone/events/{mid}.json", eid, index, period, "00:00:00.000", minute, 0,
            (1, etype), 1, (team, possession_team) if possession_team else None, None,
            (team, f"Team {team}") if team is not None else None,
            (player, pname or f"Player {player}") if player is not None else None,
            list(loc) if loc is not None else None, 0.5, None, pas, shot, foul, None)


def corrupt(path: str) -> tuple:
    return (path,) + (None,) * 18 + ("[{\"id\": \"trunc",)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_EVENT)


def lineup(mid: int, team: int, players: list[int] | None, path: str | None = None) -> tuple:
    squad = None if players is None else [
        (p, f"Player {p}", None, i + 1, (1, "Testland"), [], []) for i, p in enumerate(players)]
    return (path or f"/zone/lineups/{mid}.json", team, f"Team {team}", squad)


def lineups(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_LINEUP)


# Six made-up matches between teams 1, 2 and 3, oldest first.
SIX_MATCHES = [(1, 1, 2, 2, 1), (2, 2, 1, 0, 0), (3, 1, 3, 0, 1), (4, 3, 1, 1, 3), (5, 1, 2, 1, 2),
               (6, 2, 1, 0, 1)]


def six_matches(spark: SparkSession) -> DataFrame:
    return matches(spark, [match(m, f"2020-01-0{m}", h, a, hs, as_) for m, h, a, hs, as_ in SIX_MATCHES])


def match_one_events(spark: SparkSession) -> DataFrame:
    """The made-up events of match 1 (team 1 at home against team 2)."""
    return events(spark, [
        event(1, "e1", 10, 1, 11, "Shot", 0.5, "Goal"),
        event(1, "e2", 10, 1, 11, "Shot", 0.25, "Saved"),
        event(1, "e3", 30, 2, 21, "Shot", 0.125, "Goal"),
        event(1, "e4", 40, 1, 12, "Pressure"),
        event(1, "e5", 50, 1, 11, "Shot", None, "Off T"),
        event(1, "e6", 60, 2, 21, "Foul Committed", card="Red Card"),
        event(1, "e7", 96, 1, 11, "Shot", 0.25, "Goal", period=2),
    ])
