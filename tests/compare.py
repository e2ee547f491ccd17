"""Helpers that run a DuckDB statement over the raw tables of one scale and
compare its rows with a Spark result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("raw_matches", "raw_events", "raw_lineups", "live_events", "team_leagues", "zone_files")


def duck(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, sf_dir: str, drop: tuple[str, ...] = (), tol: float = 1e-9) -> int:
    """Assert equal rows (any order, doubles within ``tol``); returns the row count."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = rows_of(spark_df.select(*cols).toPandas(), cols)
    want = rows_of(duck(sql, sf_dir), cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (c, g, w)
                if a is not None and b is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
