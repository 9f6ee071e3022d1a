"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "song_analysis", "song_metadata", "batted_balls", "ballparks", "movies", "movies_added",
    "ratings", "genome_tags", "genome_scores", "weather_daily", "game_moves",
    "molecules", "waveforms",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir, sql):
    con = duck(data_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _sort_text(x):
    if x is None:
        return "~"
    if isinstance(x, float):
        return f"{x:.4e}"
    if isinstance(x, tuple):
        return "(" + ",".join(_sort_text(y) for y in x) + ")"
    return str(x)


def _key(row):
    return tuple(_sort_text(x) for x in row)


def _close(a, b, rel, abs_tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(df, data_dir, sql, rel=1e-7, abs_tol=1e-9, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"row {g} != expected {w}"
