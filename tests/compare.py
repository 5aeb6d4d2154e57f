"""Comparison of a DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("match_sheets", "player_games", "lineup_entries", "event_fixtures", "match_events",
              "competitions", "source_coverage", "team_ratings", "name_aliases")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) and math.isnan(float(b)):
            return True
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql: str) -> list[str]:
    """Differences between ``df`` and the SQL result (as multisets of rows)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    theirs = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    if names != df.columns:
        return [f"columns differ: {df.columns} vs {names}"]
    ours = [tuple(_norm(v) for v in r) for r in df.collect()]
    problems = []
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} vs {len(theirs)}")
    for a, b in zip(sorted(ours, key=_key), sorted(theirs, key=_key)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  ours   {a}\n  theirs {b}")
            if len(problems) > 5:
                break
    return problems
