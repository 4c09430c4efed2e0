"""Helpers for comparing a Spark job with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

TABLES = ["competitions", "teams", "match_catalog", "roster_players", "scout_events", "scout_files"]


def duckdb_views(tables_dir: str):
    """A DuckDB connection with every landed table registered as a view."""
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows: Iterable) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(got: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    """Empty when equal; else a short report of rows only on either side."""
    from collections import Counter
    a, b = Counter(got), Counter(expected)
    only_got, only_exp = list((a - b).elements()), list((b - a).elements())
    if not only_got and not only_exp:
        return ""
    return (f"{len(only_got)} rows only in Spark, {len(only_exp)} only in SQL\n"
            f"spark: {only_got[:limit]}\nsql:   {only_exp[:limit]}")
