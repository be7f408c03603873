"""Comparing a Spark result with a DuckDB result over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("raw_title_basics", "raw_title_ratings", "raw_title_principals", "raw_name_basics")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_values(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows_match(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Multiset (or ordered) comparison with a relative tolerance on doubles."""
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
        want = sorted(want, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(same_values(x, y) for x, y in zip(g, w)):
            return False, f"row {i} differs: {g!r} vs {w!r}"
    return True, ""
