"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["route_list", "quote_store", "fare_polls", "fare_responses", "quote_topic"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_naive(r[i]) for i in idx) for r in got]


def _naive(v):
    """Zone-aware instants as naive UTC, the way Spark returns them in a UTC session."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Order-free comparison; floats compare with a relative tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                    continue
                if math.isnan(u) and math.isnan(v):
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""
