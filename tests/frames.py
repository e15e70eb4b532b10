"""Comparison of Spark results with DuckDB results as sorted plain rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["queues", "object_events", "publish_log", "queue_messages", "queue_envelopes",
          "ack_log", "landed_files", "queue_polls"]


def duckdb_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("m", tuple(sorted((k, _norm(x)) for k, x in v)))
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(rows, key=_key)


def duckdb_rows(con, sql: str) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    return sorted(rows, key=_key)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
