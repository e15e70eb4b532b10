"""Sender sessions do not depend on the time bucket used to split the work."""

import pytest

from conftest import data_dir
from frames import duckdb_connection, duckdb_rows, spark_rows
from msgtally.operators.sessions import SENDER_SESSIONS_SQL, sender_sessions
from msgtally.sources.tables import read_table


@pytest.mark.parametrize("bucket_ms", [1_000, 7_000, 60_000, 3_600_000])
def test_sessions_same_for_any_bucket(spark, bucket_ms):
    base = data_dir("sf0.01")
    got = spark_rows(sender_sessions(read_table(spark, base, "queue_messages"), bucket_ms=bucket_ms))
    assert got == duckdb_rows(duckdb_connection(base), SENDER_SESSIONS_SQL)


def test_gap_of_exactly_sixty_seconds_stays_in_session(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 12, 1, 6, tzinfo=dt.timezone.utc)
    schema = read_table(spark, data_dir("sf0.001"), "queue_messages").schema
    # Made-up deliveries of one sender: gaps of 60 s, then 60.000001 s.
    times = [t0, t0 + dt.timedelta(seconds=60), t0 + dt.timedelta(seconds=120, microseconds=1)]
    rows = [(f"m{i}", f"rh{i}", 1, "x", {"SenderId": "S"}, {}, None, None, t, 0) for i, t in enumerate(times)]
    got = sender_sessions(spark.createDataFrame(rows, schema), bucket_ms=1_000).collect()
    naive = [t.replace(tzinfo=None) for t in times]
    assert sorted((r.deliveries, r.session_start) for r in got) == [(1, naive[2]), (2, naive[0])]
