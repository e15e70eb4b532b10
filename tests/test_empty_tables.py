"""Every job runs on empty tables and returns no rows."""

from msgtally.__main__ import jobs, needs_client
from msgtally.sources.tables import SCHEMAS
from stub_queue import ACCEPTING


def test_every_job_handles_empty_tables(spark, tmp_path):
    base = str(tmp_path / "tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    failures = {}
    for name, job in jobs().items():
        try:
            rows = job(spark, base, *([ACCEPTING] if needs_client(job) else [])).count()
            if rows:
                failures[name] = f"{rows} rows"
        except Exception as exc:  # report every failing job at once
            failures[name] = f"{type(exc).__name__}: {str(exc)[:200]}"
    assert failures == {}
