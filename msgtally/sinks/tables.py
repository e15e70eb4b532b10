"""Writing result, audit and quarantine tables.

Batch jobs append their results to Parquet tables; a run writes new files
and never rewrites earlier ones, so an audit or quarantine table only
grows. Streaming jobs write per-batch partitions instead (see
``msgtally.streaming.batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
