"""Per-file micro-batches over a watched folder.

With one file per trigger, each micro-batch is one file: its lines are
tokenised and counted on their own, and the batch number is the stream's
batch id plus one. Counts are written per batch, so a replayed batch
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgtally.operators.files import line_tokens
from msgtally.sources.files import file_stream
from msgtally.streaming.batches import read_batches, trigger_kwargs, write_batch

PER_FILE_SCHEMA = "path string, token string, n bigint, batch_id int"


def start_per_file_token_counts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Count the line tokens of each new file of ``folder``, one file per batch."""
    files = file_stream(spark, folder, max_files_per_trigger=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        counted = (line_tokens(batch.select("path", "content"), keep=["path"])
                   .groupBy("path", "token").agg(F.count("*").alias("n")))
        write_batch(counted, out, batch_id)

    return (files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def per_file_token_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_no, path, token, n)`` of every committed batch."""
    return read_batches(spark, out, PER_FILE_SCHEMA).select(
        (F.col("batch_id") + 1).cast("bigint").alias("batch_no"), "path", "token", "n")
