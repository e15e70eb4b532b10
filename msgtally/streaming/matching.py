"""Matching delete requests to deliveries while both stream in.

Both streams are joined on the receipt handle within an hour of the arrival.
Watermarks bound what the join keeps: a delivery is dropped from its state,
and reported as never deleted if nothing matched, once no request that could
still match it can arrive.

A watermark only moves with new rows. When both streams have ended, a last
mark in a third one (``close_streams``) moves it past every delivery, so the
latest ones are reported too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgtally.operators.acks import ack_entries
from msgtally.streaming.batches import make_folder, trigger_kwargs

#: How far out of time order rows may reach the streams.
LATE = "6 hours"
MATCHES = ("receipt_handle string, message_id string, queue_id bigint, arrival_ts timestamp, ack_id bigint, "
           "requested_at timestamp, status string, error_code string")
END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def start_delete_matching(messages: DataFrame, ack_log: DataFrame, out: str, marks: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append one row to ``out`` for every delivery and delete entry that names it within an hour of its arrival.

    A delivery without one gives a row without a request. ``marks`` is a
    folder of this stream's own, for ``close_streams``.
    """
    spark = messages.sparkSession
    make_folder(spark, marks)
    # Marks have a handle: rows without one would be filtered out before they can move a watermark.
    mark = spark.readStream.schema("at timestamp").option("maxFilesPerTrigger", 1).parquet(marks)
    deliveries = (messages.select("receipt_handle", "message_id", "queue_id", "arrival_ts")
                  .unionByName(mark.select(F.lit("").alias("receipt_handle"), F.col("at").alias("arrival_ts")), allowMissingColumns=True)
                  .withWatermark("arrival_ts", LATE).dropDuplicatesWithinWatermark(["receipt_handle"]))
    requests = (ack_entries(ack_log).select(F.col("receipt_handle").alias("deleted"), "ack_id", "requested_at", "status", "error_code")
                .unionByName(mark.select(F.lit("").alias("deleted"), F.col("at").alias("requested_at")), allowMissingColumns=True)
                .withWatermark("requested_at", LATE))
    matches = deliveries.join(requests, F.expr(
        "receipt_handle = deleted AND requested_at >= arrival_ts AND requested_at <= arrival_ts + INTERVAL 1 HOUR"), "left")
    return (matches.where(F.col("arrival_ts") < F.lit(END)).drop("deleted").writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(trigger)).start(out))


def close_streams(spark: SparkSession, marks: str) -> None:
    """Say that neither stream will have another row; the query's next batches report what is left.

    One batch moves the watermark, the next one passes it from the deduplication to the join, the last one reports.
    """
    for _ in range(3):
        spark.createDataFrame([(END,)], "at timestamp").coalesce(1).write.mode("append").parquet(marks)


DELIVERY_DELETE_MATCHES_SQL = """
SELECT m.*, ack_id, requested_at, status, error_code
FROM (SELECT DISTINCT receipt_handle, message_id, queue_id, arrival_ts FROM queue_messages) m
LEFT JOIN (SELECT ack_id, requested_at, e.receipt_handle AS deleted, e.status AS status, e.error_code AS error_code
           FROM (SELECT ack_id, requested_at, unnest(entries) AS e FROM ack_log)) a
  ON deleted = receipt_handle AND requested_at BETWEEN arrival_ts AND arrival_ts + INTERVAL 1 HOUR
"""
