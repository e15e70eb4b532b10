"""Sender sessions: arrivals of one sender grouped while gaps stay short.

Per sender, deliveries sorted by arrival form one session while
consecutive arrivals are at most ``gap`` apart. A plain window over each
sender would sort a hot sender's whole history in one task, so arrivals are
first reduced to one row per sender and time bucket. A bucket is no longer
than the gap, so all its arrivals belong to one session, and only the
buckets are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgtally.operators.deliveries import distinct_deliveries


def sender_sessions(messages: DataFrame, gap_ms: int = 60_000,
                    bucket_ms: int = 60_000) -> DataFrame:
    """``(sender_id, session_start, session_end, deliveries)`` per session.

    ``bucket_ms`` is cut to the gap when longer.
    """
    gap_us = gap_ms * 1000
    bucket_us = min(bucket_ms, gap_ms) * 1000
    senders = (messages.select("receipt_handle", "arrival_ts",
                               F.col("attributes").getItem("SenderId").alias("sender_id"))
               .where(F.col("sender_id").isNotNull()))
    arrivals = (distinct_deliveries(senders, ["receipt_handle", "sender_id", "arrival_ts"])
                .select("sender_id", F.unix_micros("arrival_ts").alias("t")))
    buckets = (arrivals.groupBy("sender_id", (F.col("t") - F.pmod("t", F.lit(bucket_us))).alias("bucket"))
               .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count("*").alias("n")))

    by_time = Window.partitionBy("sender_id").orderBy("bucket")
    apart = F.col("start") - F.lag("end").over(by_time) > F.lit(gap_us)
    return (buckets.withColumn("apart", apart)
            .withColumn("session", F.count_if("apart").over(
                by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("sender_id", "session")
            .agg(F.timestamp_micros(F.min("start")).alias("session_start"),
                 F.timestamp_micros(F.max("end")).alias("session_end"), F.sum("n").alias("deliveries"))
            .drop("session"))


SENDER_SESSIONS_SQL = """
SELECT sender_id, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS deliveries
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sender_id ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT *, lag(arrival_ts) OVER (PARTITION BY sender_id ORDER BY arrival_ts) AS prev
    FROM (SELECT receipt_handle, min(arrival_ts) AS arrival_ts,
                 any_value(attributes)['SenderId'] AS sender_id
          FROM queue_messages GROUP BY receipt_handle) WHERE sender_id IS NOT NULL))
GROUP BY sender_id, sid
"""
