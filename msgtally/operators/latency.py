"""Send-to-landing latency, queue lag and system attributes.

The queue stamps each delivery with system attributes as text:
``SentTimestamp`` and ``ApproximateFirstReceiveTimestamp`` in epoch
milliseconds, ``ApproximateReceiveCount`` and ``SenderId``. A *first
delivery* here is a distinct handle whose receive count is ``'1'`` and
whose sent time parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions.timefns import (MINUTE_MS, epoch_ms, epoch_ms_text_to_ts, parse_epoch_ms, parse_int_text,
                                       window_start_ms)
from msgtally.operators.deliveries import distinct_deliveries


def sent_ms(attributes: str = "attributes"):
    """Epoch milliseconds of ``SentTimestamp``; null when absent or not an integer."""
    return parse_epoch_ms(F.col(attributes).getItem("SentTimestamp"))


def with_system_attributes(messages: DataFrame) -> DataFrame:
    """Add the system attributes the latency reports read as plain columns,
    so that deduplicating deliveries can group on them instead of carrying
    the whole attribute map."""
    attrs = F.col("attributes")
    return messages.select(
        "*", sent_ms().alias("sent_ms"),
        attrs.getItem("ApproximateReceiveCount").alias("receive_count_text"),
        attrs.getItem("SenderId").alias("sender_id"))


def message_attribute_columns(messages: DataFrame) -> DataFrame:
    """Typed columns of each row's system attributes (keys are case-sensitive)."""
    attrs = F.col("attributes")
    return messages.select(
        "receipt_handle", "message_id",
        attrs.getItem("SenderId").alias("sender_id"),
        epoch_ms_text_to_ts(attrs.getItem("SentTimestamp")).alias("sent_ts"),
        parse_int_text(attrs.getItem("ApproximateReceiveCount"), "int").alias("receive_count"),
        epoch_ms_text_to_ts(attrs.getItem("ApproximateFirstReceiveTimestamp")).alias("first_receive_ts"))


_INT = "'^[+-]?[0-9]+$'"
MESSAGE_ATTRIBUTE_COLUMNS_SQL = f"""
SELECT receipt_handle, message_id, attributes['SenderId'] AS sender_id,
  make_timestamp_ms(CASE WHEN regexp_matches(attributes['SentTimestamp'], {_INT})
       THEN TRY_CAST(attributes['SentTimestamp'] AS BIGINT) END) AS sent_ts,
  CASE WHEN regexp_matches(attributes['ApproximateReceiveCount'], {_INT})
       THEN TRY_CAST(attributes['ApproximateReceiveCount'] AS INTEGER) END AS receive_count,
  make_timestamp_ms(CASE WHEN regexp_matches(attributes['ApproximateFirstReceiveTimestamp'], {_INT})
       THEN TRY_CAST(attributes['ApproximateFirstReceiveTimestamp'] AS BIGINT) END) AS first_receive_ts
FROM queue_messages
"""


def first_delivery_latency(messages: DataFrame) -> DataFrame:
    """First deliveries with ``sent_ms`` and ``latency_ms`` (may be negative)."""
    firsts = (with_system_attributes(messages)
              .where((F.col("receive_count_text") == "1") & F.col("sent_ms").isNotNull()))
    d = distinct_deliveries(firsts, ["receipt_handle", "message_id", "queue_id", "arrival_ts",
                                     "sent_ms"])
    return d.withColumn("latency_ms", epoch_ms("arrival_ts") - F.col("sent_ms"))


_DUCKDB_FIRST_LATENCY = f"""
SELECT *, (epoch_us(arrival_ts) // 1000) - sent_ms AS latency_ms FROM (
  SELECT receipt_handle, any_value(message_id) AS message_id, any_value(queue_id) AS queue_id,
         min(arrival_ts) AS arrival_ts,
         CASE WHEN regexp_matches(any_value(attributes)['SentTimestamp'], {_INT})
              THEN TRY_CAST(any_value(attributes)['SentTimestamp'] AS BIGINT) END AS sent_ms,
         any_value(attributes)['ApproximateReceiveCount'] AS rc
  FROM queue_messages GROUP BY receipt_handle)
WHERE rc = '1' AND sent_ms IS NOT NULL
"""


def send_latency_per_queue(messages: DataFrame) -> DataFrame:
    """Per queue: exact count, min, max and mean send-to-landing latency."""
    return first_delivery_latency(messages).groupBy("queue_id").agg(
        F.count("*").alias("n"), F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("mean_ms"))


SEND_LATENCY_PER_QUEUE_SQL = f"""
SELECT queue_id, count(*) AS n, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       avg(latency_ms)::DOUBLE AS mean_ms
FROM ({_DUCKDB_FIRST_LATENCY}) GROUP BY queue_id
"""


def late_arrivals(messages: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """First deliveries that landed more than ``threshold_ms`` after being sent."""
    return (first_delivery_latency(messages).where(F.col("latency_ms") > threshold_ms)
            .select("receipt_handle", "message_id", "queue_id",
                    F.timestamp_millis("sent_ms").alias("sent_ts"), "arrival_ts", "latency_ms"))


LATE_ARRIVALS_SQL = f"""
SELECT receipt_handle, message_id, queue_id, make_timestamp_ms(sent_ms) AS sent_ts, arrival_ts, latency_ms
FROM ({_DUCKDB_FIRST_LATENCY}) WHERE latency_ms > 60000
"""


def latency_quantiles_per_queue(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per queue: exact ``n`` and approximate 50th, 90th and 99th latency
    percentiles. ``percentile_approx`` keeps a bounded quantile summary per
    task and merges them, with rank error about ``1 / accuracy``."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (first_delivery_latency(messages).groupBy("queue_id")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("queue_id", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def queue_lag_per_minute(messages: DataFrame) -> DataFrame:
    """Per queue and arrival minute: deliveries with a sent time, and their
    maximum and mean lag behind it. Redeliveries count."""
    d = distinct_deliveries(with_system_attributes(messages).where(F.col("sent_ms").isNotNull()),
                            ["receipt_handle", "queue_id", "arrival_ts", "sent_ms"])
    lag = epoch_ms("arrival_ts") - F.col("sent_ms")
    return (d.select("queue_id", window_start_ms("arrival_ts", MINUTE_MS).alias("minute_start"),
                     lag.alias("lag_ms"))
            .where(F.col("lag_ms").isNotNull())
            .groupBy("queue_id", "minute_start")
            .agg(F.count("*").alias("deliveries"), F.max("lag_ms").alias("max_lag_ms"),
                 F.avg("lag_ms").alias("mean_lag_ms")))


QUEUE_LAG_PER_MINUTE_SQL = f"""
SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start, count(*) AS deliveries,
       max(lag_ms) AS max_lag_ms, avg(lag_ms)::DOUBLE AS mean_lag_ms
FROM (
  SELECT receipt_handle, any_value(queue_id) AS queue_id, min(arrival_ts) AS arrival_ts,
    (epoch_us(min(arrival_ts)) // 1000) - CASE WHEN regexp_matches(any_value(attributes)['SentTimestamp'], {_INT})
         THEN TRY_CAST(any_value(attributes)['SentTimestamp'] AS BIGINT) END AS lag_ms
  FROM queue_messages GROUP BY receipt_handle)
WHERE lag_ms IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_bodies_per_minute(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per queue and arrival minute: approximate distinct bodies.

    HyperLogLog++ sketches (``approx_count_distinct``) are built per task
    and merged, so memory per group is fixed whatever the traffic; with
    ``rsd`` 0.01 the estimate is exact for small counts and well within 5%.
    """
    return (messages.groupBy("queue_id", window_start_ms("arrival_ts", MINUTE_MS).alias("minute_start"))
            .agg(F.approx_count_distinct("body", rsd).alias("distinct_bodies")))


APPROX_DISTINCT_BODIES_PER_MINUTE_SQL = """
SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start,
       count(DISTINCT body) AS distinct_bodies
FROM queue_messages GROUP BY 1, 2
"""
