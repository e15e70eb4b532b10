"""Questions about what had happened in a queue at a moment in time.

A queue's whole history never goes through one task. It is cut into minutes:
a window looks back within the minute, and what earlier minutes leave behind
is one row for each queue and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from msgtally.operators.acks import ack_entries
from msgtally.operators.deliveries import distinct_deliveries


def _within_minute(order: str) -> WindowSpec:
    """A minute of a queue up to a moment; a range takes in everything of the same moment."""
    return Window.partitionBy("queue_id", "minute").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier_minutes() -> WindowSpec:
    return Window.partitionBy("queue_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)


def _minute(at: str) -> Column:
    return F.date_trunc("minute", at).alias("minute")


def last_delete_before_delivery(messages: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Each delivery with its queue's latest delete request up to its arrival, successful or not, and the time since.

    Long times show when consumers had stopped deleting.
    """
    request = F.struct(F.col("requested_at").alias("at"), F.col("ack_id").alias("id"))
    requests = ack_log.select("queue_id", _minute("requested_at"), F.col("requested_at").alias("moment"), request.alias("request"))
    deliveries = distinct_deliveries(messages, ["receipt_handle", "queue_id", "arrival_ts"]).select(
        "queue_id", _minute("arrival_ts"), F.col("arrival_ts").alias("moment"), "receipt_handle")
    both = deliveries.unionByName(requests, allowMissingColumns=True)
    within = both.withColumn("within", F.max("request").over(_within_minute("moment"))).where("receipt_handle IS NOT NULL")
    minutes = both.groupBy("queue_id", "minute").agg(F.max("request").alias("latest"))
    earlier = minutes.select("queue_id", "minute", F.max("latest").over(_earlier_minutes()).alias("earlier"))
    last = F.coalesce("within", "earlier")
    found = within.join(earlier, [within.queue_id.eqNullSafe(earlier.queue_id), within.minute == earlier.minute]).select(
        "receipt_handle", within.queue_id, F.col("moment").alias("arrival_ts"), last.id.alias("last_ack_id"),
        last.at.alias("last_requested_at"))
    return found.withColumn("idle_ms", F.expr("(unix_micros(arrival_ts) - unix_micros(last_requested_at)) DIV 1000"))


LAST_DELETE_BEFORE_DELIVERY_SQL = """
SELECT receipt_handle, m.queue_id, arrival_ts, last_ack_id, requested_at AS last_requested_at,
       (epoch_us(arrival_ts) - epoch_us(requested_at)) // 1000 AS idle_ms
FROM (SELECT DISTINCT receipt_handle, queue_id, arrival_ts FROM queue_messages) m
ASOF LEFT JOIN (SELECT queue_id, requested_at, max(ack_id) AS last_ack_id FROM ack_log GROUP BY 1, 2) a
  ON m.queue_id = a.queue_id AND m.arrival_ts >= a.requested_at
"""


def peak_in_flight_per_queue(messages: DataFrame, ack_log: DataFrame, queues: DataFrame) -> DataFrame:
    """The most messages of a queue that were received and neither deleted nor timed out, and when that was first so.

    A queue hands out no more messages once a limit of these is reached.
    """
    deleted = (ack_entries(ack_log).where("status = 'ok'").groupBy("receipt_handle")
               .agg(F.min("requested_at").alias("deleted_at")))
    # One row per configured queue.
    timeouts = F.broadcast(queues.select("queue_id", "visibility_timeout_s"))
    ends = F.least("deleted_at", F.expr("arrival_ts + make_interval(0, 0, 0, 0, 0, 0, visibility_timeout_s)"))
    stays = (distinct_deliveries(messages, ["receipt_handle", "queue_id", "arrival_ts"]).join(timeouts, "queue_id")
             .join(deleted, "receipt_handle", "left").select("queue_id", "arrival_ts", ends.alias("ends")).where("ends > arrival_ts"))
    changes = stays.select("queue_id", F.explode(F.array(
        F.struct(F.col("arrival_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("queue_id", _minute("c.at"), F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(_within_minute("at"))
    # Of a minute, only its highest moment can be the peak.
    height = F.struct(F.col("running").alias("n"), (-F.unix_micros("at")).alias("earliest"))
    minutes = (moments.withColumn("running", running).groupBy("queue_id", "minute")
               .agg(F.max(height).alias("top"), F.sum("change").alias("change"))
               .withColumn("before", F.coalesce(F.sum("change").over(_earlier_minutes()), F.lit(0))))
    peak = F.max(F.struct((F.col("before") + F.col("top.n")).alias("n"), F.col("top.earliest").alias("earliest")))
    return minutes.groupBy("queue_id").agg(peak.alias("peak")).select(
        "queue_id", F.col("peak.n").alias("peak"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))


PEAK_IN_FLIGHT_PER_QUEUE_SQL = """
WITH deleted AS (
  SELECT e.receipt_handle, min(requested_at) AS deleted_at
  FROM (SELECT requested_at, unnest(entries) AS e FROM ack_log) WHERE e.status = 'ok' GROUP BY 1),
stays AS (
  SELECT m.queue_id, arrival_ts, least(deleted_at, arrival_ts + to_seconds(visibility_timeout_s)) AS ends
  FROM (SELECT DISTINCT receipt_handle, queue_id, arrival_ts FROM queue_messages) m
  JOIN queues USING (queue_id) LEFT JOIN deleted USING (receipt_handle)),
changes AS (
  SELECT queue_id, arrival_ts AS moment, 1 AS change FROM stays WHERE ends > arrival_ts
  UNION ALL SELECT queue_id, ends, -1 FROM stays WHERE ends > arrival_ts),
heights AS (
  SELECT queue_id, moment, sum(sum(change)) OVER (PARTITION BY queue_id ORDER BY moment) AS n FROM changes GROUP BY 1, 2)
SELECT queue_id, CAST(max(n) AS BIGINT) AS peak, min(moment) FILTER (n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY queue_id) AS top FROM heights) GROUP BY 1
"""
