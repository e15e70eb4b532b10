"""Delete (acknowledgement) audits over the ack log.

Each ack log row is one delete request carrying 1 to 10 entries; an entry
names a receipt handle and reports ``ok`` or ``failed``. A handle is
*deleted* once some entry naming it reports ``ok``. Handles compare
exactly. All joins are equi-joins on the handle; both sides are first
reduced to one row per handle by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions.envelope import is_one_json_object
from msgtally.functions.jsontext import last_member_counts
from msgtally.functions.rows import where_once
from msgtally.operators.deliveries import distinct_deliveries


def ack_entries(ack_log: DataFrame) -> DataFrame:
    """One row per entry: ``ack_id``, ``queue_id``, ``requested_at`` and the
    entry's ``receipt_handle``, ``message_id``, ``status``, ``error_code``."""
    return ack_log.select("ack_id", "queue_id", "requested_at",
                          F.explode("entries").alias("e")).select(
        "ack_id", "queue_id", "requested_at", "e.receipt_handle", "e.message_id",
        "e.status", "e.error_code")


_DUCKDB_ENTRIES = """
SELECT ack_id, queue_id, requested_at, e.receipt_handle AS receipt_handle, e.message_id AS message_id,
       e.status AS status, e.error_code AS error_code
FROM (SELECT ack_id, queue_id, requested_at, unnest(entries) AS e FROM ack_log)
"""


def ack_outcome_summary(ack_log: DataFrame) -> DataFrame:
    """Per queue, status and error code: entries and distinct requests."""
    return (ack_entries(ack_log).groupBy("queue_id", "status", "error_code")
            .agg(F.count("*").alias("entries"), F.count_distinct("ack_id").alias("requests")))


ACK_OUTCOME_SUMMARY_SQL = f"""
SELECT queue_id, status, error_code, count(*) AS entries, count(DISTINCT ack_id) AS requests
FROM ({_DUCKDB_ENTRIES}) GROUP BY 1, 2, 3
"""


def ok_deletes(ack_log: DataFrame) -> DataFrame:
    """Per deleted handle: ``ok_deletes``, first and last ok request time,
    and ``queue_id`` of its earliest ok request (ties by smaller ack id)."""
    # An entry without a handle names no delivery.
    ok = ack_entries(ack_log).where((F.col("status") == "ok") & F.col("receipt_handle").isNotNull())
    return ok.groupBy("receipt_handle").agg(
        F.count("*").alias("ok_deletes"),
        F.min("requested_at").alias("first_ok_at"),
        F.max("requested_at").alias("last_ok_at"),
        F.min_by("queue_id", F.struct("requested_at", "ack_id")).alias("queue_id"))


def deleted_twice(ack_log: DataFrame) -> DataFrame:
    """Handles deleted successfully more than once."""
    return (ok_deletes(ack_log).where(F.col("ok_deletes") >= 2)
            .select("receipt_handle", "ok_deletes", "first_ok_at", "last_ok_at"))


DELETED_TWICE_SQL = f"""
SELECT receipt_handle, count(*) AS ok_deletes, min(requested_at) AS first_ok_at,
       max(requested_at) AS last_ok_at
FROM ({_DUCKDB_ENTRIES}) WHERE status = 'ok' AND receipt_handle IS NOT NULL
GROUP BY receipt_handle HAVING count(*) >= 2
"""


def landed_handles(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Every handle that reached a landing table: message handles plus the
    ``receiptHandle`` of each envelope that is a JSON object with a string
    handle (whether or not the rest of the envelope is valid)."""
    v = F.try_parse_json("value")
    handle = F.when(
        F.schema_of_variant(F.variant_get(v, "$.receiptHandle", "variant")) == "STRING",
        F.variant_get(v, "$.receiptHandle", "string"))
    with last_member_counts(envelopes.sparkSession):
        handles = envelopes.select(
            F.when(is_one_json_object(F.col("value")), handle).alias("receipt_handle"))
    from_env = where_once(handles, F.col("receipt_handle").isNotNull(), ["receipt_handle"])
    return messages.select("receipt_handle").unionByName(from_env)


def deleted_but_not_landed(ack_log: DataFrame, messages: DataFrame,
                           envelopes: DataFrame) -> DataFrame:
    """Handles deleted from the queue that never reached any landing table.

    The landed handles are deduplicated first: copies collapse in the
    map-side partial aggregate, and its exchange on the handle is the one
    the anti-join uses, so no hot group of copies lands in one task.
    """
    deleted = ok_deletes(ack_log)
    landed = landed_handles(messages, envelopes).distinct()
    return (deleted.join(landed, "receipt_handle", "left_anti")
            .select("receipt_handle", "queue_id", "first_ok_at"))


DELETED_BUT_NOT_LANDED_SQL = f"""
SELECT o.receipt_handle, o.queue_id, o.first_ok_at
FROM (SELECT receipt_handle, arg_min(queue_id, (requested_at, ack_id)) AS queue_id,
             min(requested_at) AS first_ok_at
      FROM ({_DUCKDB_ENTRIES}) WHERE status = 'ok' AND receipt_handle IS NOT NULL
      GROUP BY receipt_handle) o
WHERE o.receipt_handle NOT IN (
  SELECT receipt_handle FROM queue_messages
  UNION ALL
  SELECT json_extract_string(value, '$.receiptHandle') FROM queue_envelopes
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.receiptHandle') = 'VARCHAR')
"""


def landed_but_not_deleted(messages: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Landed deliveries with no successful delete, with their failed deletes."""
    d = distinct_deliveries(messages, ["receipt_handle", "message_id", "queue_id", "arrival_ts"])
    per_handle = ack_entries(ack_log).groupBy("receipt_handle").agg(
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_if(F.col("status") == "failed").alias("_failed"))
    return (d.join(per_handle, "receipt_handle", "left")
            .where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("receipt_handle", "message_id", "queue_id", "arrival_ts",
                    F.coalesce(F.col("_failed"), F.lit(0)).alias("failed_deletes")))


LANDED_BUT_NOT_DELETED_SQL = f"""
SELECT d.receipt_handle, d.message_id, d.queue_id, d.arrival_ts, coalesce(a.failed, 0) AS failed_deletes
FROM (SELECT receipt_handle, any_value(message_id) AS message_id, any_value(queue_id) AS queue_id,
             min(arrival_ts) AS arrival_ts FROM queue_messages GROUP BY receipt_handle) d
LEFT JOIN (SELECT receipt_handle, count(*) FILTER (WHERE status = 'ok') AS ok,
                  count(*) FILTER (WHERE status = 'failed') AS failed
           FROM ({_DUCKDB_ENTRIES}) GROUP BY receipt_handle) a ON a.receipt_handle = d.receipt_handle
WHERE coalesce(a.ok, 0) = 0
"""


def ack_latency_per_queue(messages: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Per queue: deleted deliveries and how long they waited for their first
    successful delete (max and mean, in milliseconds)."""
    d = distinct_deliveries(messages, ["receipt_handle", "queue_id", "arrival_ts"])
    first_ok = ok_deletes(ack_log).select("receipt_handle", "first_ok_at")
    # The interval between two microsecond timestamps, floored to milliseconds.
    wait = F.floor((F.unix_micros("first_ok_at") - F.unix_micros("arrival_ts")) / F.lit(1000))
    return (d.join(first_ok, "receipt_handle").select("queue_id", wait.alias("wait_ms"))
            .groupBy("queue_id").agg(F.count("*").alias("deleted"),
                                     F.max("wait_ms").alias("max_wait_ms"),
                                     F.avg("wait_ms").alias("mean_wait_ms")))


ACK_LATENCY_PER_QUEUE_SQL = f"""
SELECT queue_id, count(*) AS deleted, max(wait_ms) AS max_wait_ms, avg(wait_ms)::DOUBLE AS mean_wait_ms
FROM (
  SELECT d.queue_id, floor((epoch_us(a.first_ok) - epoch_us(d.arrival_ts)) / 1000.0)::BIGINT AS wait_ms
  FROM (SELECT receipt_handle, any_value(queue_id) AS queue_id, min(arrival_ts) AS arrival_ts
        FROM queue_messages GROUP BY receipt_handle) d
  JOIN (SELECT receipt_handle, min(requested_at) AS first_ok FROM ({_DUCKDB_ENTRIES})
        WHERE status = 'ok' GROUP BY receipt_handle) a ON a.receipt_handle = d.receipt_handle)
GROUP BY queue_id
"""


def delivery_ack_state(messages: DataFrame, ack_log: DataFrame) -> DataFrame:
    """One state per landed delivery: ``deleted`` when any entry naming it is
    ok, ``failed`` when entries exist but none is ok, else ``pending``; with
    the time of its latest request."""
    d = distinct_deliveries(messages, ["receipt_handle", "message_id", "queue_id"])
    per_handle = ack_entries(ack_log).groupBy("receipt_handle").agg(
        F.max(F.coalesce(F.col("status") == "ok", F.lit(False))).alias("_any_ok"),
        F.max("requested_at").alias("last_request_at"))
    state = (F.when(F.col("_any_ok"), F.lit("deleted"))
             .when(F.col("_any_ok").isNotNull(), F.lit("failed"))
             .otherwise(F.lit("pending")))
    return (d.join(per_handle, "receipt_handle", "left")
            .select("receipt_handle", "message_id", "queue_id", state.alias("state"),
                    "last_request_at"))


ACK_STATUS_MERGE_SQL = f"""
SELECT d.receipt_handle, d.message_id, d.queue_id,
       CASE WHEN a.any_ok THEN 'deleted' WHEN a.any_ok IS NOT NULL THEN 'failed' ELSE 'pending' END AS state,
       a.last_request_at
FROM (SELECT receipt_handle, any_value(message_id) AS message_id, any_value(queue_id) AS queue_id
      FROM queue_messages GROUP BY receipt_handle) d
LEFT JOIN (SELECT receipt_handle, bool_or(coalesce(status = 'ok', false)) AS any_ok,
                  max(requested_at) AS last_request_at
           FROM ({_DUCKDB_ENTRIES}) GROUP BY receipt_handle) a ON a.receipt_handle = d.receipt_handle
"""


def ack_backlog_per_minute(messages: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Per queue and minute: deliveries landed, deliveries first deleted,
    and the backlog of landed deliveries not yet deleted at the minute's end.

    Landings count in the minute of a delivery's arrival, deletes in the
    minute of its first successful delete; only deliveries that landed
    count. The running sums are windows per queue over its minutes, so a
    window partition holds one row per minute of one queue.
    """
    from pyspark.sql import Window

    from msgtally.functions.timefns import MINUTE_MS, window_start_ms

    d = distinct_deliveries(messages, ["receipt_handle", "queue_id", "arrival_ts"])
    first_ok = ok_deletes(ack_log).select("receipt_handle", "first_ok_at")
    landed = (d.groupBy("queue_id", window_start_ms("arrival_ts", MINUTE_MS).alias("minute_start"))
              .agg(F.count("*").alias("landed")))
    deleted = (d.join(first_ok, "receipt_handle")
               .groupBy("queue_id", window_start_ms("first_ok_at", MINUTE_MS).alias("minute_start"))
               .agg(F.count("*").alias("deleted")))
    per_minute = (landed.join(deleted, ["queue_id", "minute_start"], "full")
                  .select("queue_id", "minute_start",
                          F.coalesce("landed", F.lit(0)).alias("landed"),
                          F.coalesce("deleted", F.lit(0)).alias("deleted")))
    w = (Window.partitionBy("queue_id").orderBy("minute_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_minute.select("queue_id", "minute_start", "landed", "deleted",
                             (F.sum("landed").over(w) - F.sum("deleted").over(w)).alias("backlog"))


ACK_BACKLOG_PER_MINUTE_SQL = f"""
WITH d AS (
  SELECT receipt_handle, any_value(queue_id) AS queue_id, min(arrival_ts) AS arrival_ts
  FROM queue_messages GROUP BY receipt_handle),
ok AS (
  SELECT receipt_handle, min(requested_at) AS first_ok_at FROM ({_DUCKDB_ENTRIES})
  WHERE status = 'ok' AND receipt_handle IS NOT NULL GROUP BY receipt_handle),
landed AS (
  SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start, count(*) AS landed
  FROM d GROUP BY 1, 2),
deleted AS (
  SELECT d.queue_id, (epoch_us(ok.first_ok_at) // 1000) // 60000 * 60000 AS minute_start, count(*) AS deleted
  FROM d JOIN ok ON ok.receipt_handle = d.receipt_handle GROUP BY 1, 2),
per_minute AS (
  SELECT coalesce(l.queue_id, x.queue_id) AS queue_id, coalesce(l.minute_start, x.minute_start) AS minute_start,
         coalesce(l.landed, 0) AS landed, coalesce(x.deleted, 0) AS deleted
  FROM landed l FULL OUTER JOIN deleted x ON l.queue_id = x.queue_id AND l.minute_start = x.minute_start)
SELECT queue_id, minute_start, landed, deleted,
       (sum(landed) OVER w - sum(deleted) OVER w)::BIGINT AS backlog
FROM per_minute
WINDOW w AS (PARTITION BY queue_id ORDER BY minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
