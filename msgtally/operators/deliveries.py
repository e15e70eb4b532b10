"""Deliveries, redeliveries and first deliveries of queue messages.

A *delivery* is one receipt handle: the queue hands out a new handle each
time it delivers a message, and rows with the same handle are copies
written by a retried landing. A message's *first delivery* is its
delivery with the least ``arrival_ts``, ties by ``receipt_handle``.

Everything here is built from hash aggregates keyed by handle or by
message id. Copies and hot messages collapse in the map-side partial
aggregate before any shuffle, and joins back to the deliveries are
equi-joins that adaptive execution can split when one message is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgtally.functions.rows import where_once
from msgtally.functions.timefns import BATCH_MS, MINUTE_MS, window_start_ms
from msgtally.functions.tokens import explode_tokens
from msgtally.sources.tables import MESSAGE_COLUMNS

def _first_order():
    return F.struct("arrival_ts", "receipt_handle")


def distinct_deliveries(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One row per receipt handle with ``columns`` of that delivery.

    ``arrival_ts`` is the least of the copies. Copies are equal, so every
    other column that can be a grouping key is one: the aggregate then only
    keeps a fixed-width minimum and stays a hash aggregate. Map columns,
    which cannot be keys, are taken from any copy.
    """
    types = dict(messages.select(*columns).dtypes)
    keys = [c for c in columns if c != "arrival_ts" and not types[c].startswith("map")]
    aggs = [F.any_value(c).alias(c) for c in columns if types[c].startswith("map")]
    if "arrival_ts" in columns:
        aggs.append(F.min("arrival_ts").alias("arrival_ts"))
    if not aggs:
        return messages.select(*columns).distinct()
    return messages.select(*columns).groupBy(*keys).agg(*aggs).select(*columns)


def first_deliveries(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message id: its first delivery, with ``columns``.

    ``min_by`` over ``(arrival_ts, receipt_handle)`` is an aggregate, so a
    message delivered many times is reduced map-side instead of being
    sorted whole in one task as a ranking window would.
    """
    columns = list(columns or MESSAGE_COLUMNS)
    rest = [c for c in columns if c != "message_id"]
    picked = (messages.select(*set(columns) | {"message_id", "arrival_ts", "receipt_handle"})
              .groupBy("message_id")
              .agg(F.min_by(F.struct(*rest), _first_order()).alias("_first")))
    return picked.select(*[F.col("message_id") if c == "message_id" else F.col("_first." + c)
                           for c in columns])


def dedup_redeliveries(messages: DataFrame) -> DataFrame:
    """Each message's first delivery, every column copied from that row."""
    return first_deliveries(messages, MESSAGE_COLUMNS)


DEDUP_REDELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_ts, receipt_handle) AS rn
  FROM queue_messages) WHERE rn = 1
"""

_DUCKDB_DELIVERIES = """
SELECT receipt_handle, any_value(message_id) AS message_id, any_value(queue_id) AS queue_id,
       min(arrival_ts) AS arrival_ts
FROM queue_messages GROUP BY receipt_handle
"""


def message_delivery_stats(messages: DataFrame) -> DataFrame:
    """Per message id: ``deliveries`` (distinct handles), ``queue_id`` of the
    earliest delivery, ``first_arrival`` and ``last_arrival``."""
    d = distinct_deliveries(messages, ["receipt_handle", "message_id", "queue_id", "arrival_ts"])
    return d.groupBy("message_id").agg(
        F.min_by("queue_id", _first_order()).alias("queue_id"),
        F.count("*").alias("deliveries"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))


_DUCKDB_MESSAGE_STATS = f"""
SELECT message_id, arg_min(queue_id, (arrival_ts, receipt_handle)) AS queue_id,
       count(*) AS deliveries, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ({_DUCKDB_DELIVERIES}) GROUP BY message_id
"""


def redelivery_summary(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with first and last arrival."""
    return (message_delivery_stats(messages).where(F.col("deliveries") >= 2)
            .select("message_id", "queue_id", "deliveries", "first_arrival", "last_arrival"))


REDELIVERY_SUMMARY_SQL = f"""
SELECT message_id, queue_id, deliveries, first_arrival, last_arrival
FROM ({_DUCKDB_MESSAGE_STATS}) WHERE deliveries >= 2
"""


def receive_count_histogram(messages: DataFrame) -> DataFrame:
    """Per queue: how many messages were delivered once, twice, and so on."""
    return (message_delivery_stats(messages).groupBy("queue_id", "deliveries")
            .agg(F.count("*").alias("messages")))


RECEIVE_COUNT_HISTOGRAM_SQL = f"""
SELECT queue_id, deliveries, count(*) AS messages FROM ({_DUCKDB_MESSAGE_STATS}) GROUP BY 1, 2
"""


def dead_letter_candidates(messages: DataFrame, queues: DataFrame) -> DataFrame:
    """Messages delivered more often than their queue's ``max_receive_count``.

    ``queues`` is the queue configuration, one row per queue; the join is
    left to the planner, which broadcasts it after checking its size.
    """
    stats = message_delivery_stats(messages)
    limits = queues.select("queue_id", "max_receive_count").where(
        F.col("max_receive_count").isNotNull())
    return (stats.join(limits, "queue_id")
            .where(F.col("deliveries") > F.col("max_receive_count"))
            .select("message_id", "queue_id", "deliveries", "max_receive_count",
                    F.col("last_arrival")))


DEAD_LETTER_CANDIDATES_SQL = f"""
SELECT s.message_id, s.queue_id, s.deliveries, q.max_receive_count, s.last_arrival
FROM ({_DUCKDB_MESSAGE_STATS}) s JOIN queues q ON s.queue_id = q.queue_id
WHERE q.max_receive_count IS NOT NULL AND s.deliveries > q.max_receive_count
"""


def redelivery_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Per queue and arrival minute: deliveries, and how many of them were
    redeliveries (their message had a delivery with an earlier arrival)."""
    d = distinct_deliveries(messages, ["receipt_handle", "message_id", "queue_id", "arrival_ts"])
    first = d.groupBy("message_id").agg(F.min("arrival_ts").alias("_first"))
    return (d.join(first, "message_id")
            .groupBy("queue_id", window_start_ms("arrival_ts", MINUTE_MS).alias("minute_start"))
            .agg(F.count("*").alias("deliveries"),
                 F.count_if(F.col("arrival_ts") > F.col("_first")).alias("redeliveries")))


REDELIVERY_RATE_PER_MINUTE_SQL = f"""
SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start,
       count(*) AS deliveries, count(*) FILTER (WHERE arrival_ts > first_ts) AS redeliveries
FROM (SELECT d.*, min(arrival_ts) OVER (PARTITION BY message_id) AS first_ts
      FROM ({_DUCKDB_DELIVERIES}) d)
GROUP BY 1, 2
"""


def deduped_body_counts(messages: DataFrame) -> DataFrame:
    """``(body, n)``: messages whose first delivery has each body."""
    return (first_deliveries(messages, ["message_id", "body"])
            .groupBy("body").agg(F.count("*").alias("n")))


_DUCKDB_FIRST = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_ts, receipt_handle) AS rn
  FROM queue_messages) WHERE rn = 1
"""

DEDUPED_BODY_COUNTS_SQL = f"SELECT body, count(*) AS n FROM ({_DUCKDB_FIRST}) GROUP BY body"


def deduped_token_counts_per_window(messages: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, token, n)`` over first deliveries only."""
    first = first_deliveries(messages, ["message_id", "arrival_ts", "body"])
    rows = first.select(window_start_ms("arrival_ts", size_ms).alias("window_start"), "body")
    return (explode_tokens(rows, keep=["window_start"])
            .groupBy("window_start", "token").agg(F.count("*").alias("n")))


def _duckdb_tokens_per_window(source: str) -> str:
    from msgtally.operators.counts import DUCKDB_TOKENS
    return f"""
SELECT (epoch_us(arrival_ts) // 1000) // 5000 * 5000 AS window_start, token, count(*) AS n
FROM (SELECT arrival_ts, unnest({DUCKDB_TOKENS}) AS token FROM ({source}))
GROUP BY 1, 2
"""


DEDUPED_TOKEN_COUNTS_PER_WINDOW_SQL = _duckdb_tokens_per_window(_DUCKDB_FIRST)


def queue_throughput_per_window(messages: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """Per queue and arrival window: rows, distinct deliveries, distinct
    messages and UTF-8 bytes of all bodies.

    Three chained aggregates, each combined map-side: rows and bytes per
    (window, message, handle), then per (window, message), then per window.
    A handle belongs to one message, so a window's distinct handles are the
    sum of its messages' distinct handles. Two ``count_distinct`` in one
    aggregate would instead expand every row three times before the shuffle.
    """
    keyed = messages.select("queue_id", window_start_ms("arrival_ts", size_ms).alias("window_start"),
                            "message_id", "receipt_handle", F.octet_length("body").alias("_bytes"))
    per_handle = keyed.groupBy("queue_id", "window_start", "message_id", "receipt_handle").agg(
        F.count("*").alias("_rows"), F.sum("_bytes").alias("_bytes"))
    per_message = per_handle.groupBy("queue_id", "window_start", "message_id").agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_handles"), F.sum("_bytes").alias("_bytes"))
    return per_message.groupBy("queue_id", "window_start").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_handles").cast("bigint").alias("deliveries"),
        F.count("*").alias("messages"),
        F.sum("_bytes").cast("bigint").alias("body_bytes"))


QUEUE_THROUGHPUT_PER_WINDOW_SQL = """
SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 5000 * 5000 AS window_start, count(*) AS rows,
       count(DISTINCT receipt_handle) AS deliveries, count(DISTINCT message_id) AS messages,
       sum(octet_length(encode(body)))::BIGINT AS body_bytes
FROM queue_messages GROUP BY 1, 2
"""


def md5_body_mismatches(messages: DataFrame) -> DataFrame:
    """Deliveries whose stored body checksum is missing or wrong.

    ``expected_md5`` is the lower-case hex MD5 of the body's UTF-8 bytes;
    the stored value is compared ignoring letter case.
    """
    expected = F.md5(F.col("body").cast("binary"))
    reason = (F.when(F.col("md5_of_body").isNull(), F.lit("missing"))
              .when(F.lower("md5_of_body") != F.col("expected_md5"), F.lit("mismatch")))
    # Copies are removed among the few flagged rows; no body is shuffled.
    checked = (messages.select("receipt_handle", "message_id", "md5_of_body", expected.alias("expected_md5"))
               .withColumn("reason", reason))
    return where_once(checked, F.col("reason").isNotNull(),
                      ["receipt_handle", "message_id", "md5_of_body", "expected_md5", "reason"]).distinct()


MD5_BODY_MISMATCHES_SQL = """
SELECT receipt_handle, message_id, md5_of_body, md5(body) AS expected_md5,
       CASE WHEN md5_of_body IS NULL THEN 'missing' ELSE 'mismatch' END AS reason
FROM (SELECT DISTINCT receipt_handle, message_id, md5_of_body, body FROM queue_messages)
WHERE md5_of_body IS NULL OR lower(md5_of_body) <> md5(body)
"""


def ack_on_receipt(messages: DataFrame) -> DataFrame:
    """Delete requests owed once messages are landed: every delivery once,
    whatever the poll size, redeliveries with their own handles."""
    return distinct_deliveries(messages, ["queue_id", "receipt_handle", "message_id"])


ACK_ON_RECEIPT_SQL = """
SELECT DISTINCT queue_id, receipt_handle, message_id FROM queue_messages
"""


def message_audit(messages: DataFrame) -> DataFrame:
    """Audit trail: each message's id, handle, checksum and body with one
    row per system attribute entry (one row with null name and value when
    the map is empty). Exact repeats stay repeated."""
    return messages.select("message_id", "receipt_handle", "md5_of_body", "body",
                           F.explode_outer("attributes").alias("attribute_name", "attribute_value"))


MESSAGE_AUDIT_SQL = """
SELECT message_id, receipt_handle, md5_of_body, body, e.key AS attribute_name, e.value AS attribute_value
FROM (SELECT *, unnest(CASE WHEN cardinality(attributes) = 0
                            THEN [NULL::STRUCT(key VARCHAR, value VARCHAR)]
                            ELSE map_entries(attributes) END) AS e
      FROM queue_messages)
"""



def poller_balance_per_minute(messages: DataFrame) -> DataFrame:
    """Per queue, arrival minute and poller: rows received, and that poller's
    share of the minute's rows. Shows whether polling work is spread evenly
    over the pollers of the ingest stream."""
    per = (messages.groupBy("queue_id", window_start_ms("arrival_ts", MINUTE_MS).alias("minute_start"),
                            "poller_id")
           .agg(F.count("*").alias("rows")))
    totals = per.groupBy("queue_id", "minute_start").agg(F.sum("rows").alias("_total"))
    return (per.join(totals, ["queue_id", "minute_start"])
            .select("queue_id", "minute_start", "poller_id", "rows",
                    (F.col("rows") / F.col("_total")).alias("share")))


POLLER_BALANCE_PER_MINUTE_SQL = """
SELECT queue_id, minute_start, poller_id, rows, rows / sum(rows) OVER (PARTITION BY queue_id, minute_start) AS share
FROM (SELECT queue_id, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start, poller_id,
             count(*) AS rows
      FROM queue_messages GROUP BY 1, 2, 3)
"""


def early_redeliveries(messages: DataFrame, queues: DataFrame) -> DataFrame:
    """Redeliveries that came back sooner after the message's previous
    delivery than the queue's visibility timeout allows: the message was
    handed out again while an earlier receiver could still be working on it.

    The previous delivery is found with a window per message over its
    distinct deliveries (copies collapse first), so each window partition
    holds one message's deliveries.
    """
    d = distinct_deliveries(messages, ["receipt_handle", "message_id", "queue_id", "arrival_ts"])
    w = Window.partitionBy("message_id").orderBy("arrival_ts", "receipt_handle")
    gaps = d.select("*", F.lag("arrival_ts").over(w).alias("previous_arrival"))
    gap_ms = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("previous_arrival")) / F.lit(1000))
    timeouts = queues.select("queue_id", "visibility_timeout_s")
    return (gaps.where(F.col("previous_arrival").isNotNull())
            .withColumn("gap_ms", gap_ms)
            .join(timeouts, "queue_id")
            .where(F.col("gap_ms") < F.col("visibility_timeout_s") * F.lit(1000))
            .select("receipt_handle", "message_id", "queue_id", "previous_arrival", "arrival_ts",
                    "gap_ms", "visibility_timeout_s"))


EARLY_REDELIVERIES_SQL = """
SELECT receipt_handle, message_id, d.queue_id, previous_arrival, arrival_ts, gap_ms, q.visibility_timeout_s
FROM (
  SELECT *, floor((epoch_us(arrival_ts) - epoch_us(previous_arrival)) / 1000.0)::BIGINT AS gap_ms
  FROM (SELECT *, lag(arrival_ts) OVER (PARTITION BY message_id ORDER BY arrival_ts, receipt_handle) AS previous_arrival
        FROM (SELECT receipt_handle, any_value(message_id) AS message_id, any_value(queue_id) AS queue_id,
                     min(arrival_ts) AS arrival_ts FROM queue_messages GROUP BY receipt_handle))
  WHERE previous_arrival IS NOT NULL) d
JOIN queues q ON q.queue_id = d.queue_id
WHERE gap_ms < q.visibility_timeout_s * 1000
"""
