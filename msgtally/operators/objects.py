"""Storage notifications and their bridge to the queue.

Object-store notifications arrive at least once: rows with the same
``notification_id`` are copies. Each is meant to become one queue
message, and every send attempt is in the publish log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions.text import url_decode_key
from msgtally.functions.timefns import utc_hour_start


def distinct_notifications(object_events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per notification id with ``columns`` (copies are equal)."""
    rest = [c for c in columns if c != "notification_id"]
    return (object_events.select("notification_id", *rest).groupBy("notification_id")
            .agg(*[F.any_value(c).alias(c) for c in rest]).select(*columns))


def duplicate_object_notifications(object_events: DataFrame) -> DataFrame:
    """Notifications delivered to the bridge more than once, with copies."""
    return (object_events.groupBy("notification_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_OBJECT_NOTIFICATIONS_SQL = """
SELECT notification_id, count(*) AS copies FROM object_events GROUP BY 1 HAVING count(*) >= 2
"""


def duplicate_publishes(publish_log: DataFrame) -> DataFrame:
    """Notifications sent successfully more than once."""
    return (publish_log.where(F.col("message_id").isNotNull()).groupBy("notification_id")
            .agg(F.count("*").alias("sends"), F.min("attempted_at").alias("first_sent_at"),
                 F.max("attempted_at").alias("last_sent_at"))
            .where(F.col("sends") >= 2))


DUPLICATE_PUBLISHES_SQL = """
SELECT notification_id, count(*) AS sends, min(attempted_at) AS first_sent_at,
       max(attempted_at) AS last_sent_at
FROM publish_log WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def unpublished_object_events(object_events: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Notifications that never became a queue message, with the number of
    failed attempts made for them."""
    notes = distinct_notifications(object_events,
                                   ["notification_id", "bucket", "object_key", "event_time"])
    attempts = publish_log.groupBy("notification_id").agg(
        F.count_if(F.col("message_id").isNotNull()).alias("_sent"),
        F.count_if(F.col("message_id").isNull()).alias("_failed"))
    return (notes.join(attempts, "notification_id", "left")
            .where(F.coalesce(F.col("_sent"), F.lit(0)) == 0)
            .select("notification_id", "bucket", "object_key", "event_time",
                    F.coalesce(F.col("_failed"), F.lit(0)).alias("failed_attempts")))


UNPUBLISHED_OBJECT_EVENTS_SQL = """
SELECT o.notification_id, o.bucket, o.object_key, o.event_time, coalesce(p.failed, 0) AS failed_attempts
FROM (SELECT DISTINCT notification_id, bucket, object_key, event_time FROM object_events) o
LEFT JOIN (SELECT notification_id, count(message_id) AS sent, count(*) - count(message_id) AS failed
           FROM publish_log GROUP BY 1) p ON p.notification_id = o.notification_id
WHERE coalesce(p.sent, 0) = 0
"""


def object_events_per_bucket_hour(object_events: DataFrame) -> DataFrame:
    """Per bucket, UTC hour and event category (the event name before its
    first ':'): distinct events and bytes created (null sizes as 0)."""
    notes = distinct_notifications(object_events, ["notification_id", "bucket", "event_time",
                                                   "event_name", "object_size"])
    return (notes.groupBy("bucket", utc_hour_start("event_time").alias("hour_start"),
                          F.substring_index("event_name", ":", 1).alias("category"))
            .agg(F.count("*").alias("events"),
                 F.sum(F.coalesce(F.col("object_size"), F.lit(0))).alias("bytes")))


OBJECT_EVENTS_PER_BUCKET_HOUR_SQL = """
SELECT bucket, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       split_part(event_name, ':', 1) AS category, count(*) AS events,
       sum(coalesce(object_size, 0))::BIGINT AS bytes
FROM (SELECT DISTINCT notification_id, bucket, event_time, event_name, object_size FROM object_events)
GROUP BY 1, 2, 3
"""


def sequencer_order(sequencer: str = "sequencer", event_time: str = "event_time",
                    notification_id: str = "notification_id"):
    """Sort key of an event for a key: sequencer as an unsigned hex number
    (length of its significant digits, then the digits), then event time,
    then notification id."""
    digits = F.upper(F.ltrim(F.col(sequencer), F.lit("0")))
    return F.struct(F.length(digits).alias("len"), digits.alias("hex"),
                    F.col(event_time).alias("t"), F.col(notification_id).alias("id"))


def latest_object_state(object_events: DataFrame) -> DataFrame:
    """Current state per bucket and object key: the event with the newest
    sequencer wins; ``exists`` when it is a creation."""
    latest = (object_events.groupBy("bucket", "object_key")
              .agg(F.max_by(F.struct("event_name", "object_size", "etag", "event_time", "sequencer"),
                            sequencer_order()).alias("e")))
    return latest.select("bucket", "object_key",
                         F.col("e.event_name").startswith("ObjectCreated").alias("exists"),
                         "e.object_size", "e.etag", "e.event_time", "e.sequencer")


LATEST_OBJECT_STATE_SQL = """
SELECT bucket, object_key, starts_with(event_name, 'ObjectCreated') AS "exists", object_size, etag,
       event_time, sequencer
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY
        length(ltrim(upper(sequencer), '0')) DESC, ltrim(upper(sequencer), '0') DESC,
        event_time DESC, notification_id DESC) AS rn
      FROM object_events) WHERE rn = 1
"""


def decoded_object_keys(object_events: DataFrame) -> DataFrame:
    """Each notification's object key decoded from its URL encoding."""
    notes = distinct_notifications(object_events, ["notification_id", "bucket", "object_key"])
    return notes.select("notification_id", "bucket", "object_key",
                        url_decode_key("object_key").alias("decoded_key"))
