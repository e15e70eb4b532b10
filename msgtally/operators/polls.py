"""Answers to receive requests: their messages, and what those announce.

A row is what one request got back from a queue: up to ten messages, none,
or an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgtally.functions.envelope import is_one_json_object
from msgtally.functions.jsontext import last_member_counts
from msgtally.functions.rows import where_once
from msgtally.functions.text import url_decode_key
from msgtally.operators.objects import distinct_notifications

_FIELDS = ["message_id", "receipt_handle", "body", "md5_of_body"]


def received_messages(polls: DataFrame) -> DataFrame:
    """One row per message of every answer, as often as it was received.

    Empty and failed answers give none, and neither do null elements.
    """
    return (polls.select("poll_id", "queue_id", "poller_id", "polled_at", F.explode("messages").alias("m"))
            .where(F.col("m").isNotNull())
            .select("poll_id", "queue_id", "poller_id", "polled_at", *[f"m.{f}" for f in _FIELDS]))


RECEIVED_MESSAGES_SQL = """
SELECT poll_id, queue_id, poller_id, polled_at, m.message_id, m.receipt_handle, m.body, m.md5_of_body
FROM (SELECT *, unnest(messages) AS m FROM queue_polls) WHERE m IS NOT NULL
"""


def notification_delivery_trace(object_events: DataFrame, publish_log: DataFrame, polls: DataFrame) -> DataFrame:
    """How far each storage notification came: not attempted, failed, sent or received.

    The log links notifications to message ids. Copies of a delivery are
    reduced to one row before the join.
    """
    notes = distinct_notifications(object_events, ["notification_id", "bucket", "object_key", "event_time"])
    attempts = publish_log.groupBy("notification_id").agg(
        F.count("message_id").alias("sends"),
        F.min(F.when(F.col("message_id").isNotNull(), F.col("attempted_at"))).alias("first_sent_at"))
    sends = publish_log.where(F.col("message_id").isNotNull()).select("notification_id", "message_id").distinct()
    handles = (received_messages(polls).where(F.col("receipt_handle").isNotNull())
               .groupBy("message_id", "receipt_handle").agg(F.min("polled_at").alias("received_at")))
    deliveries = (sends.join(handles, "message_id").groupBy("notification_id", "receipt_handle")
                  .agg(F.min("received_at").alias("received_at"))
                  .groupBy("notification_id")
                  .agg(F.count("*").alias("deliveries"), F.min("received_at").alias("first_received_at")))
    stage = (F.when(F.col("deliveries").isNotNull(), "received").when(F.col("sends") > 0, "sent")
             .when(F.col("sends") == 0, "failed").otherwise("not_attempted"))
    return (notes.join(attempts, "notification_id", "left").join(deliveries, "notification_id", "left")
            .select("notification_id", "bucket", "object_key", "event_time", stage.alias("stage"), "first_sent_at",
                    F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "first_received_at"))


NOTIFICATION_DELIVERY_TRACE_SQL = f"""
WITH attempts AS (
  SELECT notification_id, count(message_id) AS sends,
         min(attempted_at) FILTER (message_id IS NOT NULL) AS first_sent_at
  FROM publish_log GROUP BY 1),
received AS (
  SELECT notification_id, count(DISTINCT receipt_handle) AS deliveries, min(polled_at) AS first_received_at
  FROM ({RECEIVED_MESSAGES_SQL}) JOIN publish_log USING (message_id)
  WHERE receipt_handle IS NOT NULL GROUP BY 1)
SELECT o.notification_id, bucket, object_key, event_time,
       CASE WHEN deliveries > 0 THEN 'received' WHEN sends > 0 THEN 'sent'
            WHEN sends = 0 THEN 'failed' ELSE 'not_attempted' END AS stage,
       first_sent_at, coalesce(deliveries, 0) AS deliveries, first_received_at
FROM (SELECT DISTINCT notification_id, bucket, object_key, event_time FROM object_events) o
LEFT JOIN attempts a ON a.notification_id = o.notification_id
LEFT JOIN received r ON r.notification_id = o.notification_id
"""


def _member(event: str, path: str, json_type: str, sql_type: str) -> Column:
    """The member at ``path`` if it has that JSON type, else null."""
    found = F.schema_of_variant(F.try_variant_get(event, path, "variant")) == json_type
    return F.when(found, F.try_variant_get(event, path, sql_type))


def objects_to_load(polls: DataFrame) -> DataFrame:
    """Objects that the received notifications say exist, each once.

    The events with an object's greatest sequencer (a hexadecimal number of
    any length) decide; it is listed if they are all creations. Bodies and
    records of any other shape are skipped.
    """
    bodies = received_messages(polls).select("polled_at", "body")
    records = F.try_variant_get(F.try_parse_json("body"), "$.Records", "array<variant>")
    with last_member_counts(polls.sparkSession):
        listed = where_once(bodies, is_one_json_object(F.col("body")), ["polled_at", records.alias("records")])
    events = listed.select("polled_at", F.explode("records").alias("e"))
    read = events.select(
        "polled_at", F.struct(_member("e", "$.eventName", "STRING", "string").alias("name"),
                              _member("e", "$.s3.bucket.name", "STRING", "string").alias("bucket"),
                              _member("e", "$.s3.object.key", "STRING", "string").alias("key"),
                              _member("e", "$.s3.object.sequencer", "STRING", "string").alias("sequencer"),
                              _member("e", "$.s3.object.size", "BIGINT", "bigint").alias("size")).alias("e"))
    usable = (F.col("e.name").rlike("^Object(Created|Removed)") & F.col("e.bucket").isNotNull()
              & F.col("e.key").isNotNull() & F.col("e.sequencer").rlike(r"^[0-9A-Fa-f]+\z"))
    digits = F.upper(F.ltrim("e.sequencer", F.lit("0")))
    newest = (where_once(read, usable, [
        F.col("e.bucket").alias("bucket"), url_decode_key("e.key").alias("object_key"),
        F.struct(F.length(digits).alias("length"), digits.alias("digits")).alias("sequencer"),
        F.col("e.name").startswith("ObjectCreated").alias("created"), F.col("e.size").alias("object_size"),
        "polled_at"])
        .groupBy("bucket", "object_key", "sequencer")
        .agg(F.min("created").alias("created"), F.max("object_size").alias("object_size"),
             F.min("polled_at").alias("first_received_at"))
        .groupBy("bucket", "object_key")
        .agg(F.max_by(F.struct("created", "object_size", "first_received_at"), "sequencer").alias("newest")))
    return newest.where("newest.created").select("bucket", "object_key", "newest.object_size",
                                                 "newest.first_received_at")
