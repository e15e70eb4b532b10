"""Batch jobs: each reads the landed tables under a base folder and returns
its result DataFrame. One function per job, named for what it computes;
each takes ``(spark, base)`` so it can run against any copy of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgtally.operators import (acks, counts, deliveries, envelopes, files, latency, objects,
                                polls, sessions, sketches, timelines)
from msgtally.session import new_workspace
from msgtally.sinks.tables import append_table
from msgtally.sources.tables import read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "queue_messages")


def _envelopes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "queue_envelopes")


def _ack_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ack_log")


def _object_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "object_events")


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_files")


def _kept(rows: DataFrame, table: str | None, job: str) -> DataFrame:
    """Append ``rows`` to ``table``, by default a new one in the session's state folder; returns the table."""
    spark = rows.sparkSession
    table = table or new_workspace(spark, job)
    append_table(rows, table)
    return spark.read.schema(rows.schema).parquet(table)


# Counts over received messages.

def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(token, n)``: occurrences of each colon token over all bodies."""
    return counts.token_counts(_messages(spark, base))


def body_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(body, n)``: rows with each whole body; the empty body is a key."""
    return counts.body_counts(_messages(spark, base))


def token_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, token, n)`` per tumbling arrival window; every window counts on its
    own, so counts never carry over."""
    return counts.token_counts_per_window(_messages(spark, base))


def body_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, body, n)`` per tumbling arrival window."""
    return counts.body_counts_per_window(_messages(spark, base))


def sliding_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, token, n)`` over windows ``[s, s + size)`` with ``s`` a multiple of
    ``slide_ms``; a row counts in every window holding it."""
    return counts.sliding_token_counts(_messages(spark, base))


def sliding_body_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, body, n)`` over sliding windows, as above."""
    return counts.sliding_body_counts(_messages(spark, base))


def trending_tokens(spark: SparkSession, base: str) -> DataFrame:
    """``(minute_start, rank, token, n, baseline)``: per arrival minute, the tokens that rose
    most above their average over the ten minutes before."""
    return counts.trending_tokens(_messages(spark, base))


def top_bodies(spark: SparkSession, base: str) -> DataFrame:
    """``(rank, body, n)``: the ``k`` most frequent bodies, ties by body."""
    return counts.top_bodies(_messages(spark, base))


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, rank, token, n)``: the ``k`` most frequent tokens of each arrival
    batch, ties by token."""
    return counts.batch_preview(_messages(spark, base))


def running_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, token, total)``: occurrences of each token in all windows up to and
    including ``window_start``, for every window the token occurs in. The same rows a
    stateful update-mode stream emits."""
    return counts.running_token_totals(_messages(spark, base))


def body_tokens(spark: SparkSession, base: str) -> DataFrame:
    """``(receipt_handle, pos, token)``: one row per token occurrence."""
    return counts.body_tokens(_messages(spark, base))


def message_bodies(spark: SparkSession, base: str) -> DataFrame:
    """``(arrival_ts, body)``: the body stream every count reads."""
    return counts.message_bodies(_messages(spark, base))


def approx_heavy_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Body tokens that make up at least ``support`` of all tokens."""
    return sketches.approx_heavy_tokens(_messages(spark, base))


def configured_window_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts per queue in the window and slide its configuration sets."""
    return counts.configured_window_token_counts(_messages(spark, base), read_table(spark, base, "queues"))


# Deliveries and redeliveries.

def dedup_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Each message's first delivery, every column copied from that row."""
    return deliveries.dedup_redeliveries(_messages(spark, base))


def redelivery_summary(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once, with first and last arrival."""
    return deliveries.redelivery_summary(_messages(spark, base))


def redelivery_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and arrival minute: deliveries, and how many of them were redeliveries
    (their message had a delivery with an earlier arrival)."""
    return deliveries.redelivery_rate_per_minute(_messages(spark, base))


def receive_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: how many messages were delivered once, twice, and so on."""
    return deliveries.receive_count_histogram(_messages(spark, base))


def dead_letter_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more often than their queue's ``max_receive_count``."""
    return deliveries.dead_letter_candidates(_messages(spark, base),
                                             read_table(spark, base, "queues"))


def deduped_body_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(body, n)``: messages whose first delivery has each body."""
    return deliveries.deduped_body_counts(_messages(spark, base))


def deduped_token_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, token, n)`` over first deliveries only."""
    return deliveries.deduped_token_counts_per_window(_messages(spark, base))


def queue_throughput_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and arrival window: rows, distinct deliveries, distinct messages and UTF-8
    bytes of all bodies."""
    return deliveries.queue_throughput_per_window(_messages(spark, base))


def md5_body_mismatches(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Deliveries whose stored body checksum is missing or wrong, added to the
    table ``quarantine``; returns that table."""
    return _kept(deliveries.md5_body_mismatches(_messages(spark, base)), quarantine, "md5_body_mismatches")


def ack_on_receipt(spark: SparkSession, base: str) -> DataFrame:
    """Delete requests owed once messages are landed: every delivery once, whatever the poll
    size, redeliveries with their own handles."""
    return deliveries.ack_on_receipt(_messages(spark, base))


def sender_sessions(spark: SparkSession, base: str) -> DataFrame:
    """``(sender_id, session_start, session_end, deliveries)`` per session."""
    return sessions.sender_sessions(_messages(spark, base))


def poller_balance_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per queue, arrival minute and poller: rows received, and that poller's share of the
    minute's rows. Shows whether polling work is spread evenly over the pollers of the
    ingest stream."""
    return deliveries.poller_balance_per_minute(_messages(spark, base))


def early_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Redeliveries that came back sooner after the message's previous delivery than the
    queue's visibility timeout allows: the message was handed out again while an earlier
    receiver could still be working on it."""
    return deliveries.early_redeliveries(_messages(spark, base), read_table(spark, base, "queues"))


# Attributes and latency.

def message_attribute_columns(spark: SparkSession, base: str) -> DataFrame:
    """Typed columns of each row's system attributes (keys are case-sensitive)."""
    return latency.message_attribute_columns(_messages(spark, base))


def send_latency_per_queue(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: exact count, min, max and mean send-to-landing latency."""
    return latency.send_latency_per_queue(_messages(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """First deliveries that landed more than ``threshold_ms`` after being sent."""
    return latency.late_arrivals(_messages(spark, base))


def latency_quantiles_per_queue(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: exact ``n`` and approximate 50th, 90th and 99th latency percentiles.
    ``percentile_approx`` keeps a bounded quantile summary per task and merges them, with
    rank error about ``1 / accuracy``."""
    return latency.latency_quantiles_per_queue(_messages(spark, base))


def queue_lag_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and arrival minute: deliveries with a sent time, and their maximum and mean
    lag behind it. Redeliveries count."""
    return latency.queue_lag_per_minute(_messages(spark, base))


def approx_distinct_bodies_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and arrival minute: approximate distinct bodies."""
    return latency.approx_distinct_bodies_per_minute(_messages(spark, base))


# Deletes.

def ack_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per queue, status and error code: entries and distinct requests."""
    return acks.ack_outcome_summary(_ack_log(spark, base))


def deleted_twice(spark: SparkSession, base: str) -> DataFrame:
    """Handles deleted successfully more than once."""
    return acks.deleted_twice(_ack_log(spark, base))


def deleted_but_not_landed(spark: SparkSession, base: str) -> DataFrame:
    """Handles deleted from the queue that never reached any landing table."""
    return acks.deleted_but_not_landed(_ack_log(spark, base), _messages(spark, base),
                                       _envelopes(spark, base))


def landed_but_not_deleted(spark: SparkSession, base: str) -> DataFrame:
    """Landed deliveries with no successful delete, with their failed deletes."""
    return acks.landed_but_not_deleted(_messages(spark, base), _ack_log(spark, base))


def ack_latency_per_queue(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: deleted deliveries and how long they waited for their first successful
    delete (max and mean, in milliseconds)."""
    return acks.ack_latency_per_queue(_messages(spark, base), _ack_log(spark, base))


def ack_backlog_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and minute: deliveries landed, first deleted, and still waiting for a delete."""
    return acks.ack_backlog_per_minute(_messages(spark, base), _ack_log(spark, base))


# Envelopes.

def envelope_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every envelope with ``valid`` and its typed message columns (null when invalid)."""
    return envelopes.envelope_decode(_envelopes(spark, base))


def reject_malformed(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every invalid envelope with its raw value unchanged, added to the table
    ``quarantine``; returns that table."""
    return _kept(envelopes.reject_malformed(_envelopes(spark, base)), quarantine, "reject_malformed")


def envelope_reject_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Each invalid envelope with the first validation rule it breaks."""
    return envelopes.envelope_reject_reasons(_envelopes(spark, base))


def envelope_body_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(body, n)`` over valid envelopes, every valid row counted."""
    return envelopes.envelope_body_counts(_envelopes(spark, base))


def deduped_envelope_body_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(body, n)`` with each message id counted once (its earliest valid envelope, ties by
    smaller offset); envelopes without an id all count."""
    return envelopes.deduped_envelope_body_counts(_envelopes(spark, base))


def envelope_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each valid envelope rewritten in one canonical compact JSON form: every wire member
    in wire order, unknown members dropped."""
    return envelopes.envelope_normalize(_envelopes(spark, base))


def envelope_encode(spark: SparkSession, base: str) -> DataFrame:
    """Each received message serialised as a JSON envelope."""
    return envelopes.envelope_encode(_messages(spark, base))


def ack_after_processing(spark: SparkSession, base: str) -> DataFrame:
    """Delete requests owed once the envelope counts are written: one per distinct handle of
    a valid envelope; malformed envelopes get none."""
    return envelopes.ack_after_processing(_envelopes(spark, base))


# Storage notifications.

def event_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Each storage notification as the compact JSON body the bridge sends: one member per
    column, in column order, nulls written as null."""
    return envelopes.event_to_json(_object_events(spark, base))


def duplicate_object_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Notifications delivered to the bridge more than once, with copies."""
    return objects.duplicate_object_notifications(_object_events(spark, base))


def duplicate_publishes(spark: SparkSession, base: str) -> DataFrame:
    """Notifications sent successfully more than once."""
    return objects.duplicate_publishes(read_table(spark, base, "publish_log"))


def unpublished_object_events(spark: SparkSession, base: str) -> DataFrame:
    """Notifications that never became a queue message, with the number of failed attempts
    made for them."""
    return objects.unpublished_object_events(_object_events(spark, base),
                                             read_table(spark, base, "publish_log"))


def object_events_per_bucket_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per bucket, UTC hour and event category (the event name before its first ':'):
    distinct events and bytes created (null sizes as 0)."""
    return objects.object_events_per_bucket_hour(_object_events(spark, base))


def decoded_object_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each notification's object key decoded from its URL encoding."""
    return objects.decoded_object_keys(_object_events(spark, base))


def notification_delivery_trace(spark: SparkSession, base: str) -> DataFrame:
    """How far each storage notification came on its way to a consumer, with its deliveries."""
    return polls.notification_delivery_trace(_object_events(spark, base), read_table(spark, base, "publish_log"),
                                             read_table(spark, base, "queue_polls"))


def objects_to_load(spark: SparkSession, base: str) -> DataFrame:
    """Objects that received notifications announce and none has removed since."""
    return polls.objects_to_load(read_table(spark, base, "queue_polls"))


# Landed text files.

def text_line_split(spark: SparkSession, base: str) -> DataFrame:
    """One row per line: file path, 1-based line number and the line text."""
    return files.text_line_split(_files(spark, base))


def line_counts_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, empty lines, bytes and whether the bytes are valid UTF-8."""
    return files.line_counts_per_file(_files(spark, base))


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(token, n)`` over all lines of all files."""
    return files.line_token_counts(_files(spark, base))


def message_audit(spark: SparkSession, base: str, audit: str | None = None) -> DataFrame:
    """Audit trail: each message's id, handle, checksum and body with one row per system
    attribute entry (one row with null name and value when the map is empty). Exact repeats
    stay repeated. The rows are added to the table ``audit``, which is returned."""
    return _kept(deliveries.message_audit(_messages(spark, base)), audit, "message_audit")


def envelope_body_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, body, n)`` over valid envelopes per arrival window."""
    return envelopes.envelope_body_counts_per_window(_envelopes(spark, base))


def last_delete_before_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Each delivery with its queue's last delete request before it, to see when consumers had stopped deleting."""
    return timelines.last_delete_before_delivery(_messages(spark, base), _ack_log(spark, base))


def peak_in_flight_per_queue(spark: SparkSession, base: str) -> DataFrame:
    """The most messages of each queue in flight at once, to compare with the queue's limit."""
    return timelines.peak_in_flight_per_queue(_messages(spark, base), _ack_log(spark, base), read_table(spark, base, "queues"))
