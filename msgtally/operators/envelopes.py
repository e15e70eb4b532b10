"""Operators over the JSON envelope stream (the deferred-delete stream).

Each row of the envelope stream holds one whole message as JSON text in
``value``. Malformed values are quarantined, never counted or deleted;
valid ones are decoded, counted and owed a delete after their counts are
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions import envelope as env
from msgtally.functions.jsontext import compact_json
from msgtally.functions.rows import where_once
from msgtally.functions.timefns import BATCH_MS, window_start_ms
from msgtally.sources.tables import SCHEMAS

_DECODED = [col for _, col in env.WIRE_MEMBERS]


def envelope_decode(envelopes: DataFrame) -> DataFrame:
    """Every envelope with ``valid`` and its typed message columns (null
    when invalid)."""
    return env.with_decoded(envelopes).select("offset_id", "arrival_ts", "valid", *_DECODED)


def valid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes only, decoded, with the stream columns kept."""
    keep = [c for c in envelopes.columns]
    decoded = env.with_decoded(envelopes)
    return where_once(decoded, F.col("valid"), keep + [c for c in _DECODED if c not in keep])


def reject_malformed(envelopes: DataFrame) -> DataFrame:
    """The quarantine: every invalid envelope with its raw value unchanged."""
    checked = env.with_reject_reason(envelopes.select("offset_id", "arrival_ts", "value"))
    return where_once(checked, F.col("_reason").isNotNull(), ["offset_id", "arrival_ts", "value"])


def envelope_reject_reasons(envelopes: DataFrame) -> DataFrame:
    """Each invalid envelope with the first validation rule it breaks."""
    checked = env.with_reject_reason(envelopes.select("offset_id", "value"), reason="reason")
    return where_once(checked, F.col("reason").isNotNull(), ["offset_id", "reason"])


def envelope_body_counts(envelopes: DataFrame) -> DataFrame:
    """``(body, n)`` over valid envelopes, every valid row counted."""
    return (valid_envelopes(envelopes.select("value")).groupBy("body")
            .agg(F.count("*").alias("n")))


def envelope_body_counts_per_window(envelopes: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, body, n)`` over valid envelopes per arrival window."""
    valid = valid_envelopes(envelopes.select("arrival_ts", "value"))
    return (valid.groupBy(window_start_ms("arrival_ts", size_ms).alias("window_start"), "body")
            .agg(F.count("*").alias("n")))


def deduped_envelope_body_counts(envelopes: DataFrame) -> DataFrame:
    """``(body, n)`` with each message id counted once (its earliest valid
    envelope, ties by smaller offset); envelopes without an id all count."""
    valid = valid_envelopes(envelopes.select("offset_id", "arrival_ts", "value"))
    # Envelopes without an id each form a group of their own, keyed by offset.
    key = F.struct(F.col("message_id"),
                   F.when(F.col("message_id").isNull(), F.col("offset_id")).alias("offset"))
    kept = (valid.groupBy(key.alias("_k"))
            .agg(F.min_by("body", F.struct("arrival_ts", "offset_id")).alias("body")))
    return kept.groupBy("body").agg(F.count("*").alias("n"))


def envelope_normalize(envelopes: DataFrame) -> DataFrame:
    """Each valid envelope rewritten in one canonical compact JSON form:
    every wire member in wire order, unknown members dropped."""
    valid = valid_envelopes(envelopes.select("offset_id", "value"))
    return valid.select("offset_id", env.encode_columns().alias("value"))


def envelope_encode(messages: DataFrame) -> DataFrame:
    """Each received message serialised as a JSON envelope."""
    return messages.select("receipt_handle", env.encode_columns().alias("value"))


def ack_after_processing(envelopes: DataFrame) -> DataFrame:
    """Delete requests owed once the envelope counts are written: one per
    distinct handle of a valid envelope; malformed envelopes get none."""
    valid = valid_envelopes(envelopes.select("value"))
    return valid.groupBy("receipt_handle").agg(F.any_value("message_id").alias("message_id"))


def event_to_json(object_events: DataFrame) -> DataFrame:
    """Each storage notification as the compact JSON body the bridge sends:
    one member per column, in column order, nulls written as null."""
    cols = [f.name for f in SCHEMAS["object_events"].fields]
    return object_events.select("notification_id", compact_json(F.struct(*cols)).alias("body"))
