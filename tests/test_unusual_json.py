"""Null attribute values and repeated member names, which are valid JSON, in every job that reads envelopes or bodies."""

import datetime as dt

from msgtally.operators import acks, envelopes, polls
from msgtally.sources.tables import SCHEMAS

AT = dt.datetime(2025, 12, 1, 6, tzinfo=dt.timezone.utc)
# Made-up envelopes.
VALUES = [
    '{"receiptHandle":"h0","body":"b0","attributes":{"k":null}}',
    '{"receiptHandle":"old","receiptHandle":"h1","body":7,"body":"b1","attributes":5,"attributes":{"k":"1","j":"2","k":"3"}}',
    '{"receiptHandle":"h2","body":"b2","body":null}',
    '{"receiptHandle":"h3","body":"b3","attributes":{"k":"1","k":1}}',
    '{"receiptHandle":"h4","body":"b4","unknown":{"x":1,"x":2},"messageAttributes":{"k":null,"k":null}}',
]


def stored(spark):
    return spark.createDataFrame([(i, AT, 0, v) for i, v in enumerate(VALUES)], SCHEMAS["queue_envelopes"])


def test_envelopes(spark):
    got = {r.offset_id: r for r in envelopes.envelope_decode(stored(spark)).collect()}
    assert [got[i].valid for i in range(5)] == [True, True, False, False, True]
    assert got[0].attributes == {"k": None} and got[4].message_attributes == {"k": None}
    assert (got[1].receipt_handle, got[1].body, got[1].attributes) == ("h1", "b1", {"k": "3", "j": "2"})
    reasons = {r.offset_id: r.reason for r in envelopes.envelope_reject_reasons(stored(spark)).collect()}
    assert reasons == {2: "missing_body", 3: "wrong_type"}
    assert {r.offset_id for r in envelopes.reject_malformed(stored(spark)).collect()} == {2, 3}
    assert {r.body: r.n for r in envelopes.envelope_body_counts(stored(spark)).collect()} == {"b0": 1, "b1": 1, "b4": 1}
    assert {r.receipt_handle for r in envelopes.ack_after_processing(stored(spark)).collect()} == {"h0", "h1", "h4"}
    written = {r.offset_id: r.value for r in envelopes.envelope_normalize(stored(spark)).collect()}
    assert '"attributes":{"k":null}' in written[0] and '"k":"3"' in written[1]


def test_the_session_keeps_its_own_setting(spark):
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    envelopes.envelope_decode(stored(spark))
    assert spark.conf.get(name) == before


def test_their_deletes_are_no_loss(spark):
    deletes = spark.createDataFrame([(1, 1, AT, [(h, None, "ok", None) for h in ("h0", "h1", "h3", "old")])], SCHEMAS["ack_log"])
    messages = spark.createDataFrame([], SCHEMAS["queue_messages"])
    lost = acks.deleted_but_not_landed(deletes, messages, stored(spark)).collect()
    assert {r.receipt_handle for r in lost} == {"old"}


def test_objects_in_bodies_with_repeated_members(spark):
    record = '{"eventName":"ObjectRemoved:Delete","eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},"object":{"key":"k","size":1,"size":2,"sequencer":"0A"}}}'
    answer = [("m", "h", '{"Records":[],"Records":[%s]}' % record, None)]
    answers = spark.createDataFrame([(1, 1, 0, AT, 30, None, answer)], SCHEMAS["queue_polls"])
    assert [(r.bucket, r.object_key, r.object_size) for r in polls.objects_to_load(answers).collect()] == [("b", "k", 2)]
