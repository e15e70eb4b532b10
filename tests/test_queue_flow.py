"""Delivery behaviour with a stub queue: land before delete, delete every
landed message, failures as rows, malformed envelopes never deleted."""

import collections
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from msgtally.operators.deliveries import dedup_redeliveries
from msgtally.plans import stream_jobs
from msgtally.sources.queue import queue_stream
from msgtally.streaming import counting, landing
from msgtally.streaming.batches import run_available
from stub_queue import StubQueue

FACTORY = "stub_queue:StubQueue"


def _msg(i, body, handle=None, mid=None):
    # Made-up messages for the stub queue.
    return {"message_id": mid or f"m-{i}", "receipt_handle": handle or f"rh-{i}", "queue_id": 1,
            "body": body, "attributes": {"ApproximateReceiveCount": "1"}, "message_attributes": {},
            "md5_of_body": None, "md5_of_message_attributes": None}


def _poll_until_empty(spark, folder, ws, options, pollers=2, per_poller=2):
    src = queue_stream(spark, FACTORY, options, num_pollers=pollers,
                       max_messages_per_poller=per_poller)
    q = landing.start_message_landing(src, f"{ws}/landing", f"{ws}/ck/landing",
                                      trigger={"processingTime": "0 seconds"})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return f"{ws}/landing"


def _ack_and_count(spark, path, ws, options):
    run_available(counting.start_ack_job(landing.stream_landed_messages(spark, path), ws,
                                         f"{ws}/ck/acks", FACTORY, options))
    run_available(counting.start_count_job(landing.stream_landed_messages(spark, path), ws,
                                           f"{ws}/ck/counts", "token"))


def test_every_polled_message_is_landed_then_deleted(spark, tmp_path):
    folder = str(tmp_path / "queue")
    bodies = ["a:b::", "a", ":", "", "Car Car River", "x:y"]
    StubQueue.create(folder, [_msg(i, b) for i, b in enumerate(bodies)])
    options = {"folder": folder}
    ws = str(tmp_path / "ws")
    path = _poll_until_empty(spark, folder, ws, options)
    landed = landing.read_landed_messages(spark, path).collect()
    assert sorted(r.receipt_handle for r in landed) == sorted(f"rh-{i}" for i in range(len(bodies)))
    # Nothing is deleted before the acknowledgement job reads the landed rows.
    assert StubQueue(folder).log("deleted") == []
    _ack_and_count(spark, path, ws, options)
    assert sorted(StubQueue(folder).log("deleted")) == sorted(r.receipt_handle for r in landed)
    totals = collections.Counter()
    for r in counting.window_counts(spark, ws, "token").collect():
        totals[r.token] += r.n
    assert totals == collections.Counter({"a": 2, "b": 1, "": 1, "Car Car River": 1, "x": 1, "y": 1})


def test_empty_poll_deletes_nothing(spark, tmp_path):
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [])
    ws = str(tmp_path / "ws")
    path = _poll_until_empty(spark, folder, ws, {"folder": folder})
    assert landing.read_landed_messages(spark, path).count() == 0
    assert StubQueue(folder).log("deleted") == []


def test_failed_delete_is_a_row_and_redelivery_is_deduplicated(spark, tmp_path):
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [_msg(0, "a"), _msg(1, "b")])
    options = {"folder": folder, "fail_delete": ["rh-1"]}
    ws = str(tmp_path / "ws")
    path = _poll_until_empty(spark, folder, ws, options)
    _ack_and_count(spark, path, ws, options)
    failed = [r.receipt_handle for r in counting.failed_deletes(spark, ws).collect()]
    assert failed == ["rh-1"]
    # The queue delivers the undeleted message again under a new handle.
    StubQueue(folder).put([_msg(1, "b", handle="rh-1-again", mid="m-1")])
    path = _poll_until_empty(spark, folder, ws, {"folder": folder})
    _ack_and_count(spark, path, ws, {"folder": folder})
    landed = landing.read_landed_messages(spark, path)
    assert collections.Counter(r.body for r in landed.collect()) == {"a": 1, "b": 2}
    deduped = dedup_redeliveries(landed.drop("arrival_date")).collect()
    assert sorted((r.message_id, r.receipt_handle) for r in deduped) == [("m-0", "rh-0"), ("m-1", "rh-1")]


def _write_envelopes(folder, values):
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2025, 12, 1, 6, tzinfo=dt.timezone.utc)
    table = pa.table({
        "offset_id": pa.array(range(len(values)), pa.int64()),
        "arrival_ts": pa.array([t0 + dt.timedelta(seconds=i) for i in range(len(values))],
                               pa.timestamp("us", tz="UTC")),
        "poller_id": pa.array([0] * len(values), pa.int32()),
        "value": pa.array(values, pa.string()),
    })
    pq.write_table(table, os.path.join(folder, "queue_envelopes.parquet"))


def test_malformed_envelopes_are_quarantined_not_counted_not_deleted(spark, tmp_path):
    tables = str(tmp_path / "tables")
    # Made-up envelopes, some deliberately malformed.
    values = ['{"messageId":"m-1","receiptHandle":"rh-1","body":"x"}',
              '{"messageId":"m-2","receiptHandle":"rh-2","body":"x","extra":1}',
              '{"messageId":"m-3","receiptHandle":"rh-3","body":"x","attributes":5}',
              '{"messageId":"m-4","body":"y"}', '{"messageId":"m-5","body":', "", None, "not json"]
    _write_envelopes(tables, values)
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [])
    counts = stream_jobs.envelope_count_stream(spark, tables, FACTORY, {"folder": folder})
    assert [(r.body, r.n) for r in counts.collect()] == [("x", 2)]
    assert sorted(StubQueue(folder).log("deleted")) == ["rh-1", "rh-2"]


def test_failed_send_is_reported_and_fails_the_batch(spark, tmp_path):
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [])
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sent = stream_jobs.queue_publish(spark, base, FACTORY, {"folder": folder, "fail_marker": "Removed"})
    rows = sent.collect()
    assert rows and all((r.sent and r.error is None) or (not r.sent and r.error) for r in rows)
    assert any(not r.sent for r in rows) and any(r.sent for r in rows)
    with pytest.raises(Exception):
        stream_jobs.object_event_bridge(spark, base, FACTORY, {"folder": folder, "fail_marker": "Removed"})


def test_bridge_sends_each_message_once_across_refusals_and_restarts(spark, tmp_path):
    folder, ws = str(tmp_path / "queue"), str(tmp_path / "ws")
    StubQueue.create(folder, [])
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    refusing = {"folder": folder, "fail_marker": "Removed"}
    for _ in range(2):
        with pytest.raises(Exception, match="refused"):
            stream_jobs.object_event_bridge(spark, base, FACTORY, refusing, workspace=ws)
    outcomes = stream_jobs.object_event_bridge(spark, base, FACTORY, {"folder": folder}, workspace=ws)
    n = spark.read.parquet(f"{base}/object_events.parquet").count()
    assert outcomes.where("sent").count() == outcomes.count() == n
    assert len(StubQueue(folder).log("sent")) == n


def test_deletes_go_to_the_queue_that_delivered(spark, tmp_path):
    from msgtally.sinks.queue_io import delete_handles

    queues = {i: {"folder": str(tmp_path / f"queue-{i}")} for i in (1, 2)}
    for q in queues.values():
        StubQueue.create(q["folder"], [])
    requests = spark.createDataFrame([(1, "a", "m1"), (2, "b", "m2"), (1, "c", "m3"), (3, "d", "m4")],
                                     "queue_id bigint, receipt_handle string, message_id string").coalesce(1)
    rows = delete_handles(requests, FACTORY, {"region": "made-up-1"}, queues).collect()
    assert sorted(StubQueue(queues[1]["folder"]).log("deleted")) == ["a", "c"]
    assert StubQueue(queues[2]["folder"]).log("deleted") == ["b"]
    assert [(r.receipt_handle, r.error) for r in rows if not r.acked] == [("d", "queue 3 is not configured")]


def test_crash_between_landing_and_delete_is_recovered(spark, tmp_path):
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [_msg(i, b) for i, b in enumerate(["a", "b", "c"])])
    options = {"folder": folder}
    ws = str(tmp_path / "ws")
    path = _poll_until_empty(spark, folder, ws, options)
    # The process stops here: landed, nothing deleted yet.
    assert StubQueue(folder).log("deleted") == []
    # A restarted acknowledgement job deletes exactly what landed.
    run_available(counting.start_ack_job(landing.stream_landed_messages(spark, path), ws,
                                         f"{ws}/ck/acks", FACTORY, options))
    landed = {r.receipt_handle for r in landing.read_landed_messages(spark, path).collect()}
    assert set(StubQueue(folder).log("deleted")) == landed == {"rh-0", "rh-1", "rh-2"}
    # Running it again (a replay) sends nothing new.
    run_available(counting.start_ack_job(landing.stream_landed_messages(spark, path), ws,
                                         f"{ws}/ck/acks", FACTORY, options))
    assert len(StubQueue(folder).log("deleted")) == 3


def test_failed_landing_deletes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [_msg(0, "a"), _msg(1, "boom")])
    ws = str(tmp_path / "ws")
    src = queue_stream(spark, FACTORY, {"folder": folder})
    # The write of the polled batch fails part way, as a lost disk would.
    failing = src.withColumn("body", F.when(F.col("body") == "boom", F.raise_error(F.lit("write failed")))
                             .otherwise(F.col("body")))
    q = landing.start_message_landing(failing, f"{ws}/landing", f"{ws}/ck",
                                      trigger={"processingTime": "0 seconds"})
    with pytest.raises(Exception):
        q.processAllAvailable()
    q.stop()
    assert StubQueue(folder).log("received")
    assert landing.read_landed_messages(spark, f"{ws}/landing").count() == 0
    run_available(counting.start_ack_job(landing.stream_landed_messages(spark, f"{ws}/landing"), ws,
                                         f"{ws}/ck/acks", FACTORY, {"folder": folder}))
    assert StubQueue(folder).log("deleted") == []


def test_queue_as_a_sink_format(spark, tmp_path):
    import json as _json

    from msgtally.sources.queue import register

    register(spark)
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [])
    bodies = [f"made-up body {i}" for i in range(23)]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").repartition(3)
    (df.write.format("queue").option("clientFactory", FACTORY)
     .option("clientOptions", _json.dumps({"folder": folder})).mode("append").save())
    assert sorted(_json.loads(x) for x in StubQueue(folder).log("sent")) == sorted(bodies)
    failing = _json.dumps({"folder": folder, "fail_marker": "body 7"})
    with pytest.raises(Exception):
        (df.write.format("queue").option("clientFactory", FACTORY)
         .option("clientOptions", failing).mode("append").save())


def test_queue_as_a_streaming_sink(spark, tmp_path):
    import json as _json

    from msgtally.operators.envelopes import event_to_json
    from msgtally.sources.queue import register
    from msgtally.sources.tables import read_table, read_table_stream

    register(spark)
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [])
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bodies = event_to_json(read_table_stream(spark, base, "object_events")).select("body")
    q = (bodies.writeStream.format("queue").option("clientFactory", FACTORY)
         .option("clientOptions", _json.dumps({"folder": folder}))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    run_available(q)
    assert len(StubQueue(folder).log("sent")) == read_table(spark, base, "object_events").count()


def test_queue_and_region_options_reach_the_client(spark, tmp_path):
    from msgtally.sources.queue import QueueStreamReader

    reader = QueueStreamReader({"clientFactory": FACTORY, "queue": "made-up-queue", "region": "made-up-1",
                                "clientOptions": '{"folder": "/nowhere"}'})
    assert reader.client_options == {"folder": "/nowhere", "queue_name": "made-up-queue", "region": "made-up-1"}
