"""Live flows with the stub queue: concurrent landing, acks and counts."""

import collections
import time

from msgtally.plans import live
from msgtally.streaming import counting
from stub_queue import StubQueue
from test_queue_flow import FACTORY, _msg


def _wait(cond, timeout=90):
    end = time.time() + timeout
    while time.time() < end:
        if cond():
            return True
        time.sleep(0.5)
    return False


def test_token_count_flow_runs_concurrently(spark, tmp_path):
    folder = str(tmp_path / "queue")
    bodies = ["a:b::", "a", ":", "", "Car Car River", "x:y", "a:a"]
    StubQueue.create(folder, [_msg(i, b) for i, b in enumerate(bodies)])
    ws = str(tmp_path / "ws")
    queries = live.start_token_count_flow(spark, ws, FACTORY, {"folder": folder},
                                          pollers=2, per_poller=3,
                                          trigger={"processingTime": "1 second"})
    try:
        assert _wait(lambda: len(StubQueue(folder).log("deleted")) == len(bodies))
        want = collections.Counter(t for b in bodies for t in __import__("plainrules").tokens(b))

        def counted():
            got = collections.Counter()
            for r in counting.window_counts(spark, ws, "token").collect():
                got[r.token] += r.n
            return got == want
        assert _wait(counted)
    finally:
        live.stop_all(queries)
    assert sorted(StubQueue(folder).log("deleted")) == sorted(f"rh-{i}" for i in range(len(bodies)))


def test_envelope_flow_deletes_after_counting(spark, tmp_path):
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [_msg(i, b) for i, b in enumerate(["x", "y", "x"])])
    ws = str(tmp_path / "ws")
    queries = live.start_envelope_count_flow(spark, ws, FACTORY, {"folder": folder},
                                             trigger={"processingTime": "1 second"})
    try:
        assert _wait(lambda: len(StubQueue(folder).log("deleted")) == 3)
    finally:
        live.stop_all(queries)
    got = collections.Counter()
    for r in counting.window_counts(spark, ws, "body").collect():
        got[r.body] += r.n
    assert got == {"x": 2, "y": 1}


def test_configured_flow_uses_the_queue_settings(spark, tmp_path):
    import os

    import pyarrow.parquet as pq

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    queues = pq.read_table(f"{tables}/queues.parquet").to_pylist()
    conf = next(q for q in queues if q["ack_mode"] == "on_receipt")
    settings = live.queue_settings(spark, tables, conf["queue_id"])
    assert settings["queue_name"] == conf["queue_name"]
    folder = str(tmp_path / "queue")
    StubQueue.create(folder, [_msg(i, b) for i, b in enumerate(["a:b", "a"])])
    queries = live.start_configured_flow(spark, tables, conf["queue_id"], str(tmp_path / "ws"),
                                         FACTORY, {"folder": folder})
    try:
        assert len(queries) == 2
        assert _wait(lambda: len(StubQueue(folder).log("deleted")) == 2)
    finally:
        live.stop_all(queries)


def test_file_bridge_announces_new_files(spark, tmp_path):
    import json

    folder = tmp_path / "watched"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"x:y\n")
    (folder / "b.txt").write_bytes(b"")
    queue = str(tmp_path / "queue")
    StubQueue.create(queue, [])
    (folder / "c.txt").write_bytes(b"abc")
    q = live.start_file_bridge(spark, str(folder), str(tmp_path / "ws"), FACTORY, {"folder": queue},
                               trigger={"processingTime": "1 second"})
    try:
        assert _wait(lambda: len(StubQueue(queue).log("sent")) == 3)
    finally:
        q.stop()
    bodies = [json.loads(json.loads(x)) for x in StubQueue(queue).log("sent")]
    assert sorted((b["path"].rsplit("/", 1)[-1], b["length"]) for b in bodies) == [("a.txt", 4), ("b.txt", 0), ("c.txt", 3)]
    assert all(list(b) == ["path", "length", "modificationTime"] for b in bodies)
