"""Small hand-built tables for the edge cases of the audit rules.
All rows here are made up for the tests."""

import datetime as dt

from conftest import data_dir
from msgtally.operators import deliveries, objects
from msgtally.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2025, 12, 1, 6, 0, 0)


def _messages(spark, rows):
    # rows: (message_id, receipt_handle, queue_id, body, seconds_after_t0, md5)
    full = [(m, h, q, b, {}, {}, md5, None, T0 + dt.timedelta(seconds=s), 0) for m, h, q, b, s, md5 in rows]
    return spark.createDataFrame(full, SCHEMAS["queue_messages"])


def test_same_instant_deliveries_are_not_redeliveries(spark):
    msgs = _messages(spark, [("m1", "h1", 1, "x", 0, None), ("m1", "h2", 1, "x", 0, None),
                             ("m1", "h3", 1, "x", 30, None), ("m1", "h3", 1, "x", 30, None)])
    rows = deliveries.redelivery_rate_per_minute(msgs).collect()
    assert [(r.deliveries, r.redeliveries) for r in rows] == [(3, 1)]


def test_dead_letters_need_a_configured_limit(spark):
    msgs = _messages(spark, [("m1", f"a{i}", 1, "x", i, None) for i in range(4)]
                     + [("m2", f"b{i}", 2, "y", i, None) for i in range(4)]
                     + [("m3", f"c{i}", 9, "z", i, None) for i in range(4)])
    queues = spark.createDataFrame(
        [(1, "q1", None, None, 5, None, None, 30, 3, T0), (2, "q2", None, None, 5, None, None, 30, None, T0)],
        SCHEMAS["queues"])
    got = [(r.message_id, r.deliveries, r.max_receive_count)
           for r in deliveries.dead_letter_candidates(msgs, queues).collect()]
    assert got == [("m1", 4, 3)]


def test_checksums_compare_ignoring_case(spark):
    md5_x = "9dd4e461268c8034f5c8564e155c67a6"  # md5 of "x"
    msgs = _messages(spark, [("m1", "h1", 1, "x", 0, md5_x.upper()), ("m2", "h2", 1, "x", 0, None),
                             ("m3", "h3", 1, "x", 0, "0" * 32), ("m3", "h3", 1, "x", 0, "0" * 32)])
    got = sorted((r.receipt_handle, r.reason, r.expected_md5) for r in deliveries.md5_body_mismatches(msgs).collect())
    assert got == [("h2", "missing", md5_x), ("h3", "mismatch", md5_x)]


def _events(spark, rows):
    # rows: (notification_id, bucket, key, event_name, sequencer, seconds_after_t0)
    full = [(n, T0 + dt.timedelta(seconds=s), e, "r", b, k, 10 if e.startswith("ObjectCreated") else None,
             "etag", None, seq, None, "1.2.3.4", "req") for n, b, k, e, seq, s in rows]
    return spark.createDataFrame(full, SCHEMAS["object_events"])


def test_newest_sequencer_wins_as_a_hex_number(spark):
    ev = _events(spark, [("n1", "b", "k", "ObjectCreated:Put", "FF", 5),
                         ("n2", "b", "k", "ObjectRemoved:Delete", "0100", 1),
                         ("n3", "b", "j", "ObjectRemoved:Delete", "0A", 1),
                         ("n4", "b", "j", "ObjectCreated:Put", "0a", 2)])
    got = {(r.object_key): (r.exists, r.sequencer) for r in objects.latest_object_state(ev).collect()}
    # 0x100 > 0xFF although "FF" > "0100" as text; equal sequencers go to the later event.
    assert got == {"k": (False, "0100"), "j": (True, "0a")}


def test_unpublished_counts_failed_attempts(spark):
    ev = _events(spark, [("n1", "b", "k", "ObjectCreated:Put", "01", 0),
                         ("n1", "b", "k", "ObjectCreated:Put", "01", 0),
                         ("n2", "b", "k2", "ObjectCreated:Put", "02", 0),
                         ("n3", "b", "k3", "ObjectCreated:Put", "03", 0)])
    log = spark.createDataFrame([(1, "n1", 1, T0, None, "Throttled", 10), (2, "n1", 1, T0, None, "Throttled", 10),
                                 (3, "n2", 1, T0, None, "Throttled", 10), (4, "n2", 1, T0, "mid", None, 10)],
                                SCHEMAS["publish_log"])
    got = sorted((r.notification_id, r.failed_attempts) for r in objects.unpublished_object_events(ev, log).collect())
    assert got == [("n1", 2), ("n3", 0)]


def test_odd_tables_keep_row_counts(spark):
    base = data_dir("odd")
    msgs = read_table(spark, base, "queue_messages")
    audit = deliveries.message_audit(msgs)
    expected = sum(max(1, len(r.attributes or {})) for r in msgs.collect())
    assert audit.count() == expected


def test_a_hot_group_of_copies_changes_nothing_but_counts(spark):
    # A third of all rows are copies of one delivery, as a stuck landing retry could make.
    msgs = read_table(spark, data_dir("sf0.01"), "queue_messages")
    n = msgs.count()
    hot = msgs.limit(1)
    from pyspark.sql import functions as F

    copies = hot.select("*", F.explode(F.array_repeat(F.lit(1), n // 2)).alias("_i")).drop("_i")
    heavy = msgs.unionByName(copies)
    assert heavy.count() == n + n // 2
    from msgtally.operators import counts as C
    assert sorted(map(tuple, deliveries.dedup_redeliveries(heavy).collect())) == \
        sorted(map(tuple, deliveries.dedup_redeliveries(msgs).collect()))
    assert deliveries.redelivery_summary(heavy).count() == deliveries.redelivery_summary(msgs).count()
    body = hot.first().body
    before = {r.body: r.n for r in C.body_counts(msgs).collect()}
    after = {r.body: r.n for r in C.body_counts(heavy).collect()}
    assert after[body] == before[body] + n // 2


def test_configured_windows_follow_each_queue(spark):
    from msgtally.operators.counts import configured_window_token_counts

    msgs = _messages(spark, [("m1", "h1", 1, "a", 4, None), ("m2", "h2", 9, "a", 4, None)])
    queues = spark.createDataFrame([(1, "q1", None, None, 5, 5, 3, 30, None, T0)], SCHEMAS["queues"])
    got = sorted((r.queue_id, r.window_start % 60000, r.window_seconds, r.slide_seconds, r.n)
                 for r in configured_window_token_counts(msgs, queues).collect())
    # Queue 1 slides 5 s windows by 3 s, so 4 s after the hour falls in [0, 5) and [3, 8);
    # queue 9 has no configuration and counts in 5 s tumbling windows.
    assert got == [(1, 0, 5, 3, 1), (1, 3000, 5, 3, 1), (9, 0, 5, 5, 1)]


def test_final_backlog_equals_undeleted_deliveries(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from msgtally.plans import table_jobs as J

    for sf in ("sf0.01", "odd"):
        base = data_dir(sf)
        backlog = J.ack_backlog_per_minute(spark, base)
        last = (backlog.withColumn("_r", F.row_number().over(
            Window.partitionBy("queue_id").orderBy(F.desc("minute_start"))))
                .where("_r = 1").select("queue_id", "backlog"))
        undeleted = J.landed_but_not_deleted(spark, base).groupBy("queue_id").count()
        got = {r.queue_id: r.backlog for r in last.collect()}
        want = {r.queue_id: r["count"] for r in undeleted.collect()}
        assert {q: b for q, b in got.items() if b} == want


def test_attribute_numbers_out_of_range_give_null(spark):
    from msgtally.functions.timefns import epoch_ms_text_to_ts, parse_int_text

    texts = ["0", "999999999999999999", "-999999999999999999", "123\n", "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        epoch_ms_text_to_ts("t").isNotNull().alias("ts"), parse_int_text("t").isNotNull().alias("n")).collect()
    assert [r.ts for r in rows] == [True, False, False, False, False]
    assert [r.n for r in rows] == [True, True, True, False, False]
