"""Streaming jobs equal their batch forms, reset per batch, survive restarts
and replays, and keep the watermark laws."""

import collections
import os

import pytest
from pyspark.sql import functions as F

import plainrules
from conftest import data_dir
from msgtally.operators import acks, deliveries, objects
from msgtally.plans import stream_jobs as S
from msgtally.plans import table_jobs as J
from msgtally.sources.tables import read_table
from msgtally.streaming.batches import read_batches, write_batch
from stub_queue import ACCEPTING


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_counts_equal_table_counts(spark, sf):
    base = data_dir(sf)
    assert _rows(S.token_count_stream(spark, base, ACCEPTING)) == _rows(J.token_counts_per_window(spark, base))
    assert _rows(S.body_count_stream(spark, base, ACCEPTING)) == _rows(J.body_counts_per_window(spark, base))
    assert _rows(S.window_result_upsert(spark, base)) == _rows(J.token_counts_per_window(spark, base))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merged_state_tables_equal_batch_forms(spark, sf):
    base = data_dir(sf)
    msgs = read_table(spark, base, "queue_messages")
    assert _rows(S.latest_object_state(spark, base)) == _rows(
        objects.latest_object_state(read_table(spark, base, "object_events")))
    assert _rows(S.ack_status_merge(spark, base)) == _rows(
        acks.delivery_ack_state(msgs, read_table(spark, base, "ack_log")))
    stats = deliveries.message_delivery_stats(msgs)
    first = deliveries.first_deliveries(msgs, ["message_id", "queue_id", "body"])
    want = (first.join(stats.select("message_id", "deliveries", "first_arrival", "last_arrival"),
                       "message_id")
            .select("message_id", "queue_id", "body", "first_arrival", "last_arrival", "deliveries"))
    assert _rows(S.landing_merge_upsert(spark, base)) == _rows(want)


def test_landing_keeps_every_row(spark):
    base = data_dir("odd")
    landed = S.queue_landing(spark, base)
    src = read_table(spark, base, "queue_messages")
    assert landed.count() == src.count()
    assert _rows(landed.drop("arrival_date")) == _rows(src)
    bad = landed.where(F.col("arrival_date") != F.to_date(F.col("arrival_ts")))
    assert bad.count() == 0
    env = S.envelope_landing(spark, base)
    assert _rows(env) == _rows(read_table(spark, base, "queue_envelopes"))


def _split(spark, base, folder, parts=4):
    rows = read_table(spark, base, "queue_messages").withColumn("_t", F.unix_micros("arrival_ts"))
    cuts = rows.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.001)
    bounds = [None] + cuts + [None]
    out = []
    for i in range(parts):
        part = rows
        if bounds[i] is not None:
            part = part.where(F.col("_t") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_t") < bounds[i + 1])
        path = f"{folder}/p{i}"
        part.drop("_t").write.parquet(path)
        out.append(path)
    return out


def _stage(spark, parts, watched):
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(watched)


@pytest.mark.parametrize("stop_after", [1, 3])
def test_restart_neither_loses_nor_repeats(spark, tmp_path, stop_after):
    base = data_dir("odd")
    parts = _split(spark, base, str(tmp_path / "parts"))
    watched, ws = str(tmp_path / "watched"), str(tmp_path / "ws")
    _stage(spark, parts[:stop_after], watched)
    S.resume_landing(spark, watched, ws)
    _stage(spark, parts[stop_after:], watched)
    landed = S.resume_landing(spark, watched, ws)
    src = read_table(spark, base, "queue_messages")
    cols = ["receipt_handle", "message_id", "arrival_ts"]
    assert _rows(landed.select(*cols)) == _rows(src.select(*cols))

    ws2 = str(tmp_path / "ws2")
    watched2 = str(tmp_path / "watched2")
    _stage(spark, parts[:stop_after], watched2)
    S.resume_token_counts(spark, watched2, ws2, ACCEPTING)
    _stage(spark, parts[stop_after:], watched2)
    got = S.resume_token_counts(spark, watched2, ws2, ACCEPTING)
    assert _rows(got) == _rows(J.token_counts_per_window(spark, base))


def test_counts_reset_between_batches(spark, tmp_path):
    # Two made-up files read one per batch: counts of the second batch
    # must not include the first batch's rows.
    import datetime as dt
    src = read_table(spark, data_dir("sf0.001"), "queue_messages").limit(0)
    t0 = dt.datetime(2025, 12, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
    schema = src.schema
    watched = str(tmp_path / "watched")
    for i, bodies in enumerate([["a", "a", "b"], ["a", "c"]]):
        rows = [(f"m{i}{j}", f"rh{i}{j}", 1, b, {}, {}, None, None, t0 + dt.timedelta(seconds=10 * i), 0)
                for j, b in enumerate(bodies)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(watched)
    ws = str(tmp_path / "ws")
    S.resume_token_counts(spark, watched, ws, ACCEPTING, max_files_per_trigger=1)
    per_batch = collections.defaultdict(dict)
    for r in read_batches(spark, f"{ws}/counts", "window_start bigint, token string, n bigint, batch_id int").collect():
        per_batch[r.batch_id][r.token] = per_batch[r.batch_id].get(r.token, 0) + r.n
    assert [per_batch[b] for b in sorted(per_batch)] == [{"a": 2, "b": 1}, {"a": 1, "c": 1}]
    previews = read_batches(spark, f"{ws}/preview", "window_start bigint, token string, n bigint, batch_id int")
    assert previews.groupBy("batch_id").count().where("count > 10").count() == 0


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k string, n int, batch_id int"
    assert read_batches(spark, table, schema).count() == 0
    for batch_id, row in [(0, ("a", 1)), (1, ("b", 2)), (0, ("a", 1)), (1, ("b", 2))]:
        write_batch(spark.createDataFrame([row], "k string, n int"), table, batch_id)
    assert sorted(map(tuple, read_batches(spark, table, schema).collect())) == [("a", 1, 0), ("b", 2, 1)]
    assert [tuple(r) for r in read_batches(spark, table, schema, 1).collect()] == [("b", 2, 1)]


def test_dedup_within_watermark_laws(spark):
    base = data_dir("sf0.01")
    out = S.dedup_within_watermark(spark, base).collect()
    src = read_table(spark, base, "queue_messages").select(
        "message_id", "receipt_handle", "body", "arrival_ts").collect()
    src_rows = set(map(tuple, src))
    assert {r.message_id for r in out} == {r.message_id for r in src}
    assert all(tuple(r) in src_rows for r in out)
    span = collections.defaultdict(list)
    for r in src:
        span[r.message_id].append(r.arrival_ts)
    seen = collections.Counter(r.message_id for r in out)
    for mid, c in seen.items():
        if c > 1:
            assert (max(span[mid]) - min(span[mid])).total_seconds() > 30 * 60


def test_watermarked_counts_are_exact_for_emitted_windows(spark):
    base = data_dir("sf0.01")
    got = {(r.window_start, r.token): r.n for r in S.watermarked_token_counts(spark, base).collect()}
    exact = {(r.window_start, r.token): r.n for r in J.token_counts_per_window(spark, base).collect()}
    assert got and all(exact[k] == v for k, v in got.items())


def test_file_arrivals_and_bridge_bodies(spark):
    base = data_dir("odd")
    events = S.file_arrival_events(spark, base)
    files = read_table(spark, base, "landed_files")
    assert _rows(events) == _rows(files.select("path", "length", "modification_time"))
    sends = S.file_arrival_publish(spark, base, ACCEPTING).collect()
    import json
    for r in sends:
        body = json.loads(r.body)
        assert list(body) == ["path", "length", "modificationTime"] and body["path"] == r.path
        assert r.sent and r.error is None
    bridge = S.object_event_bridge(spark, base, ACCEPTING)
    assert _rows(bridge.select("notification_id", "body")) == _rows(J.event_to_json(spark, base))


def test_per_file_batches(spark):
    base = data_dir("odd")
    files = sorted(read_table(spark, base, "landed_files").collect(),
                   key=lambda f: (f.modification_time, f.path))
    want = set()
    for i, f in enumerate(files, start=1):
        for tok, n in collections.Counter(t for line in plainrules.lines(bytes(f.content))
                                          for t in plainrules.tokens(line)).items():
            want.add((i, f.path, tok, n))
    got = set(map(tuple, S.per_file_batch_token_counts(spark, base).collect()))
    assert got == want


def test_watched_folder_batches(spark, tmp_path):
    from msgtally.streaming.files import per_file_token_counts, start_per_file_token_counts
    from msgtally.streaming.batches import run_available

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "f1.txt").write_bytes(b"a:a\nb")
    os.utime(folder / "f1.txt", (1_000_000, 1_000_000))
    (folder / "f2.txt").write_bytes(b"a\r\nc:\r")
    os.utime(folder / "f2.txt", (2_000_000, 2_000_000))
    out = str(tmp_path / "out")
    run_available(start_per_file_token_counts(spark, str(folder), out, str(tmp_path / "ck")))
    got = {(r.batch_no, os.path.basename(r.path), r.token, r.n)
           for r in per_file_token_counts(spark, out).collect()}
    assert got == {(1, "f1.txt", "a", 2), (1, "f1.txt", "b", 1), (2, "f2.txt", "a", 1), (2, "f2.txt", "c", 1)}


def test_running_totals_never_decrease(spark):
    base = data_dir("sf0.01")
    last = {}
    for r in sorted(J.running_token_totals(spark, base).collect(), key=lambda r: r.window_start):
        assert r.total >= last.get(r.token, 0)
        last[r.token] = r.total
    total = {r.token: r.n for r in J.token_counts(spark, base).collect()}
    assert last == total


def test_batch_preview_is_top_ten(spark):
    got = J.batch_preview(spark, data_dir("sf0.01"))
    assert got.groupBy("window_start").agg(F.max("rank").alias("r")).where("r > 10").count() == 0


def test_merged_table_after_a_replay(spark, tmp_path):
    from msgtally.streaming.merge import KeyedStateTable, sum_counts

    schema = "window_start bigint, token string, n bigint"
    table = KeyedStateTable(str(tmp_path / "state"), schema, sum_counts(["window_start", "token"]))
    batches = [[(0, "a", 1), (0, "b", 2)], [(0, "a", 3)], [(5000, "a", 1)], [(0, "b", 1)]]
    for i in (0, 1, 2, 3, 2):
        write_batch(spark.createDataFrame(batches[i], schema), table.path, i)
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, "a", 4), (0, "b", 3), (5000, "a", 1)]


def test_line_stream_from_folder(spark, tmp_path):
    from msgtally.sources.files import line_stream
    from msgtally.streaming.batches import run_available

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"a\nb\r\nc\rd\n\n\xffe")
    (folder / "b.txt").write_bytes(b"")
    out = str(tmp_path / "out")
    q = (line_stream(spark, str(folder)).writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(out))
    run_available(q)
    got = sorted((r.line_no, r.line) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, ""), (6, "�e")]


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_counts_do_not_depend_on_partitioning(spark, parts):
    from msgtally.operators.counts import sliding_token_counts, token_counts_per_window

    msgs = read_table(spark, data_dir("odd"), "queue_messages")
    for op in (token_counts_per_window, sliding_token_counts, deliveries.dedup_redeliveries):
        assert _rows(op(msgs.repartition(parts))) == _rows(op(msgs))


def test_window_counts_sum_to_token_total(spark):
    base = data_dir("odd")
    total = J.token_counts(spark, base).agg(F.sum("n")).first()[0]
    assert J.token_counts_per_window(spark, base).agg(F.sum("n")).first()[0] == total
    assert J.body_counts_per_window(spark, base).agg(F.sum("n")).first()[0] == \
        read_table(spark, base, "queue_messages").count()


def test_compacted_day_holds_the_same_rows(spark, tmp_path):
    from msgtally.streaming.landing import compact_landed_day

    base = data_dir("sf0.01")
    ws = str(tmp_path / "ws")
    path = S.land_messages(spark, S.read_table_stream(spark, base, "queue_messages"), ws)
    days = [r.arrival_date for r in spark.read.parquet(path).select("arrival_date").distinct().collect()]
    out = str(tmp_path / "compacted")
    for day in days:
        compact_landed_day(spark, path, str(day), out, files=4)
        compact_landed_day(spark, path, str(day), out, files=4)
    from msgtally.streaming.landing import read_compacted

    compacted = read_compacted(spark, out)
    assert _rows(compacted) == _rows(spark.read.parquet(path))


def test_watermarked_sliding_counts_are_exact_for_emitted_windows(spark):
    base = data_dir("sf0.01")
    got = {(r.window_start, r.token): r.n for r in S.watermarked_sliding_token_counts(spark, base).collect()}
    exact = {(r.window_start, r.token): r.n for r in J.sliding_token_counts(spark, base).collect()}
    assert got and all(exact[k] == v for k, v in got.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stateful_running_totals_equal_the_table_form(spark, sf):
    base = data_dir(sf)
    assert _rows(S.running_token_totals(spark, base)) == _rows(J.running_token_totals(spark, base))


def test_stateful_running_totals_across_batches(spark, tmp_path):
    base = data_dir("odd")
    parts = _split(spark, base, str(tmp_path / "parts"), parts=3)
    watched = str(tmp_path / "watched")
    _stage(spark, parts, watched)
    ws = str(tmp_path / "ws")
    q = S.start_running_totals(S.read_table_stream_dir(spark, watched, 1), ws)
    from msgtally.streaming.batches import run_available
    run_available(q)
    assert _rows(S.read_running_totals(spark, ws)) == _rows(J.running_token_totals(spark, base))


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k string, n int, batch_id int"
    write_batch(spark.createDataFrame([("a", 1)], "k string, n int"), table, 0)
    broken = spark.range(0, 1000, 1, 8).select(F.lit("x").alias("k"), F.expr(
        "CAST(IF(id = 999, raise_error('made to fail'), id) AS int)").alias("n"))
    for batch_id in (0, 1):
        with pytest.raises(Exception, match="made to fail"):
            write_batch(broken, table, batch_id)
    assert [tuple(r) for r in read_batches(spark, table, schema).collect()] == [("a", 1, 0)]
