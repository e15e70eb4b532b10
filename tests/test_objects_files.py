"""Notification, file and approximate jobs against brute-force checks."""

import collections
import math

import pyarrow.parquet as pq
import pytest

import plainrules
from conftest import data_dir
from msgtally.operators.files import file_arrival_events as arrival_events
from msgtally.plans import table_jobs as J
from msgtally.sources.tables import read_table

SFS = ["sf0.01", "odd"]


def _table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("sf", SFS)
def test_event_to_json(spark, sf):
    rows = _table(sf, "object_events")
    want = []
    for r in rows:
        obj = {k: (plainrules.ts_text(v) if k == "event_time" else v) for k, v in r.items()}
        want.append((r["notification_id"], plainrules.dumps(obj)))
    got = [tuple(r) for r in J.event_to_json(spark, data_dir(sf)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sf", SFS)
def test_decoded_object_keys(spark, sf):
    want = {r["notification_id"]: plainrules.url_decode(r["object_key"]) for r in _table(sf, "object_events")}
    got = {r.notification_id: r.decoded_key for r in J.decoded_object_keys(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_text_lines(spark, sf):
    files = _table(sf, "landed_files")
    want = sorted((f["path"], i + 1, line) for f in files
                  for i, line in enumerate(plainrules.lines(f["content"])))
    got = sorted(tuple(r) for r in J.text_line_split(spark, data_dir(sf)).collect())
    assert got == want
    counts = {r.path: r for r in J.line_counts_per_file(spark, data_dir(sf)).collect()}
    for f in files:
        ls = plainrules.lines(f["content"])
        c = counts[f["path"]]
        assert (c.lines, c.empty_lines, c.bytes) == (len(ls), ls.count(""), len(f["content"]))
        try:
            f["content"].decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert c.valid_utf8 == valid
    tok = collections.Counter(t for f in files for line in plainrules.lines(f["content"])
                              for t in plainrules.tokens(line))
    got_tok = {r.token: r.n for r in J.line_token_counts(spark, data_dir(sf)).collect()}
    assert got_tok == dict(tok)


@pytest.mark.parametrize("sf", SFS)
def test_file_arrival_events(spark, sf):
    want = sorted((f["path"], f["length"]) for f in _table(sf, "landed_files"))
    events = arrival_events(read_table(spark, data_dir(sf), "landed_files"))
    assert "content" not in events.columns
    got = sorted((r.path, r.length) for r in events.collect())
    assert got == want


def _first_latencies(sf):
    seen = {}
    for r in _table(sf, "queue_messages"):
        h = r["receipt_handle"]
        if h in seen and seen[h]["arrival_ts"] <= r["arrival_ts"]:
            continue
        seen[h] = r
    out = collections.defaultdict(list)
    for r in seen.values():
        a = dict(r["attributes"] or [])
        if a.get("ApproximateReceiveCount") != "1":
            continue
        s = a.get("SentTimestamp")
        if s is None or not s.lstrip("+-").isdigit():
            continue
        ms = int(r["arrival_ts"].timestamp() * 1_000_000) // 1000
        out[r["queue_id"]].append(ms - int(s))
    return out


@pytest.mark.parametrize("sf", SFS)
def test_latency_quantiles(spark, sf):
    lat = _first_latencies(sf)
    got = {r.queue_id: r for r in J.latency_quantiles_per_queue(spark, data_dir(sf)).collect()}
    assert set(got) == set(lat)
    for q, vals in lat.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[q].n == n
        for p, v in ((0.5, got[q].p50_ms), (0.9, got[q].p90_ms), (0.99, got[q].p99_ms)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("sf", SFS)
def test_approx_distinct_bodies(spark, sf):
    exact = collections.defaultdict(set)
    for r in _table(sf, "queue_messages"):
        ms = int(r["arrival_ts"].timestamp() * 1_000_000) // 1000
        exact[(r["queue_id"], ms - ms % 60000)].add(r["body"])
    got = {(r.queue_id, r.minute_start): r.distinct_bodies
           for r in J.approx_distinct_bodies_per_minute(spark, data_dir(sf)).collect()}
    assert set(got) == set(exact)
    for k, bodies in exact.items():
        n = len(bodies)
        if n < 20:
            assert abs(got[k] - n) <= 1
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", SFS)
def test_approx_heavy_tokens(spark, sf):
    c = collections.Counter(t for r in _table(sf, "queue_messages") for t in plainrules.tokens(r["body"]))
    n = sum(c.values())
    got = {r.token: r.est_n for r in J.approx_heavy_tokens(spark, data_dir(sf)).collect()}
    for tok, cnt in c.items():
        if cnt >= 0.01 * n:
            assert tok in got
    for tok, est in got.items():
        assert c[tok] >= 0.005 * n
        assert abs(est - c[tok]) <= 0.005 * n


@pytest.mark.parametrize("job", [J.md5_body_mismatches, J.message_audit, J.reject_malformed])
def test_quarantine_and_audit_tables_keep_earlier_rows(spark, tmp_path, job):
    base, table = data_dir("odd"), str(tmp_path / "table")
    once = job(spark, base, table).count()
    assert once > 0
    assert job(spark, base, table).count() == spark.read.parquet(table).count() == 2 * once
