"""Envelope jobs against a plain-Python reading of the same rules."""

import collections
import json

import pyarrow.parquet as pq
import pytest

import plainrules
from conftest import data_dir
from msgtally.plans import stream_jobs as S
from stub_queue import ACCEPTING
from msgtally.plans import table_jobs as J


def _envelopes(sf):
    return pq.read_table(f"{data_dir(sf)}/queue_envelopes.parquet").to_pylist()


SFS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SFS)
def test_reject_reasons(spark, sf):
    want = sorted((r["offset_id"], plainrules.envelope_reason(r["value"])) for r in _envelopes(sf)
                  if plainrules.envelope_reason(r["value"]) is not None)
    got = sorted(tuple(r) for r in J.envelope_reject_reasons(spark, data_dir(sf)).collect())
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_reject_malformed_plus_valid_is_input(spark, sf):
    rows = _envelopes(sf)
    rejected = J.reject_malformed(spark, data_dir(sf)).collect()
    valid = [r for r in J.envelope_decode(spark, data_dir(sf)).collect() if r.valid]
    assert len(rejected) + len(valid) == len(rows)
    by_offset = {r["offset_id"]: r["value"] for r in rows}
    assert all(by_offset[r.offset_id] == r.value for r in rejected)


@pytest.mark.parametrize("sf", SFS)
def test_decode(spark, sf):
    got = {r.offset_id: r for r in J.envelope_decode(spark, data_dir(sf)).collect()}
    rows = _envelopes(sf)
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["offset_id"]]
        ok = plainrules.envelope_reason(r["value"]) is None
        assert g.valid == ok
        if not ok:
            assert g.body is None and g.receipt_handle is None
            continue
        obj = json.loads(r["value"])
        assert g.message_id == obj.get("messageId")
        assert g.receipt_handle == obj["receiptHandle"]
        assert g.body == obj["body"]
        assert g.md5_of_body == obj.get("md5OfBody")
        assert (g.attributes or None) == (obj.get("attributes") or None)


@pytest.mark.parametrize("sf", SFS)
def test_body_counts(spark, sf):
    want = collections.Counter(json.loads(r["value"])["body"] for r in _envelopes(sf)
                               if plainrules.envelope_reason(r["value"]) is None)
    got = {r.body: r.n for r in J.envelope_body_counts(spark, data_dir(sf)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("sf", SFS)
def test_deduped_body_counts(spark, sf):
    first = {}
    free = []
    for r in _envelopes(sf):
        if plainrules.envelope_reason(r["value"]) is not None:
            continue
        obj = json.loads(r["value"])
        mid = obj.get("messageId")
        if mid is None:
            free.append(obj["body"])
            continue
        key = (r["arrival_ts"], r["offset_id"])
        if mid not in first or key < first[mid][0]:
            first[mid] = (key, obj["body"])
    want = collections.Counter([b for _, b in first.values()] + free)
    got = {r.body: r.n for r in J.deduped_envelope_body_counts(spark, data_dir(sf)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("sf", SFS)
def test_normalize(spark, sf):
    want = {}
    for r in _envelopes(sf):
        if plainrules.envelope_reason(r["value"]) is None:
            obj = json.loads(r["value"])
            want[r["offset_id"]] = plainrules.dumps({k: obj.get(k) for k in plainrules.WIRE})
    got = {r.offset_id: r.value for r in J.envelope_normalize(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_ack_after_processing(spark, sf):
    want = {}
    for r in _envelopes(sf):
        if plainrules.envelope_reason(r["value"]) is None:
            obj = json.loads(r["value"])
            want.setdefault(obj["receiptHandle"], obj.get("messageId"))
    got = {r.receipt_handle: r.message_id for r in J.ack_after_processing(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_envelope_encode_round_trip(spark, sf):
    rows = pq.read_table(f"{data_dir(sf)}/queue_messages.parquet").to_pylist()
    got = [r.value for r in J.envelope_encode(spark, data_dir(sf)).collect()]
    want = []
    for r in rows:
        obj = {"messageId": r["message_id"], "receiptHandle": r["receipt_handle"], "body": r["body"],
               "attributes": None if r["attributes"] is None else dict(r["attributes"]),
               "messageAttributes": None if r["message_attributes"] is None else dict(r["message_attributes"]),
               "md5OfBody": r["md5_of_body"], "md5OfMessageAttributes": r["md5_of_message_attributes"]}
        want.append(plainrules.dumps(obj))
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("sf", SFS)
def test_body_counts_per_window(spark, sf):
    want = collections.Counter()
    for r in _envelopes(sf):
        if plainrules.envelope_reason(r["value"]) is None:
            ms = int(r["arrival_ts"].timestamp() * 1_000_000) // 1000
            want[(ms - ms % 5000, json.loads(r["value"])["body"])] += 1
    got = {(r.window_start, r.body): r.n
           for r in J.envelope_body_counts_per_window(spark, data_dir(sf)).collect()}
    assert got == dict(want)
    streamed = {(r.window_start, r.body): r.n
                for r in S.envelope_count_stream(spark, data_dir(sf), ACCEPTING).collect()}
    assert streamed == dict(want)


def test_normalize_twice_changes_nothing(spark):
    from msgtally.operators.envelopes import envelope_normalize
    from msgtally.sources.tables import read_table

    once = envelope_normalize(read_table(spark, data_dir("odd"), "queue_envelopes"))
    twice = envelope_normalize(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
