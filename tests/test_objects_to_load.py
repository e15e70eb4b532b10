"""Objects to load, against a plain reading of the received bodies."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

import plainrules
from conftest import data_dir
from msgtally.operators.polls import objects_to_load
from msgtally.sources.tables import SCHEMAS, read_table


def _plain(polls):
    newest = collections.defaultdict(list)
    for polled_at, body in polls:
        try:
            records = json.loads(body)["Records"]
        except (TypeError, ValueError, KeyError):
            continue
        for e in records if isinstance(records, list) else []:
            try:
                name, s3 = e["eventName"], e["s3"]
                bucket, key, seq = s3["bucket"]["name"], s3["object"]["key"], s3["object"]["sequencer"]
            except (TypeError, KeyError):
                continue
            if (all(isinstance(x, str) for x in (name, bucket, key, seq)) and re.fullmatch("[0-9a-fA-F]+", seq)
                    and name.startswith(("ObjectCreated", "ObjectRemoved"))):
                size = s3["object"].get("size")
                newest[bucket, plainrules.url_decode(key)].append(
                    (int(seq, 16), name.startswith("ObjectCreated"), size if type(size) is int else None, polled_at))
    out = {}
    for obj, events in newest.items():
        greatest = max(sequencer for sequencer, *_ in events)
        last = [e for e in events if e[0] == greatest]
        if all(created for _, created, _, _ in last):
            out[obj] = (max((s for _, _, s, _ in last if s is not None), default=None), min(t for *_, t in last))
    return out


def _got(df):
    return {(r.bucket, r.object_key): (r.object_size, r.first_received_at.replace(tzinfo=None)) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_polls(spark, sf):
    table = pq.read_table(f"{data_dir(sf)}/queue_polls.parquet").to_pylist()
    want = _plain([(r["polled_at"].replace(tzinfo=None), m["body"]) for r in table for m in r["messages"] or [] if m])
    got = _got(objects_to_load(read_table(spark, data_dir(sf), "queue_polls")))
    assert want and got == want


def test_odd_bodies(spark):
    def event(key, seq, name="ObjectCreated:Put", **more):
        return {"eventName": name, "s3": {"bucket": {"name": "b"}, "object": {"key": key, "sequencer": seq, **more}}}

    # Made-up notifications.
    bodies = [json.dumps({"Records": r}) for r in (
        [event("a+b%21", "0F", size=1), event("a b!", "f", size=7)],
        [event("gone", "10"), event("gone", "0011", "ObjectRemoved:X")],
        [event("back", "9", "ObjectRemoved:X"), event("back", "00A", size="5")],
        [event("x", "zz"), event("x", 5), 3, None],
        {"eventName": 1}, [{"eventName": "ObjectCreated:Put", "s3": {"bucket": "b"}}],
        [event("big", "f" * 40, size=2.5)])]
    bodies += [bodies[0] + "x", "[]", "", None, '{"Records": null}']
    at = dt.datetime(2025, 12, 1, 6, tzinfo=dt.timezone.utc)
    polls = spark.createDataFrame([(i, 1, 0, at, 30, None, [("m", "h", b, None), None]) for i, b in enumerate(bodies)]
                                  + [(99, 1, 0, at, 30, "E", None)], SCHEMAS["queue_polls"])
    assert {k[1]: v[0] for k, v in _got(objects_to_load(polls)).items()} == {"a b!": 7, "back": None, "big": None}
