"""Golden cases for the tokeniser, the envelope rules, lines and JSON text,
plus a property check of the tokeniser against a plain-Python splitter."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

import plainrules
from msgtally.functions import envelope as env
from msgtally.functions.jsontext import compact_json
from msgtally.functions.text import content_lines, url_decode_key
from msgtally.functions.tokens import tokens

TOKEN_CASES = [
    ("Car Car River", ["Car Car River"]),
    ("Car:Car:River", ["Car", "Car", "River"]),
    ("a::b", ["a", "", "b"]),
    (":a", ["", "a"]),
    ("a:b::", ["a", "b"]),
    (":", []),
    ("", [""]),
    ("a:\n", ["a", "\n"]),
    ("A:a: a", ["A", "a", " a"]),
    ('{"t":"12:30"}', ['{"t"', '"12', '30"}']),
]


def test_tokeniser_golden(spark):
    df = spark.createDataFrame([(b,) for b, _ in TOKEN_CASES], "body string")
    got = [r.t for r in df.select(tokens("body").alias("t")).collect()]
    assert got == [t for _, t in TOKEN_CASES]


def test_tokeniser_matches_plain_splitter_on_all_short_strings(spark):
    alphabet = ["a", ":", " ", "\n"]
    bodies = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.t for r in df.select("body", tokens("body").alias("t")).collect()}
    assert all(got[b] == plainrules.tokens(b) for b in bodies)
    assert len(bodies) == 1365


ENVELOPE_CASES = [
    ('{"body":"x","receiptHandle":"r"}', None),
    ('{"body":"x","receiptHandle":"r","extra":1}', None),
    ('{"body":"x","receiptHandle":"r","attributes":5}', "wrong_type"),
    ('{"body":"x"}', "missing_receipt_handle"),
    ("{}", "missing_receipt_handle"),
    ('{"receiptHandle":"r","body":null}', "missing_body"),
    ('{"messageId":"1","body":', "not_json"),
    ("not json", "not_json"),
    # Invented envelopes: white space around one is allowed, anything else is not.
    ('\n\t {"receiptHandle":"h","body":"b"} \r\n', None),
    ('{"receiptHandle":"h","body":"b"}{"receiptHandle":"h","body":"b"}', "not_json"),
    ('{"receiptHandle":"h","body":"b"}}', "not_json"),
    ('{"receiptHandle":"h","body":"b"} junk}', "not_json"),
    ('{"receiptHandle":"h","body":"b"},{"a":1}', "not_json"),
    ("[1]", "not_json"),
    ("", "empty"),
    (None, "null"),
    ('{"body":5,"receiptHandle":"r"}', "wrong_type"),
    ('{"body":"x","receiptHandle":"r","attributes":{"a":1}}', "wrong_type"),
    ('{\n  "receiptHandle" : "r",\n  "body" : "\\u00e9"\n}', None),
]


def test_envelope_rules_golden(spark):
    df = spark.createDataFrame([(v,) for v, _ in ENVELOPE_CASES], "value string")
    got = [r._reason for r in env.with_reject_reason(df).collect()]
    assert got == [reason for _, reason in ENVELOPE_CASES]
    assert [plainrules.envelope_reason(v) for v, _ in ENVELOPE_CASES] == got


def test_sample_envelope_round_trips(spark):
    # Placeholder id and handle; the checksum is md5 of the body.
    sample = ('{"messageId":"m-1","receiptHandle":"rh-1","body":"Car Car River","attributes":{},'
              '"messageAttributes":{},"md5OfBody":"b5c0bbc9aae566125acfb63a606656fe",'
              '"md5OfMessageAttributes":null}')
    df = spark.createDataFrame([(sample,)], "value string")
    decoded = env.with_decoded(df)
    again = decoded.select(env.encode_columns().alias("v")).first().v
    assert again == sample
    assert decoded.first().body == "Car Car River"


def test_lines_golden(spark):
    df = spark.createDataFrame([(b"a\nb\r\nc\rd\n\n\xffe",)], "content binary")
    assert df.select(content_lines("content").alias("l")).first().l == ["a", "b", "c", "d", "", "\ufffde"]


def test_json_text_escapes(spark):
    # Made-up text with every kind of character the wire form treats specially.
    text = 'q"b\\s/\b\f\n\r\t\x01\x0b\x1f\x7fé😀'
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(compact_json(F.struct("s")).alias("j")).first().j
    assert got == plainrules.dumps({"s": text})
    assert json.loads(got) == {"s": text}


@pytest.mark.parametrize("key", ["a+b%20c", "%E2%82%AC", "%e2%82", "100%", "%zz", "%ED%A0%80", "x%3Ay", "%F0%9F%98%80"])
def test_url_keys(spark, key):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(url_decode_key("k").alias("d")).first().d == plainrules.url_decode(key)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_are_dense_and_ordered(spark, partitions):
    from msgtally.functions.ordering import with_position

    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "t int, k string")
    got = sorted((r.position, r.t, r.k) for r in with_position(df, ["t", "k"], partitions=partitions).collect())
    assert [p for p, _, _ in got] == list(range(1, 201))
    assert [(t, k) for _, t, k in got] == sorted(rows)


def test_positions_of_many_wide_rows(spark):
    from pyspark.sql import functions as F

    from msgtally.functions.ordering import with_position

    rows = spark.range(600_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = with_position(rows, ["k"]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (600_000, 1, 600_000)


def test_command_line_lists_and_runs_a_job(spark, tmp_path, capsys):
    from conftest import data_dir
    from msgtally.__main__ import jobs, main

    assert {"token_counts", "token_count_stream", "sender_sessions"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "token_counts:" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["token_counts", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
