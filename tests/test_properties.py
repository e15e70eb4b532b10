"""Round-trip properties over generated rows (one Spark job per property)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import plainrules
from msgtally.functions import envelope as env
from msgtally.functions.jsontext import compact_json
from msgtally.functions.tokens import tokens
from pyspark.sql import functions as F

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
maps = st.none() | st.dictionaries(text, text, max_size=3)
rows = st.lists(st.tuples(st.none() | text, text, text, maps, maps, st.none() | text, st.none() | text),
                min_size=1, max_size=60)

SCHEMA = ("message_id string, receipt_handle string, body string, attributes map<string,string>, "
          "message_attributes map<string,string>, md5_of_body string, md5_of_message_attributes string")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decode_undoes_encode(spark, generated):
    df = spark.createDataFrame(generated, SCHEMA)
    encoded = df.select("*", env.encode_columns().alias("value"))
    decoded = env.with_decoded(encoded.select(F.col("value")))
    got = decoded.collect()
    assert all(r.valid for r in got)
    def norm(row):
        return repr(tuple(sorted(v.items()) if isinstance(v, dict) else v for v in row))

    want = sorted(norm(g) for g in generated)
    back = sorted(norm((r.message_id, r.receipt_handle, r.body, r.attributes, r.message_attributes,
                        r.md5_of_body, r.md5_of_message_attributes)) for r in got)
    assert back == want
    for r in encoded.collect():
        assert r.value == plainrules.dumps(json.loads(r.value))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=":ab \n\r\té", max_size=12), min_size=1, max_size=80))
def test_tokens_match_plain_splitter(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.t for r in df.select(tokens("body").alias("t")).collect()]
    assert got == [plainrules.tokens(b) for b in bodies]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=40))
def test_compact_json_is_wire_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.j for r in df.select(compact_json(F.struct("s")).alias("j")).collect()]
    assert got == [plainrules.dumps({"s": v}) for v in values]
