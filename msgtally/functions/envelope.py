"""JSON message envelopes: validation, decoding and encoding.

An envelope is one queue message serialised as a JSON object with the
wire member names below. A value is *valid* when it is one complete JSON
object whose known members have the envelope types (strings or null; the
two attribute members null, or objects whose values are strings or null) and
whose ``receiptHandle`` and ``body`` are present and not null. Unknown members,
member order and white space do not matter, and of a repeated member name the
last counts.

Validation runs on Spark's VARIANT type: ``try_parse_json`` rejects
text that is not JSON, and ``schema_of_variant`` reports each member's
JSON type. ``from_json`` alone cannot do this, because it silently turns
a number into its text when the target is a string. The values
themselves are decoded with ``from_json``, which keeps map entries in
source order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgtally.functions.jsontext import compact_json, last_member_counts

# Wire member names, in wire order, with the column each one maps to.
WIRE_MEMBERS = [
    ("messageId", "message_id"),
    ("receiptHandle", "receipt_handle"),
    ("body", "body"),
    ("attributes", "attributes"),
    ("messageAttributes", "message_attributes"),
    ("md5OfBody", "md5_of_body"),
    ("md5OfMessageAttributes", "md5_of_message_attributes"),
]
STRING_MEMBERS = ["messageId", "receiptHandle", "body", "md5OfBody", "md5OfMessageAttributes"]
OBJECT_MEMBERS = ["attributes", "messageAttributes"]

_STR_MAP = T.MapType(T.StringType(), T.StringType())

ENVELOPE_SCHEMA = T.StructType([
    T.StructField(name, _STR_MAP if name in OBJECT_MEMBERS else T.StringType())
    for name, _ in WIRE_MEMBERS
])

# Reasons a value is rejected, in the order they are tested.
REJECT_REASONS = ["null", "empty", "not_json", "wrong_type",
                  "missing_receipt_handle", "missing_body"]


def is_one_json_object(value: Column) -> Column:
    """Whether the text is one complete JSON object, white space around it aside.

    Spark's parser stops after the first value and ignores what follows. Put
    between brackets and behind a member name, the text must fill its place
    exactly: trailing text breaks one of the two or adds a second element.
    Callers resolve it within ``last_member_counts``.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    first = F.schema_of_variant(F.variant_get(listed, "$[0]", "variant"))
    return F.coalesce(first.startswith("OBJECT<") & F.variant_get(listed, "$[1]", "variant").isNull()
                      & member.isNotNull(), F.lit(False))


def _type_col(name: str) -> str:
    return f"_t_{name}"


def with_reject_reason(df: DataFrame, value: str = "value", reason: str = "_reason") -> DataFrame:
    """Add ``reason``: the first rule ``value`` breaks, or null when valid.

    The text is parsed once into a VARIANT and each member's JSON type is
    projected once, before the rules read them; Spark keeps such a
    projection apart instead of re-evaluating it in every rule.
    """
    val = F.col(value)
    v = F.col("_v")
    types = [is_one_json_object(val).alias("_whole")]
    types += [F.schema_of_variant(F.variant_get(v, "$." + m, "variant")).alias(_type_col(m))
              for m in STRING_MEMBERS + OBJECT_MEMBERS]
    entries_ok = [
        F.forall(F.map_values(F.try_variant_get(v, "$." + m, "map<string,variant>")),
                 lambda x: F.coalesce(F.schema_of_variant(x), F.lit("VOID")).isin("STRING", "VOID")).alias(f"_ok_{m}")
        for m in OBJECT_MEMBERS]
    with last_member_counts(df.sparkSession):
        typed = df.withColumn("_v", F.try_parse_json(val)).select("*", *types, *entries_ok)

    is_object = F.col("_whole")
    types_ok = F.lit(True)
    for m in STRING_MEMBERS:
        t = F.col(_type_col(m))
        types_ok = types_ok & (t.isNull() | t.isin("STRING", "VOID"))
    for m in OBJECT_MEMBERS:
        t = F.col(_type_col(m))
        types_ok = types_ok & (t.isNull() | (t == "VOID") | (
            t.startswith("OBJECT<") & F.coalesce(F.col(f"_ok_{m}"), F.lit(False))))

    def present(m: str) -> Column:
        t = F.col(_type_col(m))
        return t.isNotNull() & (t != "VOID")

    rule = (F.when(val.isNull(), F.lit("null"))
            .when(val == "", F.lit("empty"))
            .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
            .when(~types_ok, F.lit("wrong_type"))
            .when(~present("receiptHandle"), F.lit("missing_receipt_handle"))
            .when(~present("body"), F.lit("missing_body")))
    helpers = ["_v", "_whole"] + [_type_col(m) for m in STRING_MEMBERS + OBJECT_MEMBERS] + \
        [f"_ok_{m}" for m in OBJECT_MEMBERS]
    return typed.withColumn(reason, rule).drop(*helpers)


def decode(value: Column | str) -> Column:
    """Struct of the wire members of ``value``, JSON-unescaped."""
    val = F.col(value) if isinstance(value, str) else value
    return F.from_json(val, ENVELOPE_SCHEMA)


def _without_repeats(members: Column, value: Column, name: str) -> Column:
    """``members``, a map decoded from ``value``, with the last value of every key."""
    repeats = F.size(F.array_distinct(F.map_keys(members))) < F.size(members)
    last = F.try_variant_get(F.try_parse_json(value), f"$.{name}", "map<string,string>")
    return F.when(repeats, last).otherwise(members)


def with_decoded(df: DataFrame, value: str = "value", keep_reason: bool = False) -> DataFrame:
    """Add ``valid`` and the decoded message columns (null when invalid)."""
    out = with_reject_reason(df, value).withColumn("_env", decode(value))
    valid = F.col("_reason").isNull()
    found = {wire: F.col("_env." + wire) for wire, _ in WIRE_MEMBERS}
    found |= {wire: _without_repeats(found[wire], F.col(value), wire) for wire in OBJECT_MEMBERS}
    with last_member_counts(df.sparkSession):
        out = out.select("*", valid.alias("valid"), *(F.when(valid, found[wire]).alias(col) for wire, col in WIRE_MEMBERS))
    out = out.drop("_env")
    if not keep_reason:
        out = out.drop("_reason")
    return out


def encode(message_id: Column, receipt_handle: Column, body: Column, attributes: Column,
           message_attributes: Column, md5_of_body: Column,
           md5_of_message_attributes: Column) -> Column:
    """Compact JSON envelope with every wire member, nulls written as null."""
    values = [message_id, receipt_handle, body, attributes, message_attributes,
              md5_of_body, md5_of_message_attributes]
    return compact_json(F.struct(*[c.alias(wire) for c, (wire, _) in zip(values, WIRE_MEMBERS)]))


def encode_columns(prefix: str = "") -> Column:
    """``encode`` over the message columns of a DataFrame."""
    return encode(*[F.col(prefix + col) for _, col in WIRE_MEMBERS])
