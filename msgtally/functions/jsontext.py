"""Compact JSON text from Spark columns, in the wire form the queue carries.

``to_json`` already writes compact JSON, escapes only quote, backslash and
control characters, and leaves non-ASCII and ``/`` as they are. Two
details differ from the wire form and are fixed here, still JVM-side:

* control characters without a short escape come out as ``\\u00XX`` with
  upper-case hex; the wire form uses lower case;
* timestamps need six fraction digits and a ``Z`` in UTC.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Timestamp text of the wire form, e.g. 2025-12-01T06:00:01.995993Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}

# Control characters whose \u00XX escape contains a hex letter: 0x0B, 0x0E,
# 0x0F and 0x1A to 0x1F (0x0A, 0x0C and 0x0D have short escapes).
_UPPER_HEX_ESCAPES = ["0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F"]


@contextmanager
def last_member_counts(spark: SparkSession) -> Iterator[None]:
    """DataFrames put together inside parse objects that repeat a member name, and the last one counts.

    Spark takes the setting into an expression when it resolves it, so the
    session's own setting is back before anything runs.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lower_hex_escapes(text: Column) -> Column:
    """Rewrite ``\\u00XX`` escapes with upper-case hex to lower case.

    An escape is only rewritten when it is preceded by an even number of
    backslashes, so an escaped literal backslash followed by ``u001F`` text
    in the data is left alone.
    """
    out = text
    for code in _UPPER_HEX_ESCAPES:
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u00" + code,
                               "$1\\\\u00" + code.lower())
    return out


def compact_json(struct_col: Column) -> Column:
    """Compact JSON object text of a struct column, nulls written as ``null``."""
    raw = F.to_json(struct_col, JSON_OPTIONS)
    # Only text that holds an upper-case escape pays for the rewrite.
    return F.when(raw.contains("\\u00"), lower_hex_escapes(raw)).otherwise(raw)
