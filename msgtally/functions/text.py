"""Text decoding: lines of landed files and URL-encoded object keys.

Both decode bytes as UTF-8 with one U+FFFD per maximal invalid subpart,
the Unicode recommended practice, and both stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(content: Column | str) -> Column:
    """Bytes to text; invalid sequences become U+FFFD, a byte-order mark is kept."""
    return F.make_valid_utf8(_c(content).cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (empty bytes are)."""
    return F.is_valid_utf8(_c(content).cast("string"))


def split_lines(text: Column | str) -> Column:
    """``array<string>`` of the lines of ``text``.

    Lines end at LF, CRLF or a lone CR. A final terminator adds no empty
    line, text after the last terminator is a line, and empty text has
    no lines.
    """
    t = _c(text)
    parts = F.split(t, "\r\n|\r|\n")
    return (F.when(t == "", F.array().cast("array<string>"))
            .when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def content_lines(content: Column | str) -> Column:
    """Lines of file bytes, decoded as UTF-8."""
    return split_lines(utf8_text(content))


def url_decode_key(key: Column | str) -> Column:
    """Decode a URL-encoded object key into its real name.

    ``+`` reads as a space and each ``%XX`` (either case) as that byte; the
    bytes are read as UTF-8. A ``%`` not followed by two hex digits stays
    as it is: it is escaped to ``%25`` before ``url_decode``, which would
    reject it. The JVM decoder reads an encoded surrogate (``ED`` followed by
    ``A0``..``BF``) as one bad sequence where the recommended practice gives
    one U+FFFD per byte; marking that ``ED`` as an always-invalid byte
    (``FF``) gives the recommended result.
    """
    k = _c(key)
    k = F.regexp_replace(k, "%(?![0-9A-Fa-f]{2})", "%25")
    k = F.regexp_replace(k, "(?i)%ED(?=%[AB][0-9A-F])", "%FF")
    return F.url_decode(k)
