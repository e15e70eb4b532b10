"""Landed text files: arrival events, lines and line tokens.

A file's bytes are decoded as UTF-8 (one U+FFFD per maximal invalid
subpart, byte-order mark kept) and cut into lines at LF, CRLF or a lone
CR. Each file is one row, so the work spreads over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions.ordering import with_position
from msgtally.functions.text import content_lines, is_valid_utf8
from msgtally.functions.tokens import tokens


def file_arrival_events(files: DataFrame) -> DataFrame:
    """One arrival event per file: path, length and modification time.
    The content column is never selected, so a Parquet scan never reads it."""
    return files.select("path", "length", "modification_time")


FILE_ARRIVAL_EVENTS_SQL = "SELECT path, length, modification_time FROM landed_files"


def text_line_split(files: DataFrame) -> DataFrame:
    """One row per line: file path, 1-based line number and the line text."""
    return (files.select("path", F.posexplode(content_lines("content")).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def line_counts_per_file(files: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, bytes and whether the bytes are valid UTF-8."""
    lines = content_lines("content")
    return files.select(
        "path",
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda x: x == "")).cast("bigint").alias("empty_lines"),
        F.octet_length("content").cast("bigint").alias("bytes"),
        is_valid_utf8("content").alias("valid_utf8"))


def line_tokens(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per colon token of every line of every file."""
    keep = list(keep or [])
    return (files.select(*keep, F.explode(content_lines("content")).alias("line"))
            .select(*keep, F.explode(tokens("line")).alias("token")))


def line_token_counts(files: DataFrame) -> DataFrame:
    """``(token, n)`` over all lines of all files."""
    return line_tokens(files).groupBy("token").agg(F.count("*").alias("n"))


def per_file_token_counts(files: DataFrame) -> DataFrame:
    """``(batch_no, path, token, n)``: each file counted as its own batch.

    ``batch_no`` is the file's position in order of modification time, then
    path, as a file stream that takes one file per trigger would number its
    batches. Only the file metadata (path and time, one row per file) is
    numbered, by range partitions rather than one sorted task; the contents
    are tokenised and counted per file in parallel and joined to the
    numbers by path.
    """
    numbers = with_position(files.select("path", "modification_time"),
                            ["modification_time", "path"], "batch_no").select("path", "batch_no")
    counted = (line_tokens(files.select("path", "content"), keep=["path"])
               .groupBy("path", "token").agg(F.count("*").alias("n")))
    return counted.join(numbers, "path").select("batch_no", "path", "token", "n")
