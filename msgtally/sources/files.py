"""Watched folders: arriving files as a stream.

``file_arrivals`` announces every new file without reading it.
``file_stream`` and ``line_stream`` give the contents; Spark's file streams
have no row for a file of zero bytes, which has no content either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgtally.session import ship_package
from msgtally.sources.arrivals import ArrivalsDataSource

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder`` as rows of ``landed_files`` shape:
    ``path, modification_time, length, content`` (content read lazily, only
    when selected)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def file_arrivals(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """``(path, length, modification_time)`` of each new file, empty ones too."""
    ship_package(spark)
    spark.dataSource.register(ArrivalsDataSource)
    reader = spark.readStream.format("arrivals")
    return (reader.option("pathGlobFilter", glob) if glob else reader).load(folder)


def line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files under ``folder``: ``(path, line_no, line)``.

    Lines end at LF, CRLF or a lone CR, invalid UTF-8 becomes U+FFFD, and
    a final terminator adds no empty line. This is the line source a TCP
    text feed would give, fed from files that land in a folder instead.
    """
    from msgtally.operators.files import text_line_split

    return text_line_split(file_stream(spark, folder, glob, max_files_per_trigger))
