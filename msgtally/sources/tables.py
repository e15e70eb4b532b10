"""Readers for the landed tables, as batch or streaming DataFrames.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder. The schemas are declared, never inferred, so a streaming read
starts without sampling and a batch read prunes columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

_STR_MAP = T.MapType(T.StringType(), T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "queues": T.StructType([
        T.StructField("queue_id", T.LongType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("ack_mode", T.StringType()),
        T.StructField("batch_seconds", T.IntegerType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("slide_seconds", T.IntegerType()),
        T.StructField("visibility_timeout_s", T.IntegerType()),
        T.StructField("max_receive_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "object_events": T.StructType([
        T.StructField("notification_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("sequencer", T.StringType()),
        T.StructField("principal_id", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("request_id", T.StringType()),
    ]),
    "publish_log": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("notification_id", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("body_bytes", T.IntegerType()),
    ]),
    "queue_polls": T.StructType([
        T.StructField("poll_id", T.LongType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("poller_id", T.IntegerType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("visibility_timeout_s", T.IntegerType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("messages", T.ArrayType(T.StructType([
            T.StructField("message_id", T.StringType()),
            T.StructField("receipt_handle", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("md5_of_body", T.StringType()),
        ]))),
    ]),
    "queue_messages": T.StructType([
        T.StructField("message_id", T.StringType()),
        T.StructField("receipt_handle", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("attributes", _STR_MAP),
        T.StructField("message_attributes", _STR_MAP),
        T.StructField("md5_of_body", T.StringType()),
        T.StructField("md5_of_message_attributes", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("poller_id", T.IntegerType()),
    ]),
    "queue_envelopes": T.StructType([
        T.StructField("offset_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("poller_id", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "ack_log": T.StructType([
        T.StructField("ack_id", T.LongType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("entries", T.ArrayType(T.StructType([
            T.StructField("receipt_handle", T.StringType()),
            T.StructField("message_id", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("error_code", T.StringType()),
        ]))),
    ]),
    "landed_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
}

#: New files that one micro-batch of a landing, deleting or counting stream takes, in bytes.
BATCH_BYTES = 64 << 30

MESSAGE_COLUMNS = [f.name for f in SCHEMAS["queue_messages"].fields]


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def bounded(reader: DataStreamReader, max_files: int | None = None) -> DataStreamReader:
    """Limit a file stream's micro-batches to ``max_files`` files, or by bytes."""
    return reader.option("maxFilesPerTrigger", max_files) if max_files else \
        reader.option("maxBytesPerTrigger", BATCH_BYTES)


def read_table_stream(spark: SparkSession, base: str, name: str, in_batches: bool = False) -> DataFrame:
    """Streaming read of table ``name``: every Parquet file that appears as
    ``<name>.parquet`` (a file or a folder of part files) under ``base``.

    A file stream needs a folder, so a single-file table is read through
    its parent folder with a glob filter on the file name. ``in_batches``
    bounds each micro-batch; streams whose watermark moves between batches
    go without.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if in_batches:
        reader = bounded(reader)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(where) and files.getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
