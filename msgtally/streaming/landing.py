"""Landing: the one action a queue stream's micro-batch runs.

A queue cannot be re-read: polling twice returns different messages. So
each micro-batch does exactly one thing with the polled rows, append them
to a Parquet landing table, and every later step (counting, deleting,
auditing) reads the landed files instead of the queue.

The landing table is written by Spark's file sink. Its metadata log lists
the files of each committed batch; a batch that failed half way leaves
files no reader sees, and its retry writes new files. Nothing is ever
overwritten, and a file-stream reader of the landing table sees committed
batches only. Messages are partitioned by UTC arrival date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from msgtally.functions.timefns import utc_date
from msgtally.operators.deliveries import ack_on_receipt
from msgtally.sources.tables import SCHEMAS, bounded
from msgtally.sinks.queue_io import DELETE_STATUS_SCHEMA
from msgtally.streaming.batches import has_batch, make_folder, read_batches, trigger_kwargs, write_batch, write_part

LANDED_MESSAGE_SCHEMA = T.StructType(SCHEMAS["queue_messages"].fields
                                     + [T.StructField("arrival_date", T.DateType())])
DRAINED_MESSAGE_SCHEMA = T.StructType([*LANDED_MESSAGE_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])
LANDED_ENVELOPE_SCHEMA = SCHEMAS["queue_envelopes"]
DELETE_OUTCOME = f"{DELETE_STATUS_SCHEMA}, batch_id int, try int"


def start_message_landing(source: DataFrame, landing: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append polled messages to ``landing``, partitioned by ``arrival_date``."""
    rows = source.withColumn("arrival_date", utc_date("arrival_ts"))
    return (rows.writeStream.format("parquet").partitionBy("arrival_date")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start(landing))


def start_drain(source: DataFrame, landing: str, acks: str, checkpoint: str,
                delete: Callable[[DataFrame], DataFrame], trigger: dict | None = None, tries: int = 3) -> StreamingQuery:
    """Land every micro-batch of polled messages and delete it from the queue at once.

    The batch is written to ``landing`` first; what is deleted is read from
    there. ``delete`` takes delete requests and returns an outcome for each (as
    ``queue_io.delete_handles`` does); refused ones are repeated, up to
    ``tries`` times, and every outcome is a row of ``acks``. A batch that runs
    again after a failure polls nothing if it has landed: it deletes what is
    there. Messages that didn't land stay in the queue.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not has_batch(spark, landing, batch_id):
            write_batch(batch.withColumn("arrival_date", utc_date("arrival_ts")), landing, batch_id)
        requests = ack_on_receipt(read_batches(spark, landing, DRAINED_MESSAGE_SCHEMA, batch_id))
        for number in range(tries):
            write_part(delete(requests), acks, **{"batch_id": batch_id, "try": number})
            outcomes = read_batches(spark, acks, DELETE_OUTCOME, batch_id)
            requests = outcomes.where((F.col("try") == number) & ~F.col("acked"))
            if requests.isEmpty():
                break

    make_folder(source.sparkSession, landing)  # a counting stream can start before the first batch
    return (source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def start_envelope_landing(source: DataFrame, landing: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append raw envelope rows unchanged; nothing is decoded or deleted."""
    return (source.select("offset_id", "arrival_ts", "poller_id", "value")
            .writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start(landing))


def read_landed_messages(spark: SparkSession, landing: str) -> DataFrame:
    """Committed landed messages, as a batch table."""
    return spark.read.schema(LANDED_MESSAGE_SCHEMA).parquet(landing)


def stream_landed_messages(spark: SparkSession, landing: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Committed landed messages, as a stream (batches appear once committed)."""
    return bounded(spark.readStream.schema(LANDED_MESSAGE_SCHEMA), max_files_per_trigger).parquet(landing)


def read_landed_envelopes(spark: SparkSession, landing: str) -> DataFrame:
    """Committed landed envelopes, as a batch table."""
    return spark.read.schema(LANDED_ENVELOPE_SCHEMA).parquet(landing)


def stream_drained_messages(spark: SparkSession, landing: str) -> DataFrame:
    """What ``start_drain`` lands, as a stream."""
    return bounded(spark.readStream.schema(DRAINED_MESSAGE_SCHEMA)).parquet(landing)


def stream_landed_envelopes(spark: SparkSession, landing: str) -> DataFrame:
    """Committed landed envelopes, as a stream."""
    return bounded(spark.readStream.schema(LANDED_ENVELOPE_SCHEMA)).parquet(landing)


def landed_projection(df: DataFrame) -> DataFrame:
    """The landed columns in table order."""
    return df.select(*[F.col(f.name) for f in LANDED_MESSAGE_SCHEMA.fields])


def compact_landed_day(spark: SparkSession, landing: str, day: str, out: str, files: int = 64) -> None:
    """Copy one closed arrival day of the landing table into ``files`` large
    Parquet files, as partition ``arrival_date`` of the table ``out``, for batch readers.

    A streaming landing table gains files every micro-batch (one per task
    and date); batch jobs over whole days read the compacted copy instead.
    The landing table itself is never rewritten: its file log stays the
    record of what was landed. A second copy of a day replaces the first.
    """
    date = F.lit(day).cast("date")
    rows = read_landed_messages(spark, landing).where(F.col("arrival_date") == date)
    write_part(rows.repartitionByRange(files, "arrival_ts", "receipt_handle"), out, arrival_date=dt.date.fromisoformat(day))


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    """Every compacted day under ``out``."""
    return read_batches(spark, out, LANDED_MESSAGE_SCHEMA)
