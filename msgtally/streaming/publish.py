"""Publishing streams: one queue message per row, every outcome stored.

The rows of a micro-batch are sent once and the outcomes stored as that
batch's first try. With ``fail_on_error`` a batch with a refused message
then fails, so the stream stops instead of reporting a lost message as sent.
A restarted stream runs the batch again: it finds the stored tries and sends
only what the last one left unsent, as a further try. A task that dies
between sending and storing sends its rows again; a queue offers no way
round that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgtally.functions.jsontext import compact_json
from msgtally.streaming.batches import read_batches, trigger_kwargs, write_part

SEND_RESULT = ("key string, body string, sent boolean, message_id string, error string, "
               "batch_id int, try int")


def start_publish_job(source: DataFrame, key: str, body, out: str, checkpoint: str,
                      send: Callable[[DataFrame], DataFrame], fail_on_error: bool,
                      trigger: dict | None = None):
    """Send ``body`` of every row of ``source`` keyed by ``key``.

    ``send`` takes rows of ``(key, body)`` and returns one outcome per row,
    as ``queue_io.queue_sender`` does; ``send_outcomes`` reads the results.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        def last_try() -> tuple[int, DataFrame]:
            """Number of the batch's last try (-1: none), and what it left unsent."""
            log = read_batches(batch.sparkSession, out, SEND_RESULT, batch_id)
            number = log.agg(F.max("try")).first()[0]
            return -1 if number is None else number, log.where((F.col("try") == number) & ~F.col("sent"))

        number, unsent = last_try()
        if number < 0:
            unsent = batch.select(F.col(key).cast("string").alias("key"), body.alias("body"))
        if number < 0 or not unsent.isEmpty():
            write_part(send(unsent.select("key", "body")), out, **{"batch_id": batch_id, "try": number + 1})
        if fail_on_error and not last_try()[1].isEmpty():
            raise RuntimeError(f"batch {batch_id}: the queue refused messages; see {out}")

    return (source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def send_log(spark: SparkSession, out: str) -> DataFrame:
    """Every send and its outcome, refused ones that were sent again included."""
    return read_batches(spark, out, SEND_RESULT)


def send_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per message: accepted, or refused by the last try made."""
    log = send_log(spark, out)
    last = log.groupBy("batch_id").agg(F.max("try").alias("last"))
    return log.join(last, "batch_id").where(F.col("sent") | (F.col("try") == F.col("last"))).drop("last")


def file_arrival_body():
    """``{"path":...,"length":...,"modificationTime":...}`` of a file row."""
    return compact_json(F.struct(F.col("path").alias("path"), F.col("length").alias("length"),
                                 F.col("modification_time").alias("modificationTime")))
