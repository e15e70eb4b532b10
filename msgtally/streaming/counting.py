"""Per-batch counting and acknowledgement jobs over the landing table.

Each job reads the landing table as a stream and handles every
micro-batch in ``foreachBatch``:

* counts per 5-second arrival window are computed for the batch alone and
  written as that batch's partition, so counts never carry over between
  batches and a replayed batch replaces its own partition;
* the batch's ten largest counts (by ``n`` descending, then key) are
  stored as its readable preview;
* deletes are sent only after the rows they acknowledge are stored:
  landed rows for messages acknowledged on receipt, written counts for
  envelopes acknowledged after processing. Every delete outcome is a row.

The result table of a job is the sum of its batch partitions per window
and key, which equals counting the whole input per window: a window that
straddles two batches gets both batches' counts, and a late row counts in
the window of its own arrival time.
"""

from __future__ import annotations

from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgtally.functions import envelope as env
from msgtally.operators.counts import body_counts_per_window, token_counts_per_window
from msgtally.operators.deliveries import ack_on_receipt
from msgtally.sinks.queue_io import delete_handles
from msgtally.streaming.batches import read_batches, trigger_kwargs, write_batch
from msgtally.functions.timefns import window_start_ms

COUNT_SCHEMAS = {
    "token": "window_start bigint, token string, n bigint, batch_id int",
    "body": "window_start bigint, body string, n bigint, batch_id int",
}
ACK_SCHEMA = "queue_id bigint, receipt_handle string, message_id string, acked boolean, error string, batch_id int"
QUARANTINE_SCHEMA = "offset_id bigint, arrival_ts timestamp, value string, reason string, batch_id int"


def _preview(spark: SparkSession, counts_table: str, batch_id: int, key: str, rows: int) -> DataFrame:
    written = read_batches(spark, counts_table, COUNT_SCHEMAS[key], batch_id)
    return written.orderBy(F.desc("n"), F.asc(key)).limit(rows)


def start_count_job(landed: DataFrame, out: str, checkpoint: str, key: str = "token",
                    preview_rows: int = 10, trigger: dict | None = None,
                    show_preview: bool = False) -> StreamingQuery:
    """Count tokens (``key='token'``) or whole bodies (``key='body'``) of
    each landed batch per arrival window into ``out/counts``, with the
    batch's preview in ``out/preview``; ``show_preview`` also prints it on
    the driver, as a console view of the stream."""
    counter = token_counts_per_window if key == "token" else body_counts_per_window
    counts_table, preview_table = f"{out}/counts", f"{out}/preview"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(counter(batch), counts_table, batch_id)
        preview = _preview(spark, counts_table, batch_id, key, preview_rows)
        write_batch(preview, preview_table, batch_id)
        if show_preview:
            print(f"batch {batch_id}")
            read_batches(spark, preview_table, COUNT_SCHEMAS[key], batch_id).orderBy(
                F.desc("n"), F.asc(key)).show(preview_rows, truncate=False)

    return (landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def start_ack_job(landed: DataFrame, out: str, checkpoint: str,
                  client_factory: str, client_options: dict[str, Any] | None = None,
                  trigger: dict | None = None, queues: dict[int, dict] | None = None) -> StreamingQuery:
    """Delete every landed delivery of each batch (each handle once) from its
    own queue (``queues``: client options by queue id), after it is committed
    to the landing table; outcomes go to ``out/acks``."""
    acks_table = f"{out}/acks"

    def process(batch: DataFrame, batch_id: int) -> None:
        requests = ack_on_receipt(batch)
        write_batch(delete_handles(requests, client_factory, client_options, queues), acks_table, batch_id)

    return (landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def start_envelope_count_job(landed: DataFrame, out: str, checkpoint: str,
                             client_factory: str,
                             client_options: dict[str, Any] | None = None,
                             preview_rows: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Decode each batch of landed envelopes: quarantine the malformed ones
    in ``out/quarantine``, count valid bodies per window into
    ``out/counts``, and only then delete each valid message by its handle,
    recording outcomes in ``out/acks``. Malformed envelopes are never
    counted or deleted."""
    counts_table, preview_table = f"{out}/counts", f"{out}/preview"
    quarantine_table, acks_table = f"{out}/quarantine", f"{out}/acks"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = env.with_decoded(batch, keep_reason=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = decoded.where(~F.col("valid")).select(
                "offset_id", "arrival_ts", "value", F.col("_reason").alias("reason"))
            write_batch(rejects, quarantine_table, batch_id)
            valid = decoded.where("valid")
            counts = (valid.groupBy(window_start_ms("arrival_ts").alias("window_start"), "body")
                      .agg(F.count("*").alias("n")))
            write_batch(counts, counts_table, batch_id)
            write_batch(_preview(spark, counts_table, batch_id, "body", preview_rows),
                        preview_table, batch_id)
            requests = (valid.groupBy("receipt_handle").agg(F.any_value("message_id").alias("message_id"))
                        .withColumn("queue_id", F.lit(None).cast("bigint")))
            write_batch(delete_handles(requests, client_factory, client_options), acks_table, batch_id)
        finally:
            decoded.unpersist()

    return (landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


def window_counts(spark: SparkSession, out: str, key: str = "token") -> DataFrame:
    """The result table of a count job: ``(window_start, key, n)``."""
    parts = read_batches(spark, f"{out}/counts", COUNT_SCHEMAS[key])
    return parts.groupBy("window_start", key).agg(F.sum("n").alias("n"))


def ack_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Every delete outcome recorded by a job, with its batch."""
    return read_batches(spark, f"{out}/acks", ACK_SCHEMA)


def delete_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per delivery: deleted, or the error that the queue last gave.

    Copies of a delivery that landed in different batches are deleted in each.
    """
    return (ack_outcomes(spark, out).groupBy("queue_id", "receipt_handle", "message_id")
            .agg(F.max("acked").alias("acked"), F.max_by("error", "batch_id").alias("error"))
            .withColumn("error", F.when(~F.col("acked"), F.col("error"))))


def failed_deletes(spark: SparkSession, out: str) -> DataFrame:
    """Deletes the queue did not confirm."""
    return ack_outcomes(spark, out).where(~F.col("acked"))


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every malformed envelope a job set aside, with its reason and batch."""
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
