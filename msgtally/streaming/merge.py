"""Keyed state tables that micro-batches merge into.

A state table has one row per key. Each micro-batch reduces its own rows to
one row per key and writes them as its ``batch_id`` partition; reading the
table merges all of them with a ``groupBy`` whose rule gives the same result
however the rows are grouped (a sum, a newest-wins pick, a flag that only
turns on). So a batch writes only its own rows, a batch that runs again
changes nothing, and neither batch boundaries nor arrival order matter.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgtally.streaming.batches import read_batches, trigger_kwargs, write_batch


class KeyedStateTable(NamedTuple):
    """Where a keyed table is, the columns of its rows, and how rows of one key merge."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged table: one row per key."""
        return self.merge(read_batches(spark, self.path, self.schema))


def start_merge(source: DataFrame, table: KeyedStateTable, reduce: Callable[[DataFrame], DataFrame], checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of ``source``, reduced to rows of the table, into ``table``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), table.path, batch_id)

    return (source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).start())


# Merge rules of the tables the jobs keep.

def sum_counts(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Counts per key add up."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("n"))
    return merge


def message_deliveries(rows: DataFrame) -> DataFrame:
    """One row per delivery of a message, however many copies of it arrived."""
    return (rows.groupBy("message_id", "receipt_handle", "queue_id", "body")
            .agg(F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")))


def newest_object_event(rows: DataFrame) -> DataFrame:
    """Per bucket and key: the event with the greatest sequencer (as an
    unsigned hex number), then later event time, then greater id."""
    from msgtally.operators.objects import sequencer_order

    return (rows.groupBy("bucket", "object_key")
            .agg(F.max_by(F.struct("event_name", "object_size", "etag", "event_time", "sequencer",
                                   "notification_id"), sequencer_order()).alias("e"))
            .select("bucket", "object_key", "e.event_name", "e.object_size", "e.etag",
                    "e.event_time", "e.sequencer", "e.notification_id"))


def delivery_state(rows: DataFrame) -> DataFrame:
    """Per handle: landed or not, whether any delete succeeded or was tried,
    and the latest request time."""
    return rows.groupBy("receipt_handle").agg(
        F.max("landed").alias("landed"),
        F.max_by("message_id", "landed").alias("message_id"),
        F.max_by("queue_id", "landed").alias("queue_id"),
        F.max("any_ok").alias("any_ok"),
        F.max("any_entry").alias("any_entry"),
        F.max("last_request_at").alias("last_request_at"))
