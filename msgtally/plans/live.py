"""Long-running flows against a live queue.

Each flow starts its queries side by side with a processing-time trigger
(5 seconds by default) and returns their handles; stop them with
``stop_all``. Every query keeps its checkpoint under ``workspace``, so a
restarted flow resumes after its last committed batch.

* ``start_token_count_flow`` / ``start_body_count_flow``: poll, land,
  delete what landed (acknowledge on receipt), count tokens or whole
  bodies per batch and keep each batch's top ten as its preview.
* ``start_envelope_count_flow``: poll, land each message as its JSON
  envelope without deleting, then decode, quarantine malformed
  envelopes, count valid bodies, and delete only after the counts are
  written (acknowledge after processing).
* ``start_file_bridge``: announce each new file of a watched folder as one
  queue message, never reading the files.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgtally.functions.envelope import encode_columns
from msgtally.session import ship_package
from msgtally.sinks.queue_io import delete_handles, queue_sender
from msgtally.sources.files import file_arrivals
from msgtally.sources.queue import queue_stream
from msgtally.streaming import counting, landing
from msgtally.streaming.publish import file_arrival_body, start_publish_job

BATCH_TRIGGER = {"processingTime": "5 seconds"}


def _source(spark: SparkSession, client_factory: str, client_options: dict | None,
            pollers: int, per_poller: int, queue_id: int | None, pause_ms: int, timeout_s: float) -> DataFrame:
    return queue_stream(spark, client_factory, client_options, num_pollers=pollers,
                        max_messages_per_poller=per_poller, queue_id=queue_id,
                        poll_pause_ms=pause_ms, visibility_timeout_s=timeout_s)


def start_message_count_flow(spark: SparkSession, workspace: str, client_factory: str,
                             client_options: dict[str, Any] | None = None, key: str = "token",
                             pollers: int = 1, per_poller: int = 0, queue_id: int | None = None,
                             trigger: dict | None = None, pause_ms: int = 0,
                             visibility_timeout_s: float = 30) -> list[StreamingQuery]:
    """Two queries: one lands messages and deletes them, the other counts what landed.

    Each poller waits ``pause_ms`` after every request. ``visibility_timeout_s``
    is how long the queue hides a message after handing it out; messages land
    and are deleted within that time.
    """
    trigger = trigger or BATCH_TRIGGER
    ship_package(spark)
    path = f"{workspace}/landing"
    source = _source(spark, client_factory, client_options, pollers, per_poller, queue_id, pause_ms, visibility_timeout_s)
    drain = landing.start_drain(source, path, f"{workspace}/acks", f"{workspace}/_checkpoints/landing",
                                lambda requests: delete_handles(requests, client_factory, client_options), trigger)
    counts = counting.start_count_job(landing.stream_drained_messages(spark, path), workspace,
                                      f"{workspace}/_checkpoints/counts", key, trigger=trigger)
    return [drain, counts]


def start_token_count_flow(spark: SparkSession, workspace: str, client_factory: str,
                           client_options: dict[str, Any] | None = None, **kw) -> list[StreamingQuery]:
    """The message flow counting colon tokens."""
    return start_message_count_flow(spark, workspace, client_factory, client_options, "token", **kw)


def start_body_count_flow(spark: SparkSession, workspace: str, client_factory: str,
                          client_options: dict[str, Any] | None = None, **kw) -> list[StreamingQuery]:
    """The message flow counting whole bodies."""
    return start_message_count_flow(spark, workspace, client_factory, client_options, "body", **kw)


def as_envelopes(messages: DataFrame) -> DataFrame:
    """Polled messages as envelope rows: each whole message as one JSON
    ``value``, with its arrival time and poller. A live queue has no stream
    position, so ``offset_id`` is a 64-bit hash of the receipt handle: the
    same for every copy of one delivery, different across deliveries."""
    return messages.select(
        F.xxhash64("receipt_handle").alias("offset_id"), "arrival_ts", "poller_id",
        encode_columns().alias("value"))


def start_envelope_count_flow(spark: SparkSession, workspace: str, client_factory: str,
                              client_options: dict[str, Any] | None = None, pollers: int = 1,
                              per_poller: int = 0, queue_id: int | None = None,
                              trigger: dict | None = None, pause_ms: int = 0,
                              visibility_timeout_s: float = 30) -> list[StreamingQuery]:
    """Landing (no delete) and decode-count-then-delete queries."""
    trigger = trigger or BATCH_TRIGGER
    ship_package(spark)
    path = f"{workspace}/landing"
    source = as_envelopes(_source(spark, client_factory, client_options, pollers, per_poller,
                                  queue_id, pause_ms, visibility_timeout_s))
    land = landing.start_envelope_landing(source, path, f"{workspace}/_checkpoints/landing", trigger)
    counts = counting.start_envelope_count_job(landing.stream_landed_envelopes(spark, path),
                                               workspace, f"{workspace}/_checkpoints/counts",
                                               client_factory, client_options, trigger=trigger)
    return [land, counts]


def start_file_bridge(spark: SparkSession, folder: str, workspace: str, client_factory: str,
                      client_options: dict[str, Any] | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Send one message per new file of ``folder``; outcomes in ``workspace/sends``."""
    ship_package(spark)
    return start_publish_job(file_arrivals(spark, folder), "path", file_arrival_body(),
                           f"{workspace}/sends", f"{workspace}/_checkpoints/bridge",
                           queue_sender(client_factory, client_options), fail_on_error=False,
                           trigger=trigger or BATCH_TRIGGER)


def stop_all(queries: list[StreamingQuery]) -> None:
    """Stop every query of a flow; restarting with the same workspace resumes it."""
    for q in queries:
        q.stop()


def queue_settings(spark: SparkSession, tables: str, queue_id: int) -> dict[str, Any]:
    """The configuration row of one queue from the ``queues`` table (a small,
    fixed configuration table: one row is read)."""
    from msgtally.sources.tables import read_table

    rows = read_table(spark, tables, "queues").where(F.col("queue_id") == queue_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"queue {queue_id} is not configured exactly once")
    return rows[0].asDict()


def start_configured_flow(spark: SparkSession, tables: str, queue_id: int, workspace: str,
                          client_factory: str, client_options: dict[str, Any] | None = None,
                          key: str = "token", pollers: int = 1,
                          per_poller: int = 0, pause_ms: int = 0) -> list[StreamingQuery]:
    """Start the flow a queue's configuration asks for: its name and region
    go to the client, its batch interval becomes the trigger, and its ack
    mode picks acknowledging on receipt (messages are counted by ``key``)
    or after processing (envelopes, deleted once their counts are written).
    """
    import warnings

    conf = queue_settings(spark, tables, queue_id)
    options = dict(client_options or {})
    options.setdefault("queue_name", conf["queue_name"])
    if conf.get("region"):
        options.setdefault("region", conf["region"])
    trigger = {"processingTime": f"{conf['batch_seconds']} seconds"}
    if conf.get("ack_mode") == "after_processing":
        if conf["visibility_timeout_s"] < 2 * conf["batch_seconds"]:
            warnings.warn(f"queue {queue_id}: a visibility timeout of {conf['visibility_timeout_s']} s "
                          f"may expire before a {conf['batch_seconds']} s batch is counted and "
                          "deleted, and the queue would deliver its messages again", stacklevel=2)
        return start_envelope_count_flow(spark, workspace, client_factory, options, pollers,
                                         per_poller, queue_id, trigger, pause_ms, conf["visibility_timeout_s"])
    return start_message_count_flow(spark, workspace, client_factory, options, key, pollers,
                                    per_poller, queue_id, trigger, pause_ms, conf["visibility_timeout_s"])
