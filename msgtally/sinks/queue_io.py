"""Partition-level queue I/O: delete (acknowledge) and send (publish).

Both run as ``mapInPandas`` over Arrow batches: one client per task, built
on the executor, and requests grouped into the queue's batch size, so the
number of calls is rows / batch size, spread over all tasks. Each returns
one status row per input row, so failures are data, never lost log lines.
A retried task repeats its calls: deletes of an already-deleted handle and
repeated sends are the at-least-once cost the status rows make visible.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.session import ship_package
from msgtally.sinks.queue_client import build_client

DELETE_STATUS_SCHEMA = "queue_id bigint, receipt_handle string, message_id string, acked boolean, error string"
SEND_STATUS_SCHEMA = "key string, body string, sent boolean, message_id string, error string"


def _delete_partition(factory: str, options: dict[str, Any] | None, queues: dict[int, dict] | None,
                      batch_size: int):
    def run(batches):
        import pandas as pd

        clients = {}

        def delete(queue, handles):
            """(ok, error) of each handle, asked from the queue that delivered it."""
            if queues is not None and queue not in queues:
                return [(False, f"queue {queue} is not configured")] * len(handles)
            if queue not in clients:
                clients[queue] = build_client(factory, {**(options or {}), **(queues or {}).get(queue, {})})
            results = []
            for start in range(0, len(handles), batch_size):
                entries = [(str(i), h) for i, h in enumerate(handles[start:start + batch_size])]
                try:
                    answer = {eid: (ok, err) for eid, ok, err in clients[queue].delete(entries)}
                except Exception as exc:  # the whole request failed
                    answer = {eid: (False, f"{type(exc).__name__}: {exc}") for eid, _ in entries}
                results += [answer.get(eid, (False, "no result for entry")) for eid, _ in entries]
            return results

        try:
            for pdf in batches:
                for queue, rows in pdf.groupby("queue_id", dropna=False, sort=False):
                    results = delete(None if pd.isna(queue) else int(queue), rows["receipt_handle"].tolist())
                    yield rows.assign(acked=[bool(ok) for ok, _ in results],
                                      error=[None if ok else err for ok, err in results])
        finally:
            for client in clients.values():
                close = getattr(client, "close", None)
                if close:
                    close()
    return run


def delete_handles(requests: DataFrame, client_factory: str,
                   client_options: dict[str, Any] | None = None,
                   queues: dict[int, dict] | None = None, batch_size: int = 10) -> DataFrame:
    """Send one delete per row of ``requests`` (``queue_id``, ``receipt_handle``,
    ``message_id``) and return ``(queue_id, receipt_handle, message_id, acked, error)``.

    ``queues`` gives the client options of each queue id, so that a handle
    goes back to the queue that issued it; without it, one queue serves all.
    """
    ship_package(requests.sparkSession)
    return (requests.select("queue_id", "receipt_handle", F.col("message_id").cast("string"))
            .mapInPandas(_delete_partition(client_factory, client_options, queues, batch_size),
                         DELETE_STATUS_SCHEMA))


def _send_partition(factory: str, options: dict[str, Any] | None, batch_size: int):
    def run(batches):
        import pandas as pd

        client = build_client(factory, options)
        try:
            for pdf in batches:
                keys = pdf["key"].tolist()
                bodies = pdf["body"].tolist()
                sent, ids, errors = [], [], []
                for start in range(0, len(bodies), batch_size):
                    chunk = bodies[start:start + batch_size]
                    entries = [(str(i), b) for i, b in enumerate(chunk)]
                    try:
                        result = {eid: (mid, err) for eid, mid, err in client.send(entries)}
                    except Exception as exc:  # the whole request failed
                        result = {eid: (None, f"{type(exc).__name__}: {exc}") for eid, _ in entries}
                    for eid, _ in entries:
                        mid, err = result.get(eid, (None, "no result for entry"))
                        ok = mid is not None and err is None
                        sent.append(ok)
                        ids.append(mid if ok else None)
                        errors.append(None if ok else (err or "not accepted"))
                yield pd.DataFrame({"key": keys, "body": bodies, "sent": sent,
                                    "message_id": ids, "error": errors})
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    return run


def send_bodies(rows: DataFrame, key: str, body: str, client_factory: str,
                client_options: dict[str, Any] | None = None, batch_size: int = 10) -> DataFrame:
    """Send one message per row with body ``rows[body]``; return
    ``(key, body, sent, message_id, error)`` per row."""
    ship_package(rows.sparkSession)
    return (rows.select(F.col(key).cast("string").alias("key"), F.col(body).alias("body"))
            .mapInPandas(_send_partition(client_factory, client_options, batch_size),
                         SEND_STATUS_SCHEMA))


def queue_sender(client_factory: str, client_options: dict[str, Any] | None = None):
    """A function that sends rows of ``(key, body)`` through the given client."""
    return lambda rows: send_bodies(rows, "key", "body", client_factory, client_options)
