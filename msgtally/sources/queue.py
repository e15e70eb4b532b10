"""The queue as a Structured Streaming source (``format("queue")``).

Each micro-batch is one round of polling: one input partition per poller,
each polling on an executor through a client built there from the
``clientFactory`` option, until the queue returns nothing several times in
a row (a single empty answer doesn't mean an empty queue). A queue hands a
message out again if it isn't deleted within the visibility timeout. So a
round ends a tenth of that time after its first message, which leaves the
rest for landing and deleting, and the next round goes on from there. Rows
have the message schema plus ``arrival_ts`` (when the poller received the message) and
``poller_id``.

A queue cannot be re-read: polling the same offset range twice returns
different messages. So the source never deletes; a job runs exactly one
action on each batch, the landing write, and acknowledges from the landed
rows. Offsets come from the clock so they keep rising across restarts;
when the client can report ``pending()`` and the queue is empty, the
offset stays put and no empty batch is planned.

Options: ``clientFactory`` (required, ``"module:callable"``),
``clientOptions`` (JSON object passed to the factory), ``queue`` and
``region`` (passed to the factory as ``queue_name`` and ``region``),
``queueId`` (the ``queue_id`` of the rows), ``numPollers`` (default 1),
``maxMessagesPerPoller`` (a smaller bound for a round; default 0, none),
``visibilityTimeoutSeconds`` (the queue's own, default 30), ``maxPollSeconds``
(a longer or shorter round than a tenth of it), ``maxMessagesPerRequest`` (default 10),
``pollPauseMs`` (pause after each request, default 0).
"""

from __future__ import annotations

import json
import time

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceStreamReader, DataSourceStreamWriter,
                                    DataSourceWriter, InputPartition, WriterCommitMessage)

QUEUE_SOURCE_SCHEMA = (
    "message_id string, receipt_handle string, queue_id bigint, body string, "
    "attributes map<string,string>, message_attributes map<string,string>, "
    "md5_of_body string, md5_of_message_attributes string, arrival_ts timestamp, poller_id int")


def _client_options(opts: dict) -> dict:
    """Factory arguments: ``clientOptions`` plus the ``queue`` and ``region`` options."""
    options = json.loads(opts.get("clientoptions", "{}"))
    if opts.get("queue"):
        options.setdefault("queue_name", opts["queue"])
    if opts.get("region"):
        options.setdefault("region", opts["region"])
    return options


#: Empty answers in a row after which a poller takes the queue for drained.
EMPTY_ANSWERS = 3


class PollPartition(InputPartition):
    """One poller of one micro-batch."""

    def __init__(self, poller_id: int, end_tick: int):
        super().__init__(poller_id)
        self.poller_id = poller_id
        self.end_tick = end_tick


class QueueStreamReader(DataSourceStreamReader):
    """Plans clock offsets and one partition per poller; polls in tasks."""

    def __init__(self, options):
        # Data source option names are case-insensitive.
        opts = {str(k).lower(): v for k, v in options.items()}
        if "clientfactory" not in opts:
            raise ValueError("the queue source needs the clientFactory option")
        self.factory = opts["clientfactory"]
        self.client_options = _client_options(opts)
        self.queue_id = int(opts["queueid"]) if opts.get("queueid") else None
        self.num_pollers = int(opts.get("numpollers", "1"))
        self.max_per_poller = int(opts.get("maxmessagesperpoller", "0")) or float("inf")
        timeout = float(opts.get("visibilitytimeoutseconds", "30"))
        self.max_seconds = float(opts.get("maxpollseconds", timeout / 10))
        self.max_per_request = int(opts.get("maxmessagesperrequest", "10"))
        self.pause_ms = int(opts.get("pollpausems", "0"))
        self._last_tick = 0
        self._planning_client = None

    def __getstate__(self):
        # The planning client stays on the driver; tasks build their own.
        state = dict(self.__dict__)
        state["_planning_client"] = None
        return state

    def _client(self):
        from msgtally.sinks.queue_client import build_client

        return build_client(self.factory, self.client_options)

    def initialOffset(self) -> dict:
        return {"tick": 0}

    def latestOffset(self) -> dict:
        # One client serves every planning call; polling clients live in tasks.
        if self._planning_client is None:
            self._planning_client = self._client()
        pending = getattr(self._planning_client, "pending", None)
        if pending is not None and pending() == 0 and self._last_tick:
            return {"tick": self._last_tick}
        self._last_tick = max(self._last_tick + 1, int(time.time() * 1000))
        return {"tick": self._last_tick}

    def partitions(self, start: dict, end: dict):
        return [PollPartition(p, end["tick"]) for p in range(self.num_pollers)]

    def commit(self, end: dict) -> None:
        # Deletes never happen here: commit only learns an offset, and runs
        # when the next batch starts, so the last batch would never be acked.
        pass

    def read(self, partition: PollPartition):
        import datetime as dt

        client = self._client()
        taken = empty = 0
        end = None
        try:
            while taken < self.max_per_poller and empty < EMPTY_ANSWERS and (end is None or time.monotonic() < end):
                asked = time.monotonic()
                messages = client.receive(min(self.max_per_request, self.max_per_poller - taken))
                if messages and end is None:
                    end = asked + self.max_seconds
                empty = 0 if messages else empty + 1
                now = dt.datetime.now(dt.timezone.utc)
                for m in messages:
                    taken += 1
                    yield (m.get("message_id"), m.get("receipt_handle"),
                           m.get("queue_id", self.queue_id), m.get("body"),
                           m.get("attributes") or {}, m.get("message_attributes") or {},
                           m.get("md5_of_body"), m.get("md5_of_message_attributes"),
                           now, partition.poller_id)
                if self.pause_ms:
                    time.sleep(self.pause_ms / 1000.0)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()


@dataclass
class SendReport(WriterCommitMessage):
    """Sent and failed messages of one write task."""

    sent: int
    failed: int
    first_error: str | None


class QueueWriter(DataSourceWriter):
    """Sends the ``body`` column of every row, in requests of up to
    ``maxMessagesPerRequest``; a write with failed sends fails at commit,
    after every other message has been sent."""

    def __init__(self, options):
        opts = {str(k).lower(): v for k, v in options.items()}
        if "clientfactory" not in opts:
            raise ValueError("the queue sink needs the clientFactory option")
        self.factory = opts["clientfactory"]
        self.client_options = _client_options(opts)
        self.per_request = int(opts.get("maxmessagesperrequest", "10"))

    def write(self, iterator):
        from msgtally.sinks.queue_client import build_client

        client = build_client(self.factory, self.client_options)
        sent = failed = 0
        first_error = None
        chunk: list[str] = []

        def flush():
            nonlocal sent, failed, first_error
            if not chunk:
                return
            entries = [(str(i), b) for i, b in enumerate(chunk)]
            for _, mid, err in client.send(entries):
                if mid is not None and err is None:
                    sent += 1
                else:
                    failed += 1
                    first_error = first_error or err
            chunk.clear()

        try:
            for row in iterator:
                chunk.append(row["body"])
                if len(chunk) >= self.per_request:
                    flush()
            flush()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
        return SendReport(sent, failed, first_error)

    def commit(self, messages) -> None:
        failed = sum(m.failed for m in messages if m is not None)
        if failed:
            error = next((m.first_error for m in messages if m is not None and m.first_error), None)
            raise RuntimeError(f"{failed} queue sends failed, first error: {error}")


class QueueStreamWriter(QueueWriter, DataSourceStreamWriter):
    """The same sink for ``writeStream.format("queue")``: a micro-batch with
    a failed send fails, so the stream stops instead of losing a message."""

    def commit(self, messages, batchId) -> None:
        QueueWriter.commit(self, messages)

    def abort(self, messages, batchId) -> None:
        pass


class QueueDataSource(DataSource):
    """``format("queue")``: a stream of messages polled from a queue, and a
    sink that sends the ``body`` column of each row as one message."""

    @classmethod
    def name(cls) -> str:
        return "queue"

    def schema(self) -> str:
        return QUEUE_SOURCE_SCHEMA

    def streamReader(self, schema):
        return QueueStreamReader(self.options)

    def writer(self, schema, overwrite: bool):
        return QueueWriter(self.options)

    def streamWriter(self, schema, overwrite: bool):
        return QueueStreamWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``queue`` format with the session and ship this package
    to the workers that poll."""
    from msgtally.session import ship_package

    ship_package(spark)
    spark.dataSource.register(QueueDataSource)


def queue_stream(spark: SparkSession, client_factory: str, client_options: dict | None = None,
                 num_pollers: int = 1, max_messages_per_poller: int = 0,
                 queue_id: int | None = None, poll_pause_ms: int = 0,
                 queue: str | None = None, region: str | None = None, visibility_timeout_s: float = 30):
    """A streaming DataFrame of polled messages.

    ``visibility_timeout_s``: how long the queue hides a message after handing it out.
    """
    register(spark)
    reader = spark.readStream.format("queue")
    if queue:
        reader = reader.option("queue", queue)
    if region:
        reader = reader.option("region", region)
    reader = (reader.option("clientFactory", client_factory)
              .option("clientOptions", json.dumps(client_options or {}))
              .option("numPollers", num_pollers)
              .option("maxMessagesPerPoller", max_messages_per_poller)
              .option("pollPauseMs", poll_pause_ms)
              .option("visibilityTimeoutSeconds", visibility_timeout_s))
    if queue_id is not None:
        reader = reader.option("queueId", queue_id)
    return reader.load()
