"""Streaming jobs over the landed tables.

Each job reads its input table as a file stream, runs the same
Structured Streaming queries it would run against a live source, drains
the input (``availableNow``) and returns the job's result table as a
batch DataFrame. Checkpoints and output tables go to a fresh folder under
the session's ``spark.checkpoint.dir``. Jobs that send or delete messages
take a client factory for the queue.

The same start functions run live: give a queue source
(``msgtally.sources.queue``) and a processing-time trigger, e.g.
``{"processingTime": "5 seconds"}``, and leave the queries running.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgtally.functions.tokens import explode_tokens
from msgtally.operators.acks import ack_entries
from msgtally.operators.envelopes import event_to_json
from msgtally.operators.files import file_arrival_events as arrival_projection
from msgtally.operators.polls import received_messages
from msgtally.session import new_workspace
from msgtally.sinks.queue_io import SEND_STATUS_SCHEMA, queue_sender, send_bodies
from msgtally.sources.tables import SCHEMAS, bounded, read_table, read_table_stream
from msgtally.streaming import counting, landing, matching, merge
from msgtally.streaming.batches import run_available
from msgtally.streaming.publish import file_arrival_body, send_outcomes, start_publish_job


def _drain(query) -> None:
    run_available(query)


# Landing.

def land_messages(spark: SparkSession, source: DataFrame, workspace: str) -> str:
    """Land a message stream into ``workspace/landing``; returns that path."""
    path = f"{workspace}/landing"
    _drain(landing.start_message_landing(source, path, f"{workspace}/_checkpoints/landing"))
    return path


def queue_landing(spark: SparkSession, base: str) -> DataFrame:
    """Received messages landed append-only, partitioned by arrival date."""
    ws = new_workspace(spark, "queue_landing")
    path = land_messages(spark, read_table_stream(spark, base, "queue_messages", in_batches=True), ws)
    return landing.landed_projection(landing.read_landed_messages(spark, path))


def envelope_landing(spark: SparkSession, base: str) -> DataFrame:
    """The raw envelope stream landed unchanged; nothing decoded or deleted."""
    ws = new_workspace(spark, "envelope_landing")
    path = f"{ws}/landing"
    _drain(landing.start_envelope_landing(read_table_stream(spark, base, "queue_envelopes", in_batches=True),
                                          path, f"{ws}/_checkpoints/landing"))
    return landing.read_landed_envelopes(spark, path)


def poll_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every message of every answer to a receive request, landed as it comes."""
    ws = new_workspace(spark, "poll_landing")
    messages = received_messages(read_table_stream(spark, base, "queue_polls", in_batches=True))
    _drain(messages.writeStream.format("parquet").option("checkpointLocation", f"{ws}/_checkpoints/landing")
           .trigger(availableNow=True).start(f"{ws}/landing"))
    return spark.read.schema(messages.schema).parquet(f"{ws}/landing")


# Counting streams.

def queue_clients(spark: SparkSession, base: str) -> dict[int, dict[str, str]]:
    """Client options (name and region) of each configured queue; the table
    holds one row per queue."""
    rows = read_table(spark, base, "queues").select("queue_id", "queue_name", "region").collect()
    return {r.queue_id: {"queue_name": r.queue_name} | ({"region": r.region} if r.region else {})
            for r in rows}


def run_message_counts(spark: SparkSession, source: DataFrame, workspace: str, key: str,
                       client_factory: str, client_options: dict[str, Any] | None = None,
                       landed_files_per_batch: int | None = None,
                       queues: dict[int, dict] | None = None) -> DataFrame:
    """Land ``source``, delete what landed, count each batch per window;
    return the window counts. ``landed_files_per_batch`` caps how many
    landed files one counting batch takes."""
    path = land_messages(spark, source, workspace)
    # Acknowledging and counting both read the committed landing table and
    # do not depend on each other, so they run side by side.
    acks = counting.start_ack_job(landing.stream_landed_messages(spark, path), workspace,
                                  f"{workspace}/_checkpoints/acks", client_factory, client_options,
                                  queues=queues)
    counts = counting.start_count_job(
        landing.stream_landed_messages(spark, path, landed_files_per_batch), workspace,
        f"{workspace}/_checkpoints/counts", key)
    _drain(acks)
    _drain(counts)
    return counting.window_counts(spark, workspace, key)


def token_count_stream(spark: SparkSession, base: str, client_factory: str,
                       client_options: dict[str, Any] | None = None,
                       workspace: str | None = None) -> DataFrame:
    """Flagship: land queue messages, delete them, count tokens per 5 s batch."""
    return run_message_counts(spark, read_table_stream(spark, base, "queue_messages", in_batches=True),
                              workspace or new_workspace(spark, "token_count_stream"), "token",
                              client_factory, client_options, queues=queue_clients(spark, base))


def body_count_stream(spark: SparkSession, base: str, client_factory: str,
                      client_options: dict[str, Any] | None = None,
                      workspace: str | None = None) -> DataFrame:
    """Land queue messages, delete them, count whole bodies per 5 s batch."""
    return run_message_counts(spark, read_table_stream(spark, base, "queue_messages", in_batches=True),
                              workspace or new_workspace(spark, "body_count_stream"), "body",
                              client_factory, client_options, queues=queue_clients(spark, base))


def delete_landed_messages(spark: SparkSession, base: str, client_factory: str,
                           client_options: dict[str, Any] | None = None,
                           workspace: str | None = None) -> DataFrame:
    """Land received messages, then delete each delivery from its queue; one
    row per delete, with the queue's answer in ``acked`` and ``error``."""
    ws = workspace or new_workspace(spark, "delete_landed_messages")
    path = land_messages(spark, read_table_stream(spark, base, "queue_messages", in_batches=True), ws)
    _drain(counting.start_ack_job(landing.stream_landed_messages(spark, path), ws, f"{ws}/_checkpoints/acks",
                                  client_factory, client_options, queues=queue_clients(spark, base)))
    return counting.delete_outcomes(spark, ws)


def _count_envelopes(spark: SparkSession, base: str, ws: str, client_factory: str,
                     client_options: dict[str, Any] | None) -> None:
    path = f"{ws}/landing"
    _drain(landing.start_envelope_landing(read_table_stream(spark, base, "queue_envelopes", in_batches=True),
                                          path, f"{ws}/_checkpoints/landing"))
    _drain(counting.start_envelope_count_job(landing.stream_landed_envelopes(spark, path), ws,
                                             f"{ws}/_checkpoints/counts", client_factory,
                                             client_options))


def envelope_count_stream(spark: SparkSession, base: str, client_factory: str,
                          client_options: dict[str, Any] | None = None,
                          workspace: str | None = None) -> DataFrame:
    """Land envelopes, quarantine malformed ones, count valid bodies per
    5 s batch, then delete the counted messages."""
    ws = workspace or new_workspace(spark, "envelope_count_stream")
    _count_envelopes(spark, base, ws, client_factory, client_options)
    return counting.window_counts(spark, ws, "body")


def delete_counted_envelopes(spark: SparkSession, base: str, client_factory: str,
                             client_options: dict[str, Any] | None = None,
                             workspace: str | None = None) -> DataFrame:
    """Count envelopes as ``envelope_count_stream`` does and return the
    deletes that followed, one row per message, failed ones included."""
    ws = workspace or new_workspace(spark, "delete_counted_envelopes")
    _count_envelopes(spark, base, ws, client_factory, client_options)
    return counting.delete_outcomes(spark, ws).drop("queue_id")


# Restartable forms: the caller owns the workspace, so a second call resumes.

def resume_landing(spark: SparkSession, input_dir: str, workspace: str,
                   max_files_per_trigger: int | None = 1) -> DataFrame:
    """Land every Parquet file of ``input_dir`` not landed yet, resuming from
    the checkpoint in ``workspace``; returns the landed rows so far."""
    source = read_table_stream_dir(spark, input_dir, max_files_per_trigger)
    path = land_messages(spark, source, workspace)
    return landing.read_landed_messages(spark, path)


def resume_token_counts(spark: SparkSession, input_dir: str, workspace: str, client_factory: str,
                        client_options: dict[str, Any] | None = None,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Token counts per window of every file of ``input_dir`` seen so far,
    resuming all three queries from their checkpoints in ``workspace``."""
    source = read_table_stream_dir(spark, input_dir, max_files_per_trigger)
    return run_message_counts(spark, source, workspace, "token", client_factory, client_options,
                              landed_files_per_batch=max_files_per_trigger)


def read_table_stream_dir(spark: SparkSession, input_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Queue messages arriving as Parquet files in ``input_dir``, as a stream."""
    return bounded(spark.readStream.schema(SCHEMAS["queue_messages"]), max_files_per_trigger).parquet(input_dir)


# Stateful streams.

def dedup_within_watermark(spark: SparkSession, base: str, delay: str = "30 minutes") -> DataFrame:
    """Drop redeliveries by message id, with state bounded by the watermark."""
    ws = new_workspace(spark, "dedup_within_watermark")
    source = read_table_stream(spark, base, "queue_messages")
    deduped = (source.withWatermark("arrival_ts", delay)
               .dropDuplicatesWithinWatermark(["message_id"])
               .select("message_id", "receipt_handle", "body", "arrival_ts"))
    out = f"{ws}/out"
    _drain(deduped.writeStream.format("parquet").option("checkpointLocation", f"{ws}/_checkpoints/q")
           .trigger(availableNow=True).start(out))
    return spark.read.schema("message_id string, receipt_handle string, body string, "
                             "arrival_ts timestamp").parquet(out)


def watermarked_token_counts(spark: SparkSession, base: str, delay: str = "10 minutes",
                             slide: str | None = None) -> DataFrame:
    """Token counts per 5 s window in append mode: a window is emitted once
    the arrival-time watermark passes its end, and rows later than the
    watermark are dropped, so the state stays bounded. With ``slide`` the
    windows slide by that interval."""
    ws = new_workspace(spark, "watermarked_token_counts")
    source = read_table_stream(spark, base, "queue_messages")
    toks = explode_tokens(source.select("arrival_ts", "body"), keep=["arrival_ts"])
    window = (F.window("arrival_ts", "5 seconds", slide) if slide
              else F.window("arrival_ts", "5 seconds"))
    counted = (toks.withWatermark("arrival_ts", delay)
               .groupBy(window.alias("window"), "token").agg(F.count("*").alias("n"))
               .select(F.unix_millis(F.col("window.start")).alias("window_start"), "token", "n"))
    out = f"{ws}/out"
    _drain(counted.writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{ws}/_checkpoints/q").trigger(availableNow=True).start(out))
    return spark.read.schema("window_start bigint, token string, n bigint").parquet(out)


def watermarked_sliding_token_counts(spark: SparkSession, base: str,
                                     delay: str = "10 minutes") -> DataFrame:
    """Token counts in 5 s windows sliding by 3 s, emitted in append mode
    once the watermark passes each window, with bounded state."""
    return watermarked_token_counts(spark, base, delay, slide="3 seconds")


def start_running_totals(source: DataFrame, workspace: str, trigger: dict | None = None):
    """Start the stream behind ``running_token_totals``.

    Each micro-batch adds its token counts per window to a keyed table, so a
    row counts however late it arrives and no state grows in the stream.
    """
    from msgtally.operators.counts import token_counts_per_window

    return merge.start_merge(source, _running_totals_table(workspace), token_counts_per_window,
                         f"{workspace}/_checkpoints/running", trigger)


def _running_totals_table(workspace: str) -> merge.KeyedStateTable:
    return merge.KeyedStateTable(f"{workspace}/running", WINDOW_COUNT_DELTA,
                                 merge.sum_counts(["window_start", "token"]))


def read_running_totals(spark: SparkSession, workspace: str) -> DataFrame:
    """``(window_start, token, total)``: each token's cumulative count up to
    every window it occurs in, from the merged window counts."""
    from pyspark.sql import Window

    w = (Window.partitionBy("token").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_running_totals_table(workspace).read(spark)
            .select("window_start", "token", F.sum("n").over(w).alias("total")))


def running_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each token up to every 5 s window, from a stream over
    the received messages that late rows still update."""
    ws = new_workspace(spark, "running_token_totals")
    _drain(start_running_totals(read_table_stream(spark, base, "queue_messages", in_batches=True), ws))
    return read_running_totals(spark, ws)


# Merges into keyed state tables.

WINDOW_COUNT_DELTA = "window_start bigint, token string, n bigint"


def window_result_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per-window token counts kept in a table that late rows update."""
    from msgtally.operators.counts import token_counts_per_window

    ws = new_workspace(spark, "window_result_upsert")
    table = merge.KeyedStateTable(f"{ws}/table", WINDOW_COUNT_DELTA,
                                  merge.sum_counts(["window_start", "token"]))
    _drain(merge.start_merge(read_table_stream(spark, base, "queue_messages", in_batches=True), table,
                         token_counts_per_window, f"{ws}/_checkpoints/q"))
    return table.read(spark)


DELIVERY_DELTA = ("message_id string, receipt_handle string, queue_id bigint, body string, "
                  "first_arrival timestamp, last_arrival timestamp")


def delivery_delta(batch: DataFrame) -> DataFrame:
    """One row per delivery of a batch, in the form ``message_deliveries`` merges."""
    return merge.message_deliveries(batch.select(
        "message_id", "receipt_handle", "queue_id", "body", F.col("arrival_ts").alias("first_arrival"),
        F.col("arrival_ts").alias("last_arrival")))


def landing_merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Landed deliveries merged into a table by message and handle; read as
    one row per message, with the fields of its first delivery."""
    ws = new_workspace(spark, "landing_merge_upsert")
    table = merge.KeyedStateTable(f"{ws}/table", DELIVERY_DELTA, merge.message_deliveries)
    _drain(merge.start_merge(read_table_stream(spark, base, "queue_messages", in_batches=True), table, delivery_delta,
                         f"{ws}/_checkpoints/q"))
    first = F.min_by(F.struct("queue_id", "body", "first_arrival"), F.struct("first_arrival", "receipt_handle"))
    return (table.read(spark).groupBy("message_id")
            .agg(first.alias("first"), F.max("last_arrival").alias("last_arrival"),
                 F.count("*").alias("deliveries"))
            .select("message_id", "first.*", "last_arrival", "deliveries"))


OBJECT_DELTA = ("bucket string, object_key string, event_name string, object_size bigint, "
                "etag string, event_time timestamp, sequencer string, notification_id string")


def latest_object_state(spark: SparkSession, base: str) -> DataFrame:
    """Current object state per bucket and key; only a newer sequencer
    replaces a stored row, whatever order events arrive in."""
    ws = new_workspace(spark, "latest_object_state")
    table = merge.KeyedStateTable(f"{ws}/table", OBJECT_DELTA, merge.newest_object_event)
    _drain(merge.start_merge(read_table_stream(spark, base, "object_events", in_batches=True), table,
                         merge.newest_object_event, f"{ws}/_checkpoints/q"))
    return table.read(spark).select(
        "bucket", "object_key", F.col("event_name").startswith("ObjectCreated").alias("exists"),
        "object_size", "etag", "event_time", "sequencer")


STATE_DELTA = ("receipt_handle string, landed boolean, message_id string, queue_id bigint, "
               "any_ok boolean, any_entry boolean, last_request_at timestamp")


def ack_status_merge(spark: SparkSession, base: str) -> DataFrame:
    """One state per landed delivery (deleted, failed or pending), merged
    from the landed deliveries and the delete outcomes as both arrive."""
    ws = new_workspace(spark, "ack_status_merge")
    table = merge.KeyedStateTable(f"{ws}/table", STATE_DELTA, merge.delivery_state)
    landed = read_table_stream(spark, base, "queue_messages", in_batches=True).select(
        "receipt_handle", F.lit(True).alias("landed"), "message_id", "queue_id",
        F.lit(False).alias("any_ok"), F.lit(False).alias("any_entry"),
        F.lit(None).cast("timestamp").alias("last_request_at"))
    outcomes = ack_entries(read_table_stream(spark, base, "ack_log", in_batches=True)).select(
        "receipt_handle", F.lit(False).alias("landed"), F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("bigint").alias("queue_id"),
        F.coalesce(F.col("status") == "ok", F.lit(False)).alias("any_ok"),
        F.lit(True).alias("any_entry"), F.col("requested_at").alias("last_request_at"))
    _drain(merge.start_merge(landed.unionByName(outcomes), table, merge.delivery_state,
                         f"{ws}/_checkpoints/q"))
    state = (F.when(F.col("any_ok"), F.lit("deleted")).when(F.col("any_entry"), F.lit("failed"))
             .otherwise(F.lit("pending")))
    return (table.read(spark).where("landed")
            .select("receipt_handle", "message_id", "queue_id", state.alias("state"),
                    "last_request_at"))


# Files and the bridge.

def file_arrival_events(spark: SparkSession, base: str) -> DataFrame:
    """One arrival event per landed file; the content is never read."""
    ws = new_workspace(spark, "file_arrival_events")
    events = arrival_projection(read_table_stream(spark, base, "landed_files", in_batches=True))
    out = f"{ws}/out"
    _drain(events.writeStream.format("parquet").option("checkpointLocation", f"{ws}/_checkpoints/q")
           .trigger(availableNow=True).start(out))
    return spark.read.schema("path string, length bigint, modification_time timestamp").parquet(out)


def object_event_bridge(spark: SparkSession, base: str, client_factory: str,
                        client_options: dict[str, Any] | None = None,
                        fail_on_error: bool = True, workspace: str | None = None) -> DataFrame:
    """Send each storage notification as one queue message whose body is the
    notification as JSON, and report every send outcome. A refused send
    fails the micro-batch, after its outcomes are stored; running the job
    again in the same ``workspace`` sends only what was refused."""
    ws = workspace or new_workspace(spark, "object_event_bridge")
    bodies = event_to_json(read_table_stream(spark, base, "object_events", in_batches=True))
    _drain(start_publish_job(bodies, "notification_id", F.col("body"), f"{ws}/sends", f"{ws}/_checkpoints/q",
                             queue_sender(client_factory, client_options), fail_on_error))
    return send_outcomes(spark, f"{ws}/sends").select(
        F.col("key").alias("notification_id"), "body", "sent", "error")


def file_arrival_publish(spark: SparkSession, base: str, client_factory: str,
                         client_options: dict[str, Any] | None = None,
                         workspace: str | None = None) -> DataFrame:
    """Announce each new file as one queue message with its path, length and
    modification time; file contents are never read."""
    ws = workspace or new_workspace(spark, "file_arrival_publish")
    source = arrival_projection(read_table_stream(spark, base, "landed_files", in_batches=True))
    _drain(start_publish_job(source, "path", file_arrival_body(), f"{ws}/sends", f"{ws}/_checkpoints/q",
                             queue_sender(client_factory, client_options), fail_on_error=False))
    return send_outcomes(spark, f"{ws}/sends").select(F.col("key").alias("path"), "body", "sent", "error")


def queue_publish(spark: SparkSession, base: str, client_factory: str,
                  client_options: dict[str, Any] | None = None) -> DataFrame:
    """Send one queue message per row (here each notification's JSON body)
    and return per row whether the queue accepted it.

    The messages are sent here, once; the result is the stored outcome, so
    reading it again sends nothing.
    """
    out = f"{new_workspace(spark, 'queue_publish')}/sends"
    bodies = event_to_json(read_table(spark, base, "object_events"))
    send_bodies(bodies, "notification_id", "body", client_factory, client_options).write.parquet(out)
    return spark.read.schema(SEND_STATUS_SCHEMA).parquet(out).select(
        F.col("key").alias("notification_id"), "body", "sent", "message_id", "error")


def per_file_batch_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each landed file as one batch, in order of modification time then
    path: its line tokens counted on their own."""
    from msgtally.operators.files import per_file_token_counts

    return per_file_token_counts(read_table(spark, base, "landed_files"))


def delivery_delete_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each landed delivery with the delete entries that name it within an hour, or with none.

    Shows which deliveries consumers never got round to deleting.
    """
    ws = new_workspace(spark, "delivery_delete_matches")

    def match() -> None:
        _drain(matching.start_delete_matching(read_table_stream(spark, base, "queue_messages"),
                                              read_table_stream(spark, base, "ack_log"), f"{ws}/matches", f"{ws}/marks",
                                              f"{ws}/_checkpoints/q"))
    match()
    matching.close_streams(spark, f"{ws}/marks")
    match()
    return spark.read.schema(matching.MATCHES).parquet(f"{ws}/matches")
