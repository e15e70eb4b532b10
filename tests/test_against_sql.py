"""Every batch job with a SQL statement of its result gives the same rows in DuckDB."""

import pytest

from conftest import data_dir
from frames import diff, duckdb_connection, duckdb_rows, spark_rows
from msgtally.operators import acks, counts, deliveries, latency, objects, polls, sessions, timelines
from msgtally.plans import stream_jobs as S
from msgtally.plans import table_jobs as J
from msgtally.streaming import matching

CASES = [
    (J.token_counts, counts.TOKEN_COUNTS_SQL),
    (J.body_counts, counts.BODY_COUNTS_SQL),
    (J.token_counts_per_window, counts.TOKEN_COUNTS_PER_WINDOW_SQL),
    (J.body_counts_per_window, counts.BODY_COUNTS_PER_WINDOW_SQL),
    (J.sliding_token_counts, counts.SLIDING_TOKEN_COUNTS_SQL),
    (J.sliding_body_counts, counts.SLIDING_BODY_COUNTS_SQL),
    (J.top_bodies, counts.TOP_BODIES_SQL),
    (J.batch_preview, counts.BATCH_PREVIEW_SQL),
    (J.running_token_totals, counts.RUNNING_TOKEN_TOTALS_SQL),
    (J.body_tokens, counts.BODY_TOKENS_SQL),
    (J.message_bodies, counts.MESSAGE_BODIES_SQL),
    (J.dedup_redeliveries, deliveries.DEDUP_REDELIVERIES_SQL),
    (J.redelivery_summary, deliveries.REDELIVERY_SUMMARY_SQL),
    (J.receive_count_histogram, deliveries.RECEIVE_COUNT_HISTOGRAM_SQL),
    (J.dead_letter_candidates, deliveries.DEAD_LETTER_CANDIDATES_SQL),
    (J.redelivery_rate_per_minute, deliveries.REDELIVERY_RATE_PER_MINUTE_SQL),
    (J.deduped_body_counts, deliveries.DEDUPED_BODY_COUNTS_SQL),
    (J.deduped_token_counts_per_window, deliveries.DEDUPED_TOKEN_COUNTS_PER_WINDOW_SQL),
    (J.queue_throughput_per_window, deliveries.QUEUE_THROUGHPUT_PER_WINDOW_SQL),
    (J.md5_body_mismatches, deliveries.MD5_BODY_MISMATCHES_SQL),
    (J.ack_on_receipt, deliveries.ACK_ON_RECEIPT_SQL),
    (J.sender_sessions, sessions.SENDER_SESSIONS_SQL),
    (J.message_attribute_columns, latency.MESSAGE_ATTRIBUTE_COLUMNS_SQL),
    (J.send_latency_per_queue, latency.SEND_LATENCY_PER_QUEUE_SQL),
    (J.late_arrivals, latency.LATE_ARRIVALS_SQL),
    (J.queue_lag_per_minute, latency.QUEUE_LAG_PER_MINUTE_SQL),
    (J.ack_outcome_summary, acks.ACK_OUTCOME_SUMMARY_SQL),
    (J.deleted_twice, acks.DELETED_TWICE_SQL),
    (J.deleted_but_not_landed, acks.DELETED_BUT_NOT_LANDED_SQL),
    (J.landed_but_not_deleted, acks.LANDED_BUT_NOT_DELETED_SQL),
    (J.ack_latency_per_queue, acks.ACK_LATENCY_PER_QUEUE_SQL),
    (J.duplicate_object_notifications, objects.DUPLICATE_OBJECT_NOTIFICATIONS_SQL),
    (J.duplicate_publishes, objects.DUPLICATE_PUBLISHES_SQL),
    (J.unpublished_object_events, objects.UNPUBLISHED_OBJECT_EVENTS_SQL),
    (J.object_events_per_bucket_hour, objects.OBJECT_EVENTS_PER_BUCKET_HOUR_SQL),
    (J.message_audit, deliveries.MESSAGE_AUDIT_SQL),
    (J.poller_balance_per_minute, deliveries.POLLER_BALANCE_PER_MINUTE_SQL),
    (J.early_redeliveries, deliveries.EARLY_REDELIVERIES_SQL),
    (J.configured_window_token_counts, counts.CONFIGURED_WINDOW_TOKEN_COUNTS_SQL),
    (J.trending_tokens, counts.TRENDING_TOKENS_SQL),
    (J.notification_delivery_trace, polls.NOTIFICATION_DELIVERY_TRACE_SQL),
    (S.poll_landing, polls.RECEIVED_MESSAGES_SQL),
    (J.ack_backlog_per_minute, acks.ACK_BACKLOG_PER_MINUTE_SQL),
    (J.last_delete_before_delivery, timelines.LAST_DELETE_BEFORE_DELIVERY_SQL),
    (J.peak_in_flight_per_queue, timelines.PEAK_IN_FLIGHT_PER_QUEUE_SQL),
    (S.delivery_delete_matches, matching.DELIVERY_DELETE_MATCHES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    base = data_dir(sf)
    got = spark_rows(job(spark, base))
    want = duckdb_rows(duckdb_connection(base), sql)
    assert got == want, diff(got, want)
