"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from conftest import data_dir
from msgtally.operators.files import file_arrival_events
from msgtally.plans import table_jobs as J
from msgtally.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:\n|$)", plan)


@pytest.mark.parametrize("job,columns", [
    (J.token_counts, {"body"}),
    (J.token_counts_per_window, {"body", "arrival_ts"}),
    (J.body_counts, {"body"}),
    (J.queue_throughput_per_window, {"queue_id", "arrival_ts", "receipt_handle", "message_id", "body"}),
])
def test_scans_read_only_needed_columns(spark, job, columns):
    for schema in _read_schemas(_plan(job(spark, data_dir("sf0.01")))):
        names = set(re.findall(r"(\w+):", schema))
        assert names <= columns


def test_counts_aggregate_before_the_shuffle(spark):
    plan = _plan(J.token_counts_per_window(spark, data_dir("sf0.01")))
    partial = plan.index("partial_count")
    exchange = plan.index("Exchange hashpartitioning")
    # The tree string lists parents first: the partial aggregate sits below the exchange.
    assert exchange < partial


def test_top_ten_per_window_is_limited_before_the_shuffle(spark):
    plan = _plan(J.batch_preview(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_file_arrivals_never_read_content(spark):
    plan = _plan(file_arrival_events(read_table(spark, data_dir("sf0.01"), "landed_files")))
    assert all("content" not in s for s in _read_schemas(plan))


def test_deliveries_deduplicate_with_hash_aggregates(spark):
    plan = _plan(J.redelivery_summary(spark, data_dir("sf0.01")))
    assert re.search(r"HashAggregate\(keys=\[receipt_handle", plan)
    assert not re.search(r"SortAggregate\(key=\[receipt_handle", plan)


def test_throughput_counts_distinct_without_expanding_rows(spark):
    plan = _plan(J.queue_throughput_per_window(spark, data_dir("sf0.01")))
    assert "Expand" not in plan


def test_checksum_mismatches_shuffle_no_body(spark):
    from msgtally.operators.deliveries import md5_body_mismatches

    plan = md5_body_mismatches(read_table(spark, data_dir("sf0.01"), "queue_messages"))
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(plan))
    assert keys and not any(re.search(r"\bbody#", k) for k in keys)


def test_sessions_sort_buckets_not_deliveries(spark):
    from msgtally.operators.sessions import sender_sessions

    plan = _plan(sender_sessions(read_table(spark, data_dir("sf0.01"), "queue_messages")))
    assert re.findall(r"Sort \[(.*?)#", plan) and "receipt_handle" not in " ".join(re.findall(r"Sort \[.*", plan))
