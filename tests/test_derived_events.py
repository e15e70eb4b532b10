"""Operators over messages derived from the shared ``events`` table, checked
against row counts and sums worked out independently for these inputs.

The derived rows are made up for the test: one message per event, 10 ms
apart, with bodies that exercise leading, doubled and trailing colons,
colon-only and empty bodies; one message in ten delivered again 30 s later;
one envelope in 97 truncated.
"""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from msgtally.operators import counts, deliveries, envelopes

MESSAGES = """
SELECT event_id,
       'm-' || CAST(event_id AS STRING) AS message_id,
       timestamp_millis(1704067200000 + event_id * 10) AS arrival_ts,
       CASE event_id % 50
         WHEN 0 THEN event_type || '::'
         WHEN 1 THEN ':' || event_type
         WHEN 2 THEN event_type || '::' || CAST(user_id AS STRING)
         WHEN 3 THEN ':::'
         WHEN 4 THEN ''
         WHEN 5 THEN 'Car Car River'
         ELSE event_type || ':' || CAST(user_id AS STRING)
       END AS body
FROM events
"""

# (rows, sum of n) per scale: token counts overall, per 5 s window, body
# counts per window, valid envelope bodies per window, sliding token counts,
# body counts over all deliveries, and the same with redeliveries dropped.
EXPECTED = {
    "sf0.001": {"tokens": (22, 1920), "tokens_5s": (44, 1920), "bodies_5s": (192, 1000),
                "envelopes_5s": (192, 989), "sliding": (110, 3264), "deliveries": (106, 1100),
                "deduped": (106, 1000)},
    "sf0.01": {"tokens": (157, 19200), "tokens_5s": (2985, 19200), "bodies_5s": (7066, 10000),
               "envelopes_5s": (7008, 9896), "sliding": (5126, 32064), "deliveries": (948, 11000),
               "deduped": (948, 10000)},
    "sf0.1": {"tokens": (1507, 192000), "tokens_5s": (79261, 192000), "bodies_5s": (89914, 100000),
              "envelopes_5s": (89032, 98969), "sliding": (132176, 320064), "deliveries": (9267, 110000),
              "deduped": (9267, 100000)},
}


def _shape(df):
    row = df.agg(F.count("*").alias("rows"), F.sum("n").alias("total")).first()
    return row.rows, row.total


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_derived_messages(spark, sf):
    spark.read.parquet(os.path.join(data_dir(sf), "events.parquet")).createOrReplaceTempView("events")
    msgs = (spark.sql(MESSAGES)
            .withColumn("receipt_handle", F.concat(F.lit("rh-"), F.col("message_id"))))
    want = EXPECTED[sf]
    assert _shape(counts.token_counts(msgs)) == want["tokens"]
    assert _shape(counts.token_counts_per_window(msgs)) == want["tokens_5s"]
    assert _shape(counts.body_counts_per_window(msgs)) == want["bodies_5s"]
    assert _shape(counts.sliding_token_counts(msgs)) == want["sliding"]

    again = (msgs.where(F.col("event_id") % 10 == 7)
             .withColumn("arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 30 SECONDS"))
             .withColumn("receipt_handle", F.concat(F.col("receipt_handle"), F.lit("-2"))))
    delivered = msgs.unionByName(again)
    assert _shape(counts.body_counts(delivered)) == want["deliveries"]
    assert _shape(deliveries.deduped_body_counts(delivered)) == want["deduped"]

    value = (F.when(F.col("event_id") % 97 == 0,
                    F.concat(F.lit('{"messageId":"'), F.col("message_id"), F.lit('","body":')))
             .otherwise(F.concat(F.lit('{"messageId":"'), F.col("message_id"), F.lit('","receiptHandle":"rh-'),
                                 F.col("message_id"), F.lit('","body":"'), F.col("body"),
                                 F.lit('","attributes":{},"messageAttributes":{},"md5OfBody":"'),
                                 F.md5(F.col("body").cast("binary")), F.lit('","md5OfMessageAttributes":null}'))))
    envs = msgs.select(F.col("event_id").alias("offset_id"), "arrival_ts", F.lit(0).alias("poller_id"),
                       value.alias("value"))
    assert _shape(envelopes.envelope_body_counts_per_window(envs)) == want["envelopes_5s"]
