"""Counting operators: tokens and whole bodies, over a table or per window.

Every count is a partial plus final hash aggregate: each task combines
its own rows before the shuffle, so a hot key (one body can be a tenth of
all rows) costs one row per task in the exchange, not one row per
message. Window starts are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgtally.functions.timefns import BATCH_MS, SLIDE_MS, sliding_window_starts, window_start_ms
from msgtally.functions.tokens import explode_tokens

# Token list of a body in DuckDB, for the SQL cross-checks below.
DUCKDB_TOKENS = ("CASE WHEN body = '' THEN [''] WHEN rtrim(body, ':') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(body, ':'), ':') END")


def token_counts(messages: DataFrame) -> DataFrame:
    """``(token, n)``: occurrences of each colon token over all bodies."""
    return explode_tokens(messages.select("body")).groupBy("token").agg(F.count("*").alias("n"))


TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({DUCKDB_TOKENS}) AS token FROM queue_messages)
GROUP BY token
"""


def body_counts(messages: DataFrame) -> DataFrame:
    """``(body, n)``: rows with each whole body; the empty body is a key."""
    return messages.groupBy("body").agg(F.count("*").alias("n"))


BODY_COUNTS_SQL = "SELECT body, count(*) AS n FROM queue_messages GROUP BY body"


def token_counts_per_window(messages: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, token, n)`` per tumbling arrival window; every window
    counts on its own, so counts never carry over."""
    rows = messages.select(window_start_ms("arrival_ts", size_ms).alias("window_start"), "body")
    return (explode_tokens(rows, keep=["window_start"])
            .groupBy("window_start", "token").agg(F.count("*").alias("n")))


TOKEN_COUNTS_PER_WINDOW_SQL = f"""
SELECT (epoch_us(arrival_ts) // 1000) // 5000 * 5000 AS window_start, token, count(*) AS n
FROM (SELECT arrival_ts, unnest({DUCKDB_TOKENS}) AS token FROM queue_messages)
GROUP BY 1, 2
"""


def body_counts_per_window(messages: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, body, n)`` per tumbling arrival window."""
    return (messages.select(window_start_ms("arrival_ts", size_ms).alias("window_start"), "body")
            .groupBy("window_start", "body").agg(F.count("*").alias("n")))


BODY_COUNTS_PER_WINDOW_SQL = """
SELECT (epoch_us(arrival_ts) // 1000) // 5000 * 5000 AS window_start, body, count(*) AS n
FROM queue_messages GROUP BY 1, 2
"""


def _sliding(messages: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    return messages.select(
        F.explode(sliding_window_starts("arrival_ts", size_ms, slide_ms)).alias("window_start"),
        "body")


def sliding_token_counts(messages: DataFrame, size_ms: int = BATCH_MS,
                         slide_ms: int = SLIDE_MS) -> DataFrame:
    """``(window_start, token, n)`` over windows ``[s, s + size)`` with ``s`` a
    multiple of ``slide_ms``; a row counts in every window holding it."""
    return (explode_tokens(_sliding(messages, size_ms, slide_ms), keep=["window_start"])
            .groupBy("window_start", "token").agg(F.count("*").alias("n")))


_DUCKDB_SLIDES = """
SELECT w AS window_start, t.* FROM queue_messages t,
  (SELECT unnest([0, 1]) AS k) ks,
  LATERAL (SELECT ((epoch_us(t.arrival_ts) // 1000) // 3000 - ks.k) * 3000 AS w)
WHERE (epoch_us(t.arrival_ts) // 1000) < w + 5000
"""

SLIDING_TOKEN_COUNTS_SQL = f"""
SELECT window_start, token, count(*) AS n
FROM (SELECT window_start, unnest({DUCKDB_TOKENS}) AS token FROM ({_DUCKDB_SLIDES}))
GROUP BY 1, 2
"""


def sliding_body_counts(messages: DataFrame, size_ms: int = BATCH_MS,
                        slide_ms: int = SLIDE_MS) -> DataFrame:
    """``(window_start, body, n)`` over sliding windows, as above."""
    return (_sliding(messages, size_ms, slide_ms)
            .groupBy("window_start", "body").agg(F.count("*").alias("n")))


SLIDING_BODY_COUNTS_SQL = f"""
SELECT window_start, body, count(*) AS n FROM ({_DUCKDB_SLIDES}) GROUP BY 1, 2
"""


def trending_tokens(messages: DataFrame, k: int = 10, minutes: int = 10) -> DataFrame:
    """``(minute_start, rank, token, n, baseline)``: per arrival minute, the
    ``k`` tokens that rose most above their average over the ``minutes``
    before; a minute without the token counts as zero.

    The windows run over counts per minute, never over single messages.
    """
    size = 60_000
    counted = token_counts_per_window(messages, size).withColumnRenamed("window_start", "minute_start")
    before = Window.partitionBy("token").orderBy("minute_start").rangeBetween(-minutes * size, -size)
    # The rise times the number of minutes is a whole number, which ranks without rounding.
    risen = (counted.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("_rise", F.col("n") * minutes - F.col("_before")).where("_rise > 0"))
    order = Window.partitionBy("minute_start").orderBy(F.desc("_rise"), "token")
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("minute_start", "rank", "token", "n", (F.col("_before") / minutes).alias("baseline")))


TRENDING_TOKENS_SQL = f"""
SELECT minute_start, rank, token, n, past / 10 AS baseline
FROM (SELECT *, row_number() OVER (PARTITION BY minute_start ORDER BY 10 * n - past DESC, token) AS rank
      FROM (SELECT *, coalesce(sum(n) OVER (PARTITION BY token ORDER BY minute_start
                                            RANGE BETWEEN 600000 PRECEDING AND 60000 PRECEDING), 0) AS past
            FROM (SELECT (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS minute_start, token, count(*) AS n
                  FROM (SELECT arrival_ts, unnest({DUCKDB_TOKENS}) AS token FROM queue_messages) GROUP BY 1, 2))
      WHERE 10 * n > past)
WHERE rank <= 10
"""


def top_bodies(messages: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, body, n)``: the ``k`` most frequent bodies, ties by body.

    The counts are aggregated first; the ranking is then a global top-k
    (``TakeOrderedAndProject``), which keeps only ``k`` rows per task.
    """
    counted = body_counts(messages)
    top = counted.orderBy(F.desc("n"), F.asc("body")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("body"))
    return top.select(F.row_number().over(w).alias("rank"), "body", "n")


TOP_BODIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, body) AS INTEGER) AS rank, body, n
FROM (SELECT body, count(*) AS n FROM queue_messages GROUP BY body)
QUALIFY rank <= 20
"""


def batch_preview(messages: DataFrame, k: int = 10, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, rank, token, n)``: the ``k`` most frequent tokens of
    each arrival batch, ties by token.

    Ranking happens after the per-window counts, so the window sort only
    sees one row per window and token, and a hot token is already one row.
    """
    counted = token_counts_per_window(messages, size_ms)
    return rank_within(counted, "window_start", "token", k)


def rank_within(counted: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows of ``counted`` per ``group`` by ``n`` descending, then
    ``key`` ascending, with their 1-based ``rank``."""
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(key))
    return (counted.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, "rank", key, "n"))


BATCH_PREVIEW_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, token) AS rank
  FROM ({TOKEN_COUNTS_PER_WINDOW_SQL})
) WHERE rank <= 10
"""


def running_token_totals(messages: DataFrame, size_ms: int = BATCH_MS) -> DataFrame:
    """``(window_start, token, total)``: occurrences of each token in all
    windows up to and including ``window_start``, for every window the token
    occurs in. The same rows a stateful update-mode stream emits."""
    counted = token_counts_per_window(messages, size_ms)
    w = (Window.partitionBy("token").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("window_start", "token", F.sum("n").over(w).alias("total"))


RUNNING_TOKEN_TOTALS_SQL = f"""
SELECT window_start, token,
       sum(n) OVER (PARTITION BY token ORDER BY window_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM ({TOKEN_COUNTS_PER_WINDOW_SQL})
"""


def body_tokens(messages: DataFrame) -> DataFrame:
    """``(receipt_handle, pos, token)``: one row per token occurrence."""
    return explode_tokens(messages.select("receipt_handle", "body"), keep=["receipt_handle"],
                          with_position=True).select("receipt_handle", "pos", "token")


BODY_TOKENS_SQL = f"""
SELECT receipt_handle, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT receipt_handle, {DUCKDB_TOKENS} AS toks FROM queue_messages)
"""


def message_bodies(messages: DataFrame) -> DataFrame:
    """``(arrival_ts, body)``: the body stream every count reads."""
    return messages.select("arrival_ts", "body")


MESSAGE_BODIES_SQL = "SELECT arrival_ts, body FROM queue_messages"


def configured_window_token_counts(messages: DataFrame, queues: DataFrame) -> DataFrame:
    """``(queue_id, window_start, window_seconds, slide_seconds, token, n)``:
    token counts in each queue's own configured windows.

    A queue's window is ``window_seconds`` (its ``batch_seconds`` when
    unset) and its slide ``slide_seconds`` (the window itself, i.e.
    tumbling, when unset); windows start at multiples of the slide since
    the epoch. Messages of a queue missing from the configuration use 5 s
    tumbling windows. The configuration is one row per queue; the planner
    broadcasts it after checking its size.
    """
    cfg = queues.select(
        "queue_id",
        (F.coalesce("window_seconds", "batch_seconds") * F.lit(1000)).cast("bigint").alias("_w"),
        (F.coalesce("slide_seconds", "window_seconds", "batch_seconds") * F.lit(1000))
        .cast("bigint").alias("_s"))
    rows = (messages.select("queue_id", "arrival_ts", "body").join(cfg, "queue_id", "left")
            .withColumn("_w", F.coalesce("_w", F.lit(BATCH_MS).cast("bigint")))
            .withColumn("_s", F.coalesce("_s", F.lit(BATCH_MS).cast("bigint")))
            .withColumn("_ms", F.unix_millis("arrival_ts")))
    last = F.col("_ms") - F.pmod(F.col("_ms"), F.col("_s"))
    count = F.ceil(F.col("_w") / F.col("_s")).cast("int")
    starts = F.filter(F.transform(F.sequence(F.lit(0), count - 1), lambda k: last - k * F.col("_s")),
                      lambda s: F.col("_ms") < s + F.col("_w"))
    windowed = rows.select("queue_id", "_w", "_s", "body", F.explode(starts).alias("window_start"))
    return (explode_tokens(windowed, keep=["queue_id", "window_start", "_w", "_s"])
            .groupBy("queue_id", "window_start", "_w", "_s", "token").agg(F.count("*").alias("n"))
            .select("queue_id", "window_start", (F.col("_w") / 1000).cast("int").alias("window_seconds"),
                    (F.col("_s") / 1000).cast("int").alias("slide_seconds"), "token", "n"))


CONFIGURED_WINDOW_TOKEN_COUNTS_SQL = f"""
WITH cfg AS (
  SELECT queue_id, coalesce(window_seconds, batch_seconds) * 1000 AS w,
         coalesce(slide_seconds, window_seconds, batch_seconds) * 1000 AS s
  FROM queues),
m AS (
  SELECT q.queue_id, epoch_us(q.arrival_ts) // 1000 AS ms, q.body,
         coalesce(c.w, 5000)::BIGINT AS w, coalesce(c.s, 5000)::BIGINT AS s
  FROM queue_messages q LEFT JOIN cfg c ON c.queue_id = q.queue_id),
win AS (
  SELECT queue_id, body, w, s, (ms // s - k) * s AS window_start, ms
  FROM m, LATERAL (SELECT unnest(range(0, (w + s - 1) // s)) AS k)
  WHERE ms < (ms // s - k) * s + w)
SELECT queue_id, window_start, (w // 1000)::INTEGER AS window_seconds, (s // 1000)::INTEGER AS slide_seconds,
       token, count(*) AS n
FROM (SELECT queue_id, window_start, w, s, unnest({DUCKDB_TOKENS}) AS token FROM win)
GROUP BY 1, 2, 3, 4, 5
"""
