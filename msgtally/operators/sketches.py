"""Heavy hitters in bounded memory (Misra-Gries summaries).

Each task keeps at most ``k`` counters. It folds in its token batches one
Arrow batch at a time (a vectorised ``value_counts`` per batch); when the
counters overflow, all of them are lowered by the ``(k+1)``-th largest
count and those left at zero are dropped. Each summary undercounts a
token by at most ``N_task / (k + 1)``, so the per-task summaries, summed
by token in an ordinary aggregate, undercount by at most ``N / (k + 1)``.

A token is reported when its estimate reaches ``(support - 1/(k+1)) * N``:
every token with at least ``support * N`` occurrences is then reported,
and none with fewer than ``(support - 1/(k+1)) * N``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.functions.tokens import explode_tokens

def _summarise(k: int):
    def run(batches):
        import pandas as pd

        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf["token"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"token": counters.index.astype(object), "c": counters.values})
    return run


def heavy_tokens(token_rows: DataFrame, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """``(token, est_n)`` for tokens of ``token_rows`` (a ``token`` column)
    that make up at least ``support`` of all rows, within ``epsilon * N``."""
    k = int(math.ceil(1.0 / epsilon))
    summaries = token_rows.select("token").mapInPandas(_summarise(k), "token string, c long")
    merged = summaries.groupBy("token").agg(F.sum("c").alias("est_n"))
    return _above_threshold(merged, token_rows.agg(F.count("*").alias("n_total")), support, k)


def _above_threshold(merged: DataFrame, total: DataFrame, support: float, k: int) -> DataFrame:
    """Tokens whose estimate reaches ``(support - 1/(k+1)) * n_total``.

    The total is the single row of a global aggregate, so broadcasting it
    is safe; it is joined on a constant key, an equi-join.
    """
    threshold = (F.lit(support) - F.lit(1.0 / (k + 1))) * F.col("n_total")
    keyed_total = F.broadcast(total.withColumn("_one", F.lit(1)))
    return (merged.withColumn("_one", F.lit(1)).join(keyed_total, "_one")
            .where((F.col("est_n") >= threshold) & (F.col("est_n") > 0))
            .select("token", F.col("est_n").cast("bigint").alias("est_n")))


def approx_heavy_tokens(messages: DataFrame, support: float = 0.01,
                        epsilon: float = 0.001) -> DataFrame:
    """Body tokens that make up at least ``support`` of all tokens."""
    return heavy_tokens(explode_tokens(messages.select("body")), support, epsilon)
