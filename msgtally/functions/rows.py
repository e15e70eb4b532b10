"""Selecting rows by an expensive condition without evaluating it twice.

A filter over a computed column is pushed below the projection that
computes it, with the expression substituted in; when that expression is
expensive (parsing JSON, say), it then runs once in the filter and again
in the projection. Emitting each row through ``explode`` of a one-element
(or null) array keeps the condition and the row in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_once(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    row = F.struct(*cols)
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")
