"""Colon tokeniser.

A body is split at every ``:``. Leading and inner empty tokens are kept,
every trailing empty token is dropped, an empty body yields one empty
token and a body of colons only yields none. There is no trimming and no
case folding. This is the splitting rule of Java's ``String.split(":")``;
Spark's own ``split`` keeps trailing empty tokens, so the trailing colons
are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIMITER = ":"


def tokens(body: Column | str) -> Column:
    """``array<string>`` of the colon tokens of ``body`` (null stays null)."""
    b = F.col(body) if isinstance(body, str) else body
    stripped = F.rtrim(b, F.lit(DELIMITER))
    return (
        F.when(b == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, DELIMITER))
    )


def explode_tokens(df: DataFrame, body: str = "body", keep: list[str] | None = None,
                   with_position: bool = False) -> DataFrame:
    """One row per token occurrence of ``df[body]``.

    ``keep`` lists the columns carried along; ``with_position`` adds the
    0-based ``pos`` of the token within its body.
    """
    keep = list(keep or [])
    if with_position:
        return df.select(*keep, F.posexplode(tokens(body)).alias("pos", "token"))
    return df.select(*keep, F.explode(tokens(body)).alias("token"))
