"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import stored


def component_labels(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, label): two nodes share a label exactly when edges connect them.

    ``edges`` has two long columns, ``a`` and ``b``. Randomised contraction:
    every node moves to its least neighbour (or stays) in an order that is
    drawn anew each round, and the edges between the places moved to form
    the next, smaller graph. The expected number of nodes halves at least
    with every round, for chains as well as for stars. A round is two
    joins and one aggregate; its tables are stored, so no lineage builds up.
    Nodes without an edge to another node have no row.
    """
    order = random.Random(7)
    left = stored(edges.where("a <> b").select("a", "b").distinct(), job)
    labels = None
    while not left.isEmpty():
        salt = F.lit(order.getrandbits(63))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(
            both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(salt)).alias("least"))
            .select(F.col("a").alias("node"),
                    F.least("least", F.col("a").bitwiseXOR(salt)).bitwiseXOR(salt).alias("label")),
            job)
        to_a = moves.select(F.col("node").alias("a"), F.col("label").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("label").alias("new_b"))
        left = stored(
            left.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(), job)
        if labels is None:
            labels = moves
        else:
            onward = moves.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = (labels.join(onward, "label", "left")
                      .select("node", F.coalesce("next", "label").alias("label")))
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
