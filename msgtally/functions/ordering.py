"""Global positions without a single-partition sort.

``row_number()`` over a window with no partition key moves every row to one
task. Here the rows are range-partitioned on the sort key, sorted within each
range and stored, and a small table of range sizes gives each range its
starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgtally.session import new_workspace


def with_position(df: DataFrame, order: list[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which
    must be unique per row for the numbering to be deterministic).

    The ranges come from a sample, so a second evaluation could cut them
    elsewhere. They are therefore stored under the session's state folder,
    and sizes and rows are both read from there.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    path = new_workspace(spark, "positions")
    # The id holds the range in its upper bits and the row's index in the range in the lower 33.
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    ranged = (spark.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
              .withColumn("_index", F.col("_id").bitwiseAND((1 << 33) - 1)))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    # One row per range: safe to broadcast.
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_index") + 1)
            .drop("_range", "_index", "_id", "_offset"))
