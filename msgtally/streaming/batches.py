"""Tables that micro-batches write, and running a stream.

A ``foreachBatch`` function may run again for the same batch id after a
failure. So a batch writes its rows as its own ``batch_id`` partition with
Spark's dynamic partition overwrite: run again, it replaces that partition
and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_part(df: DataFrame, table: str, **part) -> None:
    """Write ``df`` as the partition of ``table`` that ``part`` names by column, in place of what it held."""
    values = {name: F.lit(value) for name, value in part.items()}
    (df.drop(*part).withColumns(values).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*part).parquet(table))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table``."""
    write_part(df, table, batch_id=batch_id)


def _files(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    where, files = _files(spark, path)
    files.mkdirs(where)


def read_batches(spark: SparkSession, table: str, schema, batch_id: int | None = None) -> DataFrame:
    """Rows of all batches, or of one; none while nothing is written. ``schema`` (DDL text or a StructType)
    may leave out the partition columns."""
    path = table if batch_id is None else f"{table.rstrip('/')}/batch_id={batch_id}"
    where, files = _files(spark, path)
    if not files.exists(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(path)


def has_batch(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether ``table`` holds rows of that batch."""
    where, files = _files(spark, f"{table.rstrip('/')}/batch_id={batch_id}")
    return files.exists(where)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has drained its input,
    re-raising a failure of the query."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def trigger_kwargs(trigger: dict | None) -> dict:
    """``writeStream.trigger`` arguments; by default drain what is available."""
    return dict(trigger) if trigger else {"availableNow": True}
