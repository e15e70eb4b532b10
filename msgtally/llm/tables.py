"""Reading corpus tables, and tables stored between two steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgtally.session import new_workspace


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str, rows_held: int | None = None) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Cuts the lineage: steps that follow read the files, which survive the
    loss of any executor, and Catalyst knows the table's real size when it
    plans a join. Parquet's writer and reader hold whole row groups, of a
    hundred rows at least; where single rows take megabytes, ``rows_held``
    makes them smaller.
    """
    spark = df.sparkSession
    path = new_workspace(spark, job)
    writer = df.write if rows_held is None else df.write.option("parquet.block.row.count.limit", rows_held)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark removes a step's shuffle files when the step ends, not when the driver next collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns, ``id`` and ``text`` (UTF-8 bytes; a null text is empty)."""
    return docs.select(docs[id_col].cast("long").alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``dropped``.

    The ids are hashed within each shuffle partition, so whole texts are
    never sorted and the ids need not fit one machine.
    """
    ids = dropped.toDF("dropped_id").distinct().hint("shuffle_hash")
    return docs.join(ids, docs[id_col] == ids.dropped_id, "left_anti")


def text_slices(batch: pa.RecordBatch, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of an (id, text) batch with at most ``most`` bytes of text each, or one longer text."""
    sizes = np.cumsum([0, *(len(t.as_py()) for t in batch.column(1))])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
