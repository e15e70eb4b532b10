"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes the session, the documents that the stage before kept, and
the folder of the stored tables. All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgtally.llm import decontamination, exact_duplicates, near_duplicates, quality, sentencepiece
from msgtally.llm.jobs import tokenizer_model
from msgtally.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, trained on these very documents, accepts."""
    return quality.drop_poor_documents(docs, quality.train(docs))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_benchmark_documents(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_ids, round_trip) of each remaining document."""
    return sentencepiece.encode_and_check(docs, tokenizer_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_of_equal),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
