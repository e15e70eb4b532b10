"""The operators applied to the stored corpus tables with production settings.

Each job takes the session and the folder that holds the tables and
returns its result for whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgtally.llm import (conversation_tries, decontamination, exact_duplicates, language_model, near_duplicates,
                          personal_data, quality, quality_rules, repeated_lines, sentencepiece, token_alignment, toxicity,
                          warc)
from msgtally.llm.tables import corpus_table

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = corpus_table(spark, folder, "labels").where(~held_out)
    scores = toxicity.train(docs, labels).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that the corpus repeats."""
    return repeated_lines.drop_repeated_lines(corpus_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = corpus_table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from heuristics that vote."""
    docs = corpus_table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality.train(docs))
    return scores.withColumn("kept", F.col("quality") >= quality.KEEP_FROM)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs, model = corpus_table(spark, folder, "documents"), tokenizer_model()
    return sentencepiece.encode_and_check(docs, model)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and describe the records read back."""
    return warc.archive_round_trip(corpus_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(corpus_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model of the corpus."""
    return language_model.score_texts(corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and how much of each they cover."""
    return decontamination.benchmark_overlaps(corpus_table(spark, folder, "documents"),
                                              corpus_table(spark, folder, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text of the corpus."""
    return exact_duplicates.exact_duplicate_groups(corpus_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, and the measures they go by."""
    verdicts = quality_rules.judge_quality(corpus_table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           (F.size("broken_base_rules") > 0).alias("base_failed"), "kept", "broken_rules")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two vocabularies correspond in every document."""
    rank_file, piece_file = token_alignment.tokenizer_files()
    found = token_alignment.align_tokenizers(corpus_table(spark, folder, "documents"), rank_file, piece_file, digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def trie_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the conversations' trie, with a digest of those that end there."""
    trie = conversation_tries.conversation_trie(turns, ids)
    digests = conversation_tries.end_digests(trie.ends)
    return (trie.nodes.join(digests, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_words").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
