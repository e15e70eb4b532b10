"""Toxicity scores: gradient-boosted trees over a few dense features.

The trees see how dense a text is in words from a lexicon, how near those
words stand to words that address someone, and how it uses capitals,
punctuation and disguised spellings. The lexicon starts with a few insults
and takes up every word beginning that labelled toxic texts use far more
often than others. Isotonic regression turns tree scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text, stored
from msgtally.session import ship_package

#: Labelled texts used for training, at most.
MAX_TRAINING_TEXTS = 20_000
#: Word beginnings in the learned lexicon, at most: the most telling ones.
MAX_LEXICON = 5_000
BEGINNINGS = (4, 5, 7)
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 2.5
NEAR_WORDS = 5

#: Insults that count from the start, whatever the labels hold.
SEED_WORDS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "worthless", "pathetic", "disgusting")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti tus usted ustedes vos".split())
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"[^\W\d_]+[013457@$!*]+[^\W\d_]+")
_STRIP = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())

FEATURES = ("hits", "density", "distinct_hits", "mean_weight", "address_rate", "address_near_hits",
            "capital_rate", "punctuation_rate", "disguise_rate", "log_words")

_KIND = np.zeros(256, np.uint8)  # 1: capital letter, 2: punctuation
_KIND[65:91] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2


def _words(text: str) -> tuple[list[str], int]:
    """Words in lower case without punctuation around them, disguises undone; and how many were disguised."""
    disguised = _DISGUISED.findall(text)
    words = [w.strip(_STRIP) for w in text.lower().split()]
    if disguised:
        words += [w.lower().translate(DISGUISES) for w in disguised]
    return words, len(disguised)


def features(text: bytes, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for a UTF-8 text; all zero for an empty one."""
    words, disguised = _words(text.decode("utf-8", "replace"))
    if not words:
        return [0.0] * len(FEATURES)
    short, n = BEGINNINGS[0], len(words)
    hits = {}
    for i, w in enumerate(words):
        if w[:short] in lexicon:
            # A short beginning stands for itself or opens the way to longer ones (weight 0).
            weight = max(lexicon.get(w[:size], 0.0) for size in BEGINNINGS)
            if weight:
                hits[i] = weight
    address = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON], np.int64)
    near = 0
    if hits and len(address):
        at = np.array(list(hits))
        near = int((np.searchsorted(address, at + NEAR_WORDS, "right") > np.searchsorted(address, at - NEAR_WORDS)).sum())
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=3)
    return [float(len(hits)), len(hits) / n, float(len({words[i] for i in hits})),
            sum(hits.values()) / max(1, len(hits)), len(address) / n, near / max(1, len(hits)),
            kinds[1] / len(text), kinds[2] / len(text), disguised / n, math.log1p(n)]


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of each batch use each word beginning."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(1), batch.column(2).to_pylist()):
            words = set(_words(text.as_py().decode("utf-8", "replace"))[0])
            counts[label].update({w[:size] for w in words for size in BEGINNINGS if len(w) >= BEGINNINGS[0]})
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array([counts[1][k] for k in keys], pa.int64()),
             pa.array([counts[0][k] for k in keys], pa.int64())], names=["word", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings with the log of how much oftener toxic texts use them."""
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) * (other + 1) / (F.col("other") + 0.5))
    found = (labelled.select("id", "text", "label").mapInArrow(_beginnings, "word string, toxic long, other long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .withColumn("weight", odds).where(f"toxic >= {MIN_TOXIC_TEXTS} and weight >= {MIN_LOG_ODDS}")
             .orderBy(F.desc(F.col("weight") * F.col("toxic")), "word").limit(MAX_LEXICON).collect())
    lexicon = {w[:size]: 0.0 for w in SEED_WORDS for size in BEGINNINGS}
    lexicon.update({r.word[:BEGINNINGS[0]]: 0.0 for r in found})
    lexicon.update({w[:BEGINNINGS[-1]]: MIN_LOG_ODDS for w in SEED_WORDS})
    lexicon.update({r.word: r.weight for r in found})
    return lexicon


def _with_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``texts`` (id, text, then long columns) with an array of features in place of the text."""
    sent = texts.sparkSession.sparkContext.broadcast(lexicon)
    rest = texts.columns[2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t.as_py(), sent.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.list_(pa.float64())), *batch.columns[2:]],
                names=["id", "values", *rest])

    from pyspark.ml.functions import array_to_vector

    return (texts.mapInArrow(run, ", ".join(["id long", "values array<double>", *(f"{c} long" for c in rest)]))
            .withColumn("features", array_to_vector("values")))


class ToxicityModel:
    """A lexicon, trees over the features, and the calibration of their scores."""

    def __init__(self, lexicon: dict[str, float], trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(``id_col``, score) for every row; null texts count as empty."""
        texts = id_and_text(docs, id_col, text_col)
        if self.trees is None:
            return texts.select(F.col("id").alias(id_col), F.lit(self.constant).alias("score"))
        raw = _raw_scores(self.trees, _with_features(texts, self.lexicon))
        return self.calibration.transform(raw).select(
            F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _raw_scores(trees, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit on the texts that ``labels`` (id, 0 or 1) marks, at most ``max_texts`` of them.

    The labelled ids are dealt into three parts, so that the lexicon, the
    trees and the calibration each learn from texts the others haven't seen.
    With labels of one kind only, or none, every text gets that label's value
    (0 without labels).
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.regression import IsotonicRegression

    ship_package(docs.sparkSession)
    chosen = (labels.select(labels[id_col].cast("long").alias("label_id"), labels[label_col].cast("long").alias("label"))
              .where("label_id is not null and label in (0, 1)").dropDuplicates(["label_id"])
              .orderBy(F.xxhash64("label_id"), "label_id").limit(max_texts)
              .withColumn("part", F.pmod(F.xxhash64("label_id", F.lit("part")), F.lit(5))))
    chosen = stored(chosen, "toxicity")
    kinds = {r.label for r in chosen.select("label").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, constant=float(max(kinds, default=0)))
    texts = id_and_text(docs, id_col, text_col)
    texts = texts.join(F.broadcast(chosen), texts.id == chosen.label_id).select("id", "text", "label", "part")
    lexicon = learn_lexicon(texts.where("part < 2").drop("part"))
    rows = stored(_with_features(texts.where("part >= 2"), lexicon).drop("values"), "toxicity")
    if rows.where("part < 4").select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, constant=0.0)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.2,
                          minInstancesPerNode=5, seed=1, maxMemoryInMB=64).fit(rows.where("part < 4"))
    # Small sets: calibrating on all rows beats calibrating on a handful.
    apart = rows.where("part = 4")
    apart = apart if apart.where("label = 1").count() >= 100 else rows
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        _raw_scores(trees, apart))
    return ToxicityModel(lexicon, trees, calibration)
