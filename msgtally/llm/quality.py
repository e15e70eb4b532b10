"""Text quality without labels: heuristics vote, a linear scorer learns.

Several simple rules each call a text good or bad, or abstain. Expectation
maximisation over their votes estimates how far each rule can be trusted,
and from that how likely each text is good. A linear scorer over hashed
features of the words learns those likelihoods and so also judges texts on
which no rule has an opinion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text
from msgtally.session import ship_package

#: Texts the scorer learns from, at most.
MAX_TRAINING_TEXTS = 10_000
BUCKETS = 1 << 14
#: Documents scored below this are rejected.
KEEP_FROM = 0.5
GOOD, BAD, NONE = 1, -1, 0

_CAPITAL, _LETTER, _SIGN = 1, 2, 3
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[:65] = 0
_KIND[65:91] = _CAPITAL
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = _SIGN
#: Ordinary sentence punctuation is no sign of trouble.
_KIND[[ord(c) for c in ".,'\"-;:?()"]] = 0
_SHAPES = ((re.compile(rb"[a-z\x80-\xff]+"), b"x"), (re.compile(rb"[A-Z]+"), b"X"), (re.compile(rb"[0-9]+"), b"9"))

#: Each rule: a measure of the text, bad from the first value on, good up to the second.
RULES = {
    "capitals": (0.5, 0.15),
    "signs": (0.08, 0.02),
    "sign_words": (0.3, 0.05),
    "repeated_next": (0.2, 0.03),
    "few_distinct": (0.75, 0.6),
    "commonest_word": (0.3, 0.15),
    "long_words": (25.0, 12.0),
}


def _measures(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=4)
    letters, n = max(1, int(kinds[_CAPITAL] + kinds[_LETTER])), len(words)
    counts = Counter(words)
    # Long texts repeat words naturally, so distinct words are held against the square root law of vocabularies.
    return (kinds[_CAPITAL] / letters, kinds[_SIGN] / len(text),
            sum(c for w, c in counts.items() if w[-1:] in b"!*$%&#|~^+=<>") / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            1 - min(1.0, len(counts) / min(n, 4 * n ** 0.5)), max(counts.values()) / n if n > 20 else 0.0,
            len(text) / n)


def votes(text: bytes) -> list[int]:
    """One vote a rule; a text without words gets no good vote and one bad one from each."""
    words = text.split()
    if not words:
        return [BAD] * len(RULES)
    return [BAD if value >= bad else GOOD if value <= good else NONE
            for value, (bad, good) in zip(_measures(text, words), RULES.values())]


def _features_of_word(word: bytes) -> tuple[int, int]:
    """Buckets of the word itself and of its shape (``Xx.`` for ``The.``)."""
    shape = word
    for pattern, letter in _SHAPES:
        shape = pattern.sub(letter, shape)
    return (xxhash.xxh32_intdigest(word.lower(), 1) % BUCKETS, xxhash.xxh32_intdigest(shape[:12], 2) % BUCKETS)


_SAME_AS_BEFORE = xxhash.xxh32_intdigest(b"same word again", 3) % BUCKETS


class HashedWords:
    """Sparse features of texts; remembers the buckets of words it has seen."""

    def __init__(self, most: int = 300_000):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.most = most

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their share of the text's words."""
        words = text.split()
        if not words:
            return np.zeros(0, np.int64), np.zeros(0)
        if len(self.known) > self.most:
            self.known.clear()
        tally = Counter(words)
        for w in tally:
            if w not in self.known:
                self.known[w] = _features_of_word(w)
        places = np.fromiter(chain.from_iterable(map(self.known.__getitem__, tally)), np.int64, 2 * len(tally))
        each = np.fromiter(tally.values(), np.float64, len(tally)) / len(words)
        again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        buckets, where = np.unique(np.append(places, _SAME_AS_BEFORE), return_inverse=True)
        return buckets, np.bincount(where, np.append(np.repeat(each, 2), again))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns with their counts.

    Returns the likelihood that a text with each pattern is good, and for
    each rule its chance of voting bad, none or good on bad and good texts.
    The start trusts any bad vote; after that only agreement counts.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    cast = patterns[:, :, None] == np.array([BAD, NONE, GOOD])
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        chance = np.einsum("cp,prv->crv", weight, cast) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.einsum("prv,crv->cp", cast, np.log(chance)) + np.log(prior)[:, None]
        fresh = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        if np.abs(fresh - good).max() < 1e-6:
            break
        good = fresh
    return good, chance


def _fit_scorer(sample: pa.Table, steps: int = 150) -> np.ndarray:
    """Weights of a logistic model for soft labels, with the constant at the end (Adagrad, whole sample a step)."""
    lists = sample.column("buckets").combine_chunks()
    n = len(lists)
    if not n:
        return np.zeros(BUCKETS + 1)
    at = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
    buckets = lists.flatten().to_numpy()
    values = np.sqrt(sample.column("shares").combine_chunks().flatten().to_numpy())
    target = sample.column("good").to_numpy()
    # Both kinds weigh the same, so that rare bad texts are not ignored.
    share = min(max(target.mean(), 0.01), 0.99)
    weigh = target / share + (1 - target) / (1 - share)
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(steps):
        margin = np.bincount(at, weights[buckets] * values, n) + weights[-1]
        off = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target) * weigh / n
        slope = np.append(np.bincount(buckets, off[at] * values, BUCKETS), off.sum()) + 1e-6 * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def _score(words: HashedWords, text: bytes, weights: np.ndarray) -> float:
    buckets, values = words.counts(text)
    if not len(buckets):
        return 0.0
    return float(1 / (1 + np.exp(-np.clip(weights[buckets] @ np.sqrt(values) + weights[-1], -50, 50))))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          max_texts: int = MAX_TRAINING_TEXTS) -> np.ndarray:
    """Weights of the linear scorer, learned from the texts themselves.

    Every text votes. The rules' accuracies come from the counts of all vote
    patterns, of which there are at most three to the power of the rules; the
    scorer then learns from a hashed sample of at most ``max_texts`` texts.
    """
    ship_package(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tally = Counter(tuple(votes(t.as_py())) for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in tally], pa.list_(pa.int32())),
                                              pa.array(list(tally.values()), pa.int64())], names=["votes", "n"])

    counted = texts.mapInArrow(vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not counted:
        return np.zeros(BUCKETS + 1)
    patterns = np.array([r.votes for r in counted])
    good, _ = estimate_accuracies(patterns, np.array([r.n for r in counted], float))
    likely = {tuple(p): g for p, g in zip(patterns.tolist(), good)}
    # The share of the hash range that is expected to hold the bound; the limit makes it certain.
    share = min(1.0, max_texts / sum(r.n for r in counted))
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashedWords()
        for batch in batches:
            rows = [(*words.counts(t.as_py()), likely.get(tuple(votes(t.as_py())), 0.5)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32())),
                 pa.array([r[2] for r in rows], pa.float64())], names=["buckets", "shares", "good"])

    rows = chosen.mapInArrow(sample, "buckets array<int>, shares array<float>, good double")
    return _fit_scorer(rows.limit(max_texts).toArrow())


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``quality``) for every row: 0 (bad) to 1 (good); 0 for null texts and texts without words."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashedWords()
        for batch in batches:
            scores = [_score(words, t.as_py(), sent.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "quality"])

    return (id_and_text(docs, id_col, text_col).mapInArrow(run, "id long, quality double")
            .select(F.col("id").alias(id_col), "quality"))


def drop_poor_documents(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                        keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` with a quality of at least ``keep_from``, all columns kept."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashedWords()
        for batch in batches:
            good = [t.is_valid and _score(words, t.as_py().encode(), sent.value) >= keep_from for t in batch.column(place)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
