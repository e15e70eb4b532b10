"""Benchmark passages in documents, found by greedy string tiling.

A document gives a benchmark item away even when its sentences come in
another order. Tiling measures that: mark the longest run of words that
document and item share, then the longest among the words not yet marked,
and so on down to a minimum length. Sentences too short for that are then
looked for as a whole, close to the runs found. The share of the item's words
that end up marked is its coverage.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text, stored
from msgtally.session import ship_package

#: Shortest run of words that counts as shared.
MIN_MATCH = 5
MIN_COVERAGE = 0.8
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c
               for c in range(256))
_SENTENCE_END = re.compile(rb"(?<=[.!?])[\"')\]]*\s+|\n|(?<=\xe3\x80\x82)|(?<=\xef\xbc\x81)|(?<=\xef\xbc\x9f)")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), cut at white space and ASCII punctuation."""
    return text.translate(_LOWER).split()


def sentences_of(text: bytes) -> list[tuple[int, int]]:
    """First word and end of every sentence, counted in ``words_of`` the text."""
    ends = np.cumsum([0, *(len(words_of(s)) for s in _SENTENCE_END.split(text))]).tolist()
    return [(a, b) for a, b in zip(ends, ends[1:]) if a < b]


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``length`` words, modulo 2^64."""
    if len(ids) < length:
        return np.zeros(0, np.uint64)
    values = ids.astype(np.uint64) + np.uint64(1)
    windows = np.zeros(len(ids) - length + 1, np.uint64)
    for k in range(length):
        windows = windows * _BASE + values[k:len(values) - length + 1 + k]
    return windows


def tiles(item: np.ndarray, doc: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in item, start in doc, words), longest first.

    ``seeds`` and ``at`` are the places in item and document where windows of
    ``MIN_MATCH`` words are equal. Seeds side by side make one longer match.
    A match that overlaps words already marked is cut down to its unmarked
    runs, which queue up again with their own lengths.
    """
    order = np.lexsort((at, at - seeds))
    seeds, at = seeds[order], at[order]
    new = np.flatnonzero((np.diff(at - seeds, prepend=np.iinfo(np.int64).min) != 0) | (np.diff(at, prepend=-9) != 1))
    runs = np.diff(np.append(new, len(at)))
    queue = [(-int(n) - MIN_MATCH + 1, int(at[i]), int(seeds[i])) for i, n in zip(new, runs)]
    heapq.heapify(queue)
    in_item, in_doc, found = np.zeros(len(item), bool), np.zeros(len(doc), bool), []
    while queue and not in_item.all():
        size, d, i = heapq.heappop(queue)
        size = -size
        taken = in_item[i:i + size] | in_doc[d:d + size]
        if not taken.any():
            in_item[i:i + size] = in_doc[d:d + size] = True
            found.append((i, d, size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= MIN_MATCH:
                heapq.heappush(queue, (-int(b - a), d + int(a), i + int(a)))
    return found


def whole_sentences(item: np.ndarray, sentences: list[tuple[int, int]], doc: np.ndarray,
                    found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sentences that ``found`` leaves open and that the document has whole, at most an item's length from a tile.

    A tile may run a word or two into the next sentence by chance, so a
    sentence may overlap tiles; it needs one word that no tile has marked.
    """
    in_item, in_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    near, used, more = np.zeros(len(doc), bool), np.zeros(len(doc), bool), []
    for i, d, size in found:
        in_item[i:i + size] = in_doc[d:d + size] = True
        near[max(0, d - len(item)):d + size + len(item)] = True
    for a, b in sorted(sentences, key=lambda s: s[0] - s[1]):
        size = b - a
        if in_item[a:b].all() or size > len(doc):
            continue
        last = len(doc) - size + 1
        starts = np.flatnonzero(near[:last] & (doc[:last] == item[a]))
        for k in range(1, size):
            starts = starts[doc[starts + k] == item[a + k]]
        for d in starts.tolist():
            if not in_doc[d:d + size].all() and not used[d:d + size].any():
                used[d:d + size] = True
                more.append((a, d, size))
                break
    return more


class Passages:
    """Benchmark items indexed by their windows of ``MIN_MATCH`` words."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.words: dict[bytes, int] = {}
        self.items = []
        keys, owners, places = [], [], []
        for item_id, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words)) for w in words_of(text)], np.int64)
            windows = _rolling(ids, MIN_MATCH)
            if len(windows):
                keys.append(windows)
                owners.append(np.full(len(windows), len(self.items)))
                places.append(np.arange(len(windows)))
                self.items.append((item_id, ids, sentences_of(text)))
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = np.concatenate(owners)[order] if owners else np.zeros(0, np.int64)
        self.places = np.concatenate(places)[order] if places else np.zeros(0, np.int64)

    def search(self, text: bytes) -> list[tuple[int, float, int]]:
        """(item id, coverage, tiles) of every item that shares a window with ``text``."""
        get = self.words.get
        doc = np.array([get(w, -1) for w in words_of(text)], np.int64)
        if not len(self.keys) or len(doc) < MIN_MATCH:
            return []
        unknown = np.concatenate([[0], np.cumsum(doc < 0)])
        at = np.flatnonzero(unknown[MIN_MATCH:] == unknown[:-MIN_MATCH])
        if not len(at):
            return []
        windows = _rolling(doc, MIN_MATCH)[at]
        low, high = np.searchsorted(self.keys, windows, "left"), np.searchsorted(self.keys, windows, "right")
        n = high - low
        if not n.any():
            return []
        hits = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, owners, places = np.repeat(at, n), self.owners[hits], self.places[hits]
        out = []
        for owner in np.unique(owners):
            item_id, ids, sentences = self.items[owner]
            own = owners == owner
            seeds, spots = places[own], at[own]
            # Equal hashes may still be different words.
            real = (ids[seeds[:, None] + np.arange(MIN_MATCH)] == doc[spots[:, None] + np.arange(MIN_MATCH)]).all(axis=1)
            if real.any():
                found = tiles(ids, doc, seeds[real], spots[real])
                found += whole_sentences(ids, sentences, doc, found)
                marked = np.zeros(len(ids), bool)
                for i, _, size in found:
                    marked[i:i + size] = True
                out.append((item_id, float(marked.mean()), len(found)))
        return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each small enough to send to every task."""
    items = id_and_text(benchmark, id_col, text_col).where("id is not null")
    spread = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES))
    items = stored(items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(spread))), "decontamination")
    for block in range(spread):
        yield Passages([(r.id, bytes(r.text)) for r in items.where(F.col("block") == block).collect()])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(``id_col``, ``item_col``, coverage, tiles): documents that cover a benchmark item.

    Coverage is the share of the item's words tiled by the document, in runs
    of five words or more and whole shorter sentences near them, in any order. Null and empty texts match nothing,
    and so do items of fewer than five words, which are no passages. Items
    without an id are ignored; a document without one is reported with null.
    Repeated documents and items give repeated rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, found = id_and_text(docs, id_col, text_col), None
    for passages in _blocks(benchmark, item_col, item_text_col):
        sent = spark.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *hit) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for hit in sent.value.search(text.as_py()) if hit[1] >= min_coverage]
                i, item, coverage, count = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i, pa.int64()), pa.array(item, pa.int64()), pa.array(coverage, pa.float64()),
                     pa.array(count, pa.int32())], names=["id", "item", "coverage", "tiles"])

        hits = texts.mapInArrow(run, "id long, item long, coverage double, tiles int")
        found = hits if found is None else found.unionByName(hits)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "tiles")


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                             item_col: str = "item_id", item_text_col: str = "text",
                             min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that cover no benchmark item, all columns kept."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)
    for passages in _blocks(benchmark, item_col, item_text_col):
        sent = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not text.is_valid or all(hit[1] < min_coverage for hit in sent.value.search(text.as_py().encode()))
                         for text in batch.column(place)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
