"""Scoring texts by prediction by partial matching over bytes.

The model is a trie of byte contexts with counts. To predict a byte it
starts at the longest known context. If the byte was seen there, its count
decides; if not, the model pays for an escape and goes on in the context
that is one byte shorter, where the bytes that the longer one offers are
excluded. Beside it stands a plain word-frequency score as a base line.

What a byte costs depends on the few bytes before it only, so every different
string of the corpus is priced once, in the part of the trie that its context
belongs to. Texts then add up prices: frequent strings have theirs in a table
that every task gets, those of all others are joined.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text, stored
from msgtally.session import ship_package

#: Bytes of context at most.
ORDER = 4
#: Strings of bytes as frequent as this share are sent to every task with their prices (at most 1/share of them);
#: the rest are joined.
TRIE_SHARE = 2.0 ** -22
#: Parts of the trie. The two bytes before a byte decide on the part.
TRIE_PARTS = 512
#: Words as frequent as this share are sent to every task (at most 1/share of them); the rest are joined.
WORD_SHARE = 2.0 ** -18
#: Distinct entries that a task counts before it passes them on.
HELD = 1_000_000
#: Bytes scored at a time.
SLICE = 1 << 21
END = b"\0"

_U = np.uint64


def word_key(word: bytes) -> int:
    """Signed 64-bit hash that stands for a word; the end token has the empty word's."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid end to end, each with its end byte and ``ORDER`` zero bytes before it; and where each starts."""
    gap = bytes(ORDER)
    buffer = np.frombuffer(b"".join(part for t in texts for part in (gap, t, END)), np.uint8)
    return buffer, np.cumsum([0, *(len(t) + ORDER + 1 for t in texts)])


def _strings(buffer: np.ndarray) -> np.ndarray:
    """At each place, the last ``ORDER + 1`` bytes as one number (places without so many left out)."""
    out = np.zeros(len(buffer) - ORDER, _U)
    for k in range(ORDER + 1):
        out = (out << _U(8)) | buffer[k:len(buffer) - ORDER + k]
    return out


def _places(starts: np.ndarray) -> np.ndarray:
    """Which entries of ``_strings`` predict a byte of a text or its end, not the bytes between texts."""
    keep = np.ones(int(starts[-1]) - ORDER, bool)
    for k in range(1, ORDER + 1):
        keep[starts[1:-1] - k] = False
    return keep


def _counts(rest: int, modulus: int):
    """Counts of byte strings (kind 0) and words (kind 1): ``n`` in the training texts, ``times`` in all (words: the same).

    Words that only other texts have are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        strings: list[pd.DataFrame] = []

        def rows(kind: int, keys, n, times) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys, pa.int64()),
                                               pa.array(n, pa.int64()), pa.array(times, pa.int64())],
                                              names=["kind", "key", "n", "times"])

        def word_rows() -> pa.RecordBatch:
            n = list(words.values())
            return rows(1, [word_key(w) for w in words], n, n)

        def string_rows(counts: pd.DataFrame) -> pa.RecordBatch:
            return rows(0, counts.index.to_numpy(), counts["n"].to_numpy(), counts["times"].to_numpy())

        for batch in batches:
            training, others = [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                (others if zlib.crc32(str(i).encode()) % modulus == rest else training).append(t.as_py())
            for text in training:
                words.update(text.lower().split())
                words[b""] += 1
                if len(words) > HELD:
                    yield word_rows()
                    words.clear()
            for learned, texts in ((1, training), (0, others)):
                for part in _parts(texts):
                    buffer, starts = _joined(part)
                    times = pd.Series(_strings(buffer)[_places(starts)].view(np.int64)).value_counts(sort=False)
                    strings.append(pd.DataFrame({"n": times * learned, "times": times}))
                    if sum(map(len, strings)) > 2 * HELD:
                        strings = [_summed(strings)]
                        if len(strings[0]) > HELD:
                            yield string_rows(strings[0])
                            strings = []
        if words:
            yield word_rows()
        if strings:
            yield string_rows(_summed(strings))
    return run


def _summed(counts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(counts).groupby(level=0, sort=False).sum()


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of about ``SLICE`` bytes; a longer text is a group of its own."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + ORDER + 1
    if part:
        yield part


class _Table:
    """Numbers looked up by 64-bit keys: open addressing over arrays, many keys at a time."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.append(keys, _U(0))  # the last entry is what empty slots point to
        left, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & ((1 << self.bits) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _U(0x9E3779B97F4A7C15)) >> _U(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the keys given at first, or -1."""
        at = self._home(keys)
        found = self.slots[at]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & ((1 << self.bits) - 1)
            found[wrong] = self.slots[at[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[found[wrong]] != keys[wrong])]
        return found


class ByteModel:
    """Byte contexts with all that a prediction needs.

    ``lengths`` holds, for strings of 1 to ``ORDER + 1`` bytes, the sorted
    strings and how often each was seen. A string is a context (all bytes but
    the last) with the byte that follows it. For each context the model keeps
    the ``total`` of the counts of its bytes, how many different ones there
    are (``kinds``, also the weight of an escape), and the counts that
    exclusion takes from the next shorter context (``lost``).
    """

    def __init__(self, lengths: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = []
        shorter, seen = np.zeros(1, _U), np.zeros(1)
        for length, (keys, n) in enumerate(lengths, 1):
            n = n.astype(np.float64)
            contexts, where = np.unique(keys >> _U(8), return_inverse=True)
            if length == 1:
                lost = np.zeros(len(contexts))
            else:
                suffix = np.searchsorted(shorter, keys & _U((1 << 8 * (length - 1)) - 1))
                lost = np.bincount(where, seen[suffix], len(contexts))
            # The last entry of each is what a string or context never seen points to.
            self.levels.append((_Table(keys), np.append(np.log2(n), 0), _Table(contexts),
                                *(np.append(x, 0.0) for x in (np.bincount(where, n, len(contexts)),
                                                              np.bincount(where, minlength=len(contexts)), lost))))
            shorter, seen = keys, n

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each string of ``ORDER + 1`` bytes, given those before it."""
        cost = np.zeros(len(strings))
        left = np.arange(len(strings))
        lost, kinds = np.zeros(len(strings)), np.zeros(len(strings))
        for length in range(ORDER + 1, 0, -1):
            symbols, logs, contexts, total, seen, excluded = self.levels[length - 1]
            own = strings[left] & _U((1 << 8 * length) - 1)
            at, hit = contexts.find(own >> _U(8)), symbols.find(own)
            # A context never seen costs nothing: the shorter one is where prediction starts.
            open_ = np.where(at >= 0, np.maximum(seen[at] - kinds, 0.5), 1.0)
            whole = np.where(at >= 0, total[at] - lost + open_, 1.0)
            cost[left] += np.log2(whole) - np.where(hit >= 0, logs[hit], np.log2(open_))
            miss = hit < 0
            left, at = left[miss], at[miss]
            lost, kinds = np.where(at >= 0, excluded[at], 0.0), np.where(at >= 0, seen[at], 0.0)
        # Never seen at all: any of the bytes that are left.
        cost[left] += np.log2(np.maximum(1.0, 256 - kinds))
        return cost


def _endings(strings: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different last bytes of strings, sorted, and how often each was seen."""
    endings, where = np.unique(strings & _U((1 << 8 * length) - 1), return_inverse=True)
    return endings, np.bincount(where, n, len(endings))


def _prices(pairs):
    """Code length of the last byte of every string in one part of the trie, given the counts of all pairs of bytes."""
    def run(part: pa.Table) -> pa.Table:
        strings, n = part.column("key").to_numpy().view(_U), part.column("n").to_numpy()
        learned = n > 0
        model = ByteModel([_endings(*pairs.value, length) for length in (1, 2)]
                          + [_endings(strings[learned], n[learned], length) for length in range(3, ORDER + 2)])
        return pa.table({"key": part.column("key"), "times": part.column("times"), "bits": model.bits(strings)})
    return run


class _PriceList:
    """Code lengths of the frequent strings."""

    def __init__(self, strings: np.ndarray, bits: np.ndarray):
        self.strings, self.bits = _Table(strings), np.append(bits, 0.0)

    def look_up(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each string, 0 for those not listed; and which these are."""
        at = self.strings.find(strings)
        return self.bits[at], at < 0


def _scored(prices: _PriceList, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
    """Code length of each text with its end, without the strings that are not listed; and those strings."""
    bits, sizes, rare = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, _U)]
    for part in _parts(texts):
        if len(part) == 1 and len(part[0]) > SLICE:
            found = list(_long_text(prices, part[0]))
            bits.append(np.array([sum(b for b, _ in found)]))
            sizes.append(np.array([sum(len(r) for _, r in found)]))
            rare += [r for _, r in found]
            continue
        buffer, starts = _joined(part)
        keep = _places(starts)
        cost, missing = np.zeros(len(keep)), np.zeros(len(keep), bool)
        strings = _strings(buffer)
        cost[keep], missing[keep] = prices.look_up(strings[keep])
        bits.append(np.add.reduceat(cost, starts[:-1]))
        sizes.append(np.add.reduceat(missing, starts[:-1], dtype=np.int64))
        rare.append(strings[missing])
    ends = np.cumsum(np.concatenate(sizes))
    return np.concatenate(bits), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))


def _long_text(prices: _PriceList, text: bytes) -> Iterator[tuple[float, np.ndarray]]:
    whole = np.frombuffer(bytes(ORDER) + text + END, np.uint8)
    for start in range(0, len(whole) - ORDER, SLICE):
        strings = _strings(whole[start:start + SLICE + ORDER])
        bits, missing = prices.look_up(strings)
        yield float(bits.sum()), strings[missing]


def _first_pass(prices, frequent, n: int, v: int, rest: int, modulus: int):
    """Everything about a text that needs no join, and its rarer words and strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        floor = math.log10(n + 0.5 * (v + 1))
        seen: dict[bytes, int | float] = {}
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            ids = batch.column(0).to_pylist()
            tokens, hits, base, rare = [], [], [], []
            for text in texts:
                words = text.lower().split()
                words.append(b"")
                if len(seen) > HELD:
                    seen.clear()
                for w in words:
                    if w not in seen:
                        key = word_key(w)
                        count = known.get(key)
                        seen[w] = key if count is None else math.log10(count + 0.5)
                values = [seen[w] for w in words]
                sums = [x for x in values if type(x) is float]
                tokens.append(len(words))
                hits.append(len(sums))
                base.append(sum(sums) - len(words) * floor)
                rare.append([x for x in values if type(x) is int])
            bits, strings = _scored(prices.value, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([zlib.crc32(str(i).encode()) % modulus == rest for i in ids]),
                 pa.array(tokens, pa.int64()), pa.array(hits, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(bits), pa.array(rare, pa.list_(pa.int64())), strings],
                names=["id", "held_out", "n_tokens", "hits", "base", "bits", "words", "strings"])
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                modulus: int = 5, rest: int = 1) -> DataFrame:
    """Per row of ``docs``: the log10 probability of its text under two models.

    Both learn from the rows whose crc32(id as text) modulo ``modulus`` is not
    ``rest``; the others are ``held_out``. ``score`` is the byte model's,
    ``base_score`` that of smoothed word frequencies. ``n_tokens`` counts
    words and one end, ``n_known`` those seen in training, ``train_tokens``
    all of training. Null and empty texts consist of their end only. A null
    id is hashed as the text "None".
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = id_and_text(docs, id_col, text_col)
    counts = stored(texts.mapInArrow(_counts(rest, modulus), "kind int, key long, n long, times long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "language_model")
    sizes = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("times").alias("n"), F.count("*").alias("v")).collect()}
    (places, _), (n, v) = ((sizes[kind].n, sizes[kind].v) if kind in sizes else (0, 0) for kind in (0, 1))
    send = spark.sparkContext.broadcast

    strings = counts.where("kind = 0").select("key", "n", "times")
    # At most 65,536 rows.
    pairs = (strings.where("n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow())
    part = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(TRIE_PARTS))
    prices = stored(strings.groupBy(part).applyInArrow(
        _prices(send((pairs["pair"].to_numpy().view(_U), pairs["n"].to_numpy()))), "key long, times long, bits double"), "language_model")
    listed = prices.where(f"times >= {places * TRIE_SHARE}").select("key", "bits").toArrow()
    listed = _PriceList(listed["key"].to_numpy().view(_U), listed["bits"].to_numpy())
    common = counts.where(f"kind = 1 and n >= {n * WORD_SHARE}").select("key", "n").toArrow()
    common = dict(zip(common["key"].to_pylist(), common["n"].to_pylist()))
    first = stored(
        texts.mapInArrow(_first_pass(send(listed), send(common), n, v, rest, modulus),
                         "id long, held_out boolean, n_tokens long, hits long, base double, bits double, words array<long>, "
                         "strings array<long>")
        .select(F.xxhash64(F.expr("uuid()")).alias("row"), "*"), "language_model")

    words = counts.where("kind = 1").select("key", "n")
    more_words = (first.select("row", F.explode("words").alias("key")).join(words, "key", "left")
                  .select("row", F.when(F.col("n").isNotNull(), 1).otherwise(0).alias("hits"),
                          F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("base"), F.lit(0.0).alias("bits")))
    more_strings = (first.select("row", F.explode("strings").alias("key")).join(prices, "key")
                    .select("row", F.lit(0).alias("hits"), F.lit(0.0).alias("base"), "bits"))
    more = (more_words.unionByName(more_strings).groupBy("row")
            .agg(*(F.sum(c).alias(f"more_{c}") for c in ("hits", "base", "bits"))))
    return (first.drop("words", "strings").join(more, "row", "left")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens",
                    (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
                    (-math.log10(2) * (F.col("bits") + F.coalesce("more_bits", F.lit(0.0)))).alias("score")))
