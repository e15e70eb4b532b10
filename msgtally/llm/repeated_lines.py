"""Lines that repeat, exactly or nearly, across a corpus.

Every line is normalised (case, punctuation, digits and spacing don't
count) and gets a SimHash fingerprint that comes in blocks: each word votes
on the bits of one block only. A changed word can alter two blocks at most,
the one it leaves and the one it joins, so by the pigeonhole principle two
similar lines agree on some other block. Lines that share a block and have
close fingerprints as a whole, or are short, are verified by edit distance. Of
each group of lines that such links connect, one occurrence in the corpus stays.

Every line of a block is first compared with one of them. What these links
connect needs no more comparing, so that a crowd of near copies takes as many
comparisons as it has lines. All other pairs of a block are compared, however
many lines share it; large blocks are dealt out in parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgtally.llm.components import component_labels
from msgtally.llm.tables import id_and_text, shuffles_removed, stored, text_slices
from msgtally.session import ship_package

#: Characters from which a line is also compared with similar ones; below, only equal lines are repeats.
MIN_CHARS = 9
#: Bytes a word from which a line counts as written without spaces. Its characters stand for words.
UNSPACED = 24
MIN_SIMILARITY = 0.8
#: Words from which a line's words are dealt to blocks. Shorter lines have a fingerprint without each word in turn.
BLOCKS_FROM = 8
#: Blocks of the shortest such lines; twice as many words get twice as many blocks.
BLOCKS = 3
#: Ways to deal the words of a line, by how often its length has doubled; longer lines need just one.
DEALS = (4, 2, 1)
#: Lines of one block that meet in one place; larger blocks are dealt out, and every two parts meet.
PART = 1000
#: Fingerprints of 64 bits that a whole line has.
PRINTS = [f"print_{i}" for i in range(4)]
#: Of their 256 bits, those in which two similar lines differ at most. Unrelated lines of one language differ in about 114.
NEAR_BITS = 82
#: Characters from which fingerprints are compared. Such lines have four words at least; fewer leave too much to chance.
#: Shorter lines are no longer than their fingerprints, and are compared themselves.
NEAR_FROM = 3 * (UNSPACED + 1)
#: Characters up to which lines are compared in the JVM; the other way takes over for longer ones, where it is faster.
LONG_LINE = 150

_U = np.uint64
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, 8).astype(_U) * _U(2) + _U(1)

#: Lower case for A-Z, 0 for every digit, spaces for other ASCII signs.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c if 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def normalised_lines(text: bytes) -> list[list[bytes]]:
    """The words of each line, as lines are compared."""
    return [line.split() for line in text.translate(_KEEP_BREAKS).split(b"\n")]


_KEEP_BREAKS = _PLAIN[:10] + b"\n" + _PLAIN[11:]


def _units(words: list[bytes]) -> list[bytes]:
    """What a line is compared by: its words, or its characters if it is written without spaces."""
    if len(words) > 1 and sum(map(len, words)) < UNSPACED * len(words):
        return words
    return [c.encode() for c in b"".join(words).decode("utf-8", "replace")]


def _mixed(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    values = values * factor
    return values ^ (values >> _U(31))


#: The bits of a byte, one in each byte of a number: adding such numbers counts the votes on eight bits at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(_U).ravel()


def _votes(hashes: np.ndarray) -> np.ndarray:
    """The votes of each hash on 64 bits, in eight numbers."""
    return _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]


def _majority(votes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash: the bits that over half of the hashes have."""
    return np.packbits(votes > sizes[:, None] // 2, axis=1).view(_U).ravel()


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each run of hashes; a byte counts up to 255 votes, so longer runs are added up bit by bit."""
    long = sizes > 255
    if not long.any():
        return _majority(np.add.reduceat(_votes(hashes), starts).view(np.uint8).reshape(-1, 64), sizes)
    if not long.all():
        out = np.empty(len(sizes), _U)
        for part in (long, ~long):
            out[part] = _fingerprints(hashes[np.repeat(part, sizes)], np.cumsum(sizes[part]) - sizes[part], sizes[part])
        return out
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return _majority(np.add.reduceat(bits, starts, dtype=np.int64), sizes)


def _numbered(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Hashes of words with how often they came before in their line.

    Otherwise a word that a block holds twice would outvote the others, and
    lines with nothing but that word in common would share the block.
    """
    order = np.argsort(hashes ^ _mixed(line.astype(_U), _FACTORS[3]))
    ordered, lines = hashes[order], line[order]
    again = np.flatnonzero((ordered[1:] == ordered[:-1]) & (lines[1:] == lines[:-1])) + 1
    runs = np.flatnonzero(np.diff(again, prepend=-1) != 1)
    before = np.arange(1, len(again) + 1) - np.repeat(runs, np.diff(runs, append=len(again)))
    out = hashes.copy()
    out[order[again]] = _mixed(ordered[again] ^ _mixed(before.astype(_U), _FACTORS[4]), _FACTORS[5])
    return out


def _marks_without_one(hashes: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of whole short lines, and of each without one of its words."""
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(starts, append=len(line))
    votes = _votes(hashes)
    others = np.repeat(np.add.reduceat(votes, starts), sizes, axis=0) - votes
    left = np.repeat(sizes - 1, sizes)
    some = left > 1
    return (np.concatenate([line[starts], line[some]]),
            np.concatenate([_fingerprints(hashes, starts, sizes),
                            _majority(others[some].view(np.uint8).reshape(-1, 64), left[some])]))


def _marks_of_blocks(hashes: np.ndarray, line: np.ndarray, doubled: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint blocks of lines whose length has doubled so often; blocks with a single vote are left out."""
    blocks = BLOCKS << doubled
    lines, marks = [], []
    for deal in range(DEALS[min(doubled, len(DEALS) - 1)]):
        place = line * blocks + (_mixed(hashes, _FACTORS[deal]) >> _U(20)).astype(np.int64) % blocks
        order = np.argsort(place, kind="stable")
        place = place[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sizes = np.diff(starts, append=len(place))
        prints = _fingerprints(hashes[order], starts, sizes)
        salt = (place[starts] % blocks + blocks * (deal + 1)).astype(_U)
        lines.append((place[starts] // blocks)[sizes > 1])
        marks.append(_mixed(prints ^ _mixed(salt, _FACTORS[6]), _FACTORS[7])[sizes > 1])
    return np.concatenate(lines), np.concatenate(marks)


def line_marks(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, marks, prints): what the lines at these places are found by, and the fingerprints of each whole line.

    Similar lines share a mark."""
    sizes = np.array([len(words) for words in lines], np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lines)), _U, int(sizes.sum()))
    line = np.repeat(np.arange(len(lines)), sizes)
    hashes = _numbered(hashes, line)
    size = sizes[line]
    starts = np.cumsum(sizes) - sizes
    prints = np.stack([_fingerprints(h, starts, sizes) for h in (_mixed(hashes, factor) for factor in _FACTORS[:len(PRINTS)])])
    found = [(np.zeros(0, np.int64), np.zeros(0, _U))]
    short = size < BLOCKS_FROM * 1.25
    if short.any():
        found.append(_marks_without_one(hashes[short], line[short]))
    doubled, least = 0, BLOCKS_FROM
    while least <= sizes.max():
        # Lines a little longer than the next length belong to both, to meet those a little shorter.
        here = (size >= least) & (size < 2.5 * least)
        if here.any():
            found.append(_marks_of_blocks(hashes[here], line[here], doubled))
        doubled, least = doubled + 1, 2 * least
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).view(np.int64),
            prints.view(np.int64))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, line, key) of every line with words."""
    for batch in chain.from_iterable(map(text_slices, batches)):
        ids, places, keys = [], [], []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for place, words in enumerate(normalised_lines(text.as_py())):
                if words:
                    ids.append(i)
                    places.append(place)
                    keys.append(xxhash.xxh64_intdigest(b" ".join(words)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64))],
            names=["id", "line", "key"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) of every distinct line of a batch."""
    for batch in chain.from_iterable(map(text_slices, batches)):
        lines = {b" ".join(words) for text in batch.column(1) for words in normalised_lines(text.as_py())
                 if words}
        keys = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(list(lines), pa.binary())],
                                         names=["key", "text"])


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, key, line) for every mark of the lines in (id, text) batches.

    ``line``, the length, fingerprints and, if short, the text, is null but in
    one more row for each line, so that they aren't shuffled with every mark.
    """
    for batch in chain.from_iterable(text_slices(b, 1 << 19) for b in _line_texts(batches)):
        lines = [text.as_py() for text in batch.column(1)]
        lengths = np.array([len(line.decode("utf-8", "replace")) for line in lines], np.int32)
        compared = np.flatnonzero(lengths >= MIN_CHARS)
        if not len(compared):
            continue
        places, marks, prints = line_marks([_units(lines[i].split()) for i in compared])
        keys = batch.column(0).to_numpy()[compared]
        columns = [np.concatenate([np.zeros(len(marks), c.dtype), c]) for c in (lengths[compared], *prints)]
        short = [None] * len(marks) + [lines[i] if lengths[i] < NEAR_FROM else None for i in compared]
        about = pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(short, pa.binary())], ["length", *PRINTS, "short"],
                                           mask=pa.array(np.arange(len(columns[0])) < len(marks)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([marks, keys])), pa.array(np.concatenate([keys[places], keys])),
                                          about], names=["mark", "key", "line"])


def edit_distance(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance; a whole column of the table is kept in the bits of one number.

    Stops as soon as the distance must exceed ``most``, with a number above it.
    """
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return len(a)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(more & last) - bool(less & last)
        if distance - left > most:
            return distance - left
        more, less = (more << 1 | 1) & every, less << 1 & every
        up, down = less | ~(diagonal | more) & every, more & diagonal
    return distance


def _shared_start(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    least, most = 0, min(len(a), len(b))
    while least < most:
        half = (least + most + 1) // 2
        if a[least:half] == b[least:half]:
            least = half
        else:
            most = half - 1
    return least


def _edits_of_words(a: list[str], b: list[str], most: float = math.inf) -> int:
    """An upper limit of the edit distance of two lines, from words that one of them changes, lacks or adds.

    Stops as soon as it exceeds ``most``, with a number above it.
    """
    i = j = cost = 0
    while i < len(a) and j < len(b) and cost <= most:
        if a[i] == b[j]:
            i, j = i + 1, j + 1
        elif a[i + 1:i + 2] == b[j:j + 1]:
            cost, i = cost + len(a[i]) + 1, i + 1
        elif a[i:i + 1] == b[j + 1:j + 2]:
            cost, j = cost + len(b[j]) + 1, j + 1
        else:
            cost, i, j = cost + max(len(a[i]), len(b[j])), i + 1, j + 1
    return cost if cost > most else cost + sum(len(word) + 1 for word in a[i:] + b[j:])


def similar(a: bytes, b: bytes, at_least: float = MIN_SIMILARITY) -> bool:
    """Whether the edit distance is at most the allowed share of the longer line."""
    a, b = a.decode("utf-8", "replace"), b.decode("utf-8", "replace")
    longer = max(len(a), len(b))
    allowed = (1 - at_least) * longer + 1e-9
    if abs(len(a) - len(b)) > allowed:
        return False
    if _edits_of_words(a.split(" "), b.split(" "), allowed) <= allowed:
        return True
    # What both start and end with doesn't count, and is most of two long lines that are nearly equal.
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    return edit_distance(a[:len(a) - end], b[:len(b) - end], allowed) <= allowed


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [similar(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
        yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))


def _wanted_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) of those lines of (id, text, keys) batches that have one of the keys."""
    for batch in batches:
        keys, texts = [], []
        for text, wanted in zip(batch.column(1), batch.column(2).to_pylist()):
            wanted = set(wanted)
            for words in normalised_lines(text.as_py()):
                line = b" ".join(words)
                key = _signed(xxhash.xxh64_intdigest(line))
                if key in wanted:
                    wanted.remove(key)
                    keys.append(key)
                    texts.append(line)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.binary())], names=["key", "text"])


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _found_marks(texts: DataFrame) -> DataFrame:
    """(mark, key, line, first, n): marks that several lines share, of which ``first`` is one.

    ``n`` is their number at least. One more row for each line has its length, fingerprints and short text as ``line``."""
    same = Window.partitionBy("mark")
    about = ", ".join(["length: int", *(f"{p}: long" for p in PRINTS), "short: binary"])
    return (texts.mapInArrow(_mark_rows, f"mark long, key long, line struct<{about}>")
            .withColumn("first", F.min("key").over(same)).withColumn("last", F.max("key").over(same))
            .withColumn("n", F.count("*").over(same)).where("first < last or line is not null").drop("last").distinct())


def _allowed(longer: str) -> str:
    return f"cast(floor({1 - MIN_SIMILARITY:.6f} * {longer} + 1e-9) as int)"


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two lines are close enough in length and fingerprint, or short and similar."""
    shorter, longer = F.least(f"{a}.length", f"{b}.length"), F.greatest(f"{a}.length", f"{b}.length")
    apart = sum(F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PRINTS)
    alike = F.expr(f"levenshtein(cast({a}.short as string), cast({b}.short as string), "
                   f"{_allowed(f'greatest({a}.length, {b}.length)')}) >= 0")
    return (shorter >= MIN_SIMILARITY * longer - 1e-9) & F.when(longer < NEAR_FROM, alike).otherwise(apart <= NEAR_BITS)


def _pairs_with_first(shared: DataFrame, about: DataFrame) -> DataFrame:
    """(a, b): each line with the first one of each of its marks."""
    pairs = shared.where("first < key").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct()
    return (pairs.join(about.toDF("a", "one"), "a").join(about.toDF("b", "other"), "b")
            .where(_may_be_similar("one", "other")).select("a", "b"))


def _open_pairs(shared: DataFrame, about: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b): all pairs of lines that share a mark and that ``labels`` doesn't connect yet, but for those with the first line."""
    same = Window.partitionBy("mark")
    lines = (shared.where("n > 2 and first < key").select("mark", "n", "key").join(about, "key")
             .join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
             .withColumn("mixed", F.min("label").over(same) < F.max("label").over(same)).where("mixed")
             .withColumn("parts", F.ceil(F.col("n") / PART).cast("int"))
             .select("mark", "parts", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"), "label", "key", "line"))
    lines = stored(lines, "repeated_lines")
    ones = lines.select("mark", F.col("part").alias("own"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"),
                        F.col("label").alias("label_one"), F.col("key").alias("a"), F.col("line").alias("one"))
    others = lines.select("mark", "part", F.col("label").alias("label_other"), F.col("key").alias("b"), F.col("line").alias("other"))
    return (ones.join(others, ["mark", "part"])
            .where("label_one <> label_other and (own < part or a < b)").where(_may_be_similar("one", "other"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar_pairs(pairs: DataFrame, texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs whose edit distance is at most the allowed share of the longer line.

    Each line's text is read from the first document that has it."""
    pairs = stored(pairs, "repeated_lines")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = (keys.join(distinct, "key").groupBy(F.col("first_id").alias("in_id")).agg(F.collect_list("key").alias("keys"))
              .hint("shuffle_hash"))
    wording = (texts.join(wanted, texts.id == wanted.in_id).select("id", "text", "keys")
               .mapInArrow(_wanted_texts, "key long, text binary").dropDuplicates(["key"]))
    text = F.col("text").cast("string")
    wording = stored(wording.select("key", text.alias("text"), F.length(text).alias("length")), "repeated_lines")
    both = (pairs.join(wording.toDF("a", "text_a", "length_a"), "a").join(wording.toDF("b", "text_b", "length_b"), "b")
            .withColumn("longer", F.greatest("length_a", "length_b")))
    # One expression, as Spark may test two conditions in either order.
    short = both.where(f"if(longer <= {LONG_LINE}, levenshtein(text_a, text_b, {_allowed('longer')}) >= 0, false)").select("a", "b")
    long = (both.where(F.col("longer") > LONG_LINE)
            .select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary")).mapInArrow(_verified, "a long, b long"))
    return short.unionByName(long)


def _groups(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """(node, label): lines share a label exactly when similar pairs connect them; other lines have no row.

    ``distinct`` has the key of every line and the first document with it."""
    found = stored(_found_marks(texts), "repeated_lines")
    shared, about = found.where("line is null"), found.where("line is not null").select("key", "line").dropDuplicates(["key"])
    links = _similar_pairs(_pairs_with_first(shared, about), texts, distinct)
    labels = stored(component_labels(stored(links, "repeated_lines"), "repeated_lines"), "repeated_lines")
    more = _similar_pairs(_open_pairs(shared, about, labels), texts, distinct)
    # Only what the first links have left apart is still to be connected.
    for end in ("a", "b"):
        more = more.join(labels.toDF(end, "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    joined = stored(component_labels(stored(more.select("a", "b"), "repeated_lines"), "repeated_lines"), "repeated_lines")
    onward = joined.toDF("label", "next")
    return (labels.join(onward, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
            .unionByName(joined.join(labels, "node", "left_anti")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated lines; a group's first line stays in the document that keeps it."""
    for batch in batches:
        texts, removed, totals = [], [], []
        for text, repeats in zip(batch.column(1), batch.column(2).to_pylist()):
            lines = text.as_py().split(b"\n")
            seen, gone = set(), set()
            for r in sorted(repeats or (), key=lambda r: r["line"]):
                if r["here"] and r["label"] not in seen:
                    seen.add(r["label"])
                else:
                    gone.add(r["line"])
            texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text.as_py())
            removed.append(len(gone))
            totals.append(len(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(totals, pa.int32()), pa.array(removed, pa.int32())],
            names=["id", "text", "n_lines", "n_removed"])


def _repeats(texts: DataFrame) -> DataFrame:
    """(in_id, repeats): the repeated lines of each document, their groups, and whether it keeps one of the group."""
    lines = stored(texts.mapInArrow(_line_rows, "id long, line int, key long"), "repeated_lines")
    distinct = stored(lines.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "repeated_lines")
    labels = _groups(texts, distinct)
    labelled = distinct.join(labels, distinct.key == labels.node, "left").select(
        "key", "first_id", "n", F.coalesce("label", "key").alias("label"))
    groups = (labelled.groupBy("label").agg(F.min("first_id").alias("keeper"), F.sum("n").alias("total"))
              .where("total > 1").drop("total"))
    repeated = labelled.join(groups, "label").select("key", "label", "keeper")
    by_document = (lines.join(repeated, "key")
                   .groupBy(F.col("id").alias("in_id"))
                   .agg(F.collect_list(F.struct("line", "label", (F.col("id") == F.col("keeper")).alias("here"))).alias("repeats")))
    return stored(by_document, "repeated_lines")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its text without repeated lines, ``n_lines`` and ``n_removed``.

    The occurrence that stays is the first one in the document with the
    smallest id. Lines without words stay, as they only set others apart. Null texts count as empty (one
    empty line). Rows without an id keep all their lines, and rows that
    repeat an id are treated alike.
    """
    ship_package(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    with shuffles_removed(docs.sparkSession):
        by_document = _repeats(texts.where("id is not null")).hint("shuffle_hash")
    return (texts.join(by_document, texts.id == by_document.in_id, "left").select("id", "text", "repeats")
            .mapInArrow(_without, "id long, text binary, n_lines int, n_removed int")
            .select(F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col), "n_lines", "n_removed"))
