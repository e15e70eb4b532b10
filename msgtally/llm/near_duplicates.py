"""Near-duplicate documents by SimHash and covering bit masks.

A document's fingerprint takes one bit from the majority of its shingles'
64-bit hashes. To find all pairs of fingerprints within a small number of
differing bits, the fingerprints are looked up in several tables, each
comparing only the bits of one mask. The masks come from a linear code:
bit position i has a non-zero vector m(i) of r+1 bits, and the mask of a
non-zero vector v keeps the positions whose m(i) has odd overlap with v.
Any r positions leave some v that overlaps all of them evenly, so every
pair that differs in at most r bits agrees in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.components import component_labels
from msgtally.llm.tables import id_and_text, stored, without_ids
from msgtally.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
#: Shingles of one document hashed at a time, which bounds a task's memory.
SLICE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # on bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    k = min(shingle_words, len(words))
    total = len(words) - k + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SLICE):
        part = words[start:min(start + SLICE, total) + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).view(np.uint64).reshape(-1, 8)
        # Eight counters of one byte are added at a time; 255 rows can't overflow them.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])
    return run


def covering_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks; any ``max_bits`` positions are all absent from one of them."""
    vectors = (1 << (max_bits + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``.

    Fingerprints that share a table entry with another one are candidates.
    Their exact links come from common neighbours instead of from pairs:
    two candidates differ in at most two bits exactly when some 64-bit value
    is within one bit of both. Each candidate names the 65 values within one
    bit of it; at most 65 fingerprints can name the same value, and one star
    of edges per value connects them. So a crowded table entry costs 65 rows
    for each fingerprint, never a row for each pair.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(t).alias("entry_table"),
                                     F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("masked"))
                            for t, mask in enumerate(covering_masks(max_bits))])).alias("entry"),
    ).select("fingerprint", "entry.*")
    crowded = (keyed.groupBy("entry_table", "masked").agg(F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    candidates = keyed.join(crowded, ["entry_table", "masked"], "left_semi").select("fingerprint").distinct()
    flips = [F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - ((1 << BITS) if i == BITS - 1 else 0)))
             for i in range(BITS)]
    stars = (candidates.select("fingerprint", F.explode(F.array("fingerprint", *flips)).alias("near"))
             .groupBy("near").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1"))
    if max_bits == 2:
        centre = F.array_min("members")
    else:  # within one bit of each other: one of the two is itself the value both are near to
        stars = stars.where("array_contains(members, near)") if max_bits else stars.where("false")
        centre = F.col("near")
    return (stars.select(centre.alias("a"), F.explode("members").alias("b")).where("a <> b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links lead
    to. A null text counts as empty; texts without words have fingerprint
    zero and are linked like any other. A row with a null id gets its
    group's smallest id, which is null only if no row of the group has an
    id. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    prints = stored(id_and_text(docs, id_col, text_col)
                    .mapInArrow(_fingerprint_batches(shingle_words), "id long, fingerprint long"),
                    "near_duplicates")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "near_duplicates")
    labels = component_labels(close_fingerprints(classes, max_bits), "near_duplicates")
    labelled = (classes.join(labels, classes.fingerprint == labels.node, "left")
                .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")))
    first = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(first, "label").select("fingerprint", "component_id")
    return (prints.join(groups, "fingerprint", "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without those whose group holds a smaller id, all columns kept.

    A row with a null id names no document and stays; rows that repeat the
    staying id stay together, so drop exact duplicates first.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    return without_ids(docs, id_col, groups.where(F.col(id_col) > F.col("component_id")).select(id_col))
