"""Exact duplicates by an exchange of compressed fingerprints.

Shuffling every text to compare it would move the whole corpus. Instead,
tasks hash their texts and send only sorted, Golomb-coded fingerprints to
the owners of the hash ranges; owners answer each sender with one bit per
fingerprint that says whether anyone else sent it too. Only texts with a
set bit are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm import golomb
from msgtally.llm.tables import id_and_text, stored, without_ids
from msgtally.session import ship_package

#: Fewer bits make shorter messages and more suspects, never a wrong result.
FINGERPRINT_BITS = 48
#: Rows that one message batch covers; bounds what a task holds (about 50 bytes a row).
CHUNK_ROWS = 1 << 16
#: Rows whose fingerprints one owner compares (8 bytes each); more rows get more owners.
OWNER_ROWS = 1 << 22

_LEDGER = ("ids array<long>, digests array<binary>, prints array<long>, repeated array<boolean>, "
           "messages array<struct<owner:int,hashes:binary>>")


def normalised(text: bytes) -> bytes:
    """The text as it is compared: lower case for A-Z, all else unchanged."""
    return text.lower()


def _ledgers(owners: int, fingerprint_bits: int):
    """Per chunk of rows: what the sender keeps, and its messages to the owners."""
    shift = 64 - fingerprint_bits

    def ledger(rows: list[tuple]) -> pa.RecordBatch:
        prints = np.array([r[2] for r in rows], np.uint64) >> np.uint64(shift)
        values, place, counts = np.unique(prints, return_inverse=True, return_counts=True)
        top = min(16, fingerprint_bits)
        owner = ((values >> np.uint64(fingerprint_bits - top)).astype(np.int64) * owners) >> top
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        messages = [{"owner": int(owner[a]), "hashes": golomb.encode(values[a:b])}
                    for a, b in zip(starts, [*starts[1:], len(values)])]
        row = {"ids": [r[0] for r in rows], "digests": [r[1] for r in rows], "prints": place.tolist(),
               "repeated": (counts > 1).tolist(), "messages": messages}
        return pa.RecordBatch.from_pylist([row], schema=_LEDGER_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = normalised(text.as_py())
                rows.append((i, hashlib.sha256(data).digest(), xxhash.xxh64_intdigest(data)))
                if len(rows) == CHUNK_ROWS:
                    yield ledger(rows)
                    rows = []
        if rows:
            yield ledger(rows)
    return run


_LEDGER_ARROW = pa.schema([
    ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary())), ("prints", pa.list_(pa.int64())),
    ("repeated", pa.list_(pa.bool_())),
    ("messages", pa.list_(pa.struct([("owner", pa.int32()), ("hashes", pa.binary())])))])


def _answers(table: pa.Table) -> pa.Table:
    """Owner's side: one bit per fingerprint of each message, set if another message has it too."""
    lists = [golomb.decode(h) for h in table.column("hashes").to_pylist()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return pa.table({"sender": table.column("sender"), "owner": table.column("owner"),
                     "bitmap": pa.array(bitmaps, pa.binary()),
                     "sent": pa.array([len(x) for x in lists], pa.int32())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sender's side: each row with its digest, and whether its fingerprint came up elsewhere."""
    for batch in batches:
        for row in batch.to_pylist():
            answers = sorted(row["answers"], key=lambda a: a["owner"])
            bits = np.concatenate([np.unpackbits(np.frombuffer(a["bitmap"], np.uint8), count=a["sent"])
                                   for a in answers]).astype(bool)
            flags = (bits | np.array(row["repeated"], bool))[np.array(row["prints"], np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["digests"], pa.binary()), pa.array(flags)],
                names=["id", "digest", "suspect"])


def _texts_with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalised(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array(texts, pa.binary())], names=["id", "digest", "text"])


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; of equal
    texts the row with the largest id stays. A null text counts as empty. A
    row that repeats another's id and text counts towards ``group_size``,
    and both are marked as kept if their id stays. A row with a null id is
    kept only if no equal text has an id; ``keep_id`` is then null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = id_and_text(docs, id_col, text_col)
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // OWNER_ROWS))
    ledgers = stored(texts.mapInArrow(_ledgers(owners, fingerprint_bits), _LEDGER)
                     .select(F.expr("uuid()").alias("sender"), "*"), "exact_duplicates")
    answers = (ledgers.select("sender", F.explode("messages").alias("m")).select("sender", "m.*")
               .groupBy("owner").applyInArrow(_answers, "sender string, owner int, bitmap binary, sent int")
               .groupBy("sender").agg(F.collect_list(F.struct("owner", "bitmap", "sent")).alias("answers")))
    rows = stored(ledgers.drop("messages").join(answers, "sender")
                  .select("ids", "digests", "prints", "repeated", "answers")
                  .mapInArrow(_suspects, "id long, digest binary, suspect boolean"), "exact_duplicates")
    suspects = rows.where("suspect").select(F.col("id").alias("suspect_id")).distinct().hint("shuffle_hash")
    compared = (texts.join(suspects, texts.id.eqNullSafe(suspects.suspect_id), "left_semi")
                .mapInArrow(_texts_with_digest, "id long, digest binary, text binary")
                .groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    # Equal digests with different bytes would be a broken hash function: stop rather than merge them.
    groups = (compared.groupBy("digest")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.count("*").alias("texts"))
              .where("texts = 1 or raise_error('different texts have one SHA-256 digest') is null")
              .drop("texts"))
    return (rows.join(groups, "digest", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(F.coalesce("keep_id", "id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, all columns kept.

    The row with the largest id stays. Rows without an id can't be told
    apart, so they all stay. Should an id repeat, as in a table that was
    loaded twice, one of the rows with the same id and text stays, and an id
    goes only if none of its texts stays.
    """
    groups = stored(exact_duplicate_groups(docs, id_col, text_col), "exact_duplicates")
    by_id = groups.groupBy(id_col).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    left = without_ids(docs, id_col, by_id.where("not kept").select(id_col))
    if by_id.where(F.col(id_col).isNotNull() & F.col("kept") & (F.col("n") > 1)).isEmpty():
        return left
    return left.dropDuplicates([id_col, text_col])
