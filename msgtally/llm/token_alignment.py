"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Two dictionaries hold, for each of them,
how many tokens end at or before a byte offset. The offsets in both
dictionaries, sorted, slice the two id lists into groups that cover the same
bytes, the smallest units one tokenizer can be translated to the other in.
Within a slice, tokens whose byte ranges overlap are linked.

Neither tokenizer lets a token reach over a single space between two visible
characters, so texts are cut there, and a unit that occurs again is aligned
only once per worker. Texts go through in blocks of a few megabytes. A block
knows its distinct links; a shuffle by link counts them over the corpus and
hands each block the counts of its own links, so a link that every document
holds is one row per block.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text, stored, text_slices
from msgtally.session import ship_package

#: The split pattern that belongs to the rank file.
RANK_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between two visible characters, where both tokenizers always cut.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Blocks that are written, and later read, together: each is a row of several megabytes.
BLOCKS_HELD = 4
#: Different units that are encoded together.
UNITS = 4096

BLOCKS = ("block long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups array<string>, text_ends array<long>, units array<int>, unit_ends array<long>, unit_links array<int>, "
          "links array<long>, link_n array<long>")
RESULT = ("id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


class Alignment(NamedTuple):
    """How two tokenizers cut units of text: sizes (tokens of A and B, groups, links) and groups of each unit, the links
    of all units, and which units came back with other bytes and so have nothing."""

    sizes: np.ndarray
    groups: list[str]
    links: np.ndarray
    lost: np.ndarray


class Aligner:
    """Two tokenizers that cut the same bytes."""

    def __init__(self, rank_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_a = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary
        self.bytes_a = [token for _, token in sorted((rank, token) for token, rank in ranks.items())]
        pieces = SentencePieceProcessor(model_file=piece_file)
        self.encode_b = pieces.encode
        self.bytes_b = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"the piece {piece!r} reaches over a space")
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i)
                                else piece.replace("▁", " ").encode())
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        self.most = max(len(self.bytes_a), len(self.bytes_b))
        #: Every id as text, followed by what can come after it.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]

    def align(self, units: list[str]) -> Alignment:
        """Groups and links of one unit, or of several that neither begin nor end with white space.

        They are encoded as one text."""
        text = " ".join(units)
        a, b = self.encode_a(" " + text), self.encode_b(text)
        whole = (" " + text).encode()
        if not b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole:
            if len(units) == 1:
                return Alignment(np.zeros((1, 4), np.int64), [""], np.zeros(0, np.int64), np.array([True]))
            halves = self.align(units[:len(units) // 2]), self.align(units[len(units) // 2:])
            return Alignment(*(x + y if isinstance(x, list) else np.concatenate([x, y]) for x, y in zip(*halves)))
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        upto_a = dict(zip(ends_a.tolist(), range(1, len(a) + 1)))
        upto_b = dict(zip(ends_b.tolist(), range(1, len(b) + 1)))
        common = sorted(upto_a.keys() & upto_b.keys())
        cuts_a, cuts_b = (np.array(list(map(upto.__getitem__, common))) for upto in (upto_a, upto_b))

        # Within a slice, every stretch between two ends, whichever tokenizer's, belongs to one linked pair.
        stretches = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, stretches)] << 32 | b[np.searchsorted(ends_b, stretches)]

        # Ids in the order of the written groups, each with the mark that follows it.
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[cuts_a - 1], marks_b[cuts_b - 1] = self.most, 2 * self.most
        slices = np.arange(len(common)) * 2
        places = np.concatenate([np.repeat(slices, np.diff(cuts_a, prepend=0)), np.repeat(slices + 1, np.diff(cuts_b, prepend=0))])
        order = np.argsort(places, kind="stable")
        written = list(map(self.written.__getitem__, np.concatenate([a + marks_a, b + marks_b])[order].tolist()))

        unit_ends = np.cumsum([len(u.encode()) + 1 for u in units])
        upto = np.stack([np.searchsorted(ends, unit_ends, "right") for ends in (ends_a, ends_b, common, stretches)], axis=1)
        bounds = [0, *(upto[:, 0] + upto[:, 1]).tolist()]
        groups = ["".join(written[start:end]) for start, end in zip(bounds, bounds[1:])]
        return Alignment(np.diff(upto, axis=0, prepend=0), groups, links, np.zeros(len(units), bool))


@cache
def _aligner(rank_file: str, piece_file: str) -> Aligner:
    return Aligner(rank_file, piece_file)


class Units(dict):
    """Numbers the different units of a block's texts as they come."""

    def __missing__(self, text: str) -> int:
        if not text or text[0].isspace() or text[-1].isspace():
            return -1  # white space next to a space: not a unit
        self[text] = number = len(self)
        return number

    def of(self, text: str) -> np.ndarray:
        numbers = np.array(list(map(self.__getitem__, text.split(" "))) if text else [], np.int32)
        if (numbers < 0).any():
            numbers = np.array([self.setdefault(unit, len(self)) for unit in CUT.split(text)], np.int32)
        return numbers


def _block(aligner: Aligner, number: int, rows: pa.RecordBatch, digests: bool) -> dict:
    units = Units()
    texts = [units.of(text.as_py().decode()) for text in rows.column(1)]
    # A unit with white space at an end would run into its neighbour, so it is encoded alone and comes last.
    names = sorted(units, key=lambda unit: unit != unit.strip() or not unit)
    place = np.empty(len(names), np.int32)
    place[[units[unit] for unit in names]] = np.arange(len(names))
    alone = next((i for i, unit in enumerate(names) if unit != unit.strip() or not unit), len(names))
    parts = [aligner.align(names[i:min(i + UNITS, alone)]) for i in range(0, alone, UNITS)]
    parts += [aligner.align([unit]) for unit in names[alone:]]
    sizes = np.concatenate([np.zeros((0, 4), np.int64), *(p.sizes for p in parts)])
    lost = np.concatenate([np.zeros(0, bool), *(p.lost for p in parts)])
    written = [g for p in parts for g in p.groups]
    texts = [t[:0] if lost[t].any() else t for t in (place[t] for t in texts)]
    groups = ("".join(map(written.__getitem__, t.tolist()))[:-1] for t in texts)
    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups] if digests else list(groups)
    used = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    sums = np.array([sizes[t].sum(axis=0) for t in texts])
    links, where = np.unique(np.concatenate([np.zeros(0, np.int64), *(p.links for p in parts)]), return_inverse=True)
    times = np.repeat(np.bincount(used, minlength=len(names)), sizes[:, 3])
    return {"block": number, "ids": rows.column(0), "n_a": sums[:, 0], "n_b": sums[:, 1], "n_groups": sums[:, 2],
            "n_links": sums[:, 3], "groups": groups, "text_ends": ends, "units": used, "unit_ends": np.cumsum(sizes[:, 3]),
            "unit_links": where.astype(np.int32), "links": links,
            "link_n": np.bincount(where, times, len(links)).astype(np.int64)}


def _blocks(batches: Iterator[pa.RecordBatch], rank_file: str, piece_file: str, digests: bool,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in text_slices(batch, BLOCK_BYTES):
            block = _block(_aligner(rank_file, piece_file), number, rows, digests)
            yield pa.record_batch([pa.array([block[f.name]], f.type) for f in schema], schema=schema)
            number += 1


def _sums(rows: pa.Table, counts: pa.Table, schema: pa.Schema) -> pa.Table:
    """Results of one block's texts, given the corpus-wide count of each of its links."""
    block = {name: rows.column(name)[0].values for name in rows.column_names if name != "block"}
    values = np.zeros((len(counts), 2), np.int64)
    at = counts.column("at").to_numpy()
    values[at, 0], values[at, 1] = counts.column("n").to_numpy(), counts.column("best").to_numpy()

    def summed(parts: np.ndarray, ends: pa.Array) -> np.ndarray:
        upto = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(parts, axis=0)])
        return np.diff(upto[ends.to_numpy()], axis=0, prepend=0)

    units = summed(values[block["unit_links"].to_numpy()], block["unit_ends"])
    texts = summed(units[block["units"].to_numpy()], block["text_ends"])
    columns = {"id": block["ids"], "count_sum": texts[:, 0], "n_best": texts[:, 1]} | {
        name: block[name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups")}
    return pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def align_tokenizers(docs: DataFrame, rank_file: str, piece_file: str, digests: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens correspond in every text, and how usual those correspondences are.

    ``rank_file`` holds a byte-level vocabulary as ranks (A), ``piece_file`` a
    SentencePiece model (B); both encode a space and the text. One row per
    document: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that no other link of the same B token outnumbers in the
    corpus), ``count_sum`` (sum of the links' corpus-wide counts) and
    ``groups``, ids in the form ``a1,a2|b1;a3|b2,b3``, or their SHA-256 with
    ``digests``, to compare runs without keeping them.

    Null and empty texts, and texts whose bytes a tokenizer doesn't give back,
    have no tokens: zeros and empty groups. Repeated rows give repeated rows;
    an empty table gives an empty one. Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = docs.sparkSession
    ship_package(spark)
    blocks = stored(id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_blocks, rank_file=rank_file, piece_file=piece_file, digests=digests,
                schema=to_arrow_schema(StructType.fromDDL(BLOCKS))), BLOCKS), "token_alignment", BLOCKS_HELD)
    own = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("links", "link_n")).alias("at", "own"))
    counts = own.groupBy(F.col("own.links").alias("link")).agg(F.sum("own.link_n").alias("n"))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    # One row per piece of the vocabulary at most.
    most = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("n").alias("most")))
    counts = counts.join(most, b == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    known = own.select("of", "at", F.col("own.links").alias("link")).join(counts, "link").select("of", "at", "n", "best")
    result = to_arrow_schema(StructType.fromDDL(RESULT))

    def sums(rows: pa.Table, found: pa.Table) -> pa.Table:
        return _sums(rows, found, result)

    return (blocks.drop("links", "link_n").groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(sums, RESULT).withColumnRenamed("id", id_col))


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The rank file and the piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
