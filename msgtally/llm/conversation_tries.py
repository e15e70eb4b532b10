"""Prefix trie of conversations: which begin with the same turns, and what sharing them saves.

Conversations are dealt into shards by ranges of their ids. A shard holds a
vertical index: for every position and turn, a bitset of the conversations
that have this turn there. A walk down from the root, depth first, intersects
a node's bitset with the postings of the next position; each result is a
child, its population count is the number of conversations below it, and the
bits left over are the conversations that end at the node.

Nodes of different shards are the same if they spell the same turns, so what
the shards found is added up by a hash of those turns. A first turn that every
conversation shares is one row per shard there, never one per conversation.
Long conversations are walked a slice of positions at a time; between slices a
shard keeps at most one open node for each of its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgtally.llm.tables import stored
from msgtally.session import ship_package

#: Conversation ids in a shard's range, and positions in a slice.
SHARD, SLICE = 1024, 256

FOUND = ("shard long, no long, parent long, depth long, node binary, words long, first long, n long, ends array<long>")
SUMS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_words long"


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: (conv_id, depth, shard, convs), the conversations that end at a node in
    ascending order, one row for each shard that has any; shards ascend too."""

    nodes: DataFrame
    ends: DataFrame


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _written(rows: Iterator[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``most`` rows."""
    part = []
    for row in rows:
        part.append(row)
        if len(part) == most:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema, strict=True)], schema=schema)


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Shard:
    """Walks the trie of one shard's conversations, slice by slice."""

    def __init__(self, number: int, positions: int):
        self.number, self.positions, self.found = number, positions, 0
        self.ids: list[int] = []  # conversations by their bit
        self.open: list[tuple[int, int, int, bytes]] = []  # nodes to go on from: members that do, number, depth, hash

    def node(self, parent: int | None, depth: int, node: bytes, words: int, members: int, ended: int) -> tuple:
        """Result row of the next node; ``ended`` holds its conversations that have no further turn."""
        ends, left = [], ended
        while left:
            ends.append(self.ids[_lowest(left)])
            left &= left - 1
        self.found += 1
        return (self.number, self.found - 1, parent, depth, node, words, self.ids[_lowest(members)], members.bit_count(), ends)

    def walk(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Nodes at the next slice of positions, from its rows (conversation, position, turn, words, length) in order.

        A conversation without turns has one row, at position 0.
        """
        bits = {conv: i for i, conv in enumerate(self.ids)}
        postings: dict[tuple[int, bytes], int] = {}
        turns, words, ended = {}, {}, {}
        for conv, position, turn, n, length in rows:
            if conv not in bits:
                bits[conv] = len(self.ids)
                self.ids.append(conv)
            bit = 1 << bits[conv]
            ended[length] = ended.get(length, 0) | bit
            if position:
                postings[position, turn] = postings.get((position, turn), 0) | bit
                turns[position, bits[conv]], words[turn] = turn, n
        if not self.found:
            everyone = (1 << len(self.ids)) - 1
            yield self.node(None, 0, b"", 0, everyone, ended.get(0, 0))
            self.open = [(everyone ^ ended.get(0, 0), 0, 0, b"")]
        stack, self.open = self.open, []
        while stack:
            going, parent, depth, above = stack.pop()
            depth += 1
            while going:
                turn = turns[depth, _lowest(going)]
                members = going & postings[depth, turn]
                going ^= members
                done = members & ended.get(depth, 0)
                node = hashlib.blake2b(above + turn, digest_size=16).digest()
                yield self.node(parent, depth, node, words[turn], members, done)
                if members != done:
                    (stack if depth % self.positions else self.open).append((members ^ done, self.found - 1, depth, node))


def _walk(batches: Iterator[pa.RecordBatch], positions: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def nodes() -> Iterator[tuple]:
        shard = None
        for (number, _), rows in groupby(_rows(batches), key=lambda row: row[:2]):
            if shard is None or shard.number != number:
                shard = Shard(number, positions)
            yield from shard.walk(row[2:] for row in rows)
    return _written(nodes(), schema)


def _add_up(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sums over the part of every node's subtree that a shard holds.

    Rows come with the highest number first, so children before their parent:
    only nodes that wait for their parent are kept, no more than a shard has
    conversations. A node counts where its first conversation is.
    """
    def sums() -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
            waiting: dict[int | None, list[tuple]] = {}
            for _, no, parent, depth, words, n, own, conv, n_convs, leaf in rows:
                children, leaves, saved = 0, int(own and leaf), (n - own) * words
                for child in waiting.pop(no, ()):
                    own_child, child_conv, child_convs, child_sums = child
                    yield child_conv, depth + 1, conv if own_child else None, child_convs, *child_sums
                    children += own_child
                    leaves += child_sums[1]
                    saved += child_sums[2]
                waiting.setdefault(parent, []).append((own, conv, n_convs, (children, leaves, saved)))
            for _, conv, n_convs, root in waiting.pop(None, ()):
                yield conv, 0, None, n_convs, *root
    return _written(sums(), schema)


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", shard: int = SHARD, positions: int = SLICE) -> Trie:
    """The trie of all conversations' turns, a turn being a role and a text.

    A node is every distinct run of first turns, from the root without any. It
    is named by its smallest conversation id and its depth. ``nodes`` has
    ``conv_id, depth, parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_words``: how many words needn't be
    processed again below here, the node included, if each node is processed
    once for all its conversations.

    Turns go by ``turn_col``, null first, equal ones by a hash of the turn; a
    null role or text is empty, and repeated rows are turns of their own. Rows
    without a conversation id are left out. ``ids`` (one column) may name
    conversations that have no turns: they end at the root. Other columns are
    ignored, and no conversations give no nodes. ``shard`` ids and ``positions``
    are what a task holds at a time; they don't change the result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = turns.sparkSession
    ship_package(spark)
    text, role = (F.coalesce(turns[c], F.lit("")) for c in (text_col, role_col))
    rows = turns.select(turns[conv_col].cast("long").alias("conv"), turns[turn_col].alias("turn"),
                        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("hash"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    if ids is not None:  # a mark for every conversation, which stays where it has no turn
        rows = rows.unionByName(ids.toDF("conv").distinct().select(F.col("conv").cast("long")), allowMissingColumns=True)
    everyone = Window.partitionBy("conv")
    order = everyone.orderBy(F.isnotnull("hash"), F.asc_nulls_first("turn"), "hash")
    rows = (rows.where("conv IS NOT NULL")
            .select("conv", "hash", "words", F.row_number().over(order).alias("place"), F.count("hash").over(everyone).alias("length"),
                    F.count("*").over(everyone).alias("all"))
            .where("hash IS NOT NULL OR length = 0")
            .select("conv", F.when(F.isnotnull("hash"), F.col("place") - F.col("all") + F.col("length")).otherwise(0).alias("position"),
                    "hash", "words", "length"))
    dealt = (rows.select(F.floor(F.col("conv") / shard).alias("shard"),
                         F.floor(F.greatest(F.col("position") - 1, F.lit(0)) / positions).alias("slice"), "*")
             .repartition("shard").sortWithinPartitions("shard", "slice", "conv", "position"))
    found = stored(dealt.mapInArrow(partial(_walk, positions=positions, schema=to_arrow_schema(StructType.fromDDL(FOUND))), FOUND), "tries")

    whole = found.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
                                      F.sum(F.size("ends")).alias("n_ends"))
    known = found.join(whole, "node")
    parts = (known.select("shard", "no", "parent", "depth", "words", "n", (F.col("first") == F.col("conv_id")).cast("int"),
                          "conv_id", "n_convs", F.col("n_ends") == F.col("n_convs"))
             .repartition("shard").sortWithinPartitions("shard", F.desc("no"))
             .mapInArrow(partial(_add_up, schema=to_arrow_schema(StructType.fromDDL(SUMS))), SUMS))
    nodes = parts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_words")))
    ends = known.where(F.size("ends") > 0).select("conv_id", "depth", "shard", F.col("ends").alias("convs"))
    return Trie(nodes, ends)


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for (conv, depth), rows in groupby(_rows(batches), key=lambda row: row[:2]):
            digest, comma = hashlib.sha256(), ""
            for *_, convs in rows:
                digest.update((comma + ",".join(map(str, convs))).encode())
                comma = ","
            yield conv, depth, digest.hexdigest()
    return _written(digests(), schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the ids that end at a node, comma-joined.

    A digest has to see its ids in order, so one task goes through those of a
    node, one shard's list after the other.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    result = "conv_id long, depth long, ends_sha256 string"
    return (ends.select("conv_id", "depth", "shard", "convs").repartition("conv_id", "depth")
            .sortWithinPartitions("conv_id", "depth", "shard").select("conv_id", "depth", "convs")
            .mapInArrow(partial(_digests, schema=to_arrow_schema(StructType.fromDDL(result))), result))
