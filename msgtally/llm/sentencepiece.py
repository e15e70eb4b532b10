"""Encoding texts with a SentencePiece vocabulary, and decoding them again.

A text is cut into marked words: runs of the space mark with the word that
follows. The distinct words of a batch are sorted, which lays them out in
the order of a depth-first walk through their trie, and a forward pass goes
through them letter by letter. What the pass knows at a letter depends only
on the letters before it, so a word continues from where its common prefix
with the previous word ends.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.llm.tables import id_and_text, text_slices
from msgtally.session import ship_package

MARK = "▁"
#: Encoded words a Python worker remembers before it starts afresh (about 200 bytes each).
CACHE_WORDS = 800_000


class Vocabulary:
    """Pieces, scores and byte pieces of a model file, without the library's handle."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.key = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        size = model.get_piece_size()
        self.ids, self.scores, self.surfaces = {}, [0.0] * size, [b""] * size
        self.byte_ids = [model.unk_id()] * 256
        self.unknown = model.unk_id()
        for i in range(size):
            piece = model.id_to_piece(i)
            self.scores[i] = model.get_score(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surfaces[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.surfaces[i] = piece.replace(MARK, " ").encode()
        #: Every ending of every piece; the piece's id, or -1 for an ending that is no piece.
        self.endings = {piece[i:]: -1 for piece in self.ids for i in range(len(piece))} | self.ids


class Encoder:
    """Forward pass over marked words for one vocabulary.

    The vocabulary's merge order decides between segmentations. A
    segmentation is the one that merging arrives at exactly when every two
    neighbouring pieces, taken alone, would not have merged across their
    boundary. So a transition between two pieces scores 0 if they are
    compatible and minus infinity if not, and at each letter a single last
    piece survives.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.fits: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, leftmost first."""
        ids, scores, parts = self.v.ids, self.v.scores, list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or scores[piece] > best):
                    best, at = scores[piece], i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging keeps the boundary; with nothing on the left, whether it reaches ``right``."""
        if len(self.fits) > 2 * CACHE_WORDS:
            self.fits.clear()
        known = self.fits[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` in trie order and remember their ids."""
        ids, ending, byte_ids, fits = self.v.ids, self.v.endings.get, self.v.byte_ids, self.fits.get
        last: list[str] = [""]  # last[i]: final piece of the best segmentation of the first i letters
        before = ""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece = word[end - 1]
                for start in range(end - 2, -1, -1):
                    longer = word[start:end]
                    known = ending(longer)
                    if known is None:
                        break
                    if known >= 0:
                        left = last[start]
                        fit = fits((left, longer))
                        if self.compatible(left, longer) if fit is None else fit:
                            piece = longer
                            break
                last.append(piece)
            before, end, out = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                i = ids.get(piece)
                if i is None:
                    out.extend([byte_ids[b] for b in reversed(piece.encode())])
                else:
                    out.append(i)
            out.reverse()
            self.cache[word] = array("i", out).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the bytes of 32-bit numbers."""
        split = [marked_words(t) for t in texts]
        words = set(chain.from_iterable(split))
        if len(self.cache) + len(words) > CACHE_WORDS:
            self.cache.clear()
        self.learn({w for w in words if w not in self.cache})
        get = self.cache.__getitem__
        return [b"".join(map(get, s)) for s in split]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """This worker's encoder, which keeps its words from task to task."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def marked_words(text: str) -> list[str]:
    """The text with spaces as marks, cut before each run of marks."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    words = [MARK + w for w in text.split(" ")]
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return words
    out, run = [], ""
    for word in words:
        if word == MARK:
            run += MARK
        else:
            out.append(run + word)
            run = ""
    return [*out, run] if run else out


def decode(ids: np.ndarray, surfaces: list[bytes]) -> str:
    return b"".join(map(surfaces.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``ids``): every text as piece ids, one row per row of ``docs``.

    The ids are those the model's own encoder gives. Letters outside the
    vocabulary become their UTF-8 bytes' pieces. Null and empty texts have no
    ids. The mark U+2581 in a text is read as a space.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in chain.from_iterable(map(text_slices, batches)):
            encoded = encoder.encode([t.as_py().decode("utf-8", "replace") for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(encoded)], names=["id", "ids"])

    return (id_and_text(docs, id_col, text_col).mapInArrow(run, "id long, ids array<int>")
            .select(F.col("id").alias(id_col), "ids"))


def encode_and_check(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``ids``, ``n_ids``, ``round_trip``): ids, and whether they decode to the text they came from."""
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, surfaces = _encoder(vocabulary.value), vocabulary.value.surfaces
        for batch in chain.from_iterable(map(text_slices, batches)):
            texts = [t.as_py().decode("utf-8", "replace") for t in batch.column(1)]
            encoded = encoder.encode(texts)
            same = [decode(np.frombuffer(e, np.int32), surfaces) == t for e, t in zip(encoded, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(encoded), pa.array(same, pa.bool_())],
                                             names=["id", "ids", "round_trip"])

    return (id_and_text(docs, id_col, text_col).mapInArrow(run, "id long, ids array<int>, round_trip boolean")
            .select(F.col("id").alias(id_col), "ids", F.size("ids").alias("n_ids"), "round_trip"))


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, ``ids``, ``text``): the texts that the ``ids`` stand for; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    surfaces = spark.sparkContext.broadcast(Vocabulary(model_file).surfaces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(i.values.to_numpy(), surfaces.value) if i.is_valid else "" for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    return (encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(run, "id long, ids array<int>, text string")
            .select(F.col("id").alias(id_col), "ids", "text"))
