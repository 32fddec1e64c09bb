"""Byte-level BPE of whole texts, with long texts encoded in parallel parts that are joined exactly.

A text longer than ``part_chars`` is cut into parts, which Spark encodes in separate tasks. The parts
are then concatenated as a balanced tree. Around each join a window of text is encoded again and grown
until its tokens agree with those of both sides; the agreeing tokens are where the three are spliced.
Every pair of neighbouring tokens then stands in an encoding that the tokenizer itself made, which for
BPE makes the result equal to encoding the whole text at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import map_texts, utf8, values
from fundlake.llm.vocabulary import WHITE, Pieces, loaded

PART_CHARS = 16_384
WINDOW_CHARS = 128
#: Neighbouring tokens that a window must share with a side, and their least distance in bytes from
#: the join and from the window's end. The distance exceeds the longest special token.
SHARED = 4
MARGIN = 32

#: Pieces between which byte-level BPE always starts a new word: a word with the space before it, or
#: white space up to that.
PIECE = re.compile(f"[{WHITE}]+(?![^{WHITE}])| ?[^{WHITE}]+|[{WHITE}]")


def checked(definition: str) -> str:
    """The tokenizer's definition, if it is a byte-level BPE that works on the text as it is."""
    parts = json.loads(definition)
    words = parts.get("pre_tokenizer") or {}
    if parts.get("normalizer") or words.get("type") != "ByteLevel" or words.get("add_prefix_space"):
        raise ValueError("joining encoded parts needs a byte-level BPE without a normalizer")
    return definition


class Encoder:
    """Encodes texts with one tokenizer and joins encoded parts."""

    def __init__(self, definition: str, window: int = WINDOW_CHARS):
        self.tokenizer, self.window = loaded(definition), window
        # In this vocabulary a token that begins with a blank begins with the letter G with a dot above.
        self.pieces = Pieces(self.tokenizer, "<i4", lambda piece: piece[0] == " " and len(piece) > 1, "", "\u0120", begins=True)
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [re.escape(x) for x in added.values()]
        self.find_special = re.compile("|".join(self.special)).search if added else lambda text: None
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.size[i] = len(added[i].encode()) if i in added else len(token)  # one character a byte

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Special tokens take white space from words, so their texts go in one piece."""
        packed = self.pieces.packed(text) if self.find_special(text) else self.pieces.encode(PIECE.findall(text))
        return np.frombuffer(packed, "<i4")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of several texts."""
        cut = [None if self.find_special(text) else PIECE.findall(text) for text in texts]
        self.pieces.learn(set().union(*(pieces for pieces in cut if pieces)))
        return [np.frombuffer(self.pieces.packed(text) if pieces is None else self.pieces.encode(pieces), "<i4")
                for text, pieces in zip(texts, cut, strict=True)]

    def join(self, left: tuple[np.ndarray, str], right: tuple[np.ndarray, str]) -> tuple[np.ndarray, str]:
        """Two neighbouring encoded parts as one. Positions below are bytes from the join."""
        (a, before), (b, after) = left, right
        a_starts = -np.cumsum(self.size[a[::-1]])[::-1]
        b_starts = np.cumsum(self.size[b]) - self.size[b]
        width = self.window
        while True:
            head, tail = before[-width:], after[:width]
            ids = self.encode(head + tail)
            ends = np.cumsum(self.size[ids]) - len(head.encode())
            starts = ends - self.size[ids]
            inner_left, inner_right = ends <= -MARGIN, (starts >= MARGIN) & (ends <= len(tail.encode()) - MARGIN)
            on_left = (0, 0) if len(head) == len(before) else agreed(ids, starts, inner_left, a, a_starts, -1)
            on_right = (len(ids), len(b)) if len(tail) == len(after) else agreed(ids, starts, inner_right, b, b_starts, 0)
            if on_left and on_right:
                return np.concatenate([a[: on_left[1]], ids[on_left[0] : on_right[0]], b[on_right[1] :]]), before + after
            width *= 4

    def tree(self, parts: list[tuple[np.ndarray, str]]) -> np.ndarray:
        """Neighbouring parts joined two by two until one is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0][0]


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> Encoder:
    """The encoder of a tokenizer, built once per Python process."""
    return Encoder(definition)


def agreed(ids: np.ndarray, starts: np.ndarray, allowed: np.ndarray, own: np.ndarray, own_starts: np.ndarray,
           pick: int) -> tuple[int, int] | None:
    """Where a window and a side share ``SHARED`` tokens in a row: the index of a middle one in each."""
    at = np.minimum(np.searchsorted(own_starts, starts), len(own) - 1)
    same = allowed & (own_starts[at] == starts) & (own[at] == ids)
    runs = np.flatnonzero(np.convolve(same, np.ones(SHARED, int), "valid") == SHARED) if len(same) >= SHARED else []
    if not len(runs):
        return None
    middle = int(runs[pick]) + SHARED // 2
    return middle, int(at[middle])


def encode_texts(docs: DataFrame, definition: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text, as one call of the tokenizer gives them.

    ``definition`` is the content of the tokenizer's JSON file. Nothing is added or cut off. A null or
    empty text has no ids. Every row of ``docs`` gives a row, repeated ones too; other columns are not read.
    """
    checked(definition)
    rows = docs.select("doc_id", utf8().alias("text"))
    long = F.length("text") > part_chars

    def whole():
        encoder = encoder_of(definition)
        return lambda texts: [(ids,) for ids in encoder.encode_all([t.decode("utf-8", "replace") for t in texts])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                text = text.decode("utf-8", "replace")
                parts = [text[at : at + part_chars].encode() for at in range(0, len(text), part_chars)]
                repeated = pa.array([i] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(repeated), batch.column("row").take(repeated),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                    names=["doc_id", "row", "part", "text"])

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        ids = values(table.column("ids").combine_chunks())
        texts = [x.decode() for x in table.column("text").to_pylist()]
        made = encoder_of(definition).tree(list(zip(ids, texts, strict=True)))
        return pa.table({"doc_id": table.column("doc_id").slice(0, 1), "ids": pa.array([made], pa.list_(pa.int32()))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = (rows.where(long).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(cut, f"doc_id {kind}, row long, part int, text binary")
             .repartition("row", "part"))
    encoded = map_texts(parts.withColumn("read", F.col("text")), {"ids": "array<int>"}, whole, read="read")
    return map_texts(rows.where(~long), {"ids": "array<int>"}, whole).unionByName(
        encoded.groupBy("row").applyInArrow(joined, f"doc_id {kind}, ids array<int>"))


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> np.ndarray:
    """The bytes that each token id stands for.

    A byte-level vocabulary writes printable bytes as the letter of that number, and the others, in order, as the
    letters from number 256 on. Special tokens stand for their own text.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = loaded(definition)
    added = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab()
    made = np.full(max(vocabulary.values()) + 1, b"", object)
    for token, i in vocabulary.items():
        made[i] = added[i].encode() if i in added else bytes(byte[letter] for letter in token)
    return made


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with a column ``text``, decoded from ``ids``; special tokens are written out.

    Null or empty ids give an empty text. Bytes that are no UTF-8 become replacement characters.
    """
    checked(definition)

    def setup():
        of = token_bytes(definition)
        return lambda rows: [(b"".join(of[ids].tolist()).decode("utf-8", "replace"),) for ids in rows]

    return map_texts(encoded.withColumn("read", F.col("ids")), {"text": "string"}, setup, read="read")
