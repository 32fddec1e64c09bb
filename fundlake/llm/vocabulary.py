"""Tokenizers loaded once per Python process, and a bounded memo of the tokens of short pieces."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Collection
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Characters that the tokenizers' patterns take as white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A word between white space.
WORD = re.compile(f"[^{WHITE}]+")

#: A word of Latin letters, and the marks after it. Tokenizers that part letters from marks encode the two apart. The capital I
#: with a dot is left out: its lower case has a mark of its own, which joins those after it.
MARKED = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@\\[-`{-~]+)")

#: What a word with marks after it ends with.
MARKS = frozenset(string.punctuation)


@lru_cache(maxsize=4)
def loaded(definition: str) -> Tokenizer:
    """The tokenizer of a definition (the content of its JSON file)."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(texts: pa.BinaryArray) -> pa.ListArray:
    """The words of UTF-8 texts, as the tokenizers' patterns part them; white space at an edge gives an empty word.

    Arrow also takes the separators U+001C to U+001F as white space, so texts that hold one are cut by pattern.
    """
    try:
        text = texts.cast(pa.string())
        if not pc.any(pc.match_substring_regex(text, "[\x1c-\x1f]")).as_py():
            return pc.utf8_split_whitespace(text)
    except pa.ArrowInvalid:  # not UTF-8
        text = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
    return pc.split_pattern_regex(text, f"[{WHITE}]+")


class Pieces(dict):
    """Token ids, as packed little-endian integers, of pieces that the tokenizer never joins.

    Words repeat, so most pieces are looked up rather than encoded. ``learn`` encodes many new ones in one call: those
    that ``alone`` accepts are joined by ``glue``, and the tokens that begin a piece (``begins``) or end it tell them apart.
    A word with marks after it is put together from the word and the marks, where the tokenizer parts the two.
    The memo is emptied when full, which bounds its memory and changes no result.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str, alone: Callable[[str], bool], glue: str, mark: str, begins: bool,
                 most: int = 300_000, longest: int = 64):
        super().__init__()
        self.tokenizer, self.kind, self.alone, self.glue, self.begins = tokenizer, kind, alone, glue, begins
        self.most, self.longest = most, longest
        vocabulary = tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.marked[i] = token.startswith(mark) if begins else token.endswith(mark)
        self.parts_marks = all(self.packed(f"so{m}") == self.packed("so") + self.packed(m) for m in string.punctuation)

    def packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.packed(piece)
        if len(piece) <= self.longest:
            self[piece] = ids
        return ids

    def learn(self, pieces: Collection[str], at_once: int = 20_000) -> None:
        if len(self) > self.most:
            self.clear()
        unknown = [p for p in pieces if p not in self and len(p) <= self.longest]
        ended = [p for p in unknown if p[-1:] in MARKS] if self.parts_marks else []
        cut = {p: found.groups() for p in ended if (found := MARKED.fullmatch(p))}
        words = {word for word, _ in cut.values()}.union(p for p in unknown if p not in cut)
        new = [p for p in words if p not in self and self.alone(p)]
        for at in range(0, len(new), at_once):
            some = new[at : at + at_once]
            ids = np.array(self.tokenizer.encode_batch_fast([self.glue.join(some)], add_special_tokens=False)[0].ids, self.kind)
            marks = np.flatnonzero(self.marked[ids])
            if len(marks) != len(some):  # some piece has several words; each is encoded on its own when needed
                continue
            edges = [*marks, len(ids)] if self.begins else [0, *(marks + 1)]
            data, size = ids.tobytes(), ids.itemsize
            self.update((piece, data[a * size : b * size]) for piece, (a, b) in zip(some, pairwise(edges), strict=True))
        for piece, (word, marks) in cut.items():
            self[piece] = self[word] + self[marks]

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def encode_all(self, texts: pa.ListArray | list[list[str]]) -> list[bytes]:
        """The packed ids of several texts, given as their pieces. Each different piece is looked up once."""
        if not isinstance(texts, pa.ListArray):
            texts = pa.array(texts, pa.list_(pa.string()))
        coded = texts.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(pieces)
        found = [self[piece] for piece in pieces]
        ids = np.frombuffer(b"".join(found), self.kind)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize
        which = coded.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        # The ids of the piece at each place, one after the other.
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])]
        offsets = texts.offsets.to_numpy()
        return [ids[begin:end].tobytes() for begin, end in pairwise(ends[offsets - offsets[0]])]
