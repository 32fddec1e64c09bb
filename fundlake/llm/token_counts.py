"""Token counts without encoding every word: most words of a text are tokens of the vocabulary.

A vocabulary string may still be split when it stands alone, since the merges need not lead to it. So each string is
encoded once beforehand, which proves the ones that come back as their own single token. In a text these count as one
without any merging. All other pieces are merged by the tokenizer, many in one call, and remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.bpe_tree import token_bytes
from fundlake.llm.texts import BLOCK_BYTES, blocks, documents, map_texts
from fundlake.llm.vocabulary import loaded

#: What this kind of vocabulary writes at the end of a word.
WORD_END = b"</w>"
#: Letters beyond ASCII whose lower case is one letter and which no normal form changes.
LETTERS = "À-ÖØ-öø-įı-ňŊ-ž"
#: Words whose pieces are found here; any other word goes to the tokenizer whole.
PLAIN = re.compile(f"[\x00-\x7f{LETTERS}]*")
#: The tokenizer's own pieces of a lower-case word of that kind.
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LETTERS}]+|[0-9]|[^a-z{LETTERS}0-9]+")


def whole_tokens(definition: str) -> dict[str, int]:
    """The words that the tokenizer, given nothing else, encodes as one token of their own."""
    ends = {i: data.removesuffix(WORD_END) for i, data in enumerate(token_bytes(definition)) if data.endswith(WORD_END)}
    words = [data.decode("utf-8", "replace") for data in ends.values()]
    encoded = loaded(definition).encode_batch_fast(words, add_special_tokens=False)
    return {word: 1 for i, word, made in zip(ends, words, encoded, strict=True) if made.ids == [i]}


class WordCounts(dict):
    """The number of tokens of each word seen so far; a word is whatever stands between white space.

    ``whole`` holds the proven words. The memo starts again from them when it is full, which bounds its memory and
    changes no result.
    """

    def __init__(self, definition: str, whole: dict[str, int], most: int = 500_000, longest: int = 64):
        super().__init__()
        self.tokenizer, self.whole, self.most, self.longest = loaded(definition), whole, most, longest
        self.pieces = dict(whole)
        self.ends = np.array([data.endswith(WORD_END) for data in token_bytes(definition)])
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(token.content) for token in added) or "(?!)").search

    def __missing__(self, word: bytes) -> int:
        return len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def merge(self, pieces: list[str], at_once: int = 20_000) -> None:
        """Encode pieces side by side; the last token of each closes a word."""
        for at in range(0, len(pieces), at_once):
            some = pieces[at : at + at_once]
            made = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids
            ends = [-1, *np.flatnonzero(self.ends[made]).tolist()]
            self.pieces.update((piece, b - a) for piece, (a, b) in zip(some, pairwise(ends), strict=True))

    def learn(self, words: set[bytes]) -> None:
        if len(self) > self.most:
            self.clear()
            self.pieces = dict(self.whole)
        cut = {}
        for word in words:
            if word not in self and len(word) <= self.longest:
                text = word.decode("utf-8", "replace")
                if PLAIN.fullmatch(text) and not self.special(text):
                    cut[word] = PIECE.findall(text.lower())
                else:
                    self[word] = self.__missing__(word)
        self.merge([piece for piece in set().union(*cut.values()) if piece not in self.pieces])
        self.update((word, sum(map(self.pieces.__getitem__, parts))) for word, parts in cut.items())

    def number(self, words: list[bytes]) -> int:
        return sum(map(self.__getitem__, words))

    def count_all(self, texts: list[bytes]) -> list[int]:
        """Tokens of several texts; new words are learned together. Tokens never cross white space, so long texts go in blocks."""
        cut = [text.split() if len(text) <= BLOCK_BYTES else None for text in texts]
        self.learn(set().union(*filter(None, cut)))
        return [self.count_long(text) if words is None else self.number(words) for text, words in zip(texts, cut, strict=True)]

    def count_long(self, text: bytes) -> int:
        total = 0
        for block in blocks(text):
            words = block.split()
            self.learn(set(words))
            total += self.number(words)
        return total


@lru_cache(maxsize=2)
def counts_of(definition: str, whole: frozenset[str]) -> WordCounts:
    """The memo of a tokenizer, kept once per Python process."""
    return WordCounts(definition, dict.fromkeys(whole, 1))


def token_counts(docs: DataFrame, definition: str, limit: int, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``definition`` is the content of the JSON file of a tokenizer that works on lower-case words. The counts equal the
    lengths of its encodings, with no tokens added around a text. Strings of special tokens inside a text count as that
    token. A null or empty text has none. Every row gives a row, whatever its id.
    """
    whole = frozenset(whole_tokens(definition))

    def setup():
        memo = counts_of(definition, whole)
        return lambda texts: list(zip(map(len, texts), memo.count_all(texts), strict=True))

    counted = map_texts(documents(docs, keep), {"n_bytes": "long", "n_tokens": "long"}, setup)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
