"""Quality rules from compression: texts outside the usual band of zstandard ratios are rejected.

Natural prose compresses by a factor that depends on its length alone. Repetitive text (menus, spun
pages, loops) compresses far better, and random text (encoded data, keys) far worse. The ratio of the
whole document and the ratios of its fixed-size chunks are held against limits for their length.

Encoded data of few different characters, such as hexadecimal digits, compresses as well as prose, and below
a kilobyte so does nearly all of it. It is told by its order: in prose a letter depends on the one before it, so that
pairs of letters repeat about twice as often as by chance; in encoded data they repeat as chance has it, and
the text packs no better than its single characters allow.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from fundlake.llm.texts import documents, each, map_texts

#: UTF-8 bytes up to which a band holds, then the lowest and highest ratio accepted. The lowest lies between
#: random base64 (at most 1.29 up to 1 KB, then 1.35 and 1.36) and prose, which is densest in Chinese and Turkish.
#: Texts of up to 256 bytes have very short words, or else too few to pass.
BANDS = (
    (256, 1.2, 3.0),
    (512, 1.18, 3.5),
    (1_024, 1.3, 3.5),
    (4_096, 1.38, 4.0),
    (16_384, 1.45, 4.5),
    (float("inf"), 1.5, 5.0),
)
CHUNK_BYTES = 4_096
#: A last chunk of up to this many bytes can't be told from random text.
SHORT_CHUNK = 256
#: Share of a document's chunks that may lie outside the band of the chunk's length.
BAD_CHUNKS = 0.5
#: Share of a document's bytes in random chunks from which it is rejected. Where half of a text is encoded, one of its
#: chunks may be mixed, so this is less than half.
RANDOM_SHARE = 1 / 3
#: How often pairs of characters must repeat, as a multiple of chance, and the pairs that a text needs to be judged by it.
LEAST_ORDER = 1.2
LEAST_PAIRS = 90
#: Ratio, as a multiple of what the frequencies of single bytes allow, that random text stays below.
LEAST_GAIN = 1.02
LEVEL = 3
MIN_WORDS = 50

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
#: Bytes that start no code point, and white space: what is left counts the code points of words.
NOT_COUNTED = WHITE + bytes(range(0x80, 0xC0))
#: A number below 64 for each ASCII character; letters count alike in both cases.
CODES = bytes(c & 31 if chr(c).isalpha() else 32 + c % 32 for c in range(128)) + bytes(128)
NOT_CODED = WHITE + bytes(range(0x80, 0x100))


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that stand in a window of ``width`` words which the text holds twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    key = ids[:n]
    for k in range(1, width):
        if len(number) ** (k + 1) >= 2**62:  # renumber, so that the next product can't overflow
            key = np.unique(key, return_inverse=True)[1].astype(np.int64)
        key = key * len(number) + ids[k : n + k]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for k in range(width):
        inside[k : n + k] |= twice
    return int(inside.sum())


def order(text: bytes) -> float:
    """How often pairs of neighbouring characters repeat in a text, as a multiple of what their single counts let expect.

    White space is skipped. Infinite for few pairs and for texts that are mostly not ASCII, which tell nothing.
    """
    codes = np.frombuffer(text.translate(CODES, NOT_CODED), np.uint8)
    n = len(codes) - 1
    if n < LEAST_PAIRS or 2 * n < len(text.translate(None, WHITE)):
        return float("inf")

    def repeats(counts: np.ndarray) -> float:
        return float(counts @ (counts - 1)) / (n * (n - 1))

    chance = repeats(np.bincount(codes[:-1])) * repeats(np.bincount(codes[1:]))
    return repeats(np.bincount(codes[:-1].astype(np.int64) * 64 + codes[1:])) / chance if chance else float("inf")


def is_random(text: bytes, ratio: float) -> bool:
    """Whether a text with this compression ratio has neither order in its letters nor words that come again."""
    if order(text) >= LEAST_ORDER:
        return False
    share = np.bincount(np.frombuffer(text, np.uint8)) / len(text)
    share = share[share > 0]
    return ratio * -float(share @ np.log2(share)) / 8 < LEAST_GAIN


def limits(size: int, bands=BANDS) -> tuple[float, float]:
    """The lowest and highest ratio accepted for a text of ``size`` bytes."""
    return next((low, high) for most, low, high in bands if size <= most)


def compression_bands(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES, bad_chunks: float = BAD_CHUNKS,
                      level: int = LEVEL, min_words: int = MIN_WORDS,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, compression ratios and a verdict for every document.

    Returns the columns ``keep``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` (under ``min_words`` words, or more than half of them in
    repeated windows); ``ratio`` and ``outside`` (share of chunks that are random or out of their band), both of the
    whole text; and ``kept``. A null or empty text has no words and fails. Rows with equal ``doc_id`` or text
    are judged one by one; other columns of ``docs`` are not read.
    """

    def setup():
        packer = zstandard.ZstdCompressor(level=level)

        def ratio(part: bytes) -> float:
            return len(part) / len(packer.compress(part))

        def judge(text: bytes) -> tuple:
            words = text.split()
            lines = [x for x in text.split(b"\n") if x.strip()]
            n, repeats = len(words), repeated_window_words(words)
            failed = n < min_words or 100 * repeats > 50 * n
            low, high = limits(len(text), bands)
            whole, out, noise, chunks = ratio(text) if text else 0.0, 0, 0, 0
            if len(text) > chunk_bytes:
                for at in range(0, len(text), chunk_bytes):
                    part = text[at : at + chunk_bytes]
                    least, most = limits(len(part), bands)
                    packed = ratio(part)
                    noisy = len(part) > SHORT_CHUNK and (packed < least or is_random(part, packed))
                    chunks += 1
                    noise += noisy * len(part)
                    out += noisy or packed > most
            outside = out / chunks if chunks else 0.0
            return (n, len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeats, failed, whole, outside,
                    not failed and low <= whole <= high and outside <= bad_chunks
                    and (noise < RANDOM_SHARE * len(text) if chunks else not is_random(text, whole)))

        return each(judge)

    fields = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
              "n_repeat_words": "long", "base_failed": "boolean", "ratio": "double", "outside": "double",
              "kept": "boolean"}
    return map_texts(documents(docs, keep), fields, setup)
