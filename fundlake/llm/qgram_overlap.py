"""Benchmark passages in documents, found by the q-gram lemma and verified by alignment.

Every benchmark item is cut into overlapping windows, one of them from each word, so that an excerpt holds a window wherever
it begins. A region of a document within ``e`` edits of a window of
``w`` characters shares at least ``w + 1 - q * (e + 1)`` q-grams with it, and these lie on neighbouring diagonals
(place in the document minus place in the window). Shared q-grams are therefore counted in overlapping bands of
diagonals; only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import documents, map_texts
from fundlake.session import written

Q = 12
WINDOW = 100
#: Words of the shortest excerpt that must be found, and characters between windows within a longer word.
WORDS = 13
STEP = 25
#: Edits allowed for each character of a window.
EDIT_RATE = 0.06
#: Benchmark text in one index; a larger benchmark is searched in blocks of this size, so many of them in one pass.
BLOCK_BYTES = 2_000_000
BLOCKS = 3
#: Positions of documents whose q-grams are held at once, and places of these in windows that are counted at once.
SPAN = 1 << 20
#: Bits of a hash that choose a place in the table of known q-grams.
TABLE_BITS = 22

MATCHES = "array<struct<item_id:bigint,windows:int,edits:int,first_word:bigint,last_word:bigint>>"


def plain(text: bytes) -> bytes:
    """Words in lower case with one blank between them."""
    return b" ".join(text.replace(b"\0", b" ").lower().split())


def gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes at every position."""
    n = len(data) - Q + 1
    first, last = (np.ndarray((n,), "<u8", data, at, (1,)) for at in (0, Q - 8))
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += last * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed *= np.uint64(0x165667B19E3779F9)
    return mixed


def edits(window: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn some part of ``region`` into ``window``, with that part's end; None if over ``most``."""
    if (at := region.find(window)) >= 0:
        return 0, at + len(window)
    letters = np.frombuffer(region, np.uint8)
    ramp = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, letter in enumerate(window, 1):
        below = np.minimum(row[:-1] + (letters != letter), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], below]) - ramp) + ramp
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


def windows_of(text: bytes) -> list[tuple[int, int]]:
    """Begin and end of an item's windows: ``WORDS`` words from each word on, and ``WINDOW`` characters at every half of that.

    None is longer than ``WINDOW``. A text without blanks, or with very long words, has windows that begin within words.
    Of equal windows only the first counts.
    """
    spans = {(at, at + WINDOW) for at in (*range(0, len(text) - WINDOW, WINDOW // 2), max(0, len(text) - WINDOW))}
    starts, at = [], 0
    for word in text.split(b" "):
        starts.append(at)
        at += len(word) + 1
    ends = [*(s - 1 for s in starts[1:]), len(text)]
    for first, last in zip(starts, ends[WORDS - 1 :], strict=False):
        spans.add((first, min(last, first + WINDOW)))
    for first, last in zip(starts, ends, strict=True):
        spans.update((at, at + WINDOW) for at in range(first + STEP, min(last, len(text) - WINDOW), STEP))
    once: dict[bytes, tuple[int, int]] = {}
    for begin, end in sorted((begin, min(end, len(text))) for begin, end in spans):
        once.setdefault(text[begin:end], (begin, end))
    return [*once.values()]


def counted_up(first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges, ``many`` from ``first`` on in each, after the range that each number belongs to."""
    of = np.repeat(np.arange(len(many)), many)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(many) - many - first, many)


class GramIndex:
    """The q-grams of all windows of some benchmark items.

    Windows overlap, so each q-gram is held once for its place in the text; the windows around a place are found by
    their begins. This takes about 50 bytes for each byte of the items.
    """

    def __init__(self, items: tuple[tuple[int, bytes], ...]):
        self.items = [i for i, _ in items]
        self.text = b"\0".join(text for _, text in items)
        spans, item, at = [np.empty((0, 2), np.int32)], [np.empty(0, np.int32)], 0
        for number, (_, text) in enumerate(items):
            mine = np.array(windows_of(text), np.int32).reshape(-1, 2)
            mine = mine[mine[:, 1] - mine[:, 0] >= Q]
            spans.append(mine + np.int32(at))
            item.append(np.full(len(mine), number, np.int32))
            at += len(text) + 1
        self.begin, self.end = np.ascontiguousarray(np.concatenate(spans).T)
        self.item = np.concatenate(item)
        size = self.end - self.begin
        # Fewer edits where a short window would share no q-gram with its copy otherwise.
        self.budget = np.minimum((EDIT_RATE * size).astype(np.int32), size // Q - 1)
        self.bound = size + 1 - Q * (self.budget + 1)
        # Places whose q-gram lies in a window.
        edge = np.zeros(len(self.text) + 2, np.int32)
        np.add.at(edge, self.begin, 1)
        np.add.at(edge, self.end - Q + 1, -1)
        around = np.cumsum(edge, dtype=np.int32)
        place = np.flatnonzero(around > 0).astype(np.int32)
        every = gram_hashes(self.text)[place] if len(place) else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.place, every = place[order], every[order]
        self.first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
        self.grams = every[self.first]
        self.last = np.append(self.first[1:], len(every))
        #: Windows around all places of a q-gram together.
        self.load = np.add.reduceat(around[self.place].astype(np.int64), self.first) if len(every) else self.first
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def hits(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` whose q-gram is known, with its place in ``grams``."""
        found = []
        for at in range(0, len(data) - Q + 1, SPAN):
            hashes = gram_hashes(data[at : at + SPAN + Q - 1])
            near = np.flatnonzero(self.known[hashes >> np.uint64(64 - TABLE_BITS)])
            place = np.minimum(np.searchsorted(self.grams, hashes[near]), len(self.grams) - 1)
            same = self.grams[place] == hashes[near]
            found.append((near[same] + at, place[same]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2

    def candidates(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Regions that share enough q-grams in a band of diagonals with a window: (window, start, end)."""
        at, gram = self.hits(data)
        least = int(self.bound.min())
        if len(at) < least:
            return
        # Any region that reaches the bound has that many hits within the length of a window and its edits.
        reach = WINDOW + int(self.budget.max())
        dense = at[least - 1 :] - at[: len(at) - least + 1] <= reach
        steps = np.zeros(len(at) + 1, np.int64)
        np.add.at(steps, np.flatnonzero(dense), 1)
        np.add.at(steps, np.flatnonzero(dense) + least, -1)
        inside = np.cumsum(steps[:-1]) > 0
        at, gram = at[inside], gram[inside]
        places = np.cumsum(self.load[gram])
        begin = 0
        while begin < len(at):
            done = int(places[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(places, done + SPAN, "right")))
            # A block goes on for the length of a window, so that it holds every region that begins in it whole.
            stop = int(np.searchsorted(at, at[end - 1] + reach, "right"))
            yield from self.banded(at[begin:stop], gram[begin:stop])
            begin = end

    def banded(self, at: np.ndarray, gram: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Count the hits of each window in overlapping bands of diagonals."""
        hit, entry = counted_up(self.first[gram], self.last[gram] - self.first[gram])
        place = self.place[entry]
        # Windows that hold the q-gram begin at most a window's length before its end.
        least, most = np.searchsorted(self.begin, place + (Q - WINDOW)), np.searchsorted(self.begin, place, "right")
        of, window = counted_up(least, most - least)
        whole = self.end[window] >= place[of] + Q
        of, window = of[whole], window[whole]
        width = np.maximum(self.budget[window], 1)
        band = (at[hit[of]] - (place[of] - self.begin[window]) + WINDOW) // width  # never negative
        # A band is two widths wide and begins at each width, so that some band holds any copy whole.
        key = np.concatenate([band, band - 1]) * len(self.begin) + np.concatenate([window, window])
        keys, counts = np.unique(key, return_counts=True)
        chosen = keys[counts >= self.bound[keys % len(self.begin)]]
        for w, b in zip((chosen % len(self.begin)).tolist(), (chosen // len(self.begin)).tolist(), strict=True):
            width, e = max(int(self.budget[w]), 1), int(self.budget[w])
            begin = b * width - WINDOW
            yield w, begin - e, begin + 2 * width + int(self.end[w] - self.begin[w]) + e

    def matches(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text the items of which it holds a window, within the edits allowed."""
        texts = [plain(t) for t in texts]
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        data = b"\0".join(texts)  # no q-gram of the benchmark holds a null byte
        found: dict[tuple[int, int], list] = {}
        for w, begin, end in self.candidates(data) if len(self.begin) else ():
            begin, end = max(begin, 0), min(end, len(data))
            part = self.text[self.begin[w] : self.end[w]]
            if (got := edits(part, data[begin:end], int(self.budget[w]))) is None:
                continue
            stop = begin + got[1]
            text = int(np.searchsorted(starts, stop - 1, "right")) - 1
            mine = found.setdefault((text, int(self.item[w])), [set(), got[0], stop - len(part), stop])
            mine[0].add(w)
            mine[1:] = [max(mine[1], got[0]), min(mine[2], stop - len(part)), max(mine[3], stop)]
        out: list[list[dict]] = [[] for _ in texts]
        for (text, item), (windows, worst, begin, end) in sorted(found.items()):
            base = int(starts[text])
            out[text].append({"item_id": self.items[item], "windows": len(windows), "edits": worst,
                              "first_word": data.count(b" ", base, max(begin, base)),
                              "last_word": data.count(b" ", base, end - 1)})
        return out


@lru_cache(maxsize=1)
def indexed(items: tuple[tuple[int, bytes], ...]) -> GramIndex:
    """The index of a block of items, built once per Python process."""
    return GramIndex(items)


def item_blocks(benchmark: DataFrame, most: int = BLOCK_BYTES) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """The benchmark's items in blocks of bounded size, of which each goes to all tasks. Only a longer item makes a block longer."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        text = plain(bytes(row.text))
        if block and size + len(text) > most:
            yield tuple(block)
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    yield tuple(block)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``matches``, the benchmark items of which a whole text holds a passage.

    A passage is a window of ``WORDS`` words or ``WINDOW`` characters, or a whole shorter item, with ``EDIT_RATE`` edits for each
    character at most; case and white space don't count. A match has ``item_id``, the number of its ``windows`` found, the
    ``edits`` of the worst, and the first and last word of the text that they touch, from 0. Items shorter than ``Q``
    characters can't be told from chance and match nothing. Null and empty texts have no matches, nor has any text if
    the benchmark is empty. Every row of ``docs`` gives a row, and repeated items match each on their own.
    """
    found, names = documents(docs, keep), []
    for block, following in pairwise(chain(item_blocks(benchmark), [None])):

        def setup(block=block):
            index = indexed(block)

            def search(texts: list[bytes]) -> list[tuple]:
                out, some, size = [], [], 0
                for text in texts:
                    some.append(text)
                    size += len(text)
                    if size >= SPAN:
                        out += index.matches(some)
                        some, size = [], 0
                return [(x,) for x in out + index.matches(some)]

            return search

        if names and len(names) % BLOCKS == 0:  # bounds the indexes that are held at once
            found = written(found, "benchmark-matches")
        names.append(f"matches_{len(names)}")
        read = "text" if following is None else "read"  # until the last block the text is needed again
        found = map_texts(found if following is None else found.withColumn("read", F.col("text")), {names[-1]: MATCHES}, setup, read)
    return found.select(*keep, F.flatten(F.array(*names)).alias("matches"))
