"""Near-duplicates by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in some two of six blocks of bits, so they meet in one of fifteen
groups that share a masked pattern. In each group the fingerprints are sorted by Gray rank, which puts those
with equal leading bits side by side. Runs that share a masked pattern of leading bits are the upper nodes of
an index. Pairs of nodes are followed downwards with the differences found so far; a pair of whole groups is
dropped as soon as these exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.texts import documents, each, map_texts, utf8
from fundlake.session import written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles whose hashes are held at once, for very long texts.
BLOCK = 1 << 16
#: Fingerprints that one group hands to one task; larger groups are dealt over pairs of their parts.
GROUP = 4_096
#: Leading bits that the nodes of each level share.
LEVELS = (8, 16, 24, 32, 48, 64)
#: Pairs of nodes that are followed at once.
FRONT = 1 << 20


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text, in blocks: the words in lower case, ``width`` at a time."""
    words = text.lower().split()
    if not words:
        return
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    for at in range(0, len(last), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), last[at : at + BLOCK].tolist(), strict=False)
        yield np.fromiter((hashed(joined[i:j], SEED) for i, j in spans), np.uint64)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer: a bit is set if over half the hashes set it."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text, width):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0]) if total else 0


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(codes: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs, in blocks, of codes of one group that differ in ``max_bits`` bits at most.

    ``codes`` must be sorted by group and Gray rank. A node of a level is a run with one group and equal
    leading bits; a node pair carries the differences in those bits, which can only grow further down.
    """
    n = len(codes)
    edges = [np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [n]])]
    for bits in LEVELS:
        lead = codes >> np.uint64(64 - bits)
        edges.append(np.concatenate([[0], np.flatnonzero((np.diff(group) != 0) | (lead[1:] != lead[:-1])) + 1, [n]]))

    def below(level: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == len(LEVELS):
            begin = edges[level]
            for i, j in zip(np.array_split(left, len(left) // FRONT + 1), np.array_split(right, len(right) // FRONT + 1), strict=True):
                yield begin[i], begin[j]
            return
        # The children of each node are the next level's runs between its edges.
        first = np.searchsorted(edges[level + 1], edges[level])
        width = np.diff(first)
        sizes = width[left] * width[right]
        stops = np.searchsorted(np.cumsum(sizes), np.arange(FRONT, sizes.sum() + FRONT, FRONT), "left") + 1
        for i, j in zip([0, *stops], stops, strict=False):
            a, b, size = left[i:j], right[i:j], sizes[i:j]
            if not len(a):
                continue
            pair = np.repeat(np.arange(len(a)), size)
            inner = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            x = first[a][pair] + inner // width[b][pair]
            y = first[b][pair] + inner % width[b][pair]
            keep = x <= y
            x, y = x[keep], y[keep]
            lead = codes[edges[level + 1][:-1]] >> np.uint64(64 - LEVELS[level])
            near = np.bitwise_count(lead[x] ^ lead[y]) <= max_bits
            yield from below(level + 1, x[near], y[near])

    if n:
        every = np.arange(len(edges[0]) - 1)
        for i, j in below(0, every, every):
            yield i[i != j], j[i != j]


def hung_up(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` members the first one that pairs reach, so that a dense group needs few links."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def block_masks(blocks: int = 6, shared: int = 2) -> list[int]:
    """Masks of the bits in each choice of ``shared`` blocks, as signed integers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    whole = [sum(chosen) for chosen in combinations(parts, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``codes`` has a column ``code`` of distinct fingerprints. Links between fingerprints that others connect
    already may be left out. A group with more than ``group`` members is cut into parts, and each pair of parts
    is searched by a task of its own: no pair of members is missed and no task holds more than two parts.
    """
    masks = block_masks(max_bits + 2)
    keyed = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "shared"))
    large = (keyed.groupBy("mask", "shared").count().where(F.col("count") > group)
             .select("mask", "shared", F.ceil(F.col("count") / group).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = (keyed.join(large, ["mask", "shared"], "left").withColumn("other", other)
             .withColumn("part", F.coalesce(part, F.lit(0)))
             .groupBy("mask", "shared", F.least("part", "other"), F.greatest("part", "other"))
             .agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1).select("codes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("codes")
            sizes = np.diff(lists.offsets.to_numpy())
            codes = lists.flatten().to_numpy().view(np.uint64)
            cell = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((gray_rank(codes), cell))
            codes = codes[order]
            root = hung_up(len(codes), near_pairs(codes, cell, max_bits))
            linked = np.flatnonzero(root != np.arange(len(codes)))
            yield pa.RecordBatch.from_pydict({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})

    return cells.mapInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` (``doc_id`` among them), ``fingerprint``, ``component`` and ``component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` bits at most are linked. ``component_id`` is the smallest ``doc_id``
    that links reach, and ``component`` a fingerprint that stands for the whole group; fingerprints are signed. Copies share a
    fingerprint and are compared once. Texts without a word have fingerprint zero and are linked like any other. Rows with
    equal ``doc_id`` each give a row. Rows without ``doc_id`` take part in links; a group of such rows alone has no
    ``component_id``.
    """
    made = written(map_texts(documents(docs, keep), {"fingerprint": "long"},
                             lambda: each(lambda text: (fingerprint(text, width),))), "fingerprints")
    codes = made.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least"))
    joined = connected_components(fingerprint_links(codes.select("code"), max_bits))
    groups = codes.join(joined, codes.code == joined.vertex, "left").select(
        F.col("code").alias("fingerprint"), "least", F.coalesce("component", "code").alias("component"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return made.join(groups.drop("least").join(names, "component"), "fingerprint").select(
        *keep, "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near-duplicates, with all columns of ``docs``.

    Of rows that share this id the one with the smallest hash of its text stays, and of fully equal rows one.
    A group without any id keeps one row too.
    """
    mark = F.xxhash64(utf8()).alias("mark")
    groups = simhash_groups(docs.select("doc_id", mark, "text"), width, max_bits, keep=("doc_id", "mark"))
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")).alias("first"))
    number = lambda column: F.coalesce(column, F.lit(-(1 << 63))).alias("number")
    chosen = first.select(number(F.col("first.doc_id")), "first.mark").distinct()
    rows = docs.select(number(F.col("doc_id")), mark, F.struct(*docs.columns).alias("row"))
    return rows.join(chosen, ["number", "mark"], "left_semi").dropDuplicates(["number", "mark"]).select("row.*")
