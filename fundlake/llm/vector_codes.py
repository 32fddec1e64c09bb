"""Vectors as short codes: every part of a vector is replaced by the nearest entry of a codebook.

The codebooks are found by k-means on whole numbers, so that results are exact and the same on every run. Most distances are
never computed. A part belongs to a home entry, and the parts of one home form a ball around it. Only entries nearer than
twice the ball's radius can take parts from it. Within the ball, a part nearer to its entry than half the way to the
next one is stable and needs no work; any other is compared with the entries whose ring it lies beyond, and no more.
This holds whichever entry is taken as home. So the vectors are written once, with the entries found for the first
codebooks, and later rounds only read them and return sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import totals
from fundlake.session import written

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Scaled components stay below this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26
#: Vectors worked on at once.
SLICE = 4096


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def nearest(points: np.ndarray, codebook: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near ones the first.

    An entry b can be as near to a point as its home a only if the distance of a and b is at most twice that of the point
    and a.
    """
    best, least = home.copy(), squared(points, codebook[home])
    between = squared(codebook[:, None], codebook[None])
    order = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, order, axis=1)
    reach = 4 * least
    radius = np.zeros(len(codebook), np.int64)
    np.maximum.at(radius, home, reach)
    neighbours = (gaps <= radius[:, None]).sum(axis=1)  # of each ball, itself included
    ring = np.arange(len(points))
    for step in range(int(neighbours.max(initial=0))):
        # Whoever is left lies beyond the rings of all nearer neighbours of its home.
        ring = ring[(step < neighbours[home[ring]]) & (gaps[home[ring], step] <= reach[ring])]
        entry = order[home[ring], step]
        far = squared(points[ring], codebook[entry])
        closer = (far < least[ring]) | ((far == least[ring]) & (entry < best[ring]))
        best[ring[closer]], least[ring[closer]] = entry[closer], far[closer]
    return best, least


def coded(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a batch: the vectors' parts, the nearest entries and the squared distances, by part and vector."""
    parts, _, width = codebooks.shape
    for at in range(0, batch.num_rows, SLICE):
        some = batch.slice(at, SLICE)
        points = np.frombuffer(b"".join(some.column("point").to_pylist()), "<i4").astype(np.int64)
        points = points.reshape(-1, parts, width).transpose(1, 0, 2)
        homes = np.frombuffer(b"".join(some.column("home").to_pylist()), np.uint8).reshape(-1, parts).T.astype(np.int64)
        found = [nearest(*each) for each in zip(points, codebooks, homes, strict=True)]
        yield points, np.array([entry for entry, _ in found]), np.array([far for _, far in found])


def improved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for points, codes, _ in coded(batch, codebooks):
            for part in range(parts):
                np.add.at(sums[part, :, :width], codes[part], points[part])
                sums[part, :, width] += np.bincount(codes[part], minlength=entries)
        return sums.ravel()

    sums = totals(rows, counted)
    if not len(sums):
        return codebooks
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), codebooks)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                 scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes for the vectors in ``embedding``, and the codebooks (part, entry, component).

    Components are multiplied by ``scale`` and rounded down. The first codebooks are the parts of the vectors with the
    smallest ``vec_id``. Returns ``vec_id``, ``label``, ``code`` (an entry's number in two hex digits for each part) and
    ``error`` (squared distances, added up over the parts).

    Left out are vectors that are null or empty, hold null or non-finite components or any beyond what 64 bits can add
    up, or have another length than the vector with the smallest id. Repeated and null ids stay, null ones last. With fewer
    vectors than entries the codebooks are shorter; without vectors they are empty. Vectors whose length does not
    divide into ``parts`` are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))  # not true of NaN and infinities
    kept = vectors.select("vec_id", "label", "embedding").where(sound & (F.size("embedding") > 0))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    length = len(first[0].embedding) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} equal parts")
    start = np.array([r.embedding for r in first if len(r.embedding) == length], np.float64).reshape(-1, parts, length // parts)
    codebooks = np.floor(scale * start).astype(np.int64).transpose(1, 0, 2)
    types = [f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                numbers = batch.column("embedding").flatten().to_numpy().astype(np.float64)
                points = np.floor(scale * numbers).astype("<i4").reshape(-1, length)
                split = points.astype(np.int64).reshape(-1, parts, length // parts)
                homes = np.stack([squared(split[:, part, None], codebooks[part]).argmin(axis=1) for part in range(parts)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in points], pa.binary()),
                     pa.array([row.tobytes() for row in homes.astype(np.uint8)], pa.binary())],
                    names=["vec_id", "label", "point", "home"])

    rows = written(kept.where(F.size("embedding") == length).mapInArrow(packed, f"{', '.join(types)}, point binary, home binary"),
                   "vectors")
    for _ in range(rounds):
        codebooks = improved(rows.select("point", "home"), codebooks)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, codes, far in coded(batch, codebooks):
                some = batch.slice(at, codes.shape[1])
                at += codes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("label"), pa.array([row.tobytes().hex() for row in codes.T.astype(np.uint8)]),
                     pa.array(far.sum(axis=0))], names=["vec_id", "label", "code", "error"])

    return rows.mapInArrow(final, f"{', '.join(types)}, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error added up over all vectors of the same label; null labels count as one."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
