"""Draw the documents that are most like a target corpus, by importance weights on hashed word runs.

Words and pairs of neighbouring words are hashed into buckets. How much more often a bucket occurs in the target than in
the corpus is its gain; a document's weight is the mean gain of its word runs, looked up in an array of one number a
bucket. Random noise that depends on the document alone turns the highest scores into a weighted sample.

The scores are ranked by a least-significant-digit radix sort. Every pass deals the rows, in their present order, to the
places that follow from the counts of each digit in each block of rows. Equal digits keep their order, so after the
pass over the highest digit a row's place is its rank. No task sees more than one block of rows with the same digit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.texts import blocks, documents, map_texts, totals
from fundlake.session import written

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bits of a digit: a pass keeps 4,096 counts at most for each block of a million rows.
DIGIT_BITS = 12
BLOCK_BITS = 20
SIGN = -(1 << 63)
#: Upper case to lower case, and every ASCII character that is neither letter nor digit to a blank.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def run_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every single word and every pair of neighbours."""
    words, last, found = 0, [], [np.empty(0, np.int32)]
    for block in blocks(text.translate(LETTERS)):
        new = block.split()
        single = list(map(crc32, new))
        # The checksum of a pair goes on from that of its first word.
        pairs = map(crc32, [b" " + word for word in (new if last else new[1:])], last + single)
        found.append((np.array([*single, *pairs], np.int64) % buckets).astype(np.int32))
        words, last = words + len(new), single[-1:] or last
    return words, np.concatenate(found)


def run_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the word runs of all texts fall into each bucket."""
    def counted(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.bincount(run_buckets(text.as_py(), buckets)[1], minlength=buckets) for text in batch.column("text"))

    found = totals(documents(texts, ()), counted)
    return found if len(found) else np.zeros(buckets, np.int64)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * of_corpus / ((corpus + 1.0) * of_target)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios.tolist()], np.int64)


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with new places ``at``, ordered by ``digit`` and, where it is equal, by their places so far.

    A row's new place is the number of rows with a smaller digit, plus those with its digit in earlier blocks, plus those
    before it in its own block.
    """
    rows = rows.withColumn("digit", digit).withColumn("block", F.shiftright("at", BLOCK_BITS))
    counts = rows.groupBy("digit", "block").count()
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # a row for each value of a digit
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("count").alias("n")).select(
        "digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("first"))
    starts = counts.join(digits, "digit").select(
        "digit", "block", (F.col("first") + F.coalesce(F.sum("count").over(earlier), F.lit(0))).alias("start"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("at")) - 1
    return (rows.withColumn("within", within).join(starts, ["digit", "block"])
            .withColumn("at", F.col("start") + F.col("within")).drop("digit", "block", "start", "within"))


def radix_ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with ``at``, their place (0, 1, 2, ...) in ascending order of the whole numbers ``keys``, the first one highest.

    Equal rows get places next to each other. The keys may not be null. Only digits in which some rows differ are passed over.
    """
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), "unranked")
    ends = rows.agg(*[end(key) for key in keys for end in (F.min, F.max)]).first()
    digits = []
    for key, least, most in zip(reversed(keys), ends[-2::-2], ends[::-2], strict=True):
        bits = 0 if least is None else 64 if (least < 0) != (most < 0) else (least ^ most).bit_length()
        unsigned = key.bitwiseXOR(F.lit(SIGN))
        digits += [F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
                   for shift in range(0, bits, DIGIT_BITS)]
    # Without a difference one pass still turns the scattered first places into 0, 1, 2, ...
    return reduce(lambda made, digit: written(counting_pass(made, digit), "radix-pass"), digits or [F.lit(0)], rows)


def target_sample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 7, least_words: int = LEAST_WORDS) -> DataFrame:
    """Score every document by its likeness to the texts of ``target`` and rank the ``percent`` of them that are drawn.

    Returns ``doc_id``, ``n_features`` (word runs), ``weight``, ``score`` and ``rank``, which is null for documents that
    are not drawn. Documents of fewer than ``least_words`` words are neither drawn nor counted.

    A null or empty text has no word runs and weight 0. Every row gives a row. Rows with one id share their noise; where their
    scores are equal too, their ranks follow each other in any order. A null id ranks before all others of its score.
    """
    gains = bucket_gains(run_counts(docs), run_counts(target))

    def setup() -> Callable[[list[bytes]], list[tuple]]:
        def weigh(text: bytes) -> tuple[int, int, int]:
            words, runs = run_buckets(text, len(gains))
            return words, len(runs), int(gains[runs].sum()) // len(runs) if words else 0

        return lambda texts: list(map(weigh, texts))

    weighed = map_texts(documents(docs), {"n_words": "long", "n_features": "long", "weight": "long"}, setup)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.where(F.col("n_words") >= least_words).select(*columns)
    drawn = percent * eligible.count() // 100
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(SIGN))
    ranked = radix_ranked(eligible, [F.bitwise_not("score"), id_key])
    rank = F.when(F.col("at") < drawn, F.col("at") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))
