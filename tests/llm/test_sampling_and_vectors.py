"""Sampling for a target corpus, vector codes and token counts against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fundlake.llm.target_sampling import radix_ranked, target_sample
from fundlake.llm.texts import blocks
from fundlake.llm.token_counts import WordCounts, token_counts, whole_tokens
from fundlake.llm.vector_codes import codebooks_digest, label_errors, nearest, vector_codes
from fundlake.llm.vocabulary import loaded
from pyspark.sql import functions as F

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(docs, target, percent):
    """Every document's weight and score, and the ids drawn, one document after the other."""
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([x for _, x in docs], target))
    big_s, big_t = sum(s.values()), sum(t.values())
    made = []
    for doc_id, text in docs:
        words, found = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        made.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    eligible = sorted((r for r in made if r[4] >= 20), key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    return sorted(map(str, (r[:4] for r in made))), [r[:4] for r in eligible[: percent * len(eligible) // 100]]


@pytest.mark.parametrize("percent", [25, 100])
def test_sample_equals_a_plain_one(spark, odd_docs, percent):
    pick = random.Random(3)
    words = ["Alpha", "beta", "gamma,", "delta", "42", "über", "漢字", "-", "x"]
    docs = [(i * 97 - 4_000, " ".join(pick.choices(words[: 2 + i % 8], k=i % 60))) for i in range(300)]
    docs += [(r.doc_id, r.text) for r in odd_docs.collect()]
    target = ["alpha beta gamma alpha beta", None, "42 über"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    made = target_sample(frame, spark.createDataFrame([(x,) for x in target], "text string"), percent).collect()
    every, drawn = plain_sample(docs, target, percent)
    assert sorted(str((r.doc_id, r.n_features, r.weight, r.score)) for r in made) == every
    ranked = sorted((r for r in made if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.n_features, r.weight, r.score) for r in ranked] == drawn


def test_sample_of_nothing(spark, no_docs, odd_docs):
    assert target_sample(no_docs, odd_docs, 25).count() == 0
    assert {r["rank"] for r in target_sample(odd_docs, no_docs, 0).collect()} == {None}


def test_radix_ranks_follow_both_keys(spark):
    pick = random.Random(4)
    rows = [(pick.choice([-(2**63), -5, 0, 3, 2**40, 2**63 - 1]), pick.randrange(-3, 5_000)) for _ in range(2_000)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(7)
    made = radix_ranked(frame, [F.col("a"), F.col("b")]).collect()
    assert [(r.a, r.b) for r in sorted(made, key=lambda r: r["at"])] == sorted(rows)
    assert sorted(r["at"] for r in made) == list(range(2_000))
    same = radix_ranked(spark.createDataFrame([(1,)] * 50, "a long").repartition(3), [F.col("a")]).collect()
    assert sorted(r["at"] for r in same) == list(range(50))


def test_blocks_cut_no_word():
    text = b"one  two\tthree \n" * 50 + b"x" * 100 + b" end"
    for size in (1, 7, 64, 10**6):
        cut = list(blocks(text, size))
        assert b"".join(cut) == text and [w for b in cut for w in b.split()] == text.split()
    assert list(blocks(b"")) == []


def plain_codes(vectors):
    """K-means over all distances, in Python's own whole numbers."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, _ in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    books = []
    codes = {i: [] for i, _ in kept}
    errors = Counter()
    for part in range(8):
        points = {i: v[part * width : (part + 1) * width] for i, v in kept}
        book = [points[i] for i in sorted(points)[:16]]

        def near(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(book))

        for _ in range(6):
            groups = {}
            for p in points.values():
                groups.setdefault(near(p)[1], []).append(p)
            book = [[sum(c) // len(c) for c in zip(*groups[n])] if n in groups else e for n, e in enumerate(book)]
        for i, p in points.items():
            far, n = near(p)
            codes[i].append(n)
            errors[i] += far
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: (bytes(c).hex(), errors[i]) for i, c in codes.items()}, digest


@pytest.mark.parametrize("rows", [5, 16, 400])
def test_codes_equal_plain_k_means(spark, rows):
    pick = np.random.default_rng(rows)
    centres = pick.normal(size=(12, 16))
    # Coarse steps make ties and repeated vectors.
    vectors = [(i, (np.round((centres[i % 12] + pick.normal(size=16) * 0.3) * 4) / 4).tolist(), None if i % 5 == 0 else i % 3)
               for i in range(rows)]
    vectors += [(-1, None, 1), (-2, [], 1), (-3, [None] + [0.0] * 15, 1), (-4, [math.nan] * 16, 1), (-5, [math.inf] * 16, None)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(3)
    codes, books = vector_codes(frame)
    made = label_errors(codes).collect()
    want, digest = plain_codes(vectors)
    assert {r.vec_id: (r.code, r.error) for r in made} == want and codebooks_digest(books) == digest
    labels = {i: label for i, _, label in vectors}
    sums = Counter()
    for i, (_, error) in want.items():
        sums[labels[i]] += error
    assert all(r.label_error == sums[r.label] for r in made)


def test_any_home_leads_to_the_nearest_entry():
    pick = np.random.default_rng(1)
    points, book = pick.integers(-6, 6, (3_000, 2)), pick.integers(-6, 6, (16, 2))
    far = np.square(points[:, None] - book).sum(axis=2)
    entry, least = nearest(points, book, pick.integers(0, 16, 3_000))
    assert (entry == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def test_no_vectors_and_odd_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes(spark.createDataFrame([(1, None, 1)], schema))
    assert label_errors(codes).count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [1.0] * 9, 1)], schema))
    codes, _ = vector_codes(spark.createDataFrame([(2, [1.0] * 16, 1), (1, [1.0] * 8, 1), (None, [2.0] * 8, 1)], schema))
    assert {r.vec_id for r in codes.collect()} == {1, None}


def test_counts_equal_encodings(spark, odd_docs, no_docs, word_bpe):
    plain = loaded(word_bpe)
    made = token_counts(odd_docs, word_bpe, 100).collect()
    want = [(len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect()]
    assert sorted((r.n_bytes, r.n_tokens) for r in made) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 100) for r in made)
    assert token_counts(no_docs, word_bpe, 100).count() == 0


def test_words_of_every_letter_count_as_the_tokenizer_counts(word_bpe):
    plain, memo = loaded(word_bpe), WordCounts(word_bpe, whole_tokens(word_bpe), most=5_000)
    letters = [chr(i) for i in range(0x250)] + ["́", " ", "ǅ", "漢", "İ", "<|endoftext|>", "ͅ", "ς", "Σ"]
    texts = [f"{a}{b}{c} Ab{c}{a}" for a in letters for b, c in (("", "."), ("s", ""), ("'re", "9"), (a, "!x"))]
    pick = random.Random(5)
    texts += ["".join(pick.choices(letters + ["the", "and", " ", "'s", "..."], k=pick.randrange(1, 30))) for _ in range(3_000)]
    assert memo.count_all([t.encode() for t in texts]) == [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]
    long = [" ".join(texts)]
    assert memo.count_long(long[0].encode()) == len(plain.encode(long[0], add_special_tokens=False).ids)
