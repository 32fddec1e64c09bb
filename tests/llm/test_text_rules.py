"""Operators on single texts against brute force and on held-out labels."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import qgram_overlap, queries
from fundlake.llm.compression_bands import compression_bands
from fundlake.llm.licence_automaton import PHRASES, TEMPLATES, LicenceScanner, licence_spans
from fundlake.llm.qgram_overlap import GramIndex, benchmark_overlaps, edits, plain, windows_of
from fundlake.llm.texts import rows_where
from fundlake.llm.toxic_sentences import fit, toxic_sentences, train


def slow_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_quality_counts_and_bands(odd_docs, no_docs, spark):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = compression_bands(odd_docs).select(*names).collect()
    assert [tuple(r) for r in got] == [slow_counts(r.text or "") for r in odd_docs.collect()]
    assert compression_bands(no_docs).count() == 0
    pick = random.Random(1)
    # Made-up texts: plain words, random letters and digits, and one sentence with a changing number.
    prose = " ".join(pick.choices(["".join(pick.choices("aeionrstlmd", k=pick.randint(2, 9))) for _ in range(500)], k=900))
    noise = " ".join("".join(pick.choices([chr(c) for c in range(0x4E00, 0x9000)], k=9)) for _ in range(600))
    loop = " ".join(f"buy the best thing number {i} right now" for i in range(900))
    texts = spark.createDataFrame([(1, prose), (2, noise), (3, loop)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in compression_bands(texts).collect()} == {1: True, 2: False, 3: False}
    same = rows_where(odd_docs, lambda rows: compression_bands(rows, keep=("row",)), "n_words >= 0")
    assert same.schema == odd_docs.schema and same.exceptAll(odd_docs).count() == 0 and same.count() == odd_docs.count()


def test_encoded_data_fails_and_prose_passes_at_every_length(spark, small):
    pick = random.Random(4)

    def encoded(size: int, kind: str) -> str:
        """Random bytes made up for the test, as words of base64 or hexadecimal digits."""
        data = pick.randbytes(size)
        letters = base64.b64encode(data).decode() if kind == "base64" else data.hex()
        width = 3 if size <= 256 else 9
        return " ".join(letters[i : i + width] for i in range(0, len(letters), width))[:size]

    prose = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect() if r.text]
    fine = [t for t in prose if not slow_counts(t)[-1] and slow_counts(t)[4] < 0.1 * len(t.split())]
    assert {sum(len(t) > most for most in (512, 1_024, 4_096)) for t in fine} == {0, 1, 2, 3}
    long = " ".join(t for t in fine)[:20_000]
    bad = [encoded(n, kind) for n in (250, 500, 600, 1_000, 2_000, 4_096, 9_000, 40_000) for kind in ("base64", "hex")]
    bad += [long + " " + encoded(20_000, kind) for kind in ("base64", "hex")]
    rows = [(i, t) for i, t in enumerate([*bad, *fine, long])]
    kept = {r.doc_id for r in compression_bands(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert kept == set(range(len(bad), len(rows)))


def test_licence_phrases_and_notices(odd_docs, no_docs):
    scanner, pick = LicenceScanner(), random.Random(3)
    vocabulary = ["cc", "BY", "by", "general", "public", "license", "all", "rights", "reserved", "gnu", "the", "x-1", "é", "under"]
    for _ in range(500):
        text = " ".join(pick.choices(vocabulary, k=40))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
                  for i in range(len(words)) if words[i : i + n] == phrase.split()]
        found = scanner.scan(text.encode())
        starts = [i for i, _ in places]
        assert found[:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for _, label in places})))
    for label, text in TEMPLATES:
        changed = f"some words first {text} and more after".replace("software", "library")
        assert label in scanner.scan(changed.encode())[5].split(",")
        assert {x.split(":")[0] for x in scanner.scan(changed.encode())[7]} == {label}
    assert scanner.scan(b"the rights to use this software and the license are here")[5] == ""
    named = {
        "This project is licensed under the MIT License": "mit",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl-3.0",
        "Text under the Creative Commons Attribution-ShareAlike 3.0 licence": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "cc-by",
        "under the Mozilla Public License 1.1": "", "SPDX-License-Identifier: Zlib": "", "under the terms of the treaty": ""}
    assert {text: scanner.scan(text.encode())[5] for text in named} == named
    assert licence_spans(odd_docs).where("n_base = 0 and labels = ''").count() == odd_docs.count()
    assert licence_spans(no_docs).count() == 0


def test_benchmark_passages_are_found_within_the_edit_budget(spark, odd_docs, no_docs):
    pick = random.Random(5)
    line = lambda n: " ".join("".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 9))) for _ in range(n))
    items = [(i, line(40)) for i in range(6)] + [(6, "too short"), (7, None), (8, "")]
    changed = items[1][1][:50] + "?" + items[1][1][51:90] + items[1][1][93:]
    docs = [(0, f"{line(30)} {items[0][1].upper()} {line(30)}"), (1, f"{line(9)}\n\n{changed}"), (2, line(300)), (3, items[2][1][:60] + line(50)),
            (4, f"{items[3][1]} {items[4][1]}"), (5, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).select("doc_id", F.inline("matches")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (4, 3), (4, 4)]
    first = next(r for r in found if r.doc_id == 0)
    assert (first.first_word, first.last_word, first.edits) == (30, 69, 0)
    assert benchmark_overlaps(odd_docs, benchmark).where(F.size("matches") > 0).count() == 0
    assert benchmark_overlaps(odd_docs, benchmark.limit(0)).where(F.size("matches") == 0).count() == odd_docs.count()
    assert benchmark_overlaps(no_docs, benchmark).count() == 0


def test_excerpts_are_found_wherever_they_begin(monkeypatch):
    pick = random.Random(8)
    line = lambda n: " ".join("".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 9))) for _ in range(n))
    item = line(45)
    words = item.split()
    texts = [f"{line(20)} {' '.join(words[i : i + 13])} {line(20)}".encode() for i in range(33)]
    index = GramIndex(((1, item.encode()),))
    found = index.matches(texts)
    assert [[m["item_id"] for m in x] for x in found] == [[1]] * 33
    assert index.matches([line(2_000).encode()]) == [[]]
    monkeypatch.setattr(qgram_overlap, "SPAN", 50)  # blocks of hits end within passages
    assert index.matches(texts) == found


def test_index_grows_with_the_text_and_not_with_its_windows():
    pick = random.Random(12)
    item = " ".join("".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 9))) for _ in range(5_000)).encode()
    index = GramIndex(((1, item), (2, b""), (3, b"short"), (4, item[:300])))
    held = sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray) and x is not index.known)
    assert held < 60 * len(item)
    spans = windows_of(item)
    for at in pick.sample(range(len(spans)), 50):
        begin, end = spans[at]
        assert 1 in [m["item_id"] for m in index.matches([b"zz " + item[begin:end] + b" zz"])[0]]


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    pick = random.Random(13)
    line = lambda n: " ".join("".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 9))) for _ in range(n))
    items = [(i, line(30)) for i in range(5)]
    docs = spark.createDataFrame([(i, f"{line(9)} {text} {line(9)}") for i, text in items] + [(5, None), (5, line(50))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, benchmark_overlaps(docs, benchmark).collect()))
    monkeypatch.setattr(qgram_overlap, "BLOCKS", 2)
    monkeypatch.setattr(qgram_overlap.item_blocks, "__defaults__", (100,))
    assert sorted(map(str, benchmark_overlaps(docs, benchmark).collect())) == whole
    assert sum("item_id" in row for row in whole) == 5


def test_words_that_stand_together_are_all_learnt():
    # Made-up insults: the first two always come together in training, and one of them alone later.
    pick = random.Random(14)
    calm = lambda: " ".join(pick.choices(["".join(pick.choices("aeionrst", k=5)) for _ in range(40)], k=12))
    model = fit([f"{calm()}. you zork and blimp. {calm()}".encode() for _ in range(60)] + [f"{calm()}. {calm()}".encode() for _ in range(300)],
                [1] * 60 + [0] * 300)
    score = model.scorer()
    assert [score(x)[0] > 0.5 for x in (b"what a zork", b"what a blimp", b"what a day")] == [True, True, False]


def test_every_region_within_budget_becomes_a_candidate():
    pick = random.Random(11)
    letters = "abcdefgh "
    for _ in range(150):
        text = "".join(pick.choices(letters, k=100)).replace(" ", "x")
        copy = list(text)
        for _ in range(6):
            at = pick.randrange(len(copy))
            copy[at : at + 1] = pick.choice([[], ["q"], [copy[at], "q"]])
        index = GramIndex(((1, plain(text.encode())),))
        body = "".join(pick.choices("rstuvw", k=300)) + "".join(copy) + "".join(pick.choices("rstuvw", k=300))
        assert [[m["item_id"] for m in x] for x in index.matches([body.encode()])] == [[1]]
    assert edits(b"kitten", b"xxsittingxx", 3)[0] == 2 and edits(b"kitten", b"xxxxxxx", 3) is None


def test_toxicity_on_documents_held_out(spark, small, odd_docs, no_docs):
    scores = queries.toxicity_scores(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet")
    seen = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first()
    assert seen[0] > 0.9 and seen[1] > 50
    model = fit([b"fine day. you rotten egg. bye", b"fine day. nice egg. bye"] * 40, [1, 0] * 40)
    found = toxic_sentences(spark.createDataFrame([(1, "A long day. What a Rotten thing!\nBye."), (2, "fine egg")], "doc_id long, text string"), model)
    assert [(r.score > 0.5, r.sentences) for r in found.orderBy("doc_id").collect()] == [(True, ["What a Rotten thing"]), (False, [])]
    assert toxic_sentences(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert toxic_sentences(no_docs, train(no_docs, labels)).count() == 0
