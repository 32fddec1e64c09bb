"""Operators that relate rows: shards, URL templates and quotes."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundlake.llm.queries import URL_RULES
from fundlake.llm.quote_links import parsed, quote_links
from fundlake.llm.ring_shards import ring_shards, routed
from fundlake.llm.url_templates import url_templates


def test_shards_are_even_and_slots_have_no_gaps(spark, odd_docs, no_docs):
    rows = spark.range(3_000).select(F.when(F.col("id") < 1_000, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("x").alias("slot"))
    placed = defaultdict(list)
    for r in ring_shards(rows, 7).collect():
        placed[r.shard].append(r.slot)
    assert sorted(map(len, placed.values())) == [428] * 3 + [429] * 4
    assert all(sorted(slots) == list(range(len(slots))) for slots in placed.values())
    assert ring_shards(odd_docs, 3).drop("shard", "slot").exceptAll(odd_docs).count() == 0
    assert ring_shards(odd_docs, 3).count() == odd_docs.count() and ring_shards(no_docs, 3).count() == 0


@pytest.mark.parametrize("shards", [32, 40])
def test_one_more_shard_moves_few_rows(spark, shards):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before, after = ({r.doc_id: r.shard for r in ring_shards(rows, n).collect()} for n in (shards, shards + 1))
    moved = [i for i in before if before[i] != after[i]]
    assert 20_000 // (shards + 1) <= len(moved) < 2_000


def test_only_overflow_leaves_its_shard():
    pick = random.Random(2)
    owners = [pick.randrange(5) for _ in range(60)]
    counts = [pick.randrange(50) for _ in owners]
    share = -(-sum(counts) // 5)
    own = [sum(n for n, s in zip(counts, owners, strict=True) if s == shard) for shard in range(5)]
    plan = routed(counts, owners, [share] * 5)
    stayed = sum(end - first for arc, first, end, shard, _ in plan if owners[arc] == shard)
    assert sum(end - first for _, first, end, *_ in plan) == sum(counts) and stayed == sum(min(n, share) for n in own)


def slow_verdict(host: str, path: str) -> str | None:
    fits = [r for r in URL_RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits, key=len, default=None)


def test_variable_segments_far_down_a_path_are_generalised(spark):
    deep = "x://a.org/" + "/".join("bcdefghijklm")
    words = ["".join(w) for w in itertools.permutations("pqrst", 3)]  # each is rare
    pages = [(n, f"{deep}/{w}/end", False) for n, w in enumerate(words)] + [(100 + n, f"x://a.org/b/c/{n}", True) for n in range(100)]
    pages.append((300, "x://b.org/" + "/".join("a" * 3000), None))  # nothing to generalise, so its depth costs nothing
    found = {r.page_id: r for r in url_templates(spark.createDataFrame(pages, "page_id long, url string, good boolean"), {}, F.col("good")).collect()}
    assert {r.verdict for n, r in found.items() if n < len(words)} == {"block"} and len(found) == len(pages)
    assert {r.verdict for n, r in found.items() if n >= 100} == {"allow"} and found[0].template == found[59].template
    assert found[300].template.count("/") == 3000


def test_url_parts_rules_and_templates(spark):
    urls = [None, "", "no scheme/net/", "http://A.Example.NET/en/1?x=/a", "ftp://example.com", "http://example.com/de/#/b", "x://net", "x://net/?q",
            "https://www.planet/a", "http://m.example.org/fr/é?u://v", "a://b://c/d", "http://example.org?x/y"]
    got = url_templates(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).orderBy("page_id").collect()
    want = [("", "")] * 3 + [("a.example.net", "/en/1"), ("example.com", ""), ("example.com", "/de/"), ("net", ""), ("net", "/"), ("www.planet", "/a"),
                             ("m.example.org", "/fr/é"), ("b:", "//c/d"), ("example.org", "")]
    assert [(r.host, r.path) for r in got] == want
    assert [r.rule for r in got] == [slow_verdict(*w) for w in want]
    assert [r.verdict for r in got] == [URL_RULES.get(r.rule, "allow") for r in got]

    pages = [(i, f"http://shop.org/item/{i}/view", True) for i in range(60)]
    pages += [(100 + i, f"http://shop.org/tag/{''.join(random.Random(i).choices('abcdef', k=9))}", i % 10 == 0) for i in range(60)]
    pages += [(200, "http://shop.org/about", None), (201, "http://shop.org/tag/unseen", None)]
    found = url_templates(spark.createDataFrame(pages, "page_id long, url string, good boolean"), {}, F.col("good")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {*range(100, 160), 201}
    assert url_templates(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0

    word = lambda: "".join(random.Random(next(seeds)).choices("abcdefghij", k=9))
    seeds = iter(range(10_000))
    users = [(i, f"http://club.org/u/{user}/{word()}", False) for i, user in enumerate(u for u in [word() for _ in range(100)] for _ in range(3))]
    fine = [(1_000 + i, f"http://club.org/news/{word()}", True) for i in range(2_700)]
    judged = url_templates(spark.createDataFrame(users + fine, "page_id long, url string, good boolean"), {}, F.col("good")).collect()
    assert {r.page_id for r in judged if r.verdict == "block"} == set(range(300))


def test_the_parent_wrote_all_that_is_quoted(spark):
    """Random threads, made up for the test, in which passages repeat, against a search of all earlier messages."""
    pick = random.Random(6)
    passages = [f"passage number {i} of the thread" for i in range(12)]
    wrote, mails, parents = {}, [], {}
    for at in range(400):
        wrote[at] = set(pick.sample(passages, pick.randrange(1, 5)))
        quoted = sorted(pick.sample(sorted(wrote[pick.randrange(at)]), 1)) if at and pick.random() < 0.2 else sorted(wrote[pick.randrange(at)]) if at else []
        fits = [m for m in range(at) if quoted and wrote[m].issuperset(quoted)]
        parents[at] = max(fits, default=None)
        mails.append((at, "\n\n".join([*(f"> {q}" for q in quoted), *sorted(wrote[at])])))
    got = quote_links(spark.createDataFrame(mails, "message_id long, text string").repartition(4)).collect()
    assert {r.message_id: r.parent_id for r in got} == parents


def test_quotes_become_conversations(spark):
    # Mails made up for the test.
    mails = [
        (1, "Shall we meet\non Monday?"), (2, "Yes, at noon.\n\nAnn wrote:\n> Shall we\n> meet on monday?"), (3, "Something else"),
        (4, "Fine.\n> Yes, at noon.\n>\n> Ann wrote:\n>> Shall we meet on Monday?"), (5, "I can't.\n>> shall we meet on Monday?"),
        (6, "Shall we meet on Monday?"), (7, "No.\n> Shall we meet on Monday?"), (8, None), (9, "> never written"), (None, "lost"), (3, "Something"),
        (10, "> I quote\n> myself\n\nI quote myself"),
    ]
    got = {r.message_id: r for r in quote_links(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (None, 3, 0), 4: (2, 1, 2), 5: (1, 1, 1), 6: (None, 6, 0), 7: (6, 6, 1), 8: (None, 8, 0), 9: (None, 9, 0), 10: (None, 10, 0)}
    assert got[2].text == "Yes, at noon." and got[3].text == "Something else" and got[9].text == ""
    assert parsed(b"")[0] == "" and parsed(b"> a\n> b\nc")[2] == [1]
    # Mails made up for the test: a trimmed quote, answers between quoted lines, and a whole passage against a later part.
    parts = [
        (1, "The hall is free on Friday. Bring your own chairs.\nShall I book it for\nthe whole evening?"), (2, "Good.\n> Bring your own chairs."),
        (3, "> Shall I book it for\nYes.\n> the whole evening?\nUntil ten."), (4, "Who has a key?"), (5, "Hello all. Who has a key? Bye."),
        (6, "I have.\n> Who has a key?"),
    ]
    cut = {r.message_id: r for r in quote_links(spark.createDataFrame(parts, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in cut.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: 4}
    assert cut[3].text == "Yes.\nUntil ten."
    chain = [(0, "line 0")] + [(i, f"line {i}\n> line {i - 1}") for i in range(1, 40)]
    deep = quote_links(spark.createDataFrame(chain, "message_id long, text string"))
    assert all((r.conversation_id, r.depth) == (0, r.message_id) for r in deep.collect())
    assert quote_links(spark.createDataFrame([], "message_id long, text string")).count() == 0
