"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fundlake.llm import simhash_index
from fundlake.llm.components import connected_components
from fundlake.llm.simhash_index import fingerprint, fingerprint_links, one_of_each_group, simhash_groups


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def codes_near(centres: int, each: int) -> list[int]:
    pick = np.random.default_rng(7)
    made = set()
    for centre in pick.integers(-(2**63), 2**63 - 1, centres):
        code = int(centre)
        for _ in range(each):
            made.add(code)
            for bit in pick.integers(0, 63, pick.integers(1, 7)):
                code ^= 1 << int(bit)
    return sorted(made)


@pytest.mark.parametrize("group", [4, 4_096])
def test_links_connect_all_near_codes(spark, group):
    codes = codes_near(25, 12)
    near = [(a, b) for a, b in combinations(codes, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    links = fingerprint_links(spark.createDataFrame([(c,) for c in codes], "code long"), group=group)
    want = roots(codes, near)
    assert all(want[r.a] == want[r.b] for r in links.collect())
    got = {r.vertex: r.component for r in connected_components(links).collect()}
    assert {c: got.get(c, c) for c in codes} == want


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100)] + [(7, 7), (300, 200), (200, 300), (None, 4)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def test_groups_of_odd_documents(odd_docs, no_docs, monkeypatch):
    rows = odd_docs.collect()
    code = [slow_fingerprint(r.text or "") for r in rows]
    assert [fingerprint((r.text or "").encode()) & (2**64 - 1) for r in rows] == code
    near = [(a, b) for a, b in combinations(range(len(rows)), 2) if (code[a] ^ code[b]).bit_count() <= 4]
    root = roots(range(len(rows)), near)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root[i]] = min(r.doc_id, least.get(root[i], r.doc_id))
    got = [tuple(r) for r in simhash_groups(odd_docs).select("doc_id", "fingerprint", "component_id").collect()]
    signed = lambda c: c - 2**64 if c >> 63 else c
    assert sorted(got, key=str) == sorted(((r.doc_id, signed(code[i]), least.get(root[i])) for i, r in enumerate(rows)), key=str)
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root.values()))
    assert simhash_groups(no_docs).count() == one_of_each_group(no_docs).count() == 0
    monkeypatch.setattr(simhash_index, "BLOCK", 5)
    assert fingerprint(b"word " * 20 + b"a b c d e f g") & (2**64 - 1) == slow_fingerprint("word " * 20 + "a b c d e f g")
