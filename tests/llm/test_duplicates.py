"""Exact and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm.components import connected_components
from assaylake.llm.exact_dedup import exact_duplicates
from assaylake.llm.near_duplicates import byte_triples, fingerprint_links, link_block, near_duplicate_groups, simhash

SPACE = "[\x20\x09-\x0d]+"


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1_000 + i, 1_001 + i) for i in range(80)] + [(2_000, 2_001 + i) for i in range(200)]
    frame = spark.createDataFrame([*edges, (5, None), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == components(linked, edges)
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_every_four_positions_hold_a_triple():
    triples = [set(t) for t in byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.text(st.sampled_from("aBé \n\x0b ") , max_size=60), st.integers(1, 5))
def test_simhash_counts_every_shingle(text, size):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text, size) == want


def test_simhash_of_a_long_text_is_that_of_its_chunks(monkeypatch):
    text = " ".join(str(i * 7919 % 1_013) for i in range(5_000))
    whole = simhash(text)
    monkeypatch.setattr("assaylake.llm.near_duplicates._CHUNK", 100)
    assert simhash(text) == whole


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    """Dense groups, lone pairs at every distance, and lists longer than a block."""
    rng = random.Random(5)
    flip = lambda bits, n: bits ^ sum(1 << i for i in rng.sample(range(64), n))
    prints = {rng.getrandbits(64) for _ in range(200)}
    prints |= {flip(p, n) for p in list(prints)[:100] for n in range(1, 7)}
    centre = rng.getrandbits(64)
    prints |= {flip(centre, rng.randrange(1, 5)) for _ in range(300)} | {0, (1 << 64) - 1}
    values = np.array(sorted(prints), dtype=np.uint64)
    close = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ a) <= 4]]
    want = components([int(v) for v in values], [(int(a), int(b)) for a, b in close])
    for block in (1 << 15, 16):
        monkeypatch.setattr("assaylake.llm.near_duplicates.BLOCK", block)
        frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
        found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprint_links(frame).collect()]
        assert components(want, found) == want
        assert all(bin(a ^ b).count("1") <= 4 for a, b in found)
        assert len(found) < len(close) * 20


def test_a_block_hands_on_a_forest():
    bits = np.arange(16, dtype=np.uint64)
    assert len(link_block(bits, 4)) == 15


def test_near_duplicate_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(4, base), (2, base + " tail"), (9, base.upper()), (7, None), (3, "  "), (8, "lone words here"), (8, "lone words here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id, r.fingerprint) for r in near_duplicate_groups(docs).collect())
    assert [g[:2] for g in got] == [(2, 2), (3, 3), (4, 2), (7, 3), (8, 8), (8, 8), (9, 2)]
    assert got[1][2] == got[3][2] == "0" * 16
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_exact_duplicates(spark):
    rows = [(5, "a b"), (1, "ab"), (2, " a b"), (3, "a b"), (4, None), (6, "\n\t"), (7, "x"), (7, "x"), (None, "ab"), (None, "q")]
    rows += [(100 + i, "copied text") for i in range(300)]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, kept boolean")
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((i is None, -len(t or ""), i or 0, i))
    want = []
    for content, members in groups.items():
        keep, sha = min(members)[3], hashlib.sha256(content.encode()).hexdigest()
        want += [(i, keep, len(members), i == keep, sha) for *_, i in members]
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0
