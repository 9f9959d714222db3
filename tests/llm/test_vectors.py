"""Clustering and neighbour search on small made-up vectors, against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.llm import centroid_clusters, neighbour_graph
from assaylake.llm.centroid_clusters import cluster_vectors, loosening, squared_distances
from assaylake.llm.neighbour_graph import nearest_vectors, pack, unpack

SCHEMA = "vec_id long, embedding array<double>, cluster string, score string, node long"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", 1) for i, v in rows], SCHEMA)


def odd_rows(dims):
    """Rows that no vector search or clustering can use."""
    plain = [0.5] * (dims - 1)
    return [(900, None), (901, []), (902, [*plain, None]), (903, [*plain, float("nan")]), (904, [*plain, float("-inf")]), (905, plain)]


def clustered(rows, clusters, rounds, scale=64):
    """The clustering as its docstring states it, every distance computed."""
    ids, x = [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * scale).astype(int)
    first = sorted(range(len(ids)), key=lambda k: (hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest(), list(x[k])))
    centroids = x[first[:clusters]]
    nearest = lambda: ((x[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        centroids = np.array([x[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    own, distance = nearest().argmin(1), nearest().min(1)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, k, d, distance[own == k].sum(), distance.sum(), sha[k]) for i, k, d in zip(ids, own, distance)]


@pytest.mark.parametrize("spread", [0.05, 0.5])
def test_clusters_equal_those_of_full_scans(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + spread * rng.normal(size=6)).tolist()) for i in range(400)]
    rows += [(1_000 + i, [0.25] * 6) for i in range(200)] + [rows[0]]
    got = cluster_vectors(frame(spark, rows + odd_rows(6)), clusters=7, rounds=3, dims=6).collect()
    assert sorted(map(tuple, got)) == sorted(clustered(rows, 7, 3))


def test_bounds_spare_distances_and_never_fail():
    rng = np.random.default_rng(5)
    before = rng.normal(size=(6, 4)) * 3
    after = before + rng.normal(size=(6, 4)) * 0.4
    radius = rng.uniform(0.1, 2, 6)
    loosened = loosening(before, after, radius)
    drift = np.linalg.norm(after - before, axis=1)
    assert (loosened <= drift.max() + 1e-12).all() and loosened.sum() < 0.95 * 6 * drift.max()
    for own in range(6):
        x = rng.normal(size=(20_000, 4))
        x = before[own] + x / np.linalg.norm(x, axis=1)[:, None] * radius[own] * rng.uniform(0, 1, (20_000, 1))
        to = lambda places: np.delete(np.linalg.norm(x[:, None] - places, axis=2), own, axis=1)
        assert (to(before) - to(after)).max() <= loosened[own] + 1e-9


def test_large_components_keep_exact_distances():
    x = np.array([[1 << 25, -(1 << 25), 3], [0, 1, 2]])
    assert squared_distances(x, x[:1]).tolist() == [[0], [(1 << 50) + ((1 << 25) + 1) ** 2 + 1]]


def test_few_or_no_vectors_to_cluster(spark):
    got = cluster_vectors(frame(spark, [(1, [0.5, 0.5]), (None, [0.1, 0.0])]), clusters=4, dims=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == [(0, 1, 0), (1, 0, 0)]
    assert cluster_vectors(frame(spark, odd_rows(2)), dims=2).collect() == []
    assert centroid_clusters.cluster_vectors(frame(spark, []), dims=2).count() == 0


def test_packed_vectors_keep_their_products():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(50, 20)) * rng.uniform(0.01, 1, (50, 1))
    longest = np.linalg.norm(x, axis=1).max()
    back = unpack(pack(x, longest))
    assert np.allclose(np.linalg.norm(back, axis=1), 1, atol=0.02)
    assert np.allclose(back[:, :-1] * longest, x, atol=longest / 100)


def brute_force(rows, every, keep):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = {}
    for q in np.flatnonzero(ids % every == 0):
        scores = x @ x[q]
        order = [k for k in np.lexsort((ids, -scores.round(12))) if k != q][:keep]
        want[int(ids[q])] = [(int(ids[k]), scores[k]) for k in order]
    return want


def answers(found):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_neighbours_among_many_blocks(spark, monkeypatch):
    """Blocks smaller than the table, so that links must come from the descent."""
    monkeypatch.setattr(neighbour_graph, "ORDER_ROWS", 64)
    monkeypatch.setattr(neighbour_graph, "BLOCK_NODES", 300)
    monkeypatch.setattr(neighbour_graph, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=12) * rng.uniform(0.5, 1)).tolist()) for i in range(1_200)]
    got, want = answers(nearest_vectors(frame(spark, rows), F.col("vec_id") % 20 == 0, keep=10)), brute_force(rows, 20, 10)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert sum(hits) >= 0.95 * 10 * len(want)
    scores = dict(rows)
    assert all(np.isclose(s, np.dot(scores[q], scores[i]), rtol=1e-12) for q in got for i, s in got[q])


def test_neighbours_with_equal_vectors_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(60)] + [(100 + i, [1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(40)]
    odd = [*odd_rows(5), (906, [0.0] * 5), (None, [1.0] * 5), rows[3]]
    got = answers(nearest_vectors(frame(spark, rows + odd), F.col("vec_id") % 20 == 0, keep=6))
    want = brute_force(rows, 20, 6)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    for few in ([], rows[:1]):
        assert nearest_vectors(frame(spark, few), F.col("vec_id") % 20 == 0).collect() == []
