"""Whitening and clustering against direct computations on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from tabstudy.llm.centroids import cluster_vectors
from tabstudy.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, vectors, extra=()):
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def _odd(size):
    """Rows that no fit can use."""
    return [(900, None, 0), (901, [], 0), (902, [1.0, None] + [0.0] * (size - 2), 0), (903, [math.nan] * size, 0),
            (904, [math.inf] + [0.0] * (size - 1), 0), (905, [1.0] * (size + 1), None)]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    vectors[7] = vectors[8]
    rows = whiten(_table(spark, vectors, _odd(12)).repartition(5), 8, scale=1024, shift=100_000).collect()
    x = np.floor(vectors.astype(np.float64) * 1024) + 100_000
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    assert len(rows) == 300 * 8 and {r.n for r in rows} == {300}
    got = np.zeros((300, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = (x - x.mean(axis=0)) @ axes[:, :8] / np.sqrt(variance[:8])
    signs = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got * signs, want, atol=1e-7)
    whole = x.astype(np.int64).astype(object)
    for r in rows[:40]:
        assert int(r.deviation) == sum((300 * v - t) ** 2 for v, t in zip(whole[r.vec_id], whole.sum(axis=0)))


def test_whitening_is_exact_for_large_numbers(spark):
    """Components of about a hundred thousand: squares of their sums need more than 53 bits."""
    vectors = [[100_000.0, 1.0], [-100_000.0, 2.0], [99_999.0, 3.0]]
    rows = whiten(_table(spark, vectors), 2).collect()
    x = [[int(c * 1024) for c in v] for v in vectors]
    totals = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {
        i: sum((3 * c - t) ** 2 for c, t in zip(v, totals)) for i, v in enumerate(x)}
    assert max(r.identity_error for r in rows) < 1e-6


def test_whitening_without_variance(spark):
    assert whiten(_table(spark, [])).count() == 0
    assert whiten(_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(_table(spark, [], _odd(4)[:4])).count() == 0
    flat = whiten(_table(spark, [[1.0, 2.0], [2.0, 2.0]])).collect()  # one direction only
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in flat] == [(1, 1.0, 1.0)] * 2


def _plain_clusters(points, clusters, rounds, seed):
    """The same rounds with all distances."""
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for k in range(len(centres)):
            members = [points[i] for i in points if own[i] == k]
            if members:
                centres[k] = [sum(c) // len(members) for c in zip(*members)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centres


@pytest.mark.parametrize("spread, clusters, rounds", [(0.2, 8, 10), (0.02, 5, 3), (0.003, 3, 6)])
def test_clusters_match_all_distances(spark, spread, clusters, rounds):
    """The last case has few different values, so many distances tie."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, spread, size=(400, 6)).astype(np.float32)
    vectors[:40] = vectors[40]
    rows = cluster_vectors(_table(spark, vectors, _odd(6)).repartition(7), clusters, rounds, size=6).collect()
    points = {i: [math.floor(1024 * float(c)) for c in v] for i, v in enumerate(vectors)}
    own, centres = _plain_clusters(points, clusters, rounds, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == own
    total = sum(d for _, d in own.values())
    for r in rows:
        assert r.inertia == total and r.cluster_inertia == sum(d for c, d in own.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    assert cluster_vectors(_table(spark, []), size=2).count() == 0
    rows = cluster_vectors(_table(spark, [[0.0, 0.0], [1.0, 1.0]], [(None, [1.0, 1.0], 0)]), size=2).collect()
    assert sorted((r.vec_id is None, r.distance) for r in rows) == [(False, 0), (False, 0), (True, 0)]


def test_later_rounds_look_at_few_vectors():
    """Two distant groups: once the centroids rest, no gap is used up."""
    import pyarrow as pa

    from tabstudy.llm.centroids import Chunk
    points = np.concatenate([np.arange(100)[:, None] + [0, 0], np.arange(100)[:, None] + [100_000, 0]])
    chunk = Chunk(pa.array(range(200)), points, 2)
    chunk.move(np.array([[0, 0], [100_000, 0]]), np.zeros(2))
    assert chunk.rescanned == 200
    chunk = Chunk.of(chunk.row())
    chunk.move(np.array([[49, 49], [100_049, 49]]), np.full(2, 140.0))
    assert chunk.rescanned == 0 and chunk.sums[:, -1].tolist() == [100, 100]
