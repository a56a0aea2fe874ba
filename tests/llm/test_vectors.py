"""Near duplicates and clusters of small vector tables made up for the tests, against brute force."""

from hashlib import sha256

import numpy as np
import pytest

from chunkclust.llm import near_vectors, vector_clusters

SCHEMA = "vec_id long, label string, embedding array<float>, item string, home long"


def noisy(rng, base, size, n):
    return [(base + size * rng.standard_normal(len(base))).tolist() for _ in range(n)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = [(i, "a", v) for i, v in enumerate(noisy(rng, np.zeros(16), 1, 40))]
    # A chain of families of near copies, the ends of which are too far apart to link.
    start, end = rng.standard_normal((2, 16))
    for step in range(12):
        rows += [(100 + 10 * step + i, "a", v) for i, v in enumerate(noisy(rng, start + (end - start) * step / 11, 0.05, 6))]
    rows += [(300 + i, "b", rows[40][2]) for i in range(5)] + [(400, "a", rows[41][2]), (400, "a", rows[41][2])]
    none = [(500, None, rows[0][2]), (501, "a", None), (502, "a", []), (503, "a", [0.0] * 16), (504, "a", [float("nan")] * 16),
            (505, "a", [None, 1.0]), (506, "a", [1.0, float("inf")]), (None, "a", rows[0][2]), (507, "a", rows[0][2][:8])]
    return rows, none


def linked(rows, least):
    x = np.array([r[2] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[1] for r in rows])
    near = (x @ x.T >= least) & (label[:, None] == label)
    root = np.array([r[0] for r in rows])
    for _ in rows:
        root = np.where(near, root, 1 << 40).min(axis=1)
    return [(r[0], int(n) - 1, int(c), r[0] == c) for r, n, c in zip(rows, near.sum(axis=1), root)]


def test_near_duplicates_equal_all_pairs(spark, vectors):
    rows, none = vectors
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + none], SCHEMA)
    # With this many tables, no pair of so small a table is missed.
    got = [tuple(r) for r in near_vectors.near_duplicates(df, tables=16).collect()]
    alone = [(r[0], 0, r[0], True) for r in none]
    assert sorted(got, key=str) == sorted(linked(rows, 0.93) + alone, key=str)


def test_crowded_buckets_are_compared_in_blocks(spark):
    rng = np.random.default_rng(1)
    n = near_vectors.BLOCK + 500
    copies = noisy(rng, rng.standard_normal(8), 0.001, n)
    df = spark.createDataFrame([(i, "a", v) for i, v in enumerate(copies)], "vec_id long, label string, embedding array<double>")
    got = near_vectors.near_duplicates(df).toPandas()
    assert set(got.n_links) == {n - 1} and set(got.component_id) == {0} and got.kept.sum() == 1


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicates(df).collect() == []
    whole = vector_clusters.integer_vectors(df)
    assert vector_clusters.cluster_vectors(whole, vector_clusters.start_vectors(whole)).assigned.collect() == []


def brute_clusters(x, c, rounds):
    for turn in range(rounds + 1):
        d = ((x[:, None] - c) ** 2).sum(axis=2)
        own = d.argmin(axis=1)
        if turn < rounds:
            c = np.array([x[own == j].sum(axis=0) // max(1, (own == j).sum()) if (own == j).any() else c[j] for j in range(len(c))])
    return own, d.min(axis=1), c


def test_clusters_equal_brute_force_and_bounds_save_comparisons(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 4))
    rows = [(i, (centres[i % 6] / 64 + 0.02 * rng.standard_normal(4)).tolist()) for i in range(3000)]
    rows += [(5000, rows[0][1]), (5000, rows[0][1]), (None, rows[1][1])]
    odd = [(6000, None), (6001, [0.5]), (6002, [0.5, None, 0.5, 0.5]), (6003, [float("inf")] * 4), (6004, [1e30] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = vector_clusters.integer_vectors(df, dims=4)
    start = vector_clusters.start_vectors(vectors, k=6)
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    first = sorted((i for i in range(len(rows)) if rows[i][0] is not None), key=lambda i: (sha256(f"1:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    assert start.tolist() == x[first[:6]].tolist()
    found = vector_clusters.cluster_vectors(vectors, start, rounds=6)
    own, d, c = brute_clusters(x, start, 6)
    want = [(rows[i][0], int(own[i]), int(d[i])) for i in range(len(rows))]
    assert sorted(map(tuple, found.assigned.collect()), key=str) == sorted(want, key=str)
    assert found.centroids.tolist() == c.tolist() and sum(found.inertia) == d.sum()
    assert found.compared[0] == len(rows) and found.compared[-1] < len(rows) / 4


def test_ties_go_to_the_smaller_cluster(spark):
    df = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 2, 4, 2])], "vec_id long, embedding array<double>")
    found = vector_clusters.cluster_vectors(vector_clusters.integer_vectors(df, scale=1, dims=1), np.array([[4], [0]]), rounds=0)
    assert sorted(map(tuple, found.assigned.collect())) == [(0, 1, 0), (1, 0, 4), (2, 0, 0), (3, 0, 4)]
