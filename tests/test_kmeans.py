"""The multi-fit k-means engine on planted points, against a brute-force Lloyd loop."""

import numpy as np
import pytest

from chunkclust.operators.kmeans import KMeansSpec, fit_kmeans

SCHEMA = "gid long, point_id long, coords array<double>"


def _blobs(seed=0, per=40, centers=((0, 0), (10, 0), (0, 10)), gid=1):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    pid = 0
    for c, ctr in enumerate(centers):
        for _ in range(per):
            rows.append((gid, pid, [float(x) for x in rng.normal(ctr, 0.5)]))
            truth[pid] = c
            pid += 1
    return rows, truth


def _brute_lloyd(x, cents, max_iter):
    cents = np.array(cents, dtype=float)
    for _ in range(max_iter):
        d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
        lab = d.argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) for j in range(len(cents))])
        if np.array_equal(new, cents):
            break
        cents = new
    return cents


@pytest.mark.parametrize("init", ["random", "farthest"])
def test_planted_blobs_are_recovered(spark, init):
    rows, truth = _blobs()
    pts = spark.createDataFrame(rows, SCHEMA)
    fit = fit_kmeans(spark, pts, [KMeansSpec(1, 3, 20, init, 3, 42)])
    lab = {r.point_id: r.cluster_id for r in fit.assign(pts).collect()}
    pairs = {(truth[p], lab[p]) for p in lab}
    assert len(pairs) == 3 and len({b for _, b in pairs}) == 3
    r = fit.restarts
    assert r.chosen.sum() == 1 and r[r.chosen].inertia.iloc[0] == r.inertia.min()


def test_given_start_matches_brute_force_lloyd(spark):
    rows, _ = _blobs(seed=3)
    x = np.array([c for _, _, c in rows])
    start = [[1.0, 1.0], [8.0, 1.0], [1.0, 8.0]]
    pts = spark.createDataFrame(rows, SCHEMA)
    fit = fit_kmeans(spark, pts, [KMeansSpec(1, 3, 30, "given", 1, 0)], {1: start})
    want = _brute_lloyd(x, start, 30)
    got = np.array([c for c in fit.centroids.sort_values("cluster_id").coords])
    assert np.allclose(got, want)
    assert bool(fit.restarts.converged.iloc[0])
    assert int(fit.centroids.n_points.sum()) == len(rows)


def test_exact_stop_on_first_iteration_when_already_at_means(spark):
    rows = [(1, 0, [0.0]), (1, 1, [2.0]), (1, 2, [10.0]), (1, 3, [12.0])]
    pts = spark.createDataFrame(rows, SCHEMA)
    fit = fit_kmeans(spark, pts, [KMeansSpec(1, 2, 10, "given", 1, 0)], {1: [[1.0], [11.0]]})
    assert int(fit.restarts.iterations.iloc[0]) == 1
    assert bool(fit.restarts.converged.iloc[0])


def test_empty_cluster_is_reseeded_and_k_eff_caps_k(spark):
    rows = [(1, i, [float(i % 4)]) for i in range(20)] + [(2, 0, [1.0]), (2, 1, [1.0]), (2, 2, [3.0])]
    pts = spark.createDataFrame(rows, SCHEMA)
    fit = fit_kmeans(spark, pts, [KMeansSpec(1, 3, 10, "given", 1, 5), KMeansSpec(2, 5, 10, "random", 1, 5)],
                     {1: [[0.0], [1.0], [500.0]]})
    assert len(fit.reseeds[fit.reseeds.gid == 1]) >= 1
    c1 = fit.centroids[fit.centroids.gid == 1]
    assert (c1.n_points > 0).all() and len(c1) == 3
    assert fit.k_eff[2] == 2
    assert sorted(c[0] for c in fit.centroids[fit.centroids.gid == 2].coords) == [1.0, 3.0]


def test_farthest_seeding_on_a_line(spark):
    rows = [(1, i, [v]) for i, v in enumerate([0.0, 3.0, 7.0, 10.0])]
    pts = spark.createDataFrame(rows, SCHEMA)
    fit = fit_kmeans(spark, pts, [KMeansSpec(1, 3, 1, "farthest", 1, 11)])
    seeds = fit.seeds.sort_values("cluster_id")
    assert len(seeds) == 3 and len({s[0] for s in seeds.coords}) == 3


def test_fits_are_independent_of_each_other(spark):
    a, _ = _blobs(seed=1, gid=1)
    b, _ = _blobs(seed=2, gid=2, centers=((5, 5), (-5, -5)))
    alone = fit_kmeans(spark, spark.createDataFrame(a, SCHEMA), [KMeansSpec(1, 3, 10, "random", 2, 9)])
    both = fit_kmeans(spark, spark.createDataFrame(a + b, SCHEMA),
                      [KMeansSpec(1, 3, 10, "random", 2, 9), KMeansSpec(2, 2, 10, "random", 2, 9)])
    x = np.array(list(alone.centroids.sort_values("cluster_id").coords))
    y = np.array(list(both.centroids[both.centroids.gid == 1].sort_values("cluster_id").coords))
    assert np.allclose(x, y)
