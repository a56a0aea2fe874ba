"""Labels of points for many runs, by one pass over the points."""

import os

import numpy as np

from chunkclust.operators.assign import place
from chunkclust.plans import chunked_queries


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_points_meet_every_fit_of_their_group(spark):
    pts = spark.createDataFrame([(1, 1, [0.0, 0.0]), (1, 2, [4.0, 3.0]), (2, 3, [1.0, 1.0]), (3, 4, [1.0, 1.0])], "gid long, point_id long, coords array<double>")
    ends = np.array([[0.0, 0.0], [4.0, 3.0], [4.0, 3.0]])
    fits = {1: [(10, np.array([0, 2, 5]), ends), (11, np.array([7]), ends[:1])], 2: [(12, np.zeros(0, int), np.zeros((0, 2)))]}
    got = sorted((r.point_id, r.fit, r.cluster_id, r.dist) for r in place(pts, "gid", fits).collect())
    assert got == [(1, 10, 0, 0.0), (1, 11, 7, 0.0), (2, 10, 2, 0.0), (2, 11, 7, 5.0), (3, 12, None, None)]


def test_agreement_of_labelings_needs_no_join_of_points(spark, data_root, monkeypatch):
    seen = []
    real = chunked_queries.nmi_from_pairs
    monkeypatch.setattr(chunked_queries, "nmi_from_pairs", lambda pairs, *a: seen.append(pairs) or real(pairs, *a))
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.chunked_run_id, r.kmeans_run_id): r.n_points for r in chunked_queries.chunked_kmeans_agreement(spark, folder).collect()}
    a = chunked_queries.all_labels(spark, folder).select("run_id", "point_id")
    runs = chunked_queries.valid_runs(spark, folder).select("run_id", "set_id", "algo")
    a = a.join(runs, "run_id")
    both = a.where("algo = 'chunked'").alias("c").join(a.where("algo = 'kmeans'").alias("k"), ["set_id", "point_id"])
    want = {(r[0], r[1]): r[2] for r in both.groupBy("c.run_id", "k.run_id").count().collect()}
    assert got == want and got
    # The chunked labels alone take as many joins.
    assert _plan(seen[0]).count("Join ") == _plan(chunked_queries._labels(spark, folder)).count("Join ")
