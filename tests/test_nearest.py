"""Nearest centroids, and the blocks that a pass reads."""

import numpy as np

from chunkclust.operators.blocks import PointBlocks, distances, nearest_centroid


def test_nearest_centroid_is_the_first_of_the_least_distances():
    rng = np.random.default_rng(3)
    x, c = rng.integers(-4, 5, (2000, 3)).astype(float), rng.integers(-4, 5, (9, 3)).astype(float)
    own, near = nearest_centroid(x, c)
    d = distances(x, c)
    assert (own == d.argmin(axis=1)).all() and (near == d.min(axis=1)).all()


def test_a_pass_reads_only_blocks_of_the_groups_it_asks_for(spark):
    df = spark.createDataFrame([(g, i, [float(i)]) for g in (1, 2) for i in range(5)], "gid long, point_id long, coords array<double>")
    blocks = PointBlocks(df)
    assert {r.gid for r in blocks._of({2: []}).select("gid").collect()} == {2}
    assert [n.tolist() for n, *_ in blocks.cluster_sums([(2, np.array([[0.0], [4.0]]))])] == [[3, 2]]
    blocks.release()
