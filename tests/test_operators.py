"""Operators on small hand-built inputs: summaries, distances, merges, samples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkclust.functions.vectors import mahalanobis
from chunkclust.operators.merge import cs_into_ds, cs_into_ds_sequential, cs_merge, cs_pairs, rs_into_ds
from chunkclust.operators.sample import smallest_by_hash
from chunkclust.operators.model import Summary
from chunkclust.operators.summary import SUMMARY_TYPES, merge_summaries, summarize, with_stats

SUM = f"run_id long, cluster_id int, {SUMMARY_TYPES}"


def test_summary_is_additive_and_clamped(spark):
    rows = [(1, 0, [0.1, 1.0]), (1, 0, [0.1, 2.0]), (1, 0, [0.1, 3.0]), (1, 1, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "run_id long, cluster_id int, coords array<double>")
    s = {r.cluster_id: r for r in with_stats(summarize(df, ["run_id", "cluster_id"])).collect()}
    assert s[0].n == 3 and s[0].sum == pytest.approx([0.3, 6.0])
    assert s[0].sumsq == pytest.approx([0.03, 14.0])
    # three equal values: variance rounds below zero without the clamp; sd must be exactly 0
    assert s[0].sd[0] == 0.0 and not math.isnan(s[0].sd[0])
    assert s[1].sd == [0.0, 0.0]
    halves = summarize(df.where("coords[1] < 2.5"), ["run_id", "cluster_id"]).unionByName(
        summarize(df.where("coords[1] >= 2.5"), ["run_id", "cluster_id"]))
    m = {r.cluster_id: r for r in merge_summaries(halves, ["run_id", "cluster_id"]).collect()}
    assert m[0].n == 3 and m[0].sum == pytest.approx(s[0].sum) and m[0].sumsq == pytest.approx(s[0].sumsq)


def test_mahalanobis_ignores_zero_sd_dimensions(spark):
    df = spark.createDataFrame([([1.0, 7.0], [1.0, 5.0], [0.0, 2.0])], "p array<double>, c array<double>, s array<double>")
    assert df.select(mahalanobis("p", "c", "s")).first()[0] == pytest.approx(1.0)


def test_spread_of_values_far_from_zero(spark):
    """Times in seconds, 200 apart: the difference of mean square and squared mean would lose the spread."""
    values = [1.7e9, 1.7e9 + 200, 1.7e9 + 200, 1.7e9]
    df = spark.createDataFrame([(i % 2, [v, 1.7e9 + 0.1]) for i, v in enumerate(values)], "part int, coords array<double>")
    parts = summarize(df, ["part"])
    whole = with_stats(merge_summaries(parts.withColumn("one", F.lit(1)), ["one"])).first()
    assert whole.sd == pytest.approx([100.0, 0.0], abs=1e-6) and whole.sd[1] == 0.0
    a, b = (Summary.of(r) for r in parts.collect())
    assert (a + b).sd.tolist() == pytest.approx(whole.sd) and (a + b).centroid[1] == 1.7e9 + 0.1


def _cs(spark, rows):
    return spark.createDataFrame(rows, SUM)


def _summ(pts):
    a = np.asarray(pts, dtype=float)
    return [len(a), *(v.tolist() for v in (a.sum(axis=0), (a * a).sum(axis=0), a.var(axis=0) * len(a), a.min(axis=0), a.max(axis=0)))]


def test_cs_merge_takes_closest_pair_first(spark):
    # A-B near, B-C nearer, A-C far: B and C merge, A stays alone.
    a = _summ([[0.0, 0.0], [0.2, 0.1], [0.1, 0.3], [0.3, 0.2]])
    b = _summ([[1.0, 0.0], [1.2, 0.1], [1.1, 0.3], [1.3, 0.2]])
    c = _summ([[1.5, 0.0], [1.7, 0.1], [1.6, 0.3], [1.8, 0.2]])
    cs = _cs(spark, [(1, 0, *a), (1, 1, *b), (1, 2, *c)])
    thr = spark.createDataFrame([(1, 100.0)], "run_id long, thr double")
    pairs = {(r.cs_a, r.cs_b) for r in cs_pairs(cs, thr).collect()}
    assert pairs == {(0, 1), (1, 2), (0, 2)}
    out = {tuple(r.members): r.n for r in cs_merge(cs, thr).collect()}
    assert out == {(1, 2): 8, (0,): 4}


def test_cs_pairs_are_strictly_below_the_gate(spark):
    a = _summ([[0.0], [2.0]])
    b = _summ([[4.0], [6.0]])
    cs = _cs(spark, [(1, 0, *a), (1, 1, *b)])
    # centroids 1 and 5, sd 1 each: nearness (4 + 4) / 2 = 4
    assert cs_pairs(cs, spark.createDataFrame([(1, 4.0)], "run_id long, thr double")).count() == 0
    assert cs_pairs(cs, spark.createDataFrame([(1, 4.0001)], "run_id long, thr double")).count() == 1


def test_folds_into_nearest_discard_cluster(spark):
    ds = _cs(spark, [(1, 0, *_summ([[0.0], [0.0]])), (1, 1, *_summ([[10.0], [10.0]]))])
    cs = _cs(spark, [(1, 0, *_summ([[4.0], [6.0]])), (1, 1, *_summ([[9.0], [9.0]]))])
    frozen = {r.cluster_id: (r.n, r.n_cs) for r in cs_into_ds(ds, cs).collect()}
    # cs 0 has centroid 5: equidistant, tie to the lower id
    assert frozen == {0: (4, 1), 1: (4, 1)}
    seq = {r.cluster_id: (r.n, r.n_cs) for r in cs_into_ds_sequential(ds, cs).collect()}
    assert sum(n for n, _ in seq.values()) == 8
    rs = spark.createDataFrame([(1, 7, [2.0]), (1, 8, [12.0])], "run_id long, point_id long, coords array<double>")
    r = {x.cluster_id: (x.n, x.n_rs) for x in rs_into_ds(ds, rs).collect()}
    assert r == {0: (3, 1), 1: (3, 1)}


def test_exact_sample_sizes_and_determinism(spark):
    n = 5000
    rows = [(k % 3, i, [float(i)]) for i, k in enumerate(range(n))]
    df = (spark.createDataFrame(rows, "run_id long, point_id long, coords array<double>")
          .withColumn("h", F.xxhash64(F.lit(7), "run_id", "point_id")))
    sizes = {0: 1000, 1: 0, 2: 5000}
    s1 = smallest_by_hash(spark, df, "run_id", sizes)
    got = {r.run_id: r.c for r in s1.groupBy("run_id").agg(F.count("*").alias("c")).collect()}
    assert got == {0: 1000, 2: n // 3}
    brute = df.where("run_id = 0").orderBy("h", "point_id").limit(1000).select("point_id").collect()
    assert {r.point_id for r in brute} == {r.point_id for r in s1.where("run_id = 0").collect()}
    s2 = smallest_by_hash(spark, df.repartition(7), "run_id", sizes)
    assert sorted(r.point_id for r in s2.collect()) == sorted(r.point_id for r in s1.collect())


def test_unchecked_null_settings_take_defaults(spark):
    from chunkclust.plans.common import resolve_run_defaults
    runs = spark.createDataFrame([(1, None, None, None), (2, 9, True, False)],
                                 "run_id long, seed long, merge_cs boolean, label_retained boolean")
    got = {r.run_id: (r.seed, r.merge_cs, r.label_retained) for r in resolve_run_defaults(runs).collect()}
    assert got == {1: (0, False, True), 2: (9, True, False)}
