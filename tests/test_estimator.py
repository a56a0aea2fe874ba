"""k-means on any table, silhouettes and customer segments, on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkclust.estimator import KMeans, KMeansModel
from chunkclust.plans import segments
from chunkclust.plans.silhouette import silhouettes


def test_fit_label_and_store(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(float(c * 10 + v), float(1e6 * (c % 2) + 1e4 * w), "x") for c in range(3) for v, w in rng.normal(0, 1, (50, 2))]
    df = spark.createDataFrame(rows + [(None, 1.0, "null"), (float("nan"), 1.0, "null")], "`a b` double, money double, dist string")
    model = KMeans(["a b", "money"], k=3, init="farthest", standardize=True).fit(df)
    got = model.label(df, "segment", "away").toPandas()
    assert got[got["dist"] == "null"].segment.isna().all()
    assert got.segment[:150].groupby(np.repeat(range(3), 50)).nunique().tolist() == [1, 1, 1] and got.segment.nunique() == 3
    model.save(str(tmp_path / "model"))
    assert KMeansModel.load(spark, str(tmp_path / "model")) == model
    shuffled = KMeans(["a b", "money"], k=3, init="farthest", standardize=True).fit(df.orderBy(F.desc("money")).repartition(3))
    assert np.allclose(shuffled.centroids, model.centroids)


def test_fit_of_an_empty_table(spark):
    df = spark.createDataFrame([], "x double")
    model = KMeans(["x"], k=2, standardize=True).fit(df)
    assert model.centroids == [] and model.label(df).collect() == []


def test_feature_without_spread_plays_no_part(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0)], "x double, same double")
    model = KMeans(["x", "same"], k=2, standardize=True).fit(df)
    assert model.sds[1] == 0.0 and sorted(c[1] for c in model.centroids) == [0.0, 0.0]


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate((rng.normal(0, 1, (12, 2)), rng.normal(4, 1, (9, 2)), [[9.0, 9.0]], [[3.0, 3.0]] * 4, [[50.0, 0.0]]))
    label = np.repeat([0, 1, 2, 3, -1], [12, 9, 1, 4, 1])
    rows = [(1, i, c.tolist(), int(j)) for i, (c, j) in enumerate(zip(x, label))] + [(2, 1, [1.0], 0), (2, 2, [2.0], 0)]
    got = {(r.run_id, r.point_id): r for r in silhouettes(spark.createDataFrame(rows, "run_id long, point_id long, coords array<double>, label int")).collect()}
    d = ((x[:, None] - x) ** 2).sum(axis=2)
    for i in np.flatnonzero(label >= 0):
        means = {j: d[i, label == j].mean() for j in range(4) if j != label[i]}
        b, near = min((m, j) for j, m in means.items())
        n = (label == label[i]).sum()
        a = d[i, label == label[i]].sum() / max(n - 1, 1)
        assert got[1, i].next_label == near
        assert got[1, i].silhouette == pytest.approx(0 if n == 1 else (b - a) / max(a, b), abs=1e-9)
    assert len(got) == 28 and got[2, 1].silhouette is None and got[2, 1].next_label is None


def test_customer_segments_and_moves(spark, tmp_path):
    day = dt.date(2025, 12, 31)
    rows = [(c, day - dt.timedelta(days=400 + 10 * i + c), 100.0 * (c % 3 + 1)) for c in range(30) for i in range(c % 3 * 5 + 1)]
    rows += [(c, day - dt.timedelta(days=c), 100.0) for c in range(20, 40)]
    rows += [(None, day, 5.0), (1, None, 5.0), (2, day, float("nan")), (3, day, None)]
    spark.createDataFrame(rows, "o_custkey long, o_orderdate date, o_totalprice double").write.parquet(str(tmp_path / "orders.parquet"))
    found = segments.customer_segments(spark, str(tmp_path)).toPandas().set_index("custkey")
    assert len(found) == 40 and found.n_orders.sum() == len(rows) - 4 and set(found.segment) == {0, 1, 2}
    # The latest kept order is of day 20 before the end.
    assert found.days_since_last[25] == 5 and found.total_spent[39] == 100.0
    moves = segments.customer_segment_moves(spark, str(tmp_path)).toPandas().set_index("custkey")
    assert moves.segment_after[:20].isna().all() and moves.segment_before[30:].isna().all()
    assert moves.segment_after[30:].notna().all() and (moves.orders_after[:20] == 0).all()
