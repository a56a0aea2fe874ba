"""Clusters of equal values have no spread, and no run loses points in its last fold."""

import os

from pyspark.sql import functions as F

from chunkclust.functions.vectors import mahalanobis
from chunkclust.operators.summary import summarize, with_stats
from chunkclust.plans import chunked_queries as cq


def test_equal_values_have_spread_zero(spark):
    rows = [(i, [v]) for i, v in enumerate((6.99, 2.87, 0.24, 0.1)) for _ in range(3)]
    df = with_stats(summarize(spark.createDataFrame(rows, "k int, coords array<double>"), ["k"]))
    far = F.array(F.lit(1000.0))
    assert [(r.sd, r.md) for r in df.select("sd", mahalanobis(far, "centroid", "sd").alias("md")).collect()] == [([0.0], 0.0)] * 4


def test_every_accepted_point_is_counted_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    res = cq.fitted_chunked(spark, folder)
    log = res.log().toPandas()
    last = log.sort_values("round_id").groupby("run_id").tail(1)
    labels = cq.chunked_labels(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("label").isNull().cast("int")).alias("unlabelled")).toPandas().set_index("run_id")
    ds = res.final_ds().groupBy("run_id").agg(F.sum("n").alias("n")).toPandas().set_index("run_id").n
    assert int(labels.unlabelled.sum()) == 0
    retained = last.set_index("run_id").nof_point_retained
    for run, n in labels.n.items():
        assert ds.get(run, 0) + retained.get(run, 0) == n, run
