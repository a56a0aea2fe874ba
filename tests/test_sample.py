"""Samples of the first chunk and what they leave."""

from pyspark.sql import functions as F

from chunkclust.operators.sample import mark_smallest, unsampled_values


def test_sample_and_rest_need_no_shuffle_of_points(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("run_id"), F.col("id").alias("point_id"), F.array((F.col("id") % 7).cast("double")).alias("coords"))
    marked = mark_smallest(spark, df.withColumn("h", F.xxhash64("point_id")), "run_id", {0: 400, 1: 5000})
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    got = {(r.run_id, r.sampled): r["count"] for r in marked.groupBy("run_id", "sampled").count().collect()}
    assert got == {(0, True): 400, (0, False): 600, (1, True): 1000, (2, False): 1000}


def test_values_that_no_sampled_point_has(spark):
    rows = [(1, 1, [0.0], True), (1, 2, [0.0], False), (1, 5, [3.0], False), (1, 4, [3.0], False), (2, 6, [0.0], False)]
    marked = spark.createDataFrame(rows, "run_id long, point_id long, coords array<double>, sampled boolean")
    found = unsampled_values(marked)
    assert sorted((r.run_id, r.point_id) for r in found.collect()) == [(1, 4), (2, 6)]
    # One pass over the points, without a join of the sample to them.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
