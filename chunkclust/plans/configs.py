"""Validation of requested clustering runs.

Each ``run_configs`` row gets ``valid`` and the first failing check as
``reason``; ``large_k`` defaults to ``3 * k``.  Only valid runs are ever
started by the fitting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.functions.vectors import all_finite
from chunkclust.sources.tables import Tables

RUN_COLUMNS = ["run_id", "valid", "reason", "k", "large_k"]


def _start_ok(start_centroids: DataFrame, run_configs: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Per run: true when the given start holds exactly cluster ids 0..k-1 of finite, dims-long coords."""
    rc = run_configs.select("run_id", "set_id", "k").join(point_sets.select("set_id", "dims"), "set_id")
    s = start_centroids.dropDuplicates(["run_id", "cluster_id"]).join(rc, "run_id")
    good_row = (F.size("coords") == F.col("dims")) & all_finite("coords")
    agg = s.groupBy("run_id", "k").agg(
        F.count(F.lit(1)).alias("n"), F.min("cluster_id").alias("lo"), F.max("cluster_id").alias("hi"),
        F.min(F.when(good_row, 1).otherwise(0)).alias("rows_ok"))
    ok = ((F.col("n") == F.col("k")) & (F.col("lo") == 0) & (F.col("hi") == F.col("k") - 1)
          & (F.col("rows_ok") == 1))
    return agg.select("run_id", ok.alias("start_ok"))


def checked_runs(run_configs: DataFrame, point_sets: DataFrame, start_centroids: DataFrame) -> DataFrame:
    """All run_configs columns plus dims, valid, reason and resolved large_k."""
    sets = point_sets.select("set_id", F.col("dims"), F.lit(True).alias("_known"))
    r = (run_configs.join(sets, "set_id", "left")
         .join(_start_ok(start_centroids, run_configs, point_sets), "run_id", "left"))
    c = F.col
    reason = (F.when(c("_known").isNull(), "unknown_set")
              .when(~c("algo").isin("chunked", "kmeans"), "bad_algo")
              .when(c("k").isNull() | (c("k") < 1), "bad_k")
              .when(c("large_k").isNotNull() & (c("large_k") < 1), "bad_large_k")
              .when(c("max_iter").isNull() | (c("max_iter") < 1), "bad_max_iter")
              .when(c("init").isNull() | ~c("init").isin("random", "farthest", "given"), "bad_init")
              .when(c("n_init").isNull() | (c("n_init") < 1), "bad_n_init")
              .when(c("alpha").isNull() | (c("alpha") <= 0), "bad_alpha")
              .when(c("sample_ratio").isNull() | (c("sample_ratio") <= 0) | (c("sample_ratio") > 1),
                    "bad_sample_ratio")
              .when((c("algo") == "chunked")
                    & (c("start_mode").isNull() | ~c("start_mode").isin("complement", "outliers")),
                    "bad_start_mode")
              .when(c("very_few").isNull() | (c("very_few") < 0), "bad_very_few")
              .when((c("init") == "given") & ~F.coalesce(c("start_ok"), F.lit(False)), "bad_start"))
    return (r.withColumn("reason", reason)
            .withColumn("valid", c("reason").isNull())
            .withColumn("large_k", F.coalesce(c("large_k"), 3 * c("k")).cast("int"))
            .withColumn("k", c("k").cast("int"))
            .drop("_known", "start_ok"))


def validate_run_configs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checked_runs(t.run_configs, t.point_sets, t.start_centroids).select(*RUN_COLUMNS)


# Reference SQL (DuckDB) for run validation.
VALIDATE_RUN_CONFIGS_SQL = """
WITH sc AS (
  SELECT DISTINCT ON (run_id, cluster_id) * FROM start_centroids
), st AS (
  SELECT sc.run_id,
         count(*) = any_value(r.k) AND min(sc.cluster_id) = 0 AND max(sc.cluster_id) = any_value(r.k) - 1
         AND bool_and(len(sc.coords) = s.dims
                      AND len(list_filter(sc.coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0) AS start_ok
  FROM sc JOIN run_configs r USING (run_id) JOIN point_sets s ON s.set_id = r.set_id
  GROUP BY sc.run_id
), r AS (
  SELECT r.*, s.set_id IS NOT NULL AS known, st.start_ok
  FROM run_configs r LEFT JOIN point_sets s USING (set_id) LEFT JOIN st USING (run_id)
)
SELECT run_id, reason IS NULL AS valid, reason, k::INTEGER AS k,
       coalesce(large_k, 3 * k)::INTEGER AS large_k
FROM (SELECT *, CASE
  WHEN NOT known THEN 'unknown_set'
  WHEN algo IS NULL OR algo NOT IN ('chunked', 'kmeans') THEN 'bad_algo'
  WHEN k IS NULL OR k < 1 THEN 'bad_k'
  WHEN large_k IS NOT NULL AND large_k < 1 THEN 'bad_large_k'
  WHEN max_iter IS NULL OR max_iter < 1 THEN 'bad_max_iter'
  WHEN init IS NULL OR init NOT IN ('random', 'farthest', 'given') THEN 'bad_init'
  WHEN n_init IS NULL OR n_init < 1 THEN 'bad_n_init'
  WHEN alpha IS NULL OR alpha <= 0 THEN 'bad_alpha'
  WHEN sample_ratio IS NULL OR sample_ratio <= 0 OR sample_ratio > 1 THEN 'bad_sample_ratio'
  WHEN algo = 'chunked' AND (start_mode IS NULL OR start_mode NOT IN ('complement', 'outliers')) THEN 'bad_start_mode'
  WHEN very_few IS NULL OR very_few < 0 THEN 'bad_very_few'
  WHEN init = 'given' AND NOT coalesce(start_ok, false) THEN 'bad_start'
END AS reason FROM r)
"""
