"""Shared pieces of the fitting jobs: run tables, point tables and a fit cache.

Fitted models are small (bounded by run settings), so jobs that only read a
model -- labels, reports, exports -- reuse the model fitted earlier in the
same process for the same input files instead of fitting again.  The cache
key includes the sizes and modification times of the input files, so new
deliveries always lead to a new fit.
"""

from __future__ import annotations

import hashlib
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.plans.configs import checked_runs
from chunkclust.session import checkpoint_root, path_exists
from chunkclust.sources.accepted import accepted_points
from chunkclust.sources.tables import SERVICE_TABLES, Tables

_CACHE: dict = {}


def input_fingerprint(spark: SparkSession, folder: str, names=SERVICE_TABLES) -> tuple:
    """(name, total bytes, latest modification time) of each input table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((name, -1, -1))
            continue
        it = fs.listFiles(p, True)
        size, mtime = 0, 0
        while it.hasNext():
            st = it.next()
            size += st.getLen()
            mtime = max(mtime, st.getModificationTime())
        out.append((name, size, mtime))
    return tuple(out)


def results_folder(spark: SparkSession, folder: str, what: str, names=SERVICE_TABLES) -> str:
    """Where a job leaves its files: one place per job and state of its input, so a rerun rewrites them."""
    key = hashlib.sha1(repr((folder, input_fingerprint(spark, folder, names))).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{what}-{key}"


def stored_points(spark: SparkSession, folder: str) -> DataFrame:
    """All accepted points, resolved once per state of the input and kept below the checkpoint folder."""
    out = results_folder(spark, folder, "accepted-points")
    if not path_exists(spark, f"{out}/_SUCCESS"):
        accepted_points(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cached(spark: SparkSession, folder: str, what: str, build: Callable[[], object]):
    """Value of ``build()`` memoised per session, input files and ``what``."""
    key = (spark.sparkContext.applicationId, folder, what, input_fingerprint(spark, folder))
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def valid_runs(spark: SparkSession, folder: str, algo: str | None = None) -> DataFrame:
    """Validated runs (all run_configs columns + dims, large_k resolved), valid ones only."""
    t = Tables(spark, folder)
    r = resolve_run_defaults(checked_runs(t.run_configs, t.point_sets, t.start_centroids).where("valid"))
    return r if algo is None else r.where(F.col("algo") == algo)


def resolve_run_defaults(runs: DataFrame) -> DataFrame:
    """Settings that no check rejects take the algorithm's defaults when null.

    seed 0; merge_cs false (no mini-cluster merging); label_retained true
    (retained outliers are labelled -1).
    """
    return (runs.withColumn("seed", F.coalesce(F.col("seed"), F.lit(0).cast("bigint")))
            .withColumn("merge_cs", F.coalesce(F.col("merge_cs"), F.lit(False)))
            .withColumn("label_retained", F.coalesce(F.col("label_retained"), F.lit(True))))


def given_starts(spark: SparkSession, folder: str, run_ids: list[int]) -> dict:
    """{run_id: [coords of cluster 0..k-1]} from start_centroids (small table)."""
    if not run_ids:
        return {}
    sc = (Tables(spark, folder).start_centroids.where(F.col("run_id").isin(run_ids))
          .dropDuplicates(["run_id", "cluster_id"]).toPandas())
    out: dict = {}
    for rid, grp in sc.groupby("run_id"):
        out[int(rid)] = [list(c) for c in grp.sort_values("cluster_id")["coords"]]
    return out
