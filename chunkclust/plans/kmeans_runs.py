"""k-means jobs: requested kmeans runs, seeding, restarts, sweeps and batch fits.

All fits of one job run side by side in the engine of
``chunkclust.operators.kmeans`` -- one Spark job per Lloyd iteration for all
runs and restarts together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.functions.vectors import all_finite
from chunkclust.operators.assign import assign_nearest as _assign
from chunkclust.operators.blocks import PointBlocks
from chunkclust.operators.kmeans import KMeansFit, KMeansSpec, fit_kmeans, random_vectors, seed
from chunkclust.plans.common import cached, given_starts, stored_points, valid_runs
from chunkclust.plans.given_start import given_start
from chunkclust.sources.tables import Tables, read_table

_CENT = T.StructType([T.StructField("gid", T.LongType()), T.StructField("cluster_id", T.IntegerType()),
                      T.StructField("point_id", T.LongType()),
                      T.StructField("coords", T.ArrayType(T.DoubleType()))])


_SETTINGS = ["run_id", "set_id", "k", "max_iter", "init", "n_init", "seed"]


def _specs(runs: pd.DataFrame, n_init: int | None = None) -> list[KMeansSpec]:
    """One fit per run, on the points of the run's set."""
    return [KMeansSpec(int(r.run_id), int(r.k), int(r.max_iter), r.init, int(n_init or r.n_init), int(r.seed), int(r.set_id))
            for r in runs.itertuples()]


def _set_points(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    """Accepted points of the sets that ``runs`` use, each once."""
    return stored_points(spark, folder).join(F.broadcast(runs.select("set_id").distinct()), "set_id").withColumnRenamed("set_id", "gid")


def _fit_runs(spark: SparkSession, folder: str) -> KMeansFit:
    runs = valid_runs(spark, folder, "kmeans")
    pdf = runs.select(*_SETTINGS).toPandas()
    given = given_starts(spark, folder, [int(r) for r in pdf[pdf.init == "given"].run_id])
    return fit_kmeans(spark, _set_points(spark, folder, runs), _specs(pdf), given)


def fitted_runs(spark: SparkSession, folder: str) -> KMeansFit:
    """The fit of every valid kmeans run (memoised per input files)."""
    return cached(spark, folder, "kmeans_runs", lambda: _fit_runs(spark, folder))


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids of every valid kmeans run: seeding, restarts, exact stop, best inertia."""
    fit = fitted_runs(spark, folder)
    c = fit.centroids
    rows = [(int(r.gid), int(r.cluster_id), [float(x) for x in r.coords], int(r.n_points))
            for r in c.itertuples()]
    sch = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("cluster_id", T.IntegerType()),
                        T.StructField("coords", T.ArrayType(T.DoubleType())),
                        T.StructField("n_points", T.LongType())])
    return spark.createDataFrame(rows, sch)


def labelled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted point of each kmeans run with its coords and truth, its nearest fitted centroid and the distance."""
    runs = valid_runs(spark, folder, "kmeans")
    points = _set_points(spark, folder, runs).select("gid", "point_id", "coords", "truth")
    return fitted_runs(spark, folder).assign(points).withColumnRenamed("gid", "run_id")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest fitted centroid and distance of every accepted point of each kmeans run."""
    return labelled_points(spark, folder).select("run_id", "point_id", "cluster_id", "dist")


def kmeans_best_of_n(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia of every restart of each kmeans run and which restart is kept."""
    r = fitted_runs(spark, folder).restarts
    rows = [(int(x.gid), int(x.restart), float(x.inertia), bool(x.chosen)) for x in r.itertuples()]
    sch = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("restart", T.IntegerType()),
                        T.StructField("inertia", T.DoubleType()), T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(rows, sch)


def _seeds(spark: SparkSession, folder: str, init: str) -> DataFrame:
    """(run_id, cluster_id, point_id, coords) of the first restart's seeds, for runs with this seeding."""
    runs = valid_runs(spark, folder).where(F.col("init") == init)
    specs = _specs(runs.withColumn("n_init", F.lit(1)).select(*_SETTINGS).toPandas())
    blocks = PointBlocks(_set_points(spark, folder, runs))
    try:
        found = seed(blocks, specs, random_vectors(blocks, specs))
    finally:
        blocks.release()
    rows = [(gid, j, int(i), c) for (gid, _), (ids, x) in found.items() for j, (i, c) in enumerate(zip(ids, x.tolist()))]
    return spark.createDataFrame(rows, _CENT).withColumnRenamed("gid", "run_id")


def seed_random(spark: SparkSession, folder: str) -> DataFrame:
    """k_eff distinct accepted points per random-init run, chosen by a seeded hash."""
    return _seeds(spark, folder, "random").select("run_id", "cluster_id", "coords")


def seed_farthest(spark: SparkSession, folder: str) -> DataFrame:
    """Farthest-point seeding per farthest-init run: largest summed distance to the chosen."""
    return _seeds(spark, folder, "farthest")


def kmeans_empty_reseed(spark: SparkSession, folder: str) -> DataFrame:
    """Start centroids of given-start runs that get no point, with the point that replaces each."""
    g = given_start(spark, folder)
    a = _assign(g.points, g.packed, ["run_id"])
    used = a.select("run_id", "cluster_id").distinct()
    empty = g.starts.join(used, ["run_id", "cluster_id"], "left_anti").toPandas()
    if empty.empty:
        return spark.createDataFrame([], _CENT).select(
            F.col("gid").alias("run_id"), "cluster_id", "point_id", "coords")
    sizes = empty.groupby("run_id").size()
    runs = g.runs.where(F.col("run_id").isin(sizes.index.tolist())).select(*_SETTINGS).toPandas()
    specs = [KMeansSpec(int(r.run_id), int(sizes[r.run_id]), seed=int(r.seed)) for r in runs.itertuples()]
    blocks = PointBlocks(g.points.select(F.col("run_id").alias("gid"), "point_id", "coords"))
    try:
        found = random_vectors(blocks, specs, spare=1)
    finally:
        blocks.release()
    rows = [(int(run), int(c), int(i), x) for run, group in empty.groupby("run_id")
            for c, i, x in zip(sorted(group.cluster_id), found[run, 0][0], found[run, 0][1].tolist())]
    return spark.createDataFrame(rows, _CENT).withColumnRenamed("gid", "run_id")


def kmeans_given_start(spark: SparkSession, folder: str) -> DataFrame:
    """Full k-means from each given-start run's start centroids, one restart."""
    g = given_start(spark, folder)
    runs = g.runs.select("run_id", "k", "max_iter", "init", "n_init", "seed").toPandas()
    given = given_starts(spark, folder, [int(r) for r in runs.run_id])
    specs = [KMeansSpec(int(r.run_id), len(given[int(r.run_id)]), int(r.max_iter), "given", 1, int(r.seed))
             for r in runs.itertuples()]
    fit = fit_kmeans(spark, g.points.select(F.col("run_id").alias("gid"), "point_id", "coords"), specs, given)
    rows = [(int(r.gid), int(r.cluster_id), [float(x) for x in r.coords], int(r.n_points))
            for r in fit.centroids.itertuples()]
    sch = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("cluster_id", T.IntegerType()),
                        T.StructField("coords", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())])
    return spark.createDataFrame(rows, sch)


def kmeans_all_sets(spark: SparkSession, folder: str, seed: int = 0, max_iter: int = 10) -> DataFrame:
    """Every set clustered at once with k = planted_k: nearest final centroid per point."""
    sets = Tables(spark, folder).point_sets.select("set_id", "planted_k").toPandas()
    specs = [KMeansSpec(int(r.set_id), int(r.planted_k), max_iter, "random", 1, seed) for r in sets.itertuples()]
    pts = stored_points(spark, folder).select(F.col("set_id").alias("gid"), "point_id", "coords")
    fit = fit_kmeans(spark, pts, specs)
    return fit.assign(pts).select(F.col("gid").alias("set_id"), "point_id", "cluster_id", "dist")


def kmeans_k_sweep(spark: SparkSession, folder: str, seed: int = 0, max_iter: int = 10,
                   n_init: int = 3) -> DataFrame:
    """Inertia of farthest-seeded k-means for k = 1 .. 2*planted_k on every set."""
    sets = Tables(spark, folder).point_sets.select("set_id", "planted_k").toPandas()
    grid = [(int(r.set_id), k) for r in sets.itertuples() for k in range(1, 2 * int(r.planted_k) + 1)]
    pts = stored_points(spark, folder).select(F.col("set_id").alias("gid"), "point_id", "coords")
    specs = [KMeansSpec(i, k, max_iter, "farthest", n_init, seed, s) for i, (s, k) in enumerate(grid)]
    fit = fit_kmeans(spark, pts, specs)
    best = fit.restarts[fit.restarts.chosen & fit.restarts.gid.isin(fit.centroids.gid)]
    rows = [(*grid[int(r.gid)], int(fit.k_eff[int(r.gid)]), float(r.inertia))
            for r in best.itertuples()]
    sch = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("k", T.IntegerType()),
                        T.StructField("k_eff", T.IntegerType()), T.StructField("inertia", T.DoubleType())])
    return spark.createDataFrame(rows, sch)


def embedding_points(spark: SparkSession, folder: str, dims: int = 64) -> DataFrame:
    """Points of the shared embeddings table: vec_id, embedding cast to double, all finite."""
    e = read_table(spark, folder, "embeddings")
    c = F.col("embedding").cast("array<double>")
    return (e.select(F.col("vec_id").cast("long").alias("point_id"), c.alias("coords"))
            .where(F.col("coords").isNotNull() & (F.size("coords") == dims) & all_finite("coords")))


def kmeans_embeddings(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 10,
                      n_init: int = 3, seed: int = 0) -> DataFrame:
    """k-means with restarts on the 64-dimensional embeddings: cluster and distance per vector."""
    pts = embedding_points(spark, folder).withColumn("gid", F.lit(0).cast("long"))
    fit = fit_kmeans(spark, pts, [KMeansSpec(0, k, max_iter, "random", n_init, seed)])
    return fit.assign(pts).select("point_id", "cluster_id", "dist")
