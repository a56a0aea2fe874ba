"""Week-over-week drift of cluster centroids per data set.

Every (set, weekly chunk) is fitted separately -- all fits side by side in
one k-means batch -- with k = planted_k.  Each cluster of week w is matched
to the nearest centroid of week w+1; the distance is its drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.functions.vectors import nearest
from chunkclust.operators.assign import pack_centroids
from chunkclust.operators.kmeans import KMeansSpec, fit_kmeans
from chunkclust.sources.accepted import accepted_points, chunk_rounds, with_rounds
from chunkclust.sources.tables import Tables


def weekly_centroid_drift(spark: SparkSession, folder: str, seed: int = 0, max_iter: int = 10) -> DataFrame:
    """(set_id, round_id, cluster_id, n_points, next_cluster_id, drift) for consecutive weekly fits."""
    acc = with_rounds(accepted_points(spark, folder))
    sets = Tables(spark, folder).point_sets.select("set_id", "planted_k").toPandas()
    k_of = {int(r.set_id): int(r.planted_k) for r in sets.itertuples()}
    rounds = chunk_rounds(accepted_points(spark, folder)).toPandas()
    fits = sorted((int(r.set_id), int(r.round_id)) for r in rounds.itertuples() if int(r.set_id) in k_of)
    specs = [KMeansSpec(i, k_of[s], max_iter, "random", 1, seed) for i, (s, _) in enumerate(fits)]
    gids = spark.createDataFrame([(i, s, r) for i, (s, r) in enumerate(fits)], "gid long, set_id long, round_id int")
    pts = acc.join(gids, ["set_id", "round_id"]).select("gid", "point_id", "coords")
    fit = fit_kmeans(spark, pts, specs)
    rows = [(*fits[int(r.gid)], int(r.cluster_id), [float(x) for x in r.coords],
             int(r.n_points)) for r in fit.centroids.itertuples()]
    sch = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("round_id", T.IntegerType()),
                        T.StructField("cluster_id", T.IntegerType()),
                        T.StructField("coords", T.ArrayType(T.DoubleType())), T.StructField("n_points", T.LongType())])
    cents = spark.createDataFrame(rows, sch)
    nxt = pack_centroids(cents.withColumn("round_id", F.col("round_id") - 1), ["set_id", "round_id"])
    m = cents.join(F.broadcast(nxt), ["set_id", "round_id"]).withColumn("_b", nearest(F.col("coords"), F.col("cents")))
    return m.select("set_id", "round_id", "cluster_id", "n_points", F.col("_b.cid").alias("next_cluster_id"),
                    F.col("_b.dist").alias("drift"))
