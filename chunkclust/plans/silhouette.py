"""Silhouettes from cluster summaries: quality of labels without known truth, and without pairs of points.

The mean squared distance from a point to all points of a cluster is its
squared distance to the centroid plus the cluster's variance, so one summary
per cluster is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.functions.vectors import centroid
from chunkclust.operators.assign import groups
from chunkclust.operators.blocks import square_distances
from chunkclust.operators.summary import summarize
from chunkclust.plans.chunked_queries import all_labels
from chunkclust.plans.common import results_folder
from chunkclust.session import ship_package


def silhouettes(points: DataFrame) -> DataFrame:
    """(run_id, point_id, label, next_label, silhouette) of ``points`` (run_id, point_id, coords, label).

    Points labelled -1 or null belong to no cluster and are left out.  A point
    alone in its cluster, or at distance 0 from its own and the next, has 0;
    in a run with one cluster next_label and silhouette are null.
    """
    points = points.where("label >= 0").select("run_id", "point_id", "label", "coords")
    spread = F.aggregate("m2", F.lit(0.0), lambda a, v: a + v)
    found = summarize(points, ["run_id", "label"]).select("run_id", "label", "n", centroid("sum", "n").alias("c"), (spread / F.col("n")).alias("v"))
    clusters = {int(run): (c.label.to_numpy(), c.n.to_numpy(), np.array(c.c.tolist(), float), c.v.to_numpy())
                for run, c in found.toPandas().sort_values("label").groupby("run_id")}
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(clusters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_id, rows, x in groups(batch, "run_id"):
                labels, n, centroids, spreads = shared.value[run_id]
                at, own = np.arange(len(x)), np.searchsorted(labels, rows.column("label").to_numpy())
                mean = square_distances(x, centroids) + spreads
                a = mean[at, own] * n[own] / np.maximum(n[own] - 1, 1)
                mean[at, own] = np.inf
                other = mean.argmin(axis=1)
                b = mean[at, other]
                most = np.maximum(a, b)
                value = np.where((n[own] == 1) | (most == 0), 0.0, (b - a) / np.where(most == 0, 1, most)) if len(labels) > 1 else a
                alone = np.full(len(x), len(labels) == 1)
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(labels[other].astype(np.int32), mask=alone), pa.array(value, mask=alone)],
                                                 ["run_id", "point_id", "label", "next_label", "silhouette"])

    return points.mapInArrow(run, "run_id long, point_id long, label int, next_label int, silhouette double")


def label_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of every labelled point of all runs; they and their means per run and per cluster are stored."""
    out = results_folder(spark, folder, "silhouettes")
    silhouettes(all_labels(spark, folder)).write.mode("overwrite").parquet(f"{out}/points")
    found = spark.read.parquet(f"{out}/points")
    found.rollup("run_id", "label").agg(F.avg("silhouette").alias("silhouette"), F.count(F.lit(1)).alias("n_points")).where("run_id is not null") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/means")
    return found
