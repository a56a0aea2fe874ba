"""Nearest-centroid assignment, without a shuffle of points.

Centroids of finished fits go to every task, which places whole Arrow batches
in NumPy (:func:`place`).  Those still in a table are joined on the run key:
centroids of each run are packed into one row holding
``array<struct<cid, c>>``; every point joins its run's row and picks the
nearest entry with ``array_min`` over a ``transform`` -- no row blow-up, no
shuffle of points.  The packed side is bounded by the run settings
(runs x k x dims), and is broadcast only after its row count is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.functions.vectors import euclid, nearest, nearest_gated
from chunkclust.operators.blocks import nearest_centroid
from chunkclust.session import ship_package

# Largest packed centroid/summary table broadcast to every task, in rows
# (one row per run); beyond it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def groups(batch: pa.RecordBatch, key: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows of every value of ``key`` in a batch, with their coords as a matrix."""
    values = batch.column(key).to_numpy(zero_copy_only=False)
    order = np.argsort(values, kind="stable")
    batch, values = batch.take(pa.array(order)), values[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else []
    for a, b in zip(starts, [*starts[1:], len(values)]):
        rows = batch.slice(a, b - a)
        yield int(values[a]), rows, rows.column("coords").flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)


def place(points: DataFrame, key: str, fits: dict[int, list[tuple[int, np.ndarray, np.ndarray]]]) -> DataFrame:
    """``points`` with ``fit``, ``cluster_id`` and ``dist`` of the nearest centroid, once per fit of their ``key``.

    ``fits``: by key, (fit, ascending cluster ids, centroids).  Ties go to the
    lowest id.  Points whose key has no fit are left out; a fit without
    centroids gives nulls.
    """
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(fits)
    schema = T.StructType([*points.schema.fields, T.StructField("fit", T.LongType()), T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("dist", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, rows, x in groups(batch, key):
                for fit, ids, centroids in shared.value.get(value, ()):
                    if len(ids):
                        own, near = nearest_centroid(x, centroids)
                        found = pa.array(ids[own].astype(np.int32)), pa.array(near)
                    else:
                        found = pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.float64())
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(x), fit, np.int64)), *found], schema.names)

    return points.mapInArrow(run, schema)


def pack_centroids(centroids: DataFrame, key: list[str], cid: str = "cluster_id",
                   coords: str = "coords") -> DataFrame:
    """``key + [cents]`` with cents = array<struct<cid INT, c ARRAY<DOUBLE>>>."""
    return centroids.groupBy(*key).agg(F.collect_list(F.struct(
        F.col(cid).cast("int").alias("cid"), F.col(coords).alias("c"))).alias("cents"))


def pack_summaries(summary: DataFrame, key: list[str], cid: str = "cluster_id") -> DataFrame:
    """``key + [sums]`` with sums = array<struct<cid, c (centroid), s (sd)>>."""
    from chunkclust.functions.vectors import centroid, std_dev
    return summary.groupBy(*key).agg(F.collect_list(F.struct(
        F.col(cid).cast("int").alias("cid"), centroid("sum", "n").alias("c"),
        std_dev("m2", "n").alias("s"))).alias("sums"))


def assign_nearest(points: DataFrame, packed: DataFrame, key: list[str],
                   check_size: bool = True) -> DataFrame:
    """Adds ``cluster_id`` and ``dist`` (Euclidean) of the nearest centroid.

    Ties go to the lowest cluster id; a run without centroids gives null.
    """
    side = bounded_broadcast(packed) if check_size else packed
    best = nearest(F.col("coords"), F.col("cents"))
    return (points.join(side, key).withColumn("_b", best)
            .withColumn("cluster_id", F.col("_b.cid")).withColumn("dist", F.col("_b.dist"))
            .drop("_b", "cents"))


def all_distances(points: DataFrame, packed: DataFrame, key: list[str]) -> DataFrame:
    """One row per (point, centroid) with the Euclidean distance."""
    side = bounded_broadcast(packed)
    return (points.join(side, key).select("*", F.explode("cents").alias("e")).drop("cents")
            .withColumn("cluster_id", F.col("e.cid")).withColumn("dist", euclid("coords", "e.c"))
            .drop("e"))


def gate(points: DataFrame, packed: DataFrame, key: list[str], threshold) -> DataFrame:
    """Adds ``cluster_id`` and ``md``: nearest summary by Mahalanobis distance among
    those strictly below ``threshold``; both null when none qualifies."""
    side = bounded_broadcast(packed)
    best = nearest_gated(F.col("coords"), F.col("sums"), threshold)
    return (points.join(side, key, "left").withColumn("_b", best)
            .withColumn("cluster_id", F.col("_b.cid")).withColumn("md", F.col("_b.dist"))
            .drop("_b", "sums"))
