"""k-means over large vector tables with ns-bounds: most vectors keep their cluster without a new distance.

Vectors become integers, so sums, centroids and distances are exact and do not
depend on how the rows are partitioned.  Each vector keeps two distances from
the round in which it was last compared with all centroids: to its own
centroid, and to the second nearest.  All earlier centroids are kept, so in a
later round the bounds are loosened by how far a centroid lies from its place
in *that* round, not by the sum of its moves since.  Where the loosened bounds
do not settle the cluster, the vector is compared with all centroids again.

Vectors lie in blocks of one row each.  A round reads the blocks, and writes
them with their new state and their share of the centroids' sums, which Spark
adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.set_join import save
from chunkclust.session import ship_package, table_path

#: Largest component, in absolute value after scaling; with it, all distances are exact.
LARGEST = 1 << 20
#: Vectors of one block; a portion of them is compared with all centroids at once.
BLOCK, PORTION = 8192, 2048
_STATE = "ids array<{ids}>, vectors binary, width int, cluster binary, near binary, far binary, seen binary, counts array<long>, sums array<long>, inertia array<long>"


@dataclass
class Clustering:
    assigned: DataFrame       # vec_id, cluster, distance (squared)
    centroids: np.ndarray     # one row of integers per cluster
    inertia: list[int]        # squared distances summed per cluster
    compared: list[int]       # per pass over the vectors: how many were compared with all centroids


def integer_vectors(df: DataFrame, scale: float = 64.0, dims: int = 64) -> DataFrame:
    """(vec_id, v): floor(scale * x) of every component x, for vectors that have exactly ``dims`` of them.

    Vectors that are null, hold a null or non-finite component, or one beyond
    ``LARGEST`` after scaling, are left out.  Repeated rows stay, each as a vector.
    """
    x = F.col("embedding").cast("array<double>")
    ok = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST / scale))
    return df.where(x.isNotNull() & F.coalesce(ok, F.lit(False))).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("v"))


def start_vectors(vectors: DataFrame, k: int = 16, salt: str = "1") -> np.ndarray:
    """The k vectors with the smallest hash of their id, as first centroids; fewer where there are fewer vectors."""
    name = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.v for r in vectors.orderBy(name.asc_nulls_last(), "v").limit(k).select("v").collect()], np.int64)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = 3) -> Clustering:
    """Assigns every vector to its nearest centroid after ``rounds`` rounds of k-means.

    Distances are squared Euclidean, ties go to the smaller cluster.  A round
    replaces every centroid that has vectors by their mean, rounded down.  An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    state = _STATE.format(ids=kind)
    history, compared = [start], []
    blocks = vectors.mapInArrow(_pack, state)
    for turn in range(rounds + 1):
        past = np.stack(history) if len(start) else np.zeros((1, 1, 1), np.int64)
        blocks = save(blocks.mapInArrow(_turn(past, last=turn == rounds), state), f"clusters-{turn}")
        counts = _totals(blocks, "counts")
        compared.append(counts[-1] if counts else 0)
        if turn < rounds and counts:
            sums, n = np.array(_totals(blocks, "sums"), np.int64).reshape(start.shape), np.array(counts[:-1], np.int64)[:, None]
            history.append(np.where(n > 0, sums // np.maximum(n, 1), history[-1]))
    assigned = blocks.mapInArrow(_unpack, f"vec_id {kind}, cluster int, distance long")
    return Clustering(assigned, history[-1], _totals(blocks, "inertia"), compared)


def _totals(blocks: DataFrame, column: str) -> list[int]:
    """Element-wise sum of one array column over all blocks."""
    found = blocks.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    return [r.x for r in sorted(found, key=lambda r: r["at"])]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors, in the smallest integers that hold them, not yet compared with any centroid."""
    for batch in batches:
        for a in range(0, batch.num_rows, BLOCK):
            part = batch.slice(a, BLOCK)
            x = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
            small = next(t for t in (np.int8, np.int16, np.int32) if np.iinfo(t).min <= x.min() and x.max() <= np.iinfo(t).max)
            unknown, new = np.zeros(len(x), np.int64), np.full(len(x), -1, np.int32)
            yield _row(part.column("vec_id"), x.astype(small), np.zeros(len(x), np.int32), unknown, unknown, new, [], [], [])


def _row(ids: pa.Array, x: np.ndarray, cluster, near, far, seen, counts, sums, inertia) -> pa.RecordBatch:
    def one(values) -> pa.Array:
        return pa.array([np.asarray(values, np.int64)], pa.list_(pa.int64()))

    columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([x.tobytes()]), pa.array([x.itemsize], pa.int32()),
               *(pa.array([v.tobytes()]) for v in (cluster, near, far, seen)), one(counts), one(sums), one(inertia)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "width", "cluster", "near", "far", "seen", "counts", "sums", "inertia"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("ids").slice(i, 1).flatten()
            width = batch.column("width")[i].as_py()
            x = np.frombuffer(batch.column("vectors")[i].as_buffer(), f"i{width}").reshape(len(ids), -1)
            yield ids, x, *(np.frombuffer(batch.column(c)[i].as_buffer(), t).copy()
                            for c, t in (("cluster", np.int32), ("near", np.int64), ("far", np.int64), ("seen", np.int32)))


def _turn(history: np.ndarray, last: bool):
    """One pass: ``history`` holds the centroids of every round so far, the newest last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, k = history[-1], history.shape[1]
        # How far every centroid lies from its place in each earlier round, and the largest such distance among the others.
        moved = np.sqrt(((history - now) ** 2).sum(axis=2, dtype=np.float64))
        others = np.stack([np.delete(moved, j, axis=1).max(axis=1, initial=0) for j in range(k)], axis=1)
        for ids, x, cluster, near, far, seen in _rows(batches):
            # A new vector has seen no round; the margin covers the rounding of the square roots, so ties are compared again.
            sure = (seen >= 0) & ((np.sqrt(near) + moved[seen, cluster]) * (1 + 1e-9) < np.sqrt(far) - others[seen, cluster])
            again = np.flatnonzero(~sure)
            for a in range(0, len(again), PORTION):
                at = again[a:a + PORTION]
                d = squared_distances(x[at], now)
                cluster[at] = d.argmin(axis=1)
                near[at] = d[np.arange(len(at)), cluster[at]]
                d[np.arange(len(at)), cluster[at]] = np.iinfo(np.int64).max
                far[at] = d.min(axis=1)
            seen[again] = len(history) - 1
            counts = np.append(np.bincount(cluster, minlength=k), len(again))
            if last:
                near = ((x.astype(np.int64) - now[cluster]) ** 2).sum(axis=1)
                inertia = np.zeros(k, np.int64)
                np.add.at(inertia, cluster, near)
                yield _row(ids, x[:0], cluster, near, far[:0], seen[:0], counts, [], inertia)
            else:
                sums = np.stack([x[cluster == j].sum(axis=0, dtype=np.int64) for j in range(k)])
                yield _row(ids, x, cluster, near, far, seen, counts, sums.ravel(), [])
    return run


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, for components up to ``LARGEST``."""
    x, c = x.astype(np.float64), centroids.astype(np.float64)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            cluster, near = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("cluster", np.int32), ("near", np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("ids").slice(i, 1).flatten(), pa.array(cluster), pa.array(near)], ["vec_id", "cluster", "distance"])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with each cluster's inertia and the hash of its centroid."""
    vectors = integer_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    found = cluster_vectors(vectors, start_vectors(vectors))
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    model = spark.createDataFrame([(j, n, sum(found.inertia), name) for j, (n, name) in enumerate(zip(found.inertia, names))],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.assigned.join(F.broadcast(model), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
