"""Routing of points to the clusters that take them in, in NumPy on whole Arrow batches.

A point joins the nearest discard cluster below the gate, else the nearest such
mini-cluster, else it is retained.  The model is a few arrays per run and goes
to every task; points stay where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chunkclust.operators.model import Clusters
from chunkclust.operators.summary import SUMMARY, SUMMARY_TYPES, merge_summaries
from chunkclust.session import ship_package

KINDS = ["DS", "CS", "RS"]
ROUTE_TYPES = "run_id long, point_id long, coords array<double>, set_kind string, cluster_id int"


@dataclass(frozen=True)
class Gate:
    """Clusters of one kind, by id, and the distance below which they take in a point."""
    ids: np.ndarray
    centroids: np.ndarray
    sds: np.ndarray
    threshold: float
    equal_only: bool = False

    @classmethod
    def of(cls, clusters: Clusters, threshold: float, equal_only: bool = False) -> Gate:
        ids = sorted(clusters)
        return cls(np.array(ids, np.int32), np.array([clusters[c].centroid for c in ids]), np.array([clusters[c].sd for c in ids]), threshold, equal_only)

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """Place in ``ids`` of the nearest cluster by Mahalanobis distance, the lowest id first; -1 where none is near enough."""
        columns, own, best = np.ascontiguousarray(x.T), np.full(len(x), -1), np.full(len(x), float(self.threshold))
        with np.errstate(invalid="ignore", over="ignore"):
            for i, (centroid, sd) in enumerate(zip(self.centroids, self.sds)):
                if self.equal_only and not sd.any():
                    d = np.where((x == centroid).all(axis=1), 0, np.inf)
                else:
                    total = np.zeros(len(x))
                    # A dimension without spread adds nothing.
                    for j in np.flatnonzero(sd != 0):
                        z = columns[j] - centroid[j]
                        z /= sd[j]
                        z *= z
                        total += z
                    d = np.sqrt(total)
                less = d < best
                own[less], best[less] = i, d[less]
        return own


#: By run: its discard clusters and its mini-clusters.
Model = dict[int, tuple[Gate, Gate]]


def _placed(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple]:
    """Per run of every batch: run, ids, coords as column and as matrix, and the slot of every point.

    Slots count the discard clusters, then the mini-clusters; the last one holds retained points.
    """
    for batch in batches:
        runs = batch.column("run_id").to_numpy()
        order = np.argsort(runs, kind="stable")
        batch, runs = batch.take(pa.array(order)), runs[order]
        starts = np.flatnonzero(np.diff(runs, prepend=runs[:1] - 1))
        for a, b in zip(starts, [*starts[1:], len(runs)]):
            coords = batch.column("coords").slice(a, b - a)
            x = coords.flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
            ds, cs = model[int(runs[a])]
            slot = ds.nearest(x)
            rest = np.flatnonzero(slot < 0)
            more = cs.nearest(x[rest])
            slot[rest] = len(ds.ids) + np.where(more < 0, len(cs.ids), more)
            yield int(runs[a]), batch.column("point_id").slice(a, b - a), coords, x, slot


def _names(gates: tuple[Gate, Gate]) -> tuple[np.ndarray, pa.Array]:
    """Kind and cluster id of every slot of a run."""
    ds, cs = gates
    kind = np.repeat([0, 1, 2], [len(ds.ids), len(cs.ids), 1])
    return kind, pa.array([*ds.ids.tolist(), *cs.ids.tolist(), None], pa.int32())


def route(points: DataFrame, model: Model) -> DataFrame:
    """Where every point (run_id, point_id, coords) goes; retained points keep their coordinates."""
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, ids, coords, _, slot in _placed(batches, shared.value):
            kind, cluster = _names(shared.value[run_id])
            kind = kind[slot]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), run_id)), ids, coords.take(pa.array(np.arange(len(ids)), mask=kind < 2)),
                 pa.array(KINDS).take(pa.array(kind)), cluster.take(pa.array(slot))],
                ["run_id", "point_id", "coords", "set_kind", "cluster_id"])

    return points.select("run_id", "point_id", "coords").mapInArrow(run, ROUTE_TYPES)


def routed_summaries(points: DataFrame, model: Model) -> DataFrame:
    """Summary of the points that each cluster takes in, and of the retained ones: run_id, set_kind, cluster_id."""
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for run_id, _, _, x, slot in _placed(batches, shared.value):
            part = _summed(x, slot, sum(len(g.ids) for g in shared.value[run_id]) + 1)
            held[run_id] = _joined(held[run_id], part) if run_id in held else part
        for run_id, (n, *values) in held.items():
            some = np.flatnonzero(n)
            kind, cluster = _names(shared.value[run_id])
            offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * values[0].shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), run_id)), pa.array(KINDS).take(pa.array(kind[some])), cluster.take(pa.array(some)), pa.array(n[some]),
                 *(pa.ListArray.from_arrays(offsets, pa.array(v[some].ravel())) for v in values)],
                ["run_id", "set_kind", "cluster_id", *SUMMARY])

    keys = ["run_id", "set_kind", "cluster_id"]
    found = points.select("run_id", "point_id", "coords").mapInArrow(run, f"run_id long, set_kind string, cluster_id int, {SUMMARY_TYPES}")
    return merge_summaries(found, keys)


def _summed(x: np.ndarray, slot: np.ndarray, slots: int) -> tuple:
    """Count, sums, sums of squares, squared distances from the mean, least and greatest values by slot."""
    order = np.argsort(slot, kind="stable")
    x, at = x[order], slot[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    some, size = at[starts], np.diff([*starts, len(at)])
    n, out = np.zeros(slots, np.int64), [np.zeros((slots, x.shape[1])) for _ in range(3)]
    lo, hi = np.full((slots, x.shape[1]), np.inf), np.full((slots, x.shape[1]), -np.inf)
    n[some] = size
    total = np.add.reduceat(x, starts, axis=0)
    off = x - np.repeat(total / size[:, None], size, axis=0)
    for v, found in zip(out, (total, np.add.reduceat(x * x, starts, axis=0), np.add.reduceat(off * off, starts, axis=0))):
        v[some] = found
    lo[some], hi[some] = np.minimum.reduceat(x, starts, axis=0), np.maximum.reduceat(x, starts, axis=0)
    return n, *out, lo, hi


def _joined(a: tuple, b: tuple) -> tuple:
    """Summaries of two disjoint sets of points."""
    n = a[0] + b[0]
    both = ((a[0] > 0) & (b[0] > 0))[:, None]
    off = np.where(both, a[1] / np.maximum(a[0], 1)[:, None] - b[1] / np.maximum(b[0], 1)[:, None], 0)
    m2 = a[3] + b[3] + off * off * (a[0] / np.maximum(n, 1) * b[0])[:, None]
    return n, a[1] + b[1], a[2] + b[2], m2, np.minimum(a[4], b[4]), np.maximum(a[5], b[5])
