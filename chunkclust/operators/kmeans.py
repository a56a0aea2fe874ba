"""k-means for many independent fits at once, of any size.

All fits and all their restarts advance together: a Lloyd iteration is one
Spark job that assigns the points of every open fit and returns sums per
cluster.  Only those sums -- bounded by fits x k x dims, never by the data --
reach the driver, which moves the centroids.

Semantics:

* seeding ``random``: k distinct coordinate vectors in a random order that
  depends on the seed, the fit, the restart and the point ids alone;
* seeding ``farthest``: a random first point, then repeatedly the point whose
  summed distance to the chosen centroids is largest (ties to the lowest
  point id), among points equal to no chosen centroid;
* seeding ``given``: centroids supplied by the caller;
* ``k_eff = min(k, distinct vectors)``;
* ties in assignment go to the lowest cluster id;
* a centroid without points is re-seeded at the next vector of the fit's
  random order that is no centroid yet;
* a fit stops when no centroid moves or after ``max_iter`` iterations.  "No
  centroid moves" is detected as "no cluster changed members" (count and an
  order-free hash sum of member ids), which is immune to the order in which
  floating-point partial sums are combined;
* the restart with the lowest inertia wins, ties to the lowest restart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from chunkclust.operators.assign import place
from chunkclust.operators.blocks import PointBlocks


@dataclass
class KMeansSpec:
    """One fit; ``points`` names the group of points it uses, its own ``gid`` by default."""
    gid: int
    k: int
    max_iter: int = 10
    init: str = "random"
    n_init: int = 1
    seed: int = 0
    points: int | None = None

    @property
    def group(self) -> int:
        return self.gid if self.points is None else self.points


@dataclass
class KMeansFit:
    """Result of a batch of fits; all tables are small driver-side frames."""
    centroids: pd.DataFrame          # gid, cluster_id, coords, n_points (best restart)
    restarts: pd.DataFrame           # gid, restart, inertia, iterations, converged, chosen
    seeds: pd.DataFrame              # gid, restart, cluster_id, point_id, coords
    reseeds: pd.DataFrame            # gid, restart, iteration, cluster_id, point_id, coords
    k_eff: dict = field(default_factory=dict)
    groups: dict = field(default_factory=dict)     # gid -> group of points
    distinct: dict = field(default_factory=dict)   # gid -> distinct vectors, counted up to 2k

    def assign(self, points: DataFrame) -> DataFrame:
        """``points`` (gid = group of points) with gid, cluster_id and dist of every fit on them."""
        fits: dict = {}
        for g, c in self.centroids.sort_values("cluster_id").groupby("gid"):
            fits.setdefault(int(self.groups.get(g, g)), []).append((int(g), c.cluster_id.to_numpy(), np.array(c.coords.tolist(), float)))
        return place(points, "gid", fits).drop("gid").withColumnRenamed("fit", "gid")


def _order(spec: KMeansSpec, restart: int) -> tuple:
    return int(spec.seed), int(spec.gid), restart


def random_vectors(blocks: PointBlocks, specs: list[KMeansSpec], spare: int = 2) -> dict:
    """{(gid, restart): (ids, coords)}: the first ``spare`` x k distinct vectors in each restart's random order."""
    keys = [(s, r) for s in specs for r in range(s.n_init)]
    found = blocks.shuffled([(s.group, _order(s, r), spare * max(1, s.k)) for s, r in keys])
    return {(s.gid, r): f for (s, r), f in zip(keys, found)}


def seed(blocks: PointBlocks, specs: list[KMeansSpec], order: dict, given: dict | None = None) -> dict:
    """{(gid, restart): (ids, coords)} of the starting centroids; given ones have no ids."""
    out, far = {}, []
    for s in specs:
        for r in range(s.n_init):
            ids, x = order[s.gid, r]
            if not len(ids):
                continue
            if s.init == "random":
                out[s.gid, r] = ids[:s.k], x[:s.k]
            elif s.init == "given":
                out[s.gid, r] = None, np.array(given[s.gid], float)
            else:
                far.append((s, r))
    if far:
        starts = [(s.group, int(order[s.gid, r][0][0]), order[s.gid, r][1][0], min(s.k, len(order[s.gid, r][0]))) for s, r in far]
        found = blocks.farthest(starts, [order[s.gid, r] for s, r in far])
        out |= {(s.gid, r): f for (s, r), f in zip(far, found)}
    return out


def fit_kmeans(spark: SparkSession, points: DataFrame, specs: list[KMeansSpec],
               given: dict | None = None) -> KMeansFit:
    """Fits every spec on the points of its group (``points``: gid, point_id, coords).

    ``given`` maps gid to a list of starting centroids for ``init='given'``.
    A fit without points has no centroids, and restarts of inertia 0.
    """
    for s in specs:
        if s.init not in ("random", "farthest", "given"):
            raise ValueError(f"unknown initialisation {s.init!r} for fit {s.gid}")
    blocks = PointBlocks(points)
    try:
        return _fit(blocks, specs, given or {})
    finally:
        blocks.release()


class _Restart:
    """One restart on its way."""

    def __init__(self, spec: KMeansSpec, centroids: np.ndarray, order: tuple):
        self.spec, self.centroids = spec, centroids
        self.spare_ids, self.spare = order
        self.next = len(centroids) if spec.init == "random" else 0
        self.iterations, self.converged, self.signature, self.sizes, self.inertia = 0, False, None, None, 0.0

    def move(self, n: np.ndarray, sums: np.ndarray, members: np.ndarray, d2: np.ndarray) -> list:
        """Takes in the sums of one assignment; returns (cluster, point id, coords) of re-seeded centroids."""
        self.iterations += 1
        empty = np.flatnonzero(n == 0)
        new = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], self.centroids)
        signature = n.tolist(), members.tolist()
        if not len(empty) and (signature == self.signature or np.array_equal(new, self.centroids)):
            self.converged = True
            self.close(n, d2)
            return []
        self.signature, self.centroids = signature, new
        return [x for x in map(self._reseed, empty) if x]

    def _reseed(self, cluster: int) -> tuple | None:
        for _ in range(len(self.spare)):
            at = self.next % len(self.spare)
            self.next += 1
            if not (self.centroids == self.spare[at]).all(axis=1).any():
                self.centroids[cluster] = self.spare[at]
                return int(cluster), int(self.spare_ids[at]), self.spare[at].tolist()
        return None

    def close(self, n: np.ndarray, d2: np.ndarray) -> None:
        self.sizes, self.inertia = n, float(d2.sum())


def _fit(blocks: PointBlocks, specs: list[KMeansSpec], given: dict) -> KMeansFit:
    order = random_vectors(blocks, specs)
    seeds = seed(blocks, specs, order, given)
    by_id = {s.gid: s for s in specs}
    runs = {key: _Restart(by_id[key[0]], x.copy(), order[key]) for key, (_, x) in seeds.items()}
    reseeds = []
    active = [key for key, run in runs.items() if run.spec.max_iter > 0]
    while active:
        found = blocks.cluster_sums([(runs[key].spec.group, runs[key].centroids) for key in active])
        for key, sums in zip(active, found):
            reseeds += [(*key, runs[key].iterations, *x) for x in runs[key].move(*sums)]
        active = [key for key in active if not runs[key].converged and runs[key].iterations < runs[key].spec.max_iter]
    # Fits stopped by the iteration cap have moved since their last assignment.
    last = [key for key, run in runs.items() if run.sizes is None]
    if last:
        for key, (n, _, _, d2) in zip(last, blocks.cluster_sums([(runs[key].spec.group, runs[key].centroids) for key in last])):
            runs[key].close(n, d2)

    rows = [(s.gid, r, *((run.inertia, run.iterations, run.converged) if (run := runs.get((s.gid, r))) else (0.0, 0, True)))
            for s in specs for r in range(s.n_init)]
    restarts = pd.DataFrame(rows, columns=["gid", "restart", "inertia", "iterations", "converged"]).sort_values(["gid", "inertia", "restart"])
    restarts["chosen"] = ~restarts.duplicated("gid")
    restarts = restarts.sort_values(["gid", "restart"]).reset_index(drop=True)
    best = [(r.gid, runs[r.gid, r.restart]) for r in restarts[restarts.chosen].itertuples() if (r.gid, r.restart) in runs]
    centroids = pd.DataFrame([(g, j, c, int(n)) for g, run in best for j, (c, n) in enumerate(zip(run.centroids.tolist(), run.sizes))],
                             columns=["gid", "cluster_id", "coords", "n_points"])
    first = pd.DataFrame([(*key, j, None if ids is None else int(ids[j]), c) for key, (ids, x) in seeds.items() for j, c in enumerate(x.tolist())],
                         columns=["gid", "restart", "cluster_id", "point_id", "coords"])
    distinct = {s.gid: len(order[s.gid, 0][0]) for s in specs}
    return KMeansFit(centroids, restarts, first, pd.DataFrame(reseeds, columns=["gid", "restart", "iteration", "cluster_id", "point_id", "coords"]),
                     {s.gid: min(s.k, distinct[s.gid]) for s in specs}, {s.gid: s.group for s in specs}, distinct)
