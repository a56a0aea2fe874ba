"""Points in packed blocks, and the passes over them that k-means needs.

A block is one row: the group, and ids and coordinates of some of its points
as NumPy bytes.  Blocks stay where the points lie, so no group is gathered in
one task, and they are cached, so a pass costs one job over a few rows.  Many
fits can use the points of one group without a copy of them.

Every pass returns per fit what its tasks found, merged by Spark: sums per
cluster, or the best few points.  None returns rows per point.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkclust.session import ship_package

#: Centroid values sent with one pass; more fits take several passes.
MAX_VALUES = 5_000_000
#: Up to so many tasks, their sums go straight to the driver; with more, Spark adds them up first.
FEW_TASKS = 16
#: Points with the highest score that a pass returns for every step of a forecast.
_TOP = 3
_PICKS = "fit int, step int, point_id long, score double, coords array<double>"


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def random_order(ids: np.ndarray, key: tuple) -> np.ndarray:
    """A number per point that depends on its id and the key alone; sorting by it shuffles the points."""
    salt = int.from_bytes(sha256(repr(key).encode()).digest()[:8], "little")
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(salt)).view(np.int64)


def square_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point to every centroid, summed dimension by dimension."""
    total = np.zeros((len(x), len(centroids)))
    for j in range(x.shape[1]):
        step = x[:, j:j + 1] - centroids[:, j]
        total += step * step
    return total


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every centroid."""
    return np.sqrt(square_distances(x, centroids))


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid of every point, the lowest on ties, and the distance to it.

    Works on one whole column of the points at a time; the distances are those of :func:`distances`.
    """
    columns, own, best = np.ascontiguousarray(x.T), np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    step, total = np.empty(len(x)), np.empty(len(x))
    for i, centroid in enumerate(centroids):
        total[:] = 0
        for column, value in zip(columns, centroid):
            np.subtract(column, value, out=step)
            np.multiply(step, step, out=step)
            total += step
        np.sqrt(total, out=total)
        less = total < best
        np.copyto(own, i, where=less)
        np.copyto(best, total, where=less)
    return own, best


class PointBlocks:
    """Cached blocks of ``points`` (gid, point_id, coords); the coords of one group have one length."""

    def __init__(self, points: DataFrame):
        ship_package(points.sparkSession)
        rows = points.select(F.col("gid").cast("long").alias("gid"), F.col("point_id").cast("long").alias("point_id"), "coords")
        self.blocks = rows.sortWithinPartitions("gid").mapInArrow(_pack, "gid long, ids binary, x binary").persist(StorageLevel.MEMORY_AND_DISK)
        self.tasks = 1 + (self.blocks.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0)

    def release(self) -> None:
        self.blocks.unpersist()

    def _of(self, wanted: dict) -> DataFrame:
        """Blocks of the groups that a pass asks for; those of finished fits stay where they are."""
        return self.blocks.where(F.col("gid").isin([int(g) for g in sorted(wanted)]))

    def cluster_sums(self, centroids: list[tuple[int, np.ndarray]]) -> list[tuple]:
        """Per (group, centroids): points, coordinate sums, member signature and squared distance of every cluster."""
        starts = np.cumsum([0, *(len(c) for _, c in centroids)])
        n, members, d2 = np.zeros(starts[-1], np.int64), np.zeros(starts[-1], np.int64), np.zeros(starts[-1])
        sums = np.zeros((starts[-1], max((c.shape[1] for _, c in centroids), default=0)))
        for part in _portions(centroids):
            wanted, width = _by_group([(centroids[i][0], (int(starts[i]), centroids[i][1])) for i in part]), max(centroids[i][1].shape[1] for i in part)
            names = [f"s{j}" for j in range(width)]
            schema = "slot int, n long, members long, d2 double, " + ", ".join(f"{s} double" for s in names)
            found = self._of(wanted).mapInArrow(_sums(wanted, width), schema)
            if self.tasks > FEW_TASKS:
                found = found.groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("n", "members", "d2", *names)))
            found = found.toPandas()
            slot = found["slot"].to_numpy()
            for total, column in ((n, "n"), (members, "members"), (d2, "d2")):
                np.add.at(total, slot, found[column].to_numpy())
            np.add.at(sums, (slot[:, None], np.arange(width)), found[names].to_numpy())
        return [(n[a:b], sums[a:b, :c.shape[1]], members[a:b], d2[a:b]) for a, b, (_, c) in zip(starts, starts[1:], centroids)]

    def shuffled(self, requests: list[tuple[int, tuple, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per (group, key, m): ids and coords of the first m distinct vectors in the key's random order.

        A vector stands where its first point does.  Fewer than m come back where a group has fewer.
        """
        if not requests:
            return []
        wanted = _by_group([(g, (i, key, m)) for i, (g, key, m) in enumerate(requests)])
        sizes = self.blocks.sparkSession.createDataFrame([(i, m) for i, (_, _, m) in enumerate(requests)], "fit int, m int")
        found = self.blocks.mapInArrow(_first(wanted), "fit int, point_id long, place long, coords array<double>")
        found = found.groupBy("fit", "coords").agg(F.min(F.struct("place", "point_id")).alias("p")).select("fit", "coords", "p.*")
        # One row per request.
        ranked = found.join(F.broadcast(sizes), "fit").withColumn("rank", F.row_number().over(Window.partitionBy("fit").orderBy("place", "point_id")))
        return _picked(ranked.where("rank <= m").toPandas().sort_values(["fit", "rank"]), len(requests))

    def farthest(self, starts: list[tuple[int, int, np.ndarray, int]], known: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per (group, point id, coords, m): m points, each with the largest summed distance to those before it.

        Ties go to the lowest point id; points equal to a chosen one are left
        out.  Each pass forecasts all picks that are missing from the points
        ``known`` so far, and finds the true pick after every step of the
        forecast.  True picks count up to the first wrong forecast, so the
        result is that of one pass per pick, in far fewer passes.
        """
        chosen = [([i], [np.asarray(c, float)]) for _, i, c, _ in starts]
        pools = [dict(zip(ids.tolist(), x)) for ids, x in known]
        open_ = [i for i, (*_, m) in enumerate(starts) if m > 1]
        while open_:
            asked, forecasts = [], {}
            for i in open_:
                forecasts[i] = _forecast(chosen[i][1], pools[i], starts[i][3])
                asked.append((starts[i][0], (i, np.array(chosen[i][1]), forecasts[i])))
            got = self._of(wanted := _by_group(asked)).mapInArrow(_scores(wanted), _PICKS)
            # Copies of one vector in several tasks count once, so that a forecast learns about different ones.
            got = got.groupBy("fit", "step", "coords").agg(F.min("point_id").alias("point_id"), F.max("score").alias("score")).withColumn(
                "rank", F.row_number().over(Window.partitionBy("fit", "step").orderBy(F.desc("score"), "point_id"))).where(F.col("rank") <= _TOP)
            best: dict = {}
            for r in got.toPandas().sort_values(["fit", "step", "rank"]).itertuples():
                pools[r.fit][r.point_id] = np.asarray(r.coords, float)
                best.setdefault((r.fit, r.step), (int(r.point_id), np.asarray(r.coords, float)))
            still = []
            for i in open_:
                ids, x = chosen[i]
                for step in range(len(forecasts[i]) + 1):
                    pick = best.get((i, step))
                    if pick is None or len(ids) == starts[i][3]:
                        break
                    ids.append(pick[0])
                    x.append(pick[1])
                    if step == len(forecasts[i]) or not np.array_equal(pick[1], forecasts[i][step]):
                        break
                if pick is not None and len(ids) < starts[i][3]:
                    still.append(i)
            open_ = still
        return [(np.array(ids, np.int64), np.array(x)) for ids, x in chosen]


def _portions(centroids: list[tuple[int, np.ndarray]]) -> list[list[int]]:
    """Fits whose centroids travel together."""
    parts, size = [], MAX_VALUES
    for i, (_, c) in enumerate(centroids):
        if size + c.size > MAX_VALUES:
            parts.append([])
            size = 0
        parts[-1].append(i)
        size += c.size
    return parts


def _by_group(pairs: list[tuple]) -> dict:
    out: dict = {}
    for group, value in pairs:
        out.setdefault(group, []).append(value)
    return out


def _picked(found: pd.DataFrame, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    out = [(np.zeros(0, np.int64), np.zeros((0, 0)))] * n
    for fit, rows in found.groupby("fit"):
        out[fit] = rows["point_id"].to_numpy(np.int64), np.stack([np.asarray(c, float) for c in rows["coords"]])
    return out


def _forecast(chosen: list[np.ndarray], pool: dict, m: int) -> np.ndarray:
    """The farthest picks that would follow if the points of ``pool`` were all there are."""
    ids, x = np.array(list(pool), np.int64), np.array(list(pool.values()))
    found: list = []
    if not len(ids):
        return np.zeros((0, len(chosen[0])))
    score, free = np.zeros(len(x)), np.ones(len(x), bool)
    for c in chosen:
        score, free = score + distances(x, c[None])[:, 0], free & (x != c).any(axis=1)
    while len(chosen) + len(found) < m - 1 and free.any():
        at = np.flatnonzero(free)
        c = x[at[np.lexsort((ids[at], -score[at]))[0]]]
        found.append(c)
        score, free = score + distances(x, c[None])[:, 0], free & (x != c).any(axis=1)
    return np.array(found).reshape(len(found), -1) if found else np.zeros((0, x.shape[1]))


# -- inside the tasks ----------------------------------------------------------------------------

def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        gid, ids = batch.column("gid").to_numpy(), batch.column("point_id").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], gid[1:] != gid[:-1])))
        x = batch.column("coords")
        rows = []
        for a, b in zip(starts, [*starts[1:], len(gid)]):
            # Adding 0 turns -0.0 into 0.0, so equal vectors have equal bytes.
            flat = x.slice(a, b - a).flatten().to_numpy(zero_copy_only=False).astype(float) + 0.0
            rows.append((gid[a], ids[a:b].astype(np.int64).tobytes(), flat.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["gid", "ids", "x"])


def _wanted(batches: Iterator[pa.RecordBatch], wanted: dict) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Ids, coordinates and what is asked for, of every block whose group is asked for."""
    for batch in batches:
        for i, gid in enumerate(batch.column("gid").to_pylist()):
            if gid in wanted:
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64)
                yield ids, np.frombuffer(batch.column("x")[i].as_buffer(), float).reshape(len(ids), -1), wanted[gid]


def _first_copies(x: np.ndarray) -> np.ndarray:
    """Where each distinct row of ``x`` stands first, in order."""
    x = np.ascontiguousarray(x)
    return np.sort(np.unique(x.view(f"V{x.shape[1] * 8}")[:, 0], return_index=True)[1])


def _sums(wanted: dict, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for ids, x, fits in _wanted(batches, wanted):
            sign = (mix(ids.view(np.uint64)) >> np.uint64(40)).astype(np.int64)
            for start, c in fits:
                own, near = nearest_centroid(x, c)
                k = len(c)
                if start not in found:
                    found[start] = np.zeros((2, k), np.int64), np.zeros((1 + width, k))
                whole, real = found[start]
                whole[0] += np.bincount(own, minlength=k)
                np.add.at(whole[1], own, sign)
                real[0] += np.bincount(own, near * near, minlength=k)
                for j in range(x.shape[1]):
                    real[1 + j] += np.bincount(own, x[:, j], minlength=k)
        for start, (whole, real) in found.items():
            some = np.flatnonzero(whole[0])
            yield pa.RecordBatch.from_arrays([pa.array((start + some).astype(np.int32)), *(pa.array(v[some]) for v in (*whole, *real))],
                                             ["slot", "n", "members", "d2", *(f"s{j}" for j in range(width))])
    return run


def _first(wanted: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for ids, x, asked in _wanted(batches, wanted):
            for fit, key, m in asked:
                place = random_order(ids, key)
                before = held.get(fit)
                if before is not None:
                    some = place <= before[1][-1] if len(before[1]) == m else slice(None)
                    both = np.concatenate((before[0], ids[some])), np.concatenate((before[1], place[some])), np.concatenate((before[2], x[some]))
                else:
                    both = ids, place, x
                by = np.lexsort((both[0], both[1]))
                rows = both[2][by]
                first = _first_copies(rows)[:m]
                held[fit] = both[0][by][first], both[1][by][first], rows[first]
        for fit, (ids, place, x) in held.items():
            yield _points(fit, x, point_id=ids, place=place)
    return run


def _scores(wanted: dict):
    """For each step of a forecast, the points with the largest summed distance to all before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for ids, x, asked in _wanted(batches, wanted):
            by = np.argsort(ids, kind="stable")
            by = by[_first_copies(x[by])]
            ids, x = ids[by], x[by]
            for fit, chosen, forecast in asked:
                score, free = np.zeros(len(x)), np.ones(len(x), bool)
                for step, c in enumerate((*chosen, *forecast), 1 - len(chosen)):
                    score, free = score + distances(x, c[None])[:, 0], free & (x != c).any(axis=1)
                    if step < 0 or not free.any():
                        continue
                    at = np.flatnonzero(free)
                    if len(at) > _TOP:
                        at = at[score[at] >= np.partition(score[at], -_TOP)[-_TOP]]
                    rows = ids[at], score[at], x[at]
                    if (fit, step) in held:
                        rows = tuple(np.concatenate(v) for v in zip(held[fit, step], rows))
                    by = np.lexsort((rows[0], -rows[1]))
                    by = by[_first_copies(rows[2][by])[:_TOP]]
                    held[fit, step] = tuple(v[by] for v in rows)
        for (fit, step), (ids, score, x) in held.items():
            yield _points(fit, x, step=np.full(len(ids), step, np.int32), point_id=ids, score=score)
    return run


def _points(fit: int, x: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    coords = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(x), fit, np.int32)), *map(pa.array, columns.values()), coords], ["fit", *columns, "coords"])
