"""Chunked single-pass clustering for many runs at once.

Each run clusters one data set chunk by chunk.  Its first round with points
starts the model: k-means on an exact-size sample gives the discard set (DS);
fine k-means on the rest gives mini-clusters (CS, more than one point) and
retained points (RS).  Every later round routes its chunk: a point joins the
nearest DS whose Mahalanobis distance is below ``alpha * sqrt(dims)``, else the
nearest such CS, else it is retained.  When no CS exists, RS is re-clustered;
close CS can be merged each round; after the last round every CS joins its
nearest DS.  A cluster is only a summary, so points are never kept.

Execution:

* all runs advance together, round by round; one routing job per round
  serves every run (the runs' summaries go to every task);
* within a round the model is frozen while the chunk is routed (optionally
  per sub-batch), so results do not depend on row order or partitioning;
* every round is also published as if it were the last: its mini-clusters are
  folded into a copy of the discard set, and the run goes on with the model
  as it was.  So the end of input needs no further work, and a committed
  round is never rewritten;
* the round's tables -- routing decisions, retained points, model -- are
  written below the job folder, the model last; a round counts once its model
  is complete, and a stopped job resumes after the last such round, redoing a
  half-written one from scratch;
* retained points stay in Spark tables; only summaries reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import asdict, dataclass, field
from decimal import Decimal

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.operators.kmeans import KMeansSpec, fit_kmeans
from chunkclust.operators.model import Clusters, Summary, fold, merge_close
from chunkclust.operators.routing import Gate, route, routed_summaries
from chunkclust.operators.sample import mark_smallest, unsampled_values
from chunkclust.operators.summary import SUMMARY, SUMMARY_TYPES, summarize
from chunkclust.session import checkpoint_root, path_exists, ship_package, side_by_side

RUN_COLUMNS = ["run_id", "set_id", "dims", "k", "large_k", "max_iter", "init", "very_few", "alpha",
               "sample_ratio", "start_mode", "merge_cs", "label_retained", "seed"]

#: Clusters of a round.  Stages: as started, routed, merged, final (what the next round takes up) and
#: ended (had it been the last).  A row of kind RS holds the number of retained points.
MODEL_SCHEMA = f"run_id long, round_id int, stage string, set_kind string, cluster_id int, {SUMMARY_TYPES}"
_POINT = "run_id long, point_id long, coords array<double>"


@dataclass
class ChunkedOptions:
    """Variants of the algorithm.

    complement: 'by_id' (every point of the first round counted once) or
        'by_value' (distinct coordinates not in the sample).
    sub_batches: route each chunk in this many hash-cut parts, each against
        the model as it stood at the part's start.
    fold: last CS -> DS fold, 'frozen' (all measured before any joins) or
        'sequential' (each join moves the target first).
    recluster_always: re-cluster the retained points after every round, not
        only when no mini-cluster is left.
    equal_only: a cluster of equal points takes in only points equal to them.
    stop_after_round: stop after committing this round (used to resume).
    """
    complement: str = "by_id"
    sub_batches: int = 1
    fold: str = "frozen"
    recluster_always: bool = False
    equal_only: bool = False
    stop_after_round: int | None = None


@dataclass
class _Model:
    ds: dict[int, Clusters] = field(default_factory=dict)     # by run
    cs: dict[int, Clusters] = field(default_factory=dict)
    rs: dict[int, int] = field(default_factory=dict)          # retained points


def _ranked(clusters: Clusters) -> Clusters:
    """The clusters under new ids, by size ascending, ties to the lower old id."""
    return dict(enumerate(clusters[c] for c in sorted(clusters, key=lambda c: (clusters[c].n, c))))


class ChunkedJob:
    """One batch of chunked runs over accepted points with rounds."""

    def __init__(self, spark: SparkSession, points: DataFrame, runs: pd.DataFrame, rounds: pd.DataFrame,
                 options: ChunkedOptions | None = None, job_dir: str | None = None, key: str = ""):
        self.spark = spark
        self.options = options or ChunkedOptions()
        self.runs = runs.set_index("run_id", drop=False)
        rounds = rounds[rounds.n_points > 0].sort_values("round_id")
        first, last = (rounds.drop_duplicates("set_id", keep=k).set_index("set_id") for k in ("first", "last"))
        self.n0 = first.n_points.to_dict()
        self.first_round = {int(r.run_id): int(first.round_id[r.set_id]) for r in runs.itertuples() if r.set_id in first.index}
        self.last_round = {int(r.run_id): int(last.round_id[r.set_id]) for r in runs.itertuples() if r.set_id in last.index}
        self.points_in = points
        if job_dir is None:
            h = hashlib.sha1(repr((key, runs.to_csv(index=False), asdict(self.options) | {"stop_after_round": None}))
                             .encode()).hexdigest()[:16]
            job_dir = f"{checkpoint_root(spark)}/chunked-{h}"
        self.dir = job_dir
        self.m = _Model()
        self.failed: dict = {}
        self._tables: dict[int, set] = {}

    # -- storage -------------------------------------------------------------------------------
    def _rd(self, r: int) -> str:
        return f"{self.dir}/round={r}"

    def _write(self, df: DataFrame, r: int, name: str):
        """Adds to a table of round r; what a stopped attempt at the round left there is overwritten."""
        more = name in self._tables.get(r, set())
        df.write.mode("append" if more else "overwrite").parquet(f"{self._rd(r)}/{name}")
        self._tables.setdefault(r, set()).add(name)

    def _rows(self, rows: list, schema: str) -> DataFrame:
        """A small table in one partition."""
        return self.spark.createDataFrame(rows, schema).coalesce(1)

    def _runs_df(self, ids) -> DataFrame:
        rows = [(int(i), int(self.runs.loc[i, "set_id"]), int(self.runs.loc[i, "seed"])) for i in ids]
        return F.broadcast(self.spark.createDataFrame(rows, "run_id long, set_id long, seed long"))

    def _round_points(self, r: int, ids) -> DataFrame:
        p = self.spark.read.parquet(f"{self.dir}/points").where(F.col("round_id") == r)
        return p.join(self._runs_df(ids), "set_id").select("run_id", "seed", "point_id", "coords")

    # -- model helpers ---------------------------------------------------------------------------
    def _thr(self, run: int) -> float:
        return float(self.runs.loc[run, "alpha"]) * math.sqrt(float(self.runs.loc[run, "dims"]))

    def _route_model(self, ids) -> dict:
        return {int(run): tuple(Gate.of(of.get(run, {}), self._thr(run), self.options.equal_only) for of in (self.m.ds, self.m.cs)) for run in ids}

    def _model_rows(self, r: int, stage: str, ids, ds: dict | None = None) -> list:
        """Rows of a stage; with ``ds``, of these discard clusters alone."""
        kinds = (("DS", self.m.ds), ("CS", self.m.cs)) if ds is None else (("DS", ds),)
        rows = [(int(run), r, stage, kind, int(c), *s.values())
                for run in ids for kind, of in kinds for c, s in sorted(of.get(run, {}).items())]
        return rows + [(int(run), r, stage, "RS", None, int(self.m.rs.get(run, 0)), *[None] * 5) for run in ids]

    # -- steps -----------------------------------------------------------------------------------
    def _fit(self, pts: DataFrame, jobs: list) -> tuple[DataFrame, dict[int, Clusters], dict]:
        """k-means for (gid, run, k) jobs on ``pts`` (gid, point_id, coords).

        Returns the assigned points, the clusters and the number of distinct vectors, counted up to 2k, per gid.
        """
        specs = []
        for gid, run, k in jobs:
            init = self.runs.loc[run, "init"]
            specs.append(KMeansSpec(gid, int(k), int(self.runs.loc[run, "max_iter"]),
                                    init if init in ("random", "farthest") else "random", 1,
                                    int(self.runs.loc[run, "seed"])))
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
        fit = fit_kmeans(self.spark, pts, specs)
        a = fit.assign(pts).persist(StorageLevel.MEMORY_AND_DISK)
        found: dict = {}
        for r in summarize(a, ["gid", "cluster_id"]).toPandas().itertuples():
            found.setdefault(int(r.gid), {})[int(r.cluster_id)] = Summary.of(r)
        pts.unpersist()
        return a, found, fit.distinct

    def _split_cs_rs(self, r: int, a: DataFrame, phase: int, found: dict, runs):
        """Fine clusters of ``phase`` -> CS (n > 1, ids by size rank) and RS (single points)."""
        singles = []
        for run in runs:
            fine = found.get(run * 10 + phase, {})
            self.m.cs[run] = _ranked({c: s for c, s in fine.items() if s.n > 1})
            alone = [c for c, s in fine.items() if s.n == 1]
            singles += [(run * 10 + phase, c) for c in alone]
            self.m.rs[run] = self.m.rs.get(run, 0) + len(alone)
        if singles:
            sdf = F.broadcast(self.spark.createDataFrame(singles, "gid long, cluster_id int"))
            self._write(a.join(sdf, ["gid", "cluster_id"])
                        .select(F.floor(F.col("gid") / 10).alias("run_id"), "point_id", "coords", F.lit(r).alias("round_id")), r, "singles")

    def _route(self, r: int, pts: DataFrame, ids):
        """Routes ``pts`` (run_id, point_id, coords) against the frozen model, then updates it."""
        model = self._route_model(ids)
        ship_package(self.spark)
        _, found = side_by_side(self.spark, lambda: self._write(route(pts, model).withColumn("round_id", F.lit(r)), r, "routes"),
                                lambda: routed_summaries(pts, model).toPandas())
        for x in found.itertuples():
            run = int(x.run_id)
            if x.set_kind == "RS":
                self.m.rs[run] = self.m.rs.get(run, 0) + int(x.n)
            else:
                clusters = self.m.ds[run] if x.set_kind == "DS" else self.m.cs[run]
                clusters[int(x.cluster_id)] += Summary.of(x)

    def _route_round(self, r: int, pts: DataFrame, ids):
        m = max(1, int(self.options.sub_batches))
        if m == 1:
            self._route(r, pts, ids)
            return
        part = F.pmod(F.xxhash64(F.col("point_id"), F.lit("sub")), F.lit(m))
        for j in range(m):
            self._route(r, pts.where(part == j), ids)

    def _recluster(self, r: int, ids):
        """New mini-clusters from the retained points, under ids that follow those in use."""
        todo = [run for run in ids if (self.options.recluster_always or not self.m.cs.get(run)) and self.m.rs.get(run, 0) >= 2]
        if not todo:
            return
        rs = self.result().retained().join(self._runs_df(todo).select("run_id"), "run_id")
        a, found, distinct = self._fit(rs.select((F.col("run_id") * 10 + 5).alias("gid"), "point_id", "coords"),
                                       [(run * 10 + 5, run, int(self.runs.loc[run, "large_k"])) for run in todo])
        names = []
        for run in todo:
            gid = run * 10 + 5
            # Equal points alone stay retained.
            if distinct.get(gid, 0) < 2:
                continue
            fine = found[gid]
            first = max(self.m.cs[run], default=-1) + 1
            order = sorted((c for c in fine if fine[c].n > 1), key=lambda c: (fine[c].n, c))
            new = {c: first + i for i, c in enumerate(order)}
            self.m.cs[run] |= {new[c]: fine[c] for c in order}
            self.m.rs[run] -= sum(fine[c].n for c in order)
            names += [(gid, int(c), new.get(c)) for c in fine]
        if names:
            mdf = F.broadcast(self.spark.createDataFrame(names, "gid long, cluster_id int, new_id int"))
            self._write(a.join(mdf, ["gid", "cluster_id"]).select(
                F.floor(F.col("gid") / 10).alias("run_id"), F.lit(r).alias("round_id"), "point_id",
                F.when(F.col("new_id").isNotNull(), "CS").otherwise("RS").alias("set_kind"), F.col("new_id").alias("cluster_id")), r, "recluster")
        a.unpersist()

    # -- first round of a run -----------------------------------------------------------------------------------
    def _init(self, r: int, ids):
        """Starts the model of ``ids`` from their points of round r."""
        p0 = self._round_points(r, ids)
        sizes = {}
        for run in ids:
            n0 = int(self.n0.get(int(self.runs.loc[run, "set_id"]), 0))
            sizes[run] = math.floor(Decimal(repr(float(self.runs.loc[run, "sample_ratio"]))) * n0)
        h = F.xxhash64(F.col("seed"), F.col("run_id"), F.lit("sample"), F.col("point_id"))
        marked = mark_smallest(self.spark, p0.withColumn("h", h), "run_id", sizes)
        comp = unsampled_values(marked) if self.options.complement == "by_value" else marked.where("not sampled")
        side_by_side(self.spark, lambda: self._write(marked.where("sampled").select("run_id", "point_id", "coords"), r, "sample"),
                     lambda: self._write(comp.select("run_id", "point_id", "coords"), r, "complement"))
        sample = self.spark.read.schema(_POINT).parquet(f"{self._rd(r)}/sample")
        comp = self.spark.read.schema(_POINT).parquet(f"{self._rd(r)}/complement")

        def of(points: DataFrame, runs: list, phase: int) -> DataFrame:
            return points.where(F.col("run_id").isin([int(x) for x in runs])).select((F.col("run_id") * 10 + phase).alias("gid"), "point_id", "coords")

        def jobs(runs: list, phase: int, k: str) -> list:
            return [(run * 10 + phase, run, int(self.runs.loc[run, k])) for run in runs]

        cmode = [run for run in ids if self.runs.loc[run, "start_mode"] == "complement"]
        omode = [run for run in ids if self.runs.loc[run, "start_mode"] == "outliers"]
        pts = of(sample, cmode, 0).unionByName(of(comp, cmode, 1)).unionByName(of(sample, omode, 2))
        a, found, _ = self._fit(pts, jobs(cmode, 0, "k") + jobs(cmode, 1, "large_k") + jobs(omode, 2, "large_k"))
        for run in cmode:
            self.m.ds[run] = _ranked(found.get(run * 10, {}))
        self._split_cs_rs(r, a, 1, found, cmode)
        flags = []
        for run in omode:
            very_few, fine = int(self.runs.loc[run, "very_few"]), found.get(run * 10 + 2, {})
            if all(s.n <= very_few for s in fine.values()):
                self.failed[run] = f"no cluster has more than very_few={very_few} points"
            flags += [(run * 10 + 2, int(c), s.n <= very_few) for c, s in fine.items() if run not in self.failed]
        ok = [run for run in omode if run not in self.failed]
        if ok:
            fdf = F.broadcast(self.spark.createDataFrame(flags, "gid long, cluster_id int, outlier boolean"))
            pts = a.join(fdf, ["gid", "cluster_id"]).select((F.col("gid") + F.when(F.col("outlier"), 2).otherwise(1)).alias("gid"), "point_id", "coords")
            b, found, _ = self._fit(pts, jobs(ok, 3, "k") + jobs(ok, 4, "large_k"))
            for run in ok:
                self.m.ds[run] = _ranked(found.get(run * 10 + 3, {}))
            self._split_cs_rs(r, b, 4, found, ok)
            b.unpersist()
            self._route_round(r, comp.where(F.col("run_id").isin([int(x) for x in ok])), ok)
        a.unpersist()
        if len(ok) < len(omode):
            self._write(self._rows([(int(run), self.failed[run]) for run in omode if run in self.failed], "run_id long, reason string"), r, "failed")

    def _alive(self, ids):
        return [run for run in ids if run not in self.failed]

    # -- driver ------------------------------------------------------------------------------------------
    def committed_rounds(self) -> int:
        """Number of rounds 0, 1, ... that are complete, from one listing; the tables of each are noted."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.dir}/round=*/*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict = {}
        for st in fs.globStatus(pattern) or []:
            table = st.getPath().getParent()
            found.setdefault(int(table.getParent().getName().split("=", 1)[1]), set()).add(table.getName())
        n = next(r for r in range(len(found) + 1) if "model" not in found.get(r, ()))
        self._tables = {r: found[r] for r in range(n)}
        return n

    def resume(self) -> int:
        """Loads the state of the last committed round; returns the next round to run."""
        n = self.committed_rounds()
        if not n:
            return 0
        res = self.result()
        model = res.model().where(F.col("stage") == "final").toPandas()
        # A run without points in the last rounds has its model in an earlier one.
        model = model[model.round_id == model.groupby("run_id").round_id.transform("max")]
        for x in model.itertuples():
            run = int(x.run_id)
            if x.set_kind == "RS":
                self.m.rs[run] = int(x.n)
                self.m.ds.setdefault(run, {})
                self.m.cs.setdefault(run, {})
            else:
                (self.m.ds if x.set_kind == "DS" else self.m.cs).setdefault(run, {})[int(x.cluster_id)] = Summary.of(x)
        self.failed = {int(x["run_id"]): x["reason"] for x in res.union("failed", "run_id long, reason string").collect()}
        return n

    def _ensure_points(self):
        if not path_exists(self.spark, f"{self.dir}/points/_SUCCESS"):
            sets = F.broadcast(self.spark.createDataFrame(
                [(int(x),) for x in sorted(set(self.runs.set_id))], "set_id long"))
            (self.points_in.join(sets, "set_id").select("set_id", "point_id", "coords", "round_id")
             .write.mode("overwrite").partitionBy("round_id").parquet(f"{self.dir}/points"))

    def process_round(self, r: int, ids) -> None:
        """Round r for runs ``ids`` (points under ``<job>/points/round_id=r``), then commit.

        Runs without a model start with this round's points; the others route them.
        """
        self._tables.pop(r, None)
        ids = self._alive(ids)
        new = [run for run in ids if run not in self.m.ds]
        known = [run for run in ids if run in self.m.ds]
        rows = []
        if new:
            self._init(r, new)
            ids = self._alive(ids)
            rows += self._model_rows(r, "init", [run for run in new if run in ids])
        if known:
            self._route_round(r, self._round_points(r, known), known)
        self._recluster(r, ids)
        rows += self._model_rows(r, "routed", ids)
        for run in ids:
            if bool(self.runs.loc[run, "merge_cs"]) and len(self.m.cs[run]) > 1:
                self.m.cs[run] = merge_close(self.m.cs[run], self._thr(run), self.options.equal_only)
        rows += self._model_rows(r, "merged", ids) + self._model_rows(r, "final", ids)
        ended = {run: fold(self.m.ds[run], self.m.cs[run], int(self.runs.loc[run, "k"]), self.options.fold == "sequential") for run in ids}
        rows += self._model_rows(r, "ended", ids, ended)
        self._write(self._rows(rows, MODEL_SCHEMA), r, "model")

    def finish(self) -> "ChunkedResult":
        """End of input after the last committed round, which holds the folded model already."""
        last = len(self._tables) - 1
        latest = self.result().model().where("stage = 'ended'").groupBy("run_id").agg(F.max("round_id").alias("r")).collect() if last >= 0 else []
        self.last_round = {int(x["run_id"]): int(x["r"]) for x in latest}
        return self.result()

    def result(self) -> "ChunkedResult":
        return ChunkedResult(self.spark, self.dir, self._tables, self.last_round, self.failed, self.runs)

    def run(self) -> "ChunkedResult":
        """Runs every round not yet committed (resuming a stopped job) and returns the tables."""
        start = self.resume()
        self._ensure_points()
        top = max(self.last_round.values(), default=-1)
        for r in range(start, top + 1):
            self.process_round(r, [run for run, last in self.last_round.items() if self.first_round[run] <= r <= last])
            if self.options.stop_after_round is not None and r >= self.options.stop_after_round:
                break
        return self.result()


class ChunkedResult:
    """Tables of a finished (or stopped) chunked job."""

    def __init__(self, spark, job_dir, tables, last_round, failed, runs):
        self.spark, self.dir, self.tables = spark, job_dir, tables
        self.last_round, self.failed, self.runs = last_round, failed, runs

    def union(self, name: str, schema: str) -> DataFrame:
        """A table of all rounds; empty where no round has it."""
        paths = [f"{self.dir}/round={r}/{name}" for r in sorted(self.tables) if name in self.tables[r]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _last(self) -> DataFrame:
        rows = [(int(k), int(v)) for k, v in self.last_round.items() if k not in self.failed]
        return F.broadcast(self.spark.createDataFrame(rows, "run_id long, last_round int"))

    def model(self) -> DataFrame:
        return self.union("model", MODEL_SCHEMA)

    def stage(self, stage: str, kind: str) -> DataFrame:
        """Clusters of one stage and kind in each run's last round."""
        m = self.model().where((F.col("stage") == stage) & (F.col("set_kind") == kind))
        return m.join(self._last(), "run_id").where("round_id = last_round").select("run_id", "cluster_id", *SUMMARY)

    def final_ds(self) -> DataFrame:
        return self.stage("ended", "DS")

    def snapshots(self) -> DataFrame:
        """The discard clusters with which each run would have ended after each round, and the points then retained."""
        ended = self.model().where("stage = 'ended'")
        retained = ended.where("set_kind = 'RS'").select("run_id", "round_id", F.col("n").alias("n_retained"))
        return ended.where("set_kind = 'DS'").drop("stage", "set_kind").join(F.broadcast(retained), ["run_id", "round_id"])

    def log(self) -> DataFrame:
        """Clusters and points of each kind after every round; the last round has its mini-clusters folded."""
        m = self.model().join(self._last(), "run_id", "left")
        m = m.where(F.col("stage") == F.when(F.col("round_id") == F.col("last_round"), "ended").otherwise("final"))

        def of(kind: str, points: bool):
            n = F.when(F.col("set_kind") == kind, F.col("n") if points else F.lit(1))
            return F.coalesce(F.sum(n), F.lit(0)).cast("long")

        return m.groupBy("run_id", "round_id").agg(
            of("DS", False).alias("nof_cluster_discard"), of("DS", True).alias("nof_point_discard"),
            of("CS", False).alias("nof_cluster_compression"), of("CS", True).alias("nof_point_compression"),
            of("RS", True).alias("nof_point_retained"))

    def rs_added(self) -> DataFrame:
        """Every point that was retained: single points of fine clusters, and points that no cluster took in."""
        singles = self.union("singles", f"{_POINT}, round_id int")
        routed = self.union("routes", f"{_POINT}, round_id int, set_kind string, cluster_id int").where("set_kind = 'RS'")
        return singles.unionByName(routed.select(*singles.columns))

    def retained(self) -> DataFrame:
        """Points still retained: (run_id, point_id, coords, round_id)."""
        return self.rs_added().join(self.reclusters().where("set_kind = 'CS'"), ["run_id", "point_id"], "left_anti")

    def routes(self) -> DataFrame:
        return self.union("routes", "run_id long, point_id long, round_id int, set_kind string, cluster_id int")

    def reclusters(self) -> DataFrame:
        return self.union("recluster", "run_id long, round_id int, point_id long, set_kind string, cluster_id int")

    def runs_df(self) -> DataFrame:
        cols = ["run_id", "set_id", "dims", "alpha", "label_retained", "merge_cs", "start_mode"]
        pdf = self.runs[cols].copy()
        pdf = pdf[~pdf.run_id.isin(list(self.failed))]
        return F.broadcast(self.spark.createDataFrame(
            [(int(r.run_id), int(r.set_id), int(r.dims), float(r.alpha), bool(r.label_retained), bool(r.merge_cs),
              str(r.start_mode)) for r in pdf.itertuples()],
            "run_id long, set_id long, dims int, alpha double, label_retained boolean, merge_cs boolean, "
            "start_mode string"))
