"""Chunked clustering fed by a stream of Parquet point rows.

Delivery files land in a folder and are read with Structured Streaming.
Rows of chunk ``dataN`` belong to week N (weeks start at
``first_week_start``).  The chunk's week closes 7 days after its start, and its
round runs ``lateness`` later, when the stream's clock, the latest
``arrived_at`` seen, gets there.  No point is lost after that:

* a point belongs to one round, settled by its first row: that of its chunk,
  or the next round to run if that one has run already, even one after the
  last chunk;
* later rows of the point replace its values until its round runs;
* rows that come after it are corrections.  They change no model and are kept
  in a table of their own (:func:`corrections`).

Equal rows count once.  Differing rows of one point with the same arrival time
are ignored, and rows without one are rejected.  What a row does depends on
arrival times only, not on how the stream was cut into batches, as long as
files land in the order of arrival; a file that lands after the rounds of its
time have run is taken as arriving at the next one.

Restart safety: each micro-batch writes its valid rows, rejected rows and
clock under its epoch id with overwrite, so a replayed batch changes nothing.
The rows of a round's time are placed in rounds when it runs, also with
overwrite, and a round counts once its model exists (see ChunkedJob), so a
stop between rounds resumes after the last committed one.

End of input is explicit: :func:`finish_point_stream` runs every round that
still has points, in week order.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.plans.chunked import ChunkedJob, ChunkedOptions, ChunkedResult
from chunkclust.session import path_exists
from chunkclust.sources.points import QUARANTINE_COLUMNS, _ROW, _with_reason
from chunkclust.streaming.clean_stream import landed_points

_WEEK = dt.timedelta(days=7)


_POINT = ["set_id", "point_id"]
_PLACED = "set_id long, point_id long, chunk_name string, arrived_at timestamp, coords array<double>, truth int"


def _chunk_week() -> F.Column:
    """Week of a row's chunk; null for names other than ``dataN``."""
    return F.nullif(F.regexp_extract("chunk_name", "^data([0-9]{1,6})$", 1), F.lit("")).cast("int")


def _close_time(first_week_start: str, week: int) -> dt.datetime:
    start = dt.datetime.fromisoformat(first_week_start).replace(tzinfo=dt.timezone.utc)
    return start + week * _WEEK


class PointStream:
    """State folder of one point stream: stored rows, clock, rounds and the chunked job."""

    def __init__(self, spark: SparkSession, point_sets: DataFrame, runs: pd.DataFrame, base: str,
                 first_week_start: str, lateness: dt.timedelta, options: ChunkedOptions | None = None):
        self.spark, self.runs, self.base = spark, runs, base
        self.sets = point_sets.select("set_id", "dims")
        self.first_week_start, self.lateness = first_week_start, lateness
        self.options = options

    # -- stored input ------------------------------------------------------------------------------
    def _next_round_at_arrival(self) -> F.Column:
        """Week of the first round that had not run when a row arrived."""
        first_run = F.unix_micros(F.lit(_close_time(self.first_week_start, 1) + self.lateness))
        passed = F.floor((F.unix_micros("arrived_at") - first_run) / F.lit(_WEEK // dt.timedelta(microseconds=1))).cast("int")
        return F.greatest(passed + 2, F.lit(max(self.closed_weeks(), default=0) + 1))

    def store_batch(self, df: DataFrame, epoch: int) -> None:
        """Writes one micro-batch: valid distinct rows by the next round at their arrival, rejected rows, clock."""
        reason = F.coalesce("reason", F.when(F.col("arrived_at").isNull(), "null_arrival"))
        tagged = _with_reason(df, self.sets).withColumn("reason", reason).persist()
        (tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.base}/invalid/epoch={epoch}"))
        (tagged.where(F.col("reason").isNull()).select(*_ROW).distinct().withColumn("due", self._next_round_at_arrival())
         .write.mode("overwrite").partitionBy("due").parquet(f"{self.base}/valid/epoch={epoch}"))
        (tagged.agg(F.max("arrived_at").alias("clock")).withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").parquet(f"{self.base}/clock/epoch={epoch}"))
        tagged.unpersist()

    def clock(self) -> dt.datetime | None:
        """Latest arrival time seen by the stream (one small row per epoch)."""
        if not path_exists(self.spark, f"{self.base}/clock"):
            return None
        us = self.spark.read.parquet(f"{self.base}/clock").agg(F.max(F.unix_micros("clock"))).first()[0]
        if us is None:
            return None
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(us))

    def _partitions(self, pattern: str) -> set[int]:
        """Values of the last partition column of the folders that match (a listing, no scan)."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{pattern}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return {int(st.getPath().getName().split("=", 1)[1]) for st in fs.globStatus(path) or []}

    def last_week(self) -> int:
        """The last week that has rows to place or points waiting for its round."""
        return max(self._partitions("valid/epoch=*/due=*") | self._partitions("placed/due=*/week=*"), default=0)

    # -- rounds ------------------------------------------------------------------------------------
    def _new_job(self) -> ChunkedJob:
        empty = pd.DataFrame({"set_id": pd.Series(dtype="int64"), "round_id": pd.Series(dtype="int64"),
                              "n_points": pd.Series(dtype="int64")})
        return ChunkedJob(self.spark, None, self.runs, empty, self.options, job_dir=f"{self.base}/job")

    def job(self) -> ChunkedJob:
        """The chunked job with the state of its last committed round loaded."""
        job = self._new_job()
        job.resume()
        return job

    def closed_weeks(self) -> list[int]:
        """Weeks whose round is committed (a listing of commit markers plus the small rounds table)."""
        n_committed = self._new_job().committed_rounds()
        if n_committed == 0:
            return []
        paths = [f"{self.base}/rounds/round={r}" for r in range(n_committed)]
        rows = self.spark.read.parquet(*paths).select("week").distinct().collect()
        return sorted(int(x["week"]) for x in rows)

    def placed(self) -> DataFrame:
        """Every row placed so far, with ``week``, the round of its point, and ``due``, the next round at its arrival."""
        schema = f"{_PLACED}, due int, week int"
        if not self._partitions("placed/due=*/week=*"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/placed")

    def place_rows(self, week: int) -> None:
        """Settles the rounds of the points whose rows arrived before the round of ``week`` ran, but after the one before."""
        if week not in self._partitions("valid/epoch=*/due=*"):
            return
        rows = self.spark.read.parquet(f"{self.base}/valid").where(F.col("due") == week).select(*_ROW).distinct()
        # Differing rows of one time say nothing certain about their point.
        rows = (rows.groupBy(*_POINT, "arrived_at").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("chunk_name", "coords", "truth")))
                .where("n = 1").drop("n"))
        first = rows.groupBy(*_POINT).agg(F.greatest(F.lit(week), F.min_by(_chunk_week(), "arrived_at")).alias("first_week"))
        settled = self.placed().where(F.col("due") < week).groupBy(*_POINT).agg(F.min("week").alias("settled_week"))
        weeks = first.join(settled, _POINT, "left").select(*_POINT, F.coalesce("settled_week", "first_week").alias("week"))
        rows.join(weeks, _POINT).write.mode("overwrite").partitionBy("week").parquet(f"{self.base}/placed/due={week}")

    def _round_points(self, week: int) -> DataFrame:
        """Points of one round with the latest values that arrived before it ran (partition-pruned read)."""
        values = F.struct("coords", "arrived_at", "chunk_name")
        return (self.placed().where((F.col("week") == week) & (F.col("due") <= week)).groupBy(*_POINT)
                .agg(F.max_by(values, "arrived_at").alias("v")).select(*_POINT, "v.*"))

    def close_round(self, week: int, job: ChunkedJob) -> None:
        """Places the rows that arrived before the round of ``week``, and runs it as the job's next round if it has points."""
        self.place_rows(week)
        if week not in self._partitions("placed/due=*/week=*"):
            return
        r = len(job._tables)
        close = F.timestamp_micros(F.unix_micros(F.lit(_close_time(self.first_week_start, 0)))
                                   + _chunk_week().cast("long") * F.lit(_WEEK // dt.timedelta(microseconds=1)))
        set_ids = sorted(set(int(x) for x in self.runs.set_id))
        run_sets = F.broadcast(self.spark.createDataFrame([(s,) for s in set_ids], "set_id long"))
        pts = self._round_points(week).join(run_sets, "set_id")
        (pts.select("set_id", "point_id", "coords").write.mode("overwrite")
         .parquet(f"{job.dir}/points/round_id={r}"))
        stats = (pts.groupBy("set_id").agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count(F.when(F.col("arrived_at") >= close, 1)).alias("n_late")))
        (stats.withColumn("round_id", F.lit(r)).withColumn("week", F.lit(week))
         .withColumn("chunk_name", F.lit(f"data{week}"))
         .write.mode("overwrite").parquet(f"{self.base}/rounds/round={r}"))
        counts = {int(x["set_id"]): int(x["n_points"])
                  for x in self.spark.read.parquet(f"{self.base}/rounds/round={r}").collect()}
        # A run starts with the first week that has points of its set.
        job.n0 = counts
        ids = [int(x.run_id) for x in self.runs.itertuples() if int(x.run_id) in job.m.ds or counts.get(int(x.set_id))]
        job.process_round(r, ids)

    def advance(self, to_end: bool = False) -> ChunkedJob | None:
        """Runs, in week order, every round whose time has come, or with ``to_end`` all that have points."""
        clock = self.clock()
        week, job = max(self.closed_weeks(), default=0) + 1, None
        while week <= self.last_week() and (to_end or (clock and _close_time(self.first_week_start, week) + self.lateness <= clock)):
            job = job or self.job()
            self.close_round(week, job)
            week += 1
        return job


def run_point_stream(spark: SparkSession, landing: str, point_sets: DataFrame, runs: pd.DataFrame, base: str,
                     first_week_start: str, lateness: dt.timedelta = dt.timedelta(days=21),
                     options: ChunkedOptions | None = None, max_files_per_trigger: int | None = None) -> None:
    """Processes every delivery landed so far (available-now trigger), resuming from the checkpoint."""
    ps = PointStream(spark, point_sets, runs, base, first_week_start, lateness, options)
    src = landed_points(spark, landing, max_files_per_trigger)

    def batch(df: DataFrame, epoch: int) -> None:
        ps.store_batch(df, epoch)
        ps.advance()

    q = (src.writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def finish_point_stream(spark: SparkSession, point_sets: DataFrame, runs: pd.DataFrame, base: str,
                        first_week_start: str, options: ChunkedOptions | None = None) -> ChunkedResult | None:
    """Explicit end of input: runs every round that still has points, in week order."""
    ps = PointStream(spark, point_sets, runs, base, first_week_start, dt.timedelta(0), options)
    job = ps.advance(to_end=True) or ps.job()
    return job.finish() if job.committed_rounds() else None


def stream_round_log(spark: SparkSession, base: str, result: ChunkedResult) -> DataFrame:
    """Round log of a point stream with each round's chunk, points and late points per set."""
    rounds = spark.read.parquet(f"{base}/rounds").select("round_id", "set_id", "chunk_name", "n_points", "n_late")
    runs = result.runs_df().select("run_id", "set_id")
    log = result.log()
    return (log.join(runs, "run_id").join(rounds, ["round_id", "set_id"], "left")
            .select("run_id", "round_id", "set_id", "chunk_name",
                    F.coalesce("n_points", F.lit(0)).alias("n_points"), F.coalesce("n_late", F.lit(0)).alias("n_late"),
                    "nof_cluster_discard", "nof_point_discard", "nof_cluster_compression",
                    "nof_point_compression", "nof_point_retained"))


def _placed(spark: SparkSession, base: str) -> DataFrame:
    none = spark.createDataFrame([], "set_id long, dims int")
    return PointStream(spark, none, pd.DataFrame(), base, "1970-01-01", dt.timedelta(0)).placed()


def too_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows that arrived after their chunk's round had run, with the round that took them in.

    ``round_no`` is null for corrections of points whose round had run.
    """
    return _placed(spark, base).where(_chunk_week() < F.col("due")).select(
        "set_id", "point_id", "chunk_name", "arrived_at", F.when(F.col("week") >= F.col("due"), F.col("week")).alias("round_no"))


def corrections(spark: SparkSession, base: str) -> DataFrame:
    """Rows that arrived after the round of their point had run, with that round."""
    return _placed(spark, base).where("week < due").select(
        "set_id", "point_id", "chunk_name", "arrived_at", "coords", "truth", F.col("week").alias("round_no"))
