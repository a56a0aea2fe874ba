"""Chunked clustering fed by streams.

``run_chunk_file_stream``: text chunk files land in a folder; each file is
one round of the runs of its set, in modification-time order per set.  The
landed file name starts with the set's name followed by ``__``.  Its lines
are parsed with the batch rules; within the file, the last line of a point
id wins.  All sets share one :class:`~chunkclust.plans.chunked.ChunkedJob`:
its next round takes the next waiting file of every set, so the number of
rounds is that of the longest queue and not that of all files.  A
micro-batch takes every file landed so far; it parses all of them in one
pass and stores a plan ``(set, round, file)`` under its epoch id, so a
replayed epoch redoes uncommitted rounds and skips committed ones.  End of
input is explicit: ``finish_chunk_file_stream`` folds the mini-clusters of
every run into its discard set once.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkclust.plans.chunked import ChunkedJob, ChunkedOptions, ChunkedResult
from chunkclust.session import path_exists, ship_package
from chunkclust.sources.lines import _parsed

def _job(spark: SparkSession, base: str, runs: pd.DataFrame, options: ChunkedOptions | None) -> ChunkedJob:
    """The shared job of all sets with the state of its last committed round."""
    none = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("set_id", "round_id", "n_points")})
    job = ChunkedJob(spark, None, runs, none, options, job_dir=f"{base}/job")
    job.resume()
    return job


def _plan(spark: SparkSession, base: str, epoch: int, pts: DataFrame, first: int) -> pd.DataFrame:
    """(set_id, round_id, file_name, n) of the epoch: the files with points, those of a set in rounds from ``first`` on."""
    stored = f"{base}/epochs/epoch={epoch}"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        files = pts.groupBy("set_id", "file_name").agg(F.count(F.lit(1)).alias("n"), F.max("mtime").alias("mtime"))
        order = Window.partitionBy("set_id").orderBy("mtime", "file_name")
        (files.withColumn("round_id", F.row_number().over(order) + F.lit(first - 1))
         .select("set_id", "round_id", "file_name", "n").write.mode("overwrite").parquet(stored))
    return spark.read.parquet(stored).toPandas()


def run_chunk_file_stream(spark: SparkSession, landing: str, point_sets: DataFrame, runs: pd.DataFrame,
                          base: str, options: ChunkedOptions | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Processes every file landed so far, one round per file; resumable from the checkpoint."""
    sets = point_sets.select("set_id", "name", "dims")
    name_to_set = {r["name"]: int(r["set_id"]) for r in sets.collect()}
    stream_sets = {int(x) for x in runs.set_id} & set(name_to_set.values())
    names = spark.createDataFrame([(k, v) for k, v in name_to_set.items() if v in stream_sets],
                                  "set_name string, set_id long")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.text(landing).select("value", F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_modification_time").alias("mtime"))
    ship_package(spark)

    def batch(df: DataFrame, epoch: int) -> None:
        # Within one file, ids grow with the byte offset, so they order its lines.
        lines = (df.withColumn("line_no", F.monotonically_increasing_id())
                 .withColumn("set_name", F.substring_index("file_name", "__", 1))
                 .join(F.broadcast(names), "set_name"))
        files = lines.select("file_name", "set_id").distinct()
        valid = (_parsed(files, lines.select("file_name", "line_no", F.col("value").alias("line")), sets)
                 .where(F.col("reason").isNull()))
        w = Window.partitionBy("file_name", "point_id").orderBy(F.col("line_no").desc())
        mtimes = lines.groupBy("file_name").agg(F.max("mtime").alias("mtime"))
        pts = (valid.withColumn("_r", F.row_number().over(w)).where("_r = 1")
               .select("set_id", "file_name", "point_id", "coords").join(mtimes, "file_name")
               .persist(StorageLevel.MEMORY_AND_DISK))
        job = _job(spark, base, runs, options)
        done = job.committed_rounds()
        plan = _plan(spark, base, epoch, pts, done)
        plan = plan[plan.round_id >= done]
        if len(plan):
            rounds = spark.createDataFrame([(x.file_name, int(x.round_id)) for x in plan.itertuples()], "file_name string, round_id int")
            (pts.join(F.broadcast(rounds), "file_name").select("set_id", "point_id", "coords", "round_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round_id")
             .parquet(f"{job.dir}/points"))
        for r, files in plan.groupby("round_id"):
            job.n0 = {int(x.set_id): int(x.n) for x in files.itertuples()}
            job.process_round(int(r), [int(x.run_id) for x in runs.itertuples() if int(x.set_id) in job.n0])
        pts.unpersist()

    q = (src.writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def finish_chunk_file_stream(spark: SparkSession, runs: pd.DataFrame, base: str,
                             options: ChunkedOptions | None = None) -> ChunkedResult | None:
    """Explicit end of input: the result with every mini-cluster in its nearest discard cluster.

    Nothing is written, so the stream can go on later.
    """
    job = _job(spark, base, runs, options)
    return job.finish() if job.committed_rounds() else None
