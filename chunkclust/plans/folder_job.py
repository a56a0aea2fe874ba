"""The whole job on folders of text files: read the chunks, cluster them, leave the result files.

    cluster_folders(spark, {"sensors": ("/landing/sensors", 3)}, "/results", k=10, alpha=2.0)

Every data set is a folder of headerless files, ``index,c1,...,cd`` a line;
the last part of a file's name is its chunk, and rounds follow the chunks'
names.  All folders are clustered side by side.  Below ``out``, each set gets

* ``labels/set_name=<name>``: one JSON object that maps the id of every point
  to its cluster, -1 for outliers.  It is cut into part files, which read one
  after the other make up the object, so no task holds it;
* ``round_log/set_name=<name>``: a CSV file with the counts of every round;

and ``rejected`` holds the lines that did not become points, with reasons.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkclust.plans.chunked import ChunkedJob, ChunkedOptions
from chunkclust.plans.chunked_queries import ROUND_LOG, label_points
from chunkclust.session import work_folder
from chunkclust.sources.accepted import chunk_rounds, with_rounds
from chunkclust.sources.lines import accepted_text_points, quarantine_lines


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every file below a folder; names are relative to it, lines count from 1."""
    meta = F.col("_metadata")
    # Paths come URL-encoded, except that a plus sign stands for itself.
    path = F.url_decode(F.replace(meta["file_path"], F.lit("+"), F.lit("%2B")))
    root = f"/{folder.split('://')[-1].strip('/')}/"
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.element_at(F.split(path, re.escape(root), 2), 2).alias("file_name"), meta["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    # Large files are read in blocks: a line's number is its place in the block after the lines of those before.
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    starts = blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def cluster_folders(spark: SparkSession, folders: dict[str, tuple[str, int]], out: str, k: int = 10, large_k: int | None = None,
                    max_iter: int = 10, init: str = "random", sample_ratio: float = 0.7, alpha: float = 2.0, very_few: int = 500,
                    start_mode: str = "complement", merge_cs: bool = False, seed: int = 0, options: ChunkedOptions | None = None) -> None:
    """Clusters every folder of ``{name: (path, dims)}`` and writes the result files below ``out``.

    ``large_k`` is 3 k unless given; the other settings are those of a chunked
    run.  A folder without valid lines gets no files.
    """
    sets = spark.createDataFrame([(i, name, dims) for i, (name, (_, dims)) in enumerate(folders.items())], "set_id long, set_name string, dims int")
    lines = [read_lines(spark, path).withColumn("file_name", F.concat(F.lit(f"{i}/"), "file_name")) for i, (path, _) in enumerate(folders.values())]
    work = work_folder(spark, "folder-job")
    reduce(DataFrame.unionAll, lines).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    files = lines.select("file_name").distinct().withColumn("set_id", F.substring_index("file_name", "/", 1).cast("long"))
    named = F.broadcast(sets.select("set_id", "set_name"))
    rejected = quarantine_lines(files, lines, sets).withColumn("set_id", F.substring_index("file_name", "/", 1).cast("long")).join(named, "set_id")
    rejected.select("set_name", F.regexp_replace("file_name", "^[0-9]+/", "").alias("file_name"), "line_no", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    accepted_text_points(files, lines, sets).write.parquet(f"{work}/points")
    points = spark.read.parquet(f"{work}/points")

    runs = pd.DataFrame([dict(run_id=i, set_id=i, dims=dims, k=k, large_k=large_k or 3 * k, max_iter=max_iter, init=init, very_few=very_few,
                              alpha=alpha, sample_ratio=sample_ratio, start_mode=start_mode, merge_cs=merge_cs, label_retained=True, seed=seed)
                         for i, (_, dims) in enumerate(folders.values())])
    found = ChunkedJob(spark, with_rounds(points), runs, chunk_rounds(points).toPandas(), options, job_dir=f"{work}/job").run()
    labels = label_points(points.join(found.runs_df(), "set_id"), found.final_ds(), found.retained())
    write_label_objects(labels.join(named, "set_id").select("set_name", "point_id", "label"), f"{out}/labels")
    log = found.log().join(sets.select(F.col("set_id").alias("run_id"), "set_name"), "run_id")
    log.select("set_name", *ROUND_LOG).repartition("set_name").sortWithinPartitions("set_name", "round_id").write.mode("overwrite") \
        .partitionBy("set_name").option("header", True).csv(f"{out}/round_log")


def write_label_objects(labels: DataFrame, out: str) -> None:
    """One JSON object per set from ``labels`` (set_name, point_id, label), in part files that follow one another."""
    ends = labels.groupBy("set_name").agg(F.min("point_id").alias("first"), F.max("point_id").alias("last"))
    entry = F.concat(F.when(F.col("point_id") == F.col("first"), "{").otherwise(","), F.lit('"'), F.col("point_id").cast("string"), F.lit('":'),
                     F.coalesce(F.col("label").cast("string"), F.lit("null")), F.when(F.col("point_id") == F.col("last"), "}").otherwise(""))
    ordered = labels.join(ends, "set_name").select("set_name", "point_id", entry.alias("value")).repartitionByRange("set_name", "point_id")
    ordered.sortWithinPartitions("set_name", "point_id").select("set_name", "value").write.mode("overwrite").partitionBy("set_name").text(out)


def read_label_objects(spark: SparkSession, path: str) -> DataFrame:
    """(set_name, point_id, label) as written by ``write_label_objects``."""
    entry = r'"(-?[0-9]+)":(-?[0-9]+)'
    lines = spark.read.schema("value string, set_name string").text(path)
    return lines.select("set_name", F.regexp_extract("value", entry, 1).cast("long").alias("point_id"), F.regexp_extract("value", entry, 2).try_cast("int").alias("label"))
