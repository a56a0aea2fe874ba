"""Streaming ingest of Parquet point deliveries.

Files landing in a folder are read with Structured Streaming; each
micro-batch is validated and its distinct valid rows (with copy counts) and
its invalid rows are written under the batch's epoch id, with overwrite, so
a replayed batch changes nothing.  The checkpoint keeps the source offsets,
so a stopped stream resumes without loss or repeats.  The clean table is the
resolution of all stored valid rows: latest delivery per point, conflicts
dropped -- the same rule as the batch ingest, so at the end of input both
agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.session import path_exists
from chunkclust.sources.points import (
    ACCEPTED_COLUMNS, QUARANTINE_COLUMNS, _ROW, _with_reason, rejected_copies, resolve_copies,
)

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()), T.StructField("set_id", T.LongType()),
    T.StructField("chunk_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("coords", T.ArrayType(T.DoubleType())),
    T.StructField("truth", T.IntegerType()),
])


#: Bytes of landed files in one micro-batch, so that their number grows with the data and not with the files.
BATCH_BYTES = 256 * 1024 * 1024


def landed_points(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the point files of a folder, in micro-batches of about BATCH_BYTES or of so many files."""
    src = spark.readStream.schema(POINTS_SCHEMA)
    src = src.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else src.option("maxBytesPerTrigger", BATCH_BYTES)
    return src.parquet(landing)


def run_clean_stream(spark: SparkSession, landing: str, point_sets: DataFrame, state: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Processes every file landed so far (available-now trigger), resuming from the checkpoint."""
    sets = point_sets.select("set_id", "dims")
    src = landed_points(spark, landing, max_files_per_trigger)

    def batch(df: DataFrame, epoch: int) -> None:
        tagged = _with_reason(df, sets).persist()
        (tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{state}/invalid/epoch={epoch}"))
        (tagged.where(F.col("reason").isNull()).groupBy(*_ROW).agg(F.count(F.lit(1)).alias("copies"))
         .write.mode("overwrite").parquet(f"{state}/valid/epoch={epoch}"))
        tagged.unpersist()

    q = (src.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _valid_store(spark: SparkSession, state: str) -> DataFrame:
    if not path_exists(spark, f"{state}/valid"):
        return spark.createDataFrame([], T.StructType(
            [f for f in POINTS_SCHEMA.fields] + [T.StructField("copies", T.LongType())]))
    v = spark.read.parquet(f"{state}/valid").drop("epoch")
    return v.groupBy(*_ROW).agg(F.sum("copies").alias("copies"))


def current_clean(spark: SparkSession, state: str) -> DataFrame:
    """Accepted points after everything streamed so far."""
    return resolve_copies(_valid_store(spark, state)).where(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def current_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Every streamed row not accepted so far, with its reason."""
    out = rejected_copies(resolve_copies(_valid_store(spark, state)))
    if path_exists(spark, f"{state}/invalid"):
        out = spark.read.parquet(f"{state}/invalid").select(*QUARANTINE_COLUMNS).unionByName(out)
    return out


def stream_clean_points(spark: SparkSession, landing: str, point_sets: DataFrame, state: str) -> DataFrame:
    """Streams the landing folder to its end and returns the clean table."""
    run_clean_stream(spark, landing, point_sets, state)
    return current_clean(spark, state)
