"""Labelling of streamed point deliveries against finished chunked models.

Each micro-batch of landed Parquet rows is validated; its distinct valid
rows of sets with a finished chunked run are labelled with the nearest final
discard centroid (one broadcast row of centroids per run) and stored under
the batch's epoch (overwrite, so a replay changes nothing).  The current
labels are the stored labels of the rows the delivery rules accept --
latest delivery per point, conflicts dropped -- so a corrected delivery
replaces the label of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.plans.chunked_queries import label_points
from chunkclust.session import path_exists
from chunkclust.sources.points import _ROW, _with_reason, resolve_copies
from chunkclust.streaming.clean_stream import landed_points

#: An accepted delivery is the only one of its point and time.
_DELIVERY = ["set_id", "point_id", "arrived_at"]


def run_label_stream(spark: SparkSession, landing: str, point_sets: DataFrame, runs: DataFrame,
                     final_ds: DataFrame, state: str) -> None:
    """``runs``: (run_id, set_id) of finished runs; ``final_ds``: their final discard summaries."""
    sets = point_sets.select("set_id", "dims")
    src = landed_points(spark, landing)

    def batch(df: DataFrame, epoch: int) -> None:
        valid = (_with_reason(df, sets).where(F.col("reason").isNull())
                 .groupBy(*_ROW).agg(F.count(F.lit(1)).alias("copies")).persist())
        valid.write.mode("overwrite").parquet(f"{state}/valid/epoch={epoch}")
        pts = valid.join(F.broadcast(runs), "set_id").withColumn("label_retained", F.lit(False))
        lab = label_points(pts, final_ds, None).select(*_DELIVERY, "run_id", "label")
        lab.write.mode("overwrite").parquet(f"{state}/labels/epoch={epoch}")
        valid.unpersist()

    q = (src.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_labels(spark: SparkSession, state: str) -> DataFrame:
    """(run_id, point_id, label) for the accepted delivery of every streamed point."""
    if not path_exists(spark, f"{state}/labels"):
        return spark.createDataFrame([], "run_id long, point_id long, label int")
    v = spark.read.parquet(f"{state}/valid").drop("epoch").groupBy(*_ROW).agg(F.sum("copies").alias("copies"))
    acc = resolve_copies(v).where(F.col("status") == "accepted").select(*_DELIVERY)
    lab = spark.read.parquet(f"{state}/labels").drop("epoch").dropDuplicates(_DELIVERY + ["run_id"])
    return lab.join(acc, _DELIVERY).select("run_id", "point_id", "label")
