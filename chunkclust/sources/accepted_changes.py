"""Accepted points as a stored table that each day's deliveries bring up to date.

The store is a log of changes per day beside a snapshot now and then.  What a
day's deliveries do to a point depends on that day's rows and on whether the
point was accepted before, so an update reads its own deliveries, the last
snapshot and the days since, never the old deliveries.  Later jobs read
:func:`accepted` instead of resolving all deliveries anew.

A day's state is what validation gives for all rows that arrived up to its end
(UTC): the latest valid delivery of each point, and none where differing rows
share that latest time.  Rows without an arrival time belong to no day and are
left out.  Days are given in order; a day given again replaces its own changes,
so a repeated or restarted update leaves the store as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkclust.session import path_exists, work_folder
from chunkclust.sources.points import _ROW, _with_reason
from chunkclust.sources.tables import Tables

POINT = ["set_id", "point_id"]
VALUES = ["chunk_name", "arrived_at", "coords", "truth"]
CHANGE_COLUMNS = [*POINT, "day", "change", *VALUES]
_SCHEMA = "set_id long, point_id long, change string, chunk_name string, arrived_at timestamp, coords array<double>, truth int, day date"


def changes(spark: SparkSession, store: str) -> DataFrame:
    """Every change so far: one row per point and day on which its state changed."""
    if not path_exists(spark, f"{store}/changes"):
        return spark.createDataFrame([], _SCHEMA).select(*CHANGE_COLUMNS)
    return spark.read.schema(_SCHEMA).parquet(f"{store}/changes").select(*CHANGE_COLUMNS)


def _snapshots(spark: SparkSession, store: str) -> list[dt.date]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/snapshots/day=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(dt.date.fromisoformat(st.getPath().getParent().getName().split("=", 1)[1]) for st in found)


def accepted(spark: SparkSession, store: str, before: dt.date | None = None) -> DataFrame:
    """Accepted points after the last day stored, or as they were ``before`` a day."""
    log = changes(spark, store)
    if before:
        log = log.where(F.col("day") < F.lit(before))
    last = max((day for day in _snapshots(spark, store) if not before or day < before), default=None)
    if last:
        old = spark.read.schema(_SCHEMA).parquet(f"{store}/snapshots/day={last}").withColumn("day", F.lit(last))
        log = log.where(F.col("day") > F.lit(last)).unionByName(old)
    newest = log.groupBy(*POINT).agg(F.max_by(F.struct("change", *VALUES), "day").alias("v"))
    return newest.where("v.change <> 'withdrawn'").select(*POINT, *(F.col(f"v.{c}") for c in VALUES))


def update_accepted(deliveries: DataFrame, point_sets: DataFrame, store: str, snapshot_days: int = 28) -> None:
    """Brings the store up to date with the deliveries of one or more whole days, which follow the days stored before."""
    spark = deliveries.sparkSession
    valid = _with_reason(deliveries, point_sets).where("reason IS NULL AND arrived_at IS NOT NULL").select(*_ROW).distinct()
    days = deliveries.agg(F.min(F.to_date("arrived_at")), F.max(F.to_date("arrived_at"))).first()
    if days[0] is None:
        return
    at_once = valid.groupBy(*POINT, "arrived_at").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in VALUES if c != "arrived_at"))
    daily = at_once.groupBy(*POINT, F.to_date("arrived_at").alias("day")).agg(F.max_by(F.struct("n", *VALUES), "arrived_at").alias("v"))
    before = accepted(spark, store, days[0]).select(*POINT, F.lit(True).alias("was_accepted"))
    # One row per point and day: the window stays as short as the list of days.
    day_before = F.lag(F.col("v.n") == 1).over(Window.partitionBy(*POINT).orderBy("day"))
    known = F.coalesce(day_before, "was_accepted", F.lit(False))
    change = F.when(F.col("v.n") > 1, F.when(F.col("known"), "withdrawn")).when(F.col("known"), "corrected").otherwise("added")
    kept = [F.when(F.col("v.n") == 1, F.col(f"v.{c}")).alias(c) for c in VALUES]
    (daily.join(before, POINT, "left").withColumn("known", known).select(*POINT, change.alias("change"), *kept, "day").where("change IS NOT NULL")
     .repartition("day", F.pmod(F.xxhash64(*POINT), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/changes"))
    last = max(_snapshots(spark, store), default=None)
    if last is None or (days[1] - last).days >= snapshot_days:
        accepted(spark, store).withColumn("change", F.lit("added")).write.mode("overwrite").parquet(f"{store}/snapshots/day={days[1]}")


def accepted_points_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's deliveries changed in the accepted points, from a store filled with all days."""
    t, store = Tables(spark, folder), work_folder(spark, "accepted")
    update_accepted(t.points, t.point_sets, store)
    return changes(spark, store)


# Reference SQL (DuckDB) for the changes of all days.
ACCEPTED_POINTS_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT p.set_id, point_id, chunk_name, arrived_at, source, coords, truth
  FROM points p JOIN point_sets s USING (set_id)
  WHERE len(coords) > 0 AND len(coords) = dims AND arrived_at IS NOT NULL
    AND len(list_filter(coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), r AS (
  SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day FROM v
), x AS (
  SELECT *, rank() OVER (PARTITION BY set_id, point_id, day ORDER BY arrived_at DESC) AS place,
         count(*) OVER (PARTITION BY set_id, point_id, arrived_at) AS n
  FROM r
), d AS (
  SELECT DISTINCT set_id, point_id, day, n = 1 AS ok,
         CASE WHEN n = 1 THEN chunk_name END AS chunk_name, CASE WHEN n = 1 THEN arrived_at END AS arrived_at,
         CASE WHEN n = 1 THEN coords END AS coords, CASE WHEN n = 1 THEN truth END AS truth
  FROM x WHERE place = 1
), b AS (
  SELECT *, coalesce(lag(ok) OVER (PARTITION BY set_id, point_id ORDER BY day), false) AS known FROM d
)
SELECT set_id, point_id, day, CASE WHEN NOT ok THEN 'withdrawn' WHEN known THEN 'corrected' ELSE 'added' END AS change,
       chunk_name, arrived_at, coords, truth
FROM b WHERE ok OR known
"""
