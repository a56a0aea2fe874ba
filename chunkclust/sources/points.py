"""Validation of Parquet point deliveries.

A delivery row is valid when its set is registered and its coordinates are
a non-empty array of exactly ``dims`` finite numbers.  Exact repeats collapse
first (an aggregate, so a group of copies of any size is combined map-side),
then the latest delivery of each ``(set_id, point_id)`` wins; distinct rows
sharing that latest time are a conflict and none of them is kept.  Every
input row ends up either accepted or in the quarantine with one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkclust.functions.vectors import all_finite

ACCEPTED_COLUMNS = ["set_id", "point_id", "chunk_name", "arrived_at", "coords", "truth"]
QUARANTINE_COLUMNS = ["point_id", "set_id", "chunk_name", "arrived_at", "reason"]
_ROW = ["set_id", "point_id", "chunk_name", "arrived_at", "source", "coords", "truth"]


def _with_reason(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    sets = point_sets.select("set_id", "dims")
    c = F.col("coords")
    reason = (F.when(F.col("dims").isNull(), "unknown_set")
              .when(c.isNull(), "null_coords")
              .when(F.size(c) == 0, "empty_coords")
              .when(F.size(c) != F.col("dims"), "wrong_dimension")
              .when(F.exists(c, lambda x: x.isNull()), "null_value")
              .when(~all_finite(c), "not_finite"))
    return points.join(sets, "set_id", "left").withColumn("reason", reason)


def resolve_copies(distinct_rows: DataFrame) -> DataFrame:
    """Status of distinct valid rows (``_ROW`` columns + copies), as in ``_resolve_valid``."""
    w = Window.partitionBy("set_id", "point_id")
    ranked = (distinct_rows
              .withColumn("latest", F.max("arrived_at").over(w))
              .withColumn("n_latest", F.sum(F.when(F.col("arrived_at") == F.col("latest"), 1)
                                           .otherwise(0)).over(w)))
    status = (F.when(F.col("arrived_at") < F.col("latest"), "superseded")
              .when(F.col("n_latest") > 1, "conflict")
              .otherwise("accepted"))
    return ranked.withColumn("status", status)


def rejected_copies(resolved: DataFrame) -> DataFrame:
    """Quarantine rows for the rejected copies of resolved distinct rows."""
    n_rejected = (F.when(F.col("status") == "accepted", F.col("copies") - 1)
                  .otherwise(F.col("copies")))
    return (resolved.withColumn("n_rej", n_rejected).where(F.col("n_rej") > 0)
            .withColumn("reason", F.when(F.col("status") == "conflict", "conflict").otherwise("superseded"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rej").cast("int"))))
            .select(*QUARANTINE_COLUMNS))


def _resolve_valid(valid: DataFrame) -> DataFrame:
    """Distinct valid rows with their copy count and status.

    status: 'accepted' (the latest, unique delivery), 'conflict' or
    'superseded'.  The window runs over distinct rows of one point only,
    which stay few whatever the number of copies.
    """
    distinct_rows = valid.groupBy(*_ROW).agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("set_id", "point_id")
    ranked = (distinct_rows
              .withColumn("latest", F.max("arrived_at").over(w))
              .withColumn("n_latest", F.sum(F.when(F.col("arrived_at") == F.col("latest"), 1)
                                           .otherwise(0)).over(w)))
    status = (F.when(F.col("arrived_at") < F.col("latest"), "superseded")
              .when(F.col("n_latest") > 1, "conflict")
              .otherwise("accepted"))
    return ranked.withColumn("status", status)


def clean_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Accepted points: one row per (set_id, point_id), columns of ACCEPTED_COLUMNS."""
    valid = _with_reason(points, point_sets).where(F.col("reason").isNull())
    return (_resolve_valid(valid).where(F.col("status") == "accepted")
            .select(*ACCEPTED_COLUMNS))


def quarantine_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Every input row that was not accepted, with the first reason that applies."""
    tagged = _with_reason(points, point_sets)
    invalid = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    resolved = _resolve_valid(tagged.where(F.col("reason").isNull()))
    # Rejected copies: all copies of superseded or conflicting rows, and the
    # extra copies of an accepted row.
    n_rejected = (F.when(F.col("status") == "accepted", F.col("copies") - 1)
                  .otherwise(F.col("copies")))
    rejected = (resolved.withColumn("n_rej", n_rejected).where(F.col("n_rej") > 0)
                .withColumn("reason", F.when(F.col("status") == "conflict", "conflict")
                            .otherwise("superseded"))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rej").cast("int"))))
                .select(*QUARANTINE_COLUMNS))
    return invalid.unionByName(rejected)


# Reference SQL (DuckDB) for the accepted points.
CLEAN_POINTS_SQL = """
WITH j AS (
  SELECT p.*, s.dims FROM points p LEFT JOIN point_sets s USING (set_id)
), r AS (
  SELECT *, CASE
    WHEN dims IS NULL THEN 'unknown_set'
    WHEN coords IS NULL THEN 'null_coords'
    WHEN len(coords) = 0 THEN 'empty_coords'
    WHEN len(coords) <> dims THEN 'wrong_dimension'
    WHEN len(list_filter(coords, lambda x: x IS NULL)) > 0 THEN 'null_value'
    WHEN len(list_filter(coords, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
  END AS reason FROM j
), v AS (
  SELECT set_id, point_id, chunk_name, arrived_at, source, coords, truth, count(*) AS copies
  FROM r WHERE reason IS NULL GROUP BY ALL
), w AS (
  SELECT *, max(arrived_at) OVER (PARTITION BY set_id, point_id) AS latest FROM v
), x AS (
  SELECT *, sum(CASE WHEN arrived_at = latest THEN 1 ELSE 0 END)
            OVER (PARTITION BY set_id, point_id) AS n_latest FROM w
)
SELECT set_id, point_id, chunk_name, arrived_at, coords, truth
FROM x WHERE arrived_at = latest AND n_latest = 1
"""

# Reference SQL (DuckDB) for the quarantined point rows.
QUARANTINE_POINTS_SQL = """
WITH j AS (
  SELECT p.*, s.dims FROM points p LEFT JOIN point_sets s USING (set_id)
), r AS (
  SELECT *, CASE
    WHEN dims IS NULL THEN 'unknown_set'
    WHEN coords IS NULL THEN 'null_coords'
    WHEN len(coords) = 0 THEN 'empty_coords'
    WHEN len(coords) <> dims THEN 'wrong_dimension'
    WHEN len(list_filter(coords, lambda x: x IS NULL)) > 0 THEN 'null_value'
    WHEN len(list_filter(coords, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
  END AS reason FROM j
), v AS (
  SELECT set_id, point_id, chunk_name, arrived_at, source, coords, truth, count(*) AS copies
  FROM r WHERE reason IS NULL GROUP BY ALL
), w AS (
  SELECT *, max(arrived_at) OVER (PARTITION BY set_id, point_id) AS latest FROM v
), x AS (
  SELECT *, sum(CASE WHEN arrived_at = latest THEN 1 ELSE 0 END)
            OVER (PARTITION BY set_id, point_id) AS n_latest FROM w
), rej AS (
  SELECT point_id, set_id, chunk_name, arrived_at,
         CASE WHEN arrived_at < latest THEN 'superseded'
              WHEN n_latest > 1 THEN 'conflict' ELSE 'superseded' END AS reason,
         CASE WHEN arrived_at = latest AND n_latest = 1 THEN copies - 1 ELSE copies END AS n_rej
  FROM x
)
SELECT point_id, set_id, chunk_name, arrived_at, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT point_id, set_id, chunk_name, arrived_at, reason
FROM rej, range(n_rej) t(i) WHERE n_rej > 0
"""
