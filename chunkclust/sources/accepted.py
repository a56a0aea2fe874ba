"""Accepted points of all sets and their chunk rounds.

Parquet sets deliver rows in ``points``; text sets deliver CSV lines in
``chunk_lines``.  Both are validated and merged into one table
``(set_id, point_id, chunk_name, arrived_at, coords, truth)``.  A chunk is all
accepted points of one set with one chunk name; rounds follow the plain
character order of chunk names ('data10' before 'data2').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkclust.operators.assign import bounded_broadcast
from chunkclust.sources.lines import PARSE_CHUNK_LINES_SQL, accepted_text_points
from chunkclust.sources.points import CLEAN_POINTS_SQL, clean_points
from chunkclust.sources.tables import Tables


def accepted_points(spark: SparkSession, folder: str) -> DataFrame:
    """All accepted points of the folder's sets, Parquet and text deliveries."""
    t = Tables(spark, folder)
    return (clean_points(t.points, t.point_sets)
            .unionByName(accepted_text_points(t.chunk_files, t.chunk_lines, t.point_sets)))


def chunk_rounds(accepted: DataFrame) -> DataFrame:
    """``(set_id, chunk_name, round_id, n_points)``: 0-based rank of each chunk name.

    The rank window runs over the (set, chunk) count table -- one row per
    chunk, not per point.
    """
    c = accepted.groupBy("set_id", "chunk_name").agg(F.count(F.lit(1)).alias("n_points"))
    w = Window.partitionBy("set_id").orderBy("chunk_name")
    return c.select("set_id", "chunk_name", (F.dense_rank().over(w) - 1).cast("int").alias("round_id"),
                    "n_points")


def with_rounds(accepted: DataFrame) -> DataFrame:
    """Accepted points with their round_id and the set's number of rounds."""
    whole = Window.partitionBy("set_id")
    r = chunk_rounds(accepted).select("set_id", "chunk_name", "round_id", F.max("round_id").over(whole).alias("last_round"))
    # One row per chunk, so the points need not be shuffled.
    return accepted.join(bounded_broadcast(r), ["set_id", "chunk_name"])


# Reference SQL (DuckDB): CTE ``accepted`` of all accepted points, to prefix queries.
ACCEPTED_CTE = f"""
accepted AS (
  SELECT set_id, point_id, chunk_name, coords, truth FROM ({CLEAN_POINTS_SQL})
  UNION ALL
  SELECT set_id, point_id, chunk_name, coords, NULL::INTEGER AS truth FROM ({PARSE_CHUNK_LINES_SQL})
)"""

# Reference SQL (DuckDB) for chunk rounds.
CHUNK_ROUNDS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT set_id, chunk_name,
       (dense_rank() OVER (PARTITION BY set_id ORDER BY chunk_name) - 1)::INTEGER AS round_id,
       n_points
FROM (SELECT set_id, chunk_name, count(*) AS n_points FROM accepted GROUP BY ALL)
"""
