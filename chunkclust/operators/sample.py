"""Exact-size, seeded random samples per group without a global sort.

``floor(n * ratio)`` rows per group are the rows with the smallest
``(hash, point_id)``.  Taking them with an unpartitioned window or an
``orderBy().limit()`` would pull a whole group into one task; instead the
hash range is cut into 4096 buckets, bucket counts (a small table) locate
the bucket where each group's cut falls, and the same is repeated once
inside that bucket.  Only the rows of the final sub-bucket -- about n/16M
of a group -- are ranked with a window, which gives the last row of each sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of the hash used per refinement level (4096 buckets each).
_LEVEL_BITS = 12


def _cuts(counts: list, sizes: dict) -> dict:
    """{key: (cut bucket, rows still needed inside it)} from (key, bucket, count) rows."""
    per_key: dict = {}
    for k, b, c in counts:
        per_key.setdefault(k, []).append((b, c))
    out = {}
    for k, m in sizes.items():
        need = m
        cut = None
        for b, c in sorted(per_key.get(k, [])):
            if need <= c:
                cut = (b, need)
                break
            need -= c
        out[k] = cut if cut is not None else (None, 0)
    return out


def mark_smallest(spark: SparkSession, df: DataFrame, key: str, sizes: dict, hash_col: str = "h",
                  tie_col: str = "point_id") -> DataFrame:
    """``df`` with ``sampled``: whether a row is among the ``sizes[key]`` smallest (hash, tie) of its key.

    No two rows of a key share both.  Keys missing from ``sizes`` have no such
    rows; a size beyond the group size takes the whole group.  Each key's last
    row is looked up, and every row compares itself with it, so sample and rest
    are told apart without moving rows.
    """
    h, schema = F.col(hash_col), T.StructType([T.StructField(key, T.LongType()), T.StructField("_cut", T.LongType()), T.StructField("_need", T.LongType())])
    need, cur, whole = {k: int(m) for k, m in sizes.items() if m > 0}, df.select(key, hash_col, tie_col), []
    for level in range(2):
        bucket = F.shiftright(h, 64 - _LEVEL_BITS * (level + 1))
        cur = cur.where(F.col(key).isin(list(need)))
        cuts = _cuts([tuple(r) for r in cur.groupBy(key, bucket).count().collect()], need)
        whole += [k for k, (b, _) in cuts.items() if b is None]
        rows = [(int(k), int(b), int(n)) for k, (b, n) in cuts.items() if b is not None]
        need = {k: n for k, _, n in rows}
        cur = cur.join(F.broadcast(spark.createDataFrame(rows, schema)), key).where(bucket == F.col("_cut")).drop("_cut")
        if level == 0:
            cur = cur.drop("_need")
    ranked = cur.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(h, tie_col)))
    last = [(int(k), int(x), int(t), False) for k, x, t in ranked.where("_r = _need").select(key, hash_col, tie_col).collect()]
    last_df = spark.createDataFrame(last + [(int(k), None, None, True) for k in whole], f"{key} long, _h long, _t long, _all boolean")
    inside = F.col("_all") | (h < F.col("_h")) | ((h == F.col("_h")) & (F.col(tie_col) <= F.col("_t")))
    return df.join(F.broadcast(last_df), key, "left").withColumn("sampled", F.coalesce(inside, F.lit(False))).drop("_h", "_t", "_all")


def smallest_by_hash(spark: SparkSession, df: DataFrame, key: str, sizes: dict, hash_col: str = "h",
                     tie_col: str = "point_id") -> DataFrame:
    """Rows of ``df`` that :func:`mark_smallest` marks as sampled."""
    return mark_smallest(spark, df, key, sizes, hash_col, tie_col).where("sampled").drop("sampled")


def unsampled_values(marked: DataFrame) -> DataFrame:
    """Distinct coordinates of each run that no sampled point has, with their lowest point id."""
    found = marked.groupBy("run_id", "coords").agg(F.min("point_id").alias("point_id"), F.max("sampled").alias("sampled"))
    return found.where("not sampled").select("run_id", "point_id", "coords")
