"""Cluster summaries: count, sums and centred moments per dimension.

A summary ``(n, sum, sumsq, m2, lo, hi)`` is the mergeable form of a cluster.
``m2`` is the sum of squared distances from the mean; unlike the difference of
``sumsq / n`` and the squared mean it keeps its digits for values far from
zero.  It is exactly 0 where all values are equal, which ``lo`` and ``hi``,
the least and the greatest value, tell.  Building a summary is a two-level
aggregate: ``posexplode`` the coordinates and aggregate per ``(keys,
dimension)`` -- Spark's partial aggregation combines map-side, so a cluster
holding a third of all points costs no more shuffle than a small one -- then
fold the few dimension rows of each key back into arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkclust.functions.vectors import centroid, std_dev, variance

SUMMARY = ["n", "sum", "sumsq", "m2", "lo", "hi"]
SUMMARY_TYPES = "n long, sum array<double>, sumsq array<double>, m2 array<double>, lo array<double>, hi array<double>"


def summarize(df: DataFrame, keys: list[str], coords: str = "coords") -> DataFrame:
    """``keys`` and the summary of the points of ``df`` grouped by ``keys``."""
    e = df.select(*keys, F.posexplode(coords).alias("pos", "x"))
    n = F.count(F.lit(1))
    return _fold(e.groupBy(*keys, "pos").agg(
        n.alias("n"), F.sum("x").alias("sum"), F.sum(F.col("x") * F.col("x")).alias("sumsq"), (F.var_pop("x") * n).alias("m2"),
        F.min("x").alias("lo"), F.max("x").alias("hi")), keys)


def merge_summaries(df: DataFrame, keys: list[str]) -> DataFrame:
    """Joins summaries of disjoint point sets that share ``keys`` into one."""
    e = df.select(*keys, "n", F.posexplode(F.arrays_zip("sum", "sumsq", "m2", "lo", "hi")).alias("pos", "z")).select(*keys, "pos", "n", "z.*")
    # What the parts' means add to the spread is measured from the common mean.
    whole = Window.partitionBy(*keys, "pos")
    off = F.col("sum") / F.col("n") - F.sum("sum").over(whole) / F.sum("n").over(whole)
    e = e.withColumn("m2", F.col("m2") + F.col("n") * off * off)
    return _fold(e.groupBy(*keys, "pos").agg(*(F.sum(c).alias(c) for c in ("n", "sum", "sumsq", "m2")), F.min("lo").alias("lo"), F.max("hi").alias("hi")), keys)


def _fold(a: DataFrame, keys: list[str]) -> DataFrame:
    """Arrays from one row per dimension."""
    m2 = F.when(F.col("lo") == F.col("hi"), 0.0).otherwise(F.col("m2")).alias("m2")
    v = a.groupBy(*keys).agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "sum", "sumsq", m2, "lo", "hi"))).alias("v"))

    def of(name: str) -> Column:
        return F.transform("v", lambda e: e[name]).alias(name)

    return v.select(*keys, F.col("n").cast("bigint").alias("n"), *map(of, SUMMARY[1:]))


def vector_mean(df: DataFrame, keys: list[str], coords: str = "coords") -> DataFrame:
    """``keys + [n, coords]``: per-dimension mean of the points of each key."""
    s = summarize(df, keys, coords)
    return s.select(*keys, "n", centroid("sum", "n").alias(coords))


def with_stats(summary: DataFrame) -> DataFrame:
    """Adds centroid, population variance and sd to a summary."""
    return (summary.withColumn("centroid", centroid("sum", "n"))
            .withColumn("variance", variance("m2", "n"))
            .withColumn("sd", std_dev("m2", "n")))


def size_rank(sizes: DataFrame, group: list[str], cid: str = "cluster_id", n: str = "n") -> DataFrame:
    """0-based rank of each cluster by size ascending, ties to the lower id.

    The window is partitioned by run and spans clusters only, never points.
    """
    w = Window.partitionBy(*group).orderBy(F.col(n), F.col(cid))
    return sizes.withColumn("size_rank", (F.row_number().over(w) - 1).cast("int"))
