"""Column builders for point vectors stored as ``ARRAY<DOUBLE>``.

All of these are Catalyst higher-order functions (``zip_with``,
``aggregate``, ``transform``): they run on the executors' JVMs, element by
element, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sq_dist(a, b) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def euclid(a, b) -> Column:
    """Euclidean distance: sqrt of the sum of squared differences."""
    return F.sqrt(sq_dist(a, b))


def add_arrays(a, b) -> Column:
    """Element-wise sum of two arrays."""
    return F.zip_with(_c(a), _c(b), lambda x, y: x + y)


def squares(a) -> Column:
    return F.transform(_c(a), lambda x: x * x)


def centroid(sum_col, n_col) -> Column:
    """Per-dimension mean of a summary: sum / n."""
    n = _c(n_col)
    return F.transform(_c(sum_col), lambda s: s / n)


def variance(m2_col, n_col) -> Column:
    """Population variance per dimension of a summary: squared distances from the mean, summed, by n."""
    n = _c(n_col)
    return F.transform(_c(m2_col), lambda v: v / n)


def std_dev(m2_col, n_col) -> Column:
    return F.transform(variance(m2_col, n_col), lambda v: F.sqrt(v))


def mahalanobis(p, centroid_col, sd_col) -> Column:
    """Diagonal Mahalanobis distance sqrt(sum(((p - c) / sd)^2)).

    A dimension whose sd is 0 adds 0, so a cluster of equal points has
    distance 0 to every point.
    """
    z = F.arrays_zip(_c(p).alias("p"), _c(centroid_col).alias("c"), _c(sd_col).alias("s"))
    terms = F.transform(z, lambda e: F.when(e["s"] == 0, F.lit(0.0))
                        .otherwise(((e["p"] - e["c"]) / e["s"]) * ((e["p"] - e["c"]) / e["s"])))
    return F.sqrt(F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v))


def all_finite(a) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(_c(a), lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))


def nearest(coords, cands, dist_fn=euclid) -> Column:
    """Nearest candidate of ``cands`` (array<struct<cid INT, c ARRAY<DOUBLE>>>).

    Returns struct(dist, cid); ties go to the lowest cid because structs
    compare field by field.  An empty candidate array gives null.
    """
    return F.array_min(F.transform(_c(cands), lambda e: F.struct(
        dist_fn(coords, e["c"]).alias("dist"), e["cid"].alias("cid"))))


def nearest_gated(coords, cands, threshold, equal_only: bool = False) -> Column:
    """Nearest summary by Mahalanobis distance among those strictly below ``threshold``.

    ``cands`` is array<struct<cid INT, c ARRAY<DOUBLE>, s ARRAY<DOUBLE>>> of
    centroids and standard deviations.  Returns struct(dist, cid) or null.
    With ``equal_only``, summaries without any spread take only equal points.
    """
    def dist(e: Column) -> Column:
        md = mahalanobis(coords, e["c"], e["s"])
        if not equal_only:
            return md
        return F.when(F.exists(e["s"], lambda v: v != 0), md).when(_c(coords) == e["c"], 0.0).otherwise(float("inf"))

    scored = F.transform(_c(cands), lambda e: F.struct(dist(e).alias("dist"), e["cid"].alias("cid")))
    return F.array_min(F.filter(scored, lambda x: x["dist"] < threshold))
