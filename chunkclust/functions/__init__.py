"""Column builders for vectors and cluster summaries."""

from chunkclust.functions.vectors import (
    add_arrays, all_finite, centroid, euclid, mahalanobis, nearest, nearest_gated,
    sq_dist, squares, std_dev, variance,
)

__all__ = ["add_arrays", "all_finite", "centroid", "euclid", "mahalanobis", "nearest",
           "nearest_gated", "sq_dist", "squares", "std_dev", "variance"]
