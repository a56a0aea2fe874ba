"""k-means on any table: choose the feature columns, fit, label, store.

    model = KMeans(["n_orders", "total_spent"], k=3, standardize=True).fit(customers)
    model.label(customers).show()
    model.save("/shared/models/customers")
    KMeansModel.load(spark, "/shared/models/customers").label(next_years_customers)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.functions.vectors import all_finite, nearest
from chunkclust.operators.kmeans import KMeansSpec, fit_kmeans


def _vector(features: list[str]) -> Column:
    return F.array(*(F.col(f"`{c}`").cast("double") for c in features))


@dataclass
class KMeansModel:
    """Fitted centroids in scaled features: ``(x - mean) / sd``, and 0 where sd is 0."""
    features: list[str]
    means: list[float]
    sds: list[float]
    centroids: list[list[float]]

    def _scaled(self) -> Column:
        return F.array(*((x - m) / sd if sd else F.when(x.isNotNull() & ~F.isnan(x), 0.0) for x, m, sd in
                         ((F.col(f"`{c}`").cast("double"), m, sd) for c, m, sd in zip(self.features, self.means, self.sds))))

    def label(self, df: DataFrame, cluster: str = "cluster", dist: str = "dist") -> DataFrame:
        """``df`` with the nearest centroid of every row and the distance to it, ties to the lowest.

        Both are null where a feature is null or not finite, and where the model has no centroid.
        """
        candidates = F.array(*(F.struct(F.lit(i).alias("cid"), F.array(*map(F.lit, c)).alias("c")) for i, c in enumerate(self.centroids)))
        best = F.when(all_finite(self._scaled()), nearest(self._scaled(), candidates)) if self.centroids else F.lit(None).cast("struct<dist:double,cid:int>")
        return df.withColumns({cluster: best["cid"].cast("int"), dist: best["dist"].cast("double")})

    def save(self, path: str) -> None:
        """Writes the model as a Parquet table, in place of an earlier one."""
        spark = SparkSession.active()
        rows = [(self.features, self.means, self.sds, self.centroids)]
        spark.createDataFrame(rows, "features array<string>, means array<double>, sds array<double>, centroids array<array<double>>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KMeansModel:
        return cls(**spark.read.parquet(path).first().asDict())


@dataclass
class KMeans:
    """Settings of a fit; see ``operators.kmeans`` for the rules.

    The choice of starting points depends on the features and the seed alone,
    not on the order of the rows.  Rows with a null or non-finite feature are
    left out of the fit.
    """
    features: list[str]
    k: int
    max_iter: int = 10
    init: str = "random"
    n_init: int = 3
    seed: int = 0
    standardize: bool = False

    def fit(self, df: DataFrame) -> KMeansModel:
        rows = df.where(all_finite(_vector(self.features)))
        zero, one = [0.0] * len(self.features), [1.0] * len(self.features)
        model = KMeansModel(self.features, zero, one, [])
        if self.standardize:
            x = [F.col(f"`{c}`").cast("double") for c in self.features]
            found = rows.agg(*map(F.avg, x), *map(F.stddev_pop, x), *(F.min(v) == F.max(v) for v in x)).first()
            n = len(x)
            model.means = [v or 0.0 for v in found[:n]]
            model.sds = [0.0 if same else sd or 0.0 for sd, same in zip(found[n:2 * n], found[2 * n:])]
        points = rows.select(F.lit(0).cast("long").alias("gid"), model._scaled().alias("coords")).withColumn("point_id", F.xxhash64("coords"))
        fit = fit_kmeans(df.sparkSession, points, [KMeansSpec(0, self.k, self.max_iter, self.init, self.n_init, self.seed)])
        model.centroids = fit.centroids.sort_values("cluster_id").coords.tolist()
        return model
