"""Customer segments: k-means on what the order history says about each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.estimator import KMeans, KMeansModel
from chunkclust.plans.common import results_folder
from chunkclust.sources.tables import read_table

FEATURES = ["n_orders", "total_spent", "days_since_last"]


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a customer, a date and a finite price."""
    price = F.col("o_totalprice").cast("double")
    return read_table(spark, folder, "orders").select("o_custkey", F.to_date("o_orderdate").alias("day"), price.alias("price")).where(
        F.col("o_custkey").isNotNull() & F.col("day").isNotNull() & (F.abs(price) < float("inf")))


def _history(orders: DataFrame, last_day: Column) -> DataFrame:
    """Per customer: number of orders, money spent and days from the latest order to ``last_day``."""
    return orders.groupBy(F.col("o_custkey").cast("long").alias("custkey")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("total_spent"), F.date_diff(last_day, F.max("day")).alias("days_since_last"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Three segments of customers by standardised order count, spending and time since the last order.

    The model is stored, so later customers can be labelled alike.
    """
    orders = _orders(spark, folder)
    customers = _history(orders, F.lit(orders.agg(F.max("day")).first()[0]).cast("date"))
    model = KMeans(FEATURES, k=3, standardize=True).fit(customers)
    model.save(f"{results_folder(spark, folder, 'customer-segments', ('orders',))}/model")
    return model.label(customers, "segment").select("custkey", *FEATURES, "segment", "dist")


def customer_segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of the year before last, and of the last year by the same stored model, per customer.

    The counts of customers per pair of segments are written beside the model.
    """
    out = results_folder(spark, folder, "customer-segment-moves", ("orders",))
    orders = _orders(spark, folder)
    end = F.lit(orders.agg(F.max("day")).first()[0]).cast("date")
    start = F.date_sub(end, 365)
    before = _history(orders.where((F.col("day") <= start) & (F.col("day") > F.date_sub(start, 365))), start)
    after = _history(orders.where(F.col("day") > start), end)
    KMeans(FEATURES, k=3, standardize=True).fit(before).save(f"{out}/model")
    model = KMeansModel.load(spark, f"{out}/model")

    def labelled(customers: DataFrame, name: str) -> DataFrame:
        return model.label(customers, f"segment_{name}").select(
            "custkey", F.col("n_orders").alias(f"orders_{name}"), F.col("total_spent").alias(f"spent_{name}"), f"segment_{name}")

    both = labelled(before, "before").join(labelled(after, "after"), "custkey", "full").fillna(
        {"orders_before": 0, "spent_before": 0.0, "orders_after": 0, "spent_after": 0.0})
    both.groupBy("segment_before", "segment_after").count().coalesce(1).write.mode("overwrite").parquet(f"{out}/moves")
    return both
