"""Reading the input tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the clustering service.
SERVICE_TABLES = ("point_sets", "run_configs", "start_centroids", "points", "chunk_files", "chunk_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).points``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
