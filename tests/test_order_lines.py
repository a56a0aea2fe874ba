"""Order lines without a ship date keep their place."""

import os

from pyspark.sql import functions as F

from chunkclust.plans.chunked_queries import UNDATED, lineitem_points


def test_order_lines_without_a_ship_date_form_the_last_chunk(spark, tmp_path):
    # Made-up order lines: two years, one line without a ship date, one without a measure.
    rows = [(1, 1, "1995-03-01", 1.0), (1, 2, "1996-03-01", 2.0), (2, 1, None, 3.0), (2, 2, "1996-01-01", None)]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_linenumber int, day string, l_quantity double")
    (lines.select("l_orderkey", "l_linenumber", F.to_date("day").alias("l_shipdate"), "l_quantity",
                  F.lit(5.0).alias("l_extendedprice"), F.lit(0.1).alias("l_discount"), F.lit(0.0).alias("l_tax"))
     .write.parquet(os.path.join(str(tmp_path), "lineitem.parquet")))
    got = {r["point_id"]: r["chunk"] for r in lineitem_points(spark, str(tmp_path)).collect()}
    assert got == {0: 1995, 1: 1996, 2: UNDATED}
