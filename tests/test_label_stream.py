"""Labels of streamed deliveries."""

import datetime as dt
import os

from chunkclust.streaming.clean_stream import POINTS_SCHEMA
from chunkclust.streaming.label_stream import current_labels, run_label_stream


def test_streamed_points_without_truth_have_labels_and_files_share_a_batch(spark, tmp_path):
    at = dt.datetime(2026, 1, 6)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, truth in enumerate((None, 1, None)):
        spark.createDataFrame([(i, 1, "data1", at, None, [float(i)], truth)], POINTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ds = spark.createDataFrame([(5, 0, 1, [0.0]), (5, 1, 1, [2.0])], "run_id long, cluster_id int, n long, sum array<double>")
    run_label_stream(spark, landing, spark.createDataFrame([(1, 1)], "set_id long, dims int"), spark.createDataFrame([(5, 1)], "run_id long, set_id long"), ds, state)
    assert {r.point_id: r.label for r in current_labels(spark, state).collect()} == {0: 0, 1: 0, 2: 1}
    assert len([d for d in os.listdir(os.path.join(state, "valid")) if d.startswith("epoch=")]) == 1
