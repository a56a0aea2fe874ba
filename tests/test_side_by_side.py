"""Independent jobs at the same time."""

import os
import threading

import pandas as pd
import pytest

from chunkclust.plans import chunked, chunked_queries
from chunkclust.session import side_by_side


def test_results_come_in_order_and_failures_are_raised(spark):
    assert side_by_side(spark, lambda: spark.range(5).count(), lambda: spark.range(7).count()) == [5, 7]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1, lambda: 1 / 0)


def test_both_kinds_of_fit_run_at_the_same_time(spark, data_root, monkeypatch):
    # Each fit waits for the other to start, so one after the other would time out.
    both = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(chunked_queries, "fitted_chunked", lambda *_: both.wait())
    monkeypatch.setattr(chunked_queries, "fitted_runs", lambda *_: both.wait())
    chunked_queries._fit_all(spark, os.path.join(data_root, "sf0.001"))


def test_a_chunk_is_stored_while_its_clusters_are_summed(spark, monkeypatch, tmp_path):
    both, calls = threading.Barrier(2, timeout=20), []

    def waiting(real):
        return lambda *a: calls.append(both.wait()) or real(*a)

    monkeypatch.setattr(chunked, "route", waiting(chunked.route))
    monkeypatch.setattr(chunked, "routed_summaries", waiting(chunked.routed_summaries))
    points = spark.range(80).selectExpr("0L AS set_id", "id AS point_id", "array(id % 4 * 10D, id % 7 / 10D) AS coords", "cast(id % 2 AS int) AS round_id")
    rounds = pd.DataFrame({"set_id": [0, 0], "round_id": [0, 1], "n_points": [40, 40]})
    job = chunked.ChunkedJob(spark, points, chunked_queries._single_run(1, 0, 2, k=2), rounds, job_dir=str(tmp_path / "job"))
    last = job.run().log().where("round_id = 1").first()
    assert len(calls) == 2 and last.nof_point_discard + last.nof_point_retained == 80
