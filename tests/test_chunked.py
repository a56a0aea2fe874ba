"""Chunked clustering on a small planted folder: laws, labels, quality and resume."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chunkclust.plans import common
from chunkclust.plans import chunked_queries as cq
from chunkclust.plans.chunked import RUN_COLUMNS, ChunkedJob, ChunkedOptions
from chunkclust.sources.accepted import accepted_points, chunk_rounds, with_rounds

CENTERS = [(0.0, 0.0), (12.0, 0.0), (0.0, 12.0)]


def _write(folder, name, df, schema):
    table = schema.empty_table() if df.empty else pa.Table.from_pandas(df, schema=schema, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("planted"))
    rng = np.random.default_rng(7)
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows, pid = [], 1
    for week in range(1, 5):
        for c, ctr in enumerate(CENTERS):
            for _ in range(70):
                rows.append((pid, 1, f"data{week}", t0 + dt.timedelta(days=7 * (week - 1), hours=pid % 100),
                             "gw-a", [float(v) for v in rng.normal(ctr, 0.6)], c))
                pid += 1
        for _ in range(4):  # planted noise far from every group
            rows.append((pid, 1, f"data{week}", t0 + dt.timedelta(days=7 * (week - 1)), "gw-a",
                         [float(v) for v in rng.uniform(30, 60, 2)], -1))
            pid += 1
    base = list(rows)
    # Odd rows, made up for the test: an exact repeat, a corrected re-delivery, a
    # conflict, null / NaN / wrong-length coordinates, and an unknown set.
    rows.append(base[0])
    rows.append((base[1][0], 1, base[1][2], base[1][3] + dt.timedelta(days=1), "gw-a", [0.1, 0.2], 0))
    rows.append((base[2][0], 1, base[2][2], base[2][3], "gw-b", [5.0, 5.0], 0))
    rows.append((99991, 1, "data1", t0, "gw-a", None, None))
    rows.append((99992, 1, "data1", t0, "gw-a", [float("nan"), 1.0], None))
    rows.append((99993, 1, "data1", t0, "gw-a", [1.0], None))
    rows.append((99994, 77, "data1", t0, "gw-a", [1.0, 2.0], None))
    pts = pd.DataFrame(rows, columns=["point_id", "set_id", "chunk_name", "arrived_at", "source", "coords", "truth"])
    _write(d, "points", pts, pa.schema([("point_id", pa.int64()), ("set_id", pa.int64()), ("chunk_name", pa.string()),
                                        ("arrived_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()),
                                        ("coords", pa.list_(pa.float64())), ("truth", pa.int32())]))
    sets = pd.DataFrame([(1, "blobs", 2, 3, "parquet", "/landing/blobs", "team", "planted blobs", t0),
                         (2, "lines", 2, 2, "csv", "/landing/lines", None, "text set", t0)],
                        columns=["set_id", "name", "dims", "planted_k", "format", "folder", "owner", "description",
                                 "created_at"])
    _write(d, "point_sets", sets, pa.schema([("set_id", pa.int64()), ("name", pa.string()), ("dims", pa.int32()),
                                             ("planted_k", pa.int32()), ("format", pa.string()), ("folder", pa.string()),
                                             ("owner", pa.string()), ("description", pa.string()),
                                             ("created_at", pa.timestamp("us", tz="UTC"))]))
    runs = pd.DataFrame([
        # One restart from random points finds the groups only if it starts in all three; with this seed it does.
        (10, 1, "chunked", 3, 9, 10, "random", 1, 5, 2.0, 0.7, "complement", True, True, 5, False, None),
        (11, 1, "chunked", 3, None, 10, "farthest", 1, 5, 2.0, 0.7, "outliers", False, False, 2, False, None),
        (12, 1, "kmeans", 3, None, 10, "random", 2, 5, 2.0, 0.7, "complement", False, True, 3, False, None),
        (13, 1, "chunked", 3, None, 10, "random", 1, 5, -1.0, 0.7, "complement", False, True, 4, False, None),
    ], columns=["run_id", "set_id", "algo", "k", "large_k", "max_iter", "init", "n_init", "very_few", "alpha",
                "sample_ratio", "start_mode", "merge_cs", "label_retained", "seed", "given_start", "comment"])
    _write(d, "run_configs", runs, pa.schema([
        ("run_id", pa.int64()), ("set_id", pa.int64()), ("algo", pa.string()), ("k", pa.int32()),
        ("large_k", pa.int32()), ("max_iter", pa.int32()), ("init", pa.string()), ("n_init", pa.int32()),
        ("very_few", pa.int32()), ("alpha", pa.float64()), ("sample_ratio", pa.float64()), ("start_mode", pa.string()),
        ("merge_cs", pa.bool_()), ("label_retained", pa.bool_()), ("seed", pa.int64()), ("given_start", pa.bool_()),
        ("comment", pa.string())]))
    _write(d, "start_centroids", pd.DataFrame({"run_id": [], "cluster_id": [], "coords": []}),
           pa.schema([("run_id", pa.int64()), ("cluster_id", pa.int32()), ("coords", pa.list_(pa.float64()))]))
    _write(d, "chunk_files", pd.DataFrame([("lines/drop000/data1", 2, "chunk", t0)],
                                          columns=["file_name", "set_id", "kind", "modified_at"]),
           pa.schema([("file_name", pa.string()), ("set_id", pa.int64()), ("kind", pa.string()),
                      ("modified_at", pa.timestamp("us", tz="UTC"))]))
    _write(d, "chunk_lines", pd.DataFrame([("lines/drop000/data1", 1, "1,0.5,0.5"), ("lines/drop000/data1", 2, "")],
                                          columns=["file_name", "line_no", "line"]),
           pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string())]))
    return d


def test_laws_of_the_fit(spark, folder):
    res = cq.run_chunked(spark, folder)
    assert set(res.last_round) == {10, 11}
    n_set = accepted_points(spark, folder).where("set_id = 1").count()
    log = res.log().toPandas().sort_values(["run_id", "round_id"])
    for run, g in log.groupby("run_id"):
        assert list(g.round_id) == [0, 1, 2, 3]
        assert g.nof_point_discard.is_monotonic_increasing
        last = g.iloc[-1]
        assert last.nof_cluster_compression == 0 and last.nof_point_compression == 0
        assert last.nof_point_discard + last.nof_point_retained == n_set
    ds = res.final_ds().toPandas()
    assert sorted(ds[ds.run_id == 10].cluster_id) == [0, 1, 2]


def test_labels_quality_and_exports(spark, folder):
    lab = cq.chunked_labels(spark, folder).toPandas()
    assert set(lab.label) <= {-1, 0, 1, 2}
    truth = accepted_points(spark, folder).select("point_id", "truth").toPandas().set_index("point_id").truth
    nmi = cq.nmi(spark, folder).toPandas().set_index("run_id").nmi
    assert nmi.loc[10] > 0.9 and nmi.loc[12] > 0.9
    j = cq.assignments_json(spark, folder).toPandas().set_index("run_id")
    import json
    parsed = json.loads(j.loc[10, "assignments"])
    mine = lab[lab.run_id == 10]
    assert len(parsed) == len(mine) == j.loc[10, "n_points"]
    assert all(parsed[str(p)] == l for p, l in zip(mine.point_id, mine.label))
    rf = cq.retained_flag(spark, folder).toPandas()
    rv = cq.retained_flag_by_value(spark, folder).toPandas()
    m = rf.merge(rv, on=["run_id", "point_id"])
    assert (~m.retained_x | m.retained_y).all()
    assert len(truth) > 0


def test_resume_gives_the_same_model(spark, folder, tmp_path):
    whole = cq.run_chunked(spark, folder, job_dir=str(tmp_path / "a")).final_ds().toPandas()
    cq.run_chunked(spark, folder, ChunkedOptions(stop_after_round=1), job_dir=str(tmp_path / "b"))
    resumed = cq.run_chunked(spark, folder, job_dir=str(tmp_path / "b")).final_ds().toPandas()
    a = whole.sort_values(["run_id", "cluster_id"]).reset_index(drop=True)
    b = resumed.sort_values(["run_id", "cluster_id"]).reset_index(drop=True)
    assert list(a.n) == list(b.n)
    assert np.allclose(np.stack(a["sum"].values), np.stack(b["sum"].values))


def test_sub_batches_keep_every_point(spark, folder):
    res = cq.run_chunked(spark, folder, ChunkedOptions(sub_batches=3))
    last = res.log().toPandas().sort_values("round_id").groupby("run_id").tail(1)
    n_set = accepted_points(spark, folder).where("set_id = 1").count()
    assert ((last.nof_point_discard + last.nof_point_retained) == n_set).all()


def test_snapshots_end_like_runs_over_fewer_chunks(spark, folder, tmp_path):
    snaps = cq.chunked_snapshots(spark, folder).toPandas()
    final = cq.chunked_fit(spark, folder).toPandas()
    last = snaps[snaps.round_id == 3]
    assert sorted(zip(last.run_id, last.cluster_id, last.n)) == sorted(zip(final.run_id, final.cluster_id, final.n))
    rounds = accepted_points(spark, folder).where("set_id = 1").groupBy("chunk_name").count().toPandas().sort_values("chunk_name")
    for (_, r), g in snaps.groupby(["run_id", "round_id"]):
        assert g.n.sum() + g.n_retained.iloc[0] == rounds["count"].iloc[:r + 1].sum()
    # The same runs over the first two chunks alone.
    acc = with_rounds(accepted_points(spark, folder)).where("round_id < 2")
    short = chunk_rounds(accepted_points(spark, folder)).where("round_id < 2").toPandas()
    res = ChunkedJob(spark, acc, cq._runs_pdf(spark, folder), short, job_dir=str(tmp_path / "short")).run().final_ds().toPandas()
    early = snaps[snaps.round_id == 1]
    assert sorted(zip(res.run_id, res.cluster_id, res.n)) == sorted(zip(early.run_id, early.cluster_id, early.n))


def test_runs_start_with_the_first_round_that_has_points(spark, folder, tmp_path):
    acc = with_rounds(accepted_points(spark, folder))
    rounds = chunk_rounds(accepted_points(spark, folder)).toPandas()
    runs = cq._runs_pdf(spark, folder)
    usual = ChunkedJob(spark, acc, runs, rounds, job_dir=str(tmp_path / "usual")).run()
    rounds["round_id"] += 2
    later = ChunkedJob(spark, acc.withColumn("round_id", F.col("round_id") + 2), runs, rounds, job_dir=str(tmp_path / "later")).run()
    a, b = (sorted(map(tuple, r.final_ds().select("run_id", "cluster_id", "n").collect())) for r in (usual, later))
    assert a == b and a


def test_reclustering_every_round_keeps_few_points_retained(spark, folder):
    log = cq.chunked_recluster_every_round(spark, folder).toPandas()
    usual = cq.chunked_round_log(spark, folder).toPandas()
    points = [c for c in log.columns if c.startswith("nof_point")]
    keys = ["run_id", "round_id"]
    assert log.set_index(keys)[points].sum(axis=1).sort_index().equals(usual.set_index(keys)[points].sum(axis=1).sort_index())
    assert (log.nof_point_retained <= 9).all()
    assert (log[log.round_id == 3].nof_cluster_compression == 0).all()


def test_cluster_of_equal_points_takes_only_equal_points(spark, tmp_path):
    """Made-up grid points: one value many times, others spread around it."""
    rng = np.random.default_rng(2)
    rows = [(1, i, [5.0, 5.0] if i % 3 == 0 else rng.normal(0, 1, 2).tolist(), i // 300) for i in range(900)]
    rows += [(1, 1000 + i, [float(20 + i), 40.0], 2) for i in range(5)]
    pts = spark.createDataFrame(rows, "set_id long, point_id long, coords array<double>, round_id int")
    rounds = pts.groupBy("set_id", "round_id").agg(F.count(F.lit(1)).alias("n_points")).toPandas()
    runs = pd.DataFrame([dict(zip(RUN_COLUMNS, (1, 1, 2, 2, 6, 10, "farthest", 5, 2.0, 0.7, "complement", True, True, 1)))])
    res = ChunkedJob(spark, pts, runs, rounds, ChunkedOptions(equal_only=True), job_dir=str(tmp_path / "equal")).run()
    still = res.model().where("stage = 'final' and set_kind = 'DS' and lo = hi").toPandas()
    assert set(still.round_id) == {0, 1, 2} and {tuple(v) for v in still.lo} == {(5.0, 5.0)}
    joined = res.routes().join(pts.select("point_id", "coords"), "point_id").join(
        spark.createDataFrame(still[["round_id", "set_kind", "cluster_id"]]), ["round_id", "set_kind", "cluster_id"])
    assert [tuple(r.coords) for r in joined.select("coords").distinct().collect()] == [(5.0, 5.0)]
    assert res.retained().where("point_id >= 1000").count() == 5


def test_accepted_points_are_resolved_once(spark, folder, monkeypatch):
    n = accepted_points(spark, folder).count()
    assert common.stored_points(spark, folder).count() == n
    monkeypatch.setattr(common, "accepted_points", None)
    assert common.stored_points(spark, folder).count() == n
