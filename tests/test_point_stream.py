"""Chunked clustering over streamed point deliveries: weekly rounds, late rows and corrections."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chunkclust.plans.chunked import RUN_COLUMNS
from chunkclust.streaming.point_stream import PointStream, corrections, finish_point_stream, run_point_stream, stream_round_log, too_late_rows

START = "2026-01-05 00:00:00"
T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("point_id", pa.int64()), ("set_id", pa.int64()), ("chunk_name", pa.string()),
                    ("arrived_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()),
                    ("coords", pa.list_(pa.float64())), ("truth", pa.int32())])


def _deliver(landing, name, rows, when):
    cols = list(zip(*rows)) if rows else [[] for _ in SCHEMA]
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA),
                   os.path.join(landing, name))
    ts = when.timestamp()
    os.utime(os.path.join(landing, name), (ts, ts))


def test_every_point_counts_in_one_round_however_late(spark, tmp_path):
    rng = np.random.default_rng(3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    pid = 1
    by_arrival: dict = {}
    for week in (1, 2, 3):
        for c, ctr in enumerate([(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]):
            for _ in range(30):
                at = T0 + dt.timedelta(days=7 * (week - 1) + 1, hours=pid % 24)
                row = (pid, 1, f"data{week}", at, "gw", [float(v) for v in rng.normal(ctr, 0.5)], c)
                by_arrival.setdefault(week, []).append(row)
                pid += 1
    # Made-up delivery faults: a row of week 1 landing 10 days after its week closed (late,
    # within the allowed lateness), one landing 40 days after (too late), a correction of the
    # late row after its round, an exact repeat, a row with a NaN coordinate and two that differ.
    late = (9001, 1, "data1", T0 + dt.timedelta(days=17), "gw", [0.1, 0.1], 0)
    too_late = (9002, 1, "data1", T0 + dt.timedelta(days=47), "gw", [0.2, 0.2], 0)
    by_arrival[3].append(late)
    by_arrival[3].append(by_arrival[3][0])
    by_arrival[3].append((9003, 1, "data3", T0 + dt.timedelta(days=15), "gw", [float("nan"), 1.0], 0))
    fixed = (9001, 1, "data1", T0 + dt.timedelta(days=46), "gw", [0.3, 0.3], 0)
    unclear = [(9005, 1, "data3", T0 + dt.timedelta(days=46), "gw", [v, 0.3], 0) for v in (0.1, 0.2)]
    by_arrival[7] = [too_late, fixed, *unclear]
    # Empty weeks move the stream clock forward with a row of a later chunk.
    by_arrival[5] = [(9004, 1, "data3", T0 + dt.timedelta(days=30), "gw", [10.1, 0.1], 1)]

    sets = spark.createDataFrame([(1, 2, "parquet")], "set_id long, dims int, format string")
    runs = spark.createDataFrame(
        [(7, 1, 2, 3, 9, 10, "random", 1, 5, 2.0, 0.7, "complement", False, True, 11)],
        "run_id long, set_id long, dims int, k int, large_k int, max_iter int, init string, n_init int, "
        "very_few int, alpha double, sample_ratio double, start_mode string, merge_cs boolean, "
        "label_retained boolean, seed long").select(*RUN_COLUMNS).toPandas()
    state = str(tmp_path / "state")
    lateness = dt.timedelta(days=14)
    for week in sorted(by_arrival):
        _deliver(landing, f"points-{week:03d}.parquet", by_arrival[week], T0 + dt.timedelta(days=7 * week))
        if week in (3, 7):  # the stream runs twice, stopped in between
            run_point_stream(spark, landing, sets, runs, state, START, lateness)
    res = finish_point_stream(spark, sets, runs, state, START)

    log = stream_round_log(spark, state, res).toPandas().sort_values("round_id")
    assert list(log.chunk_name) == ["data1", "data2", "data3", "data5"]
    assert list(log.n_points) == [91, 90, 91, 1]
    assert list(log.n_late) == [1, 0, 1, 1]
    last = log.iloc[-1]
    assert last.nof_point_discard + last.nof_point_compression + last.nof_point_retained == 273
    rows = too_late_rows(spark, state).orderBy("point_id").collect()
    assert [(r.set_id, r.point_id, r.chunk_name, r.round_no) for r in rows] == [(1, 9001, "data1", None), (1, 9002, "data1", 5)]
    assert [(r.point_id, r.coords, r.round_no) for r in corrections(spark, state).collect()] == [(9001, [0.3, 0.3], 1)]
    assert res.final_ds().agg(F.sum("n")).first()[0] + last.nof_point_retained == 273


def test_placing_does_not_depend_on_batches(spark, tmp_path):
    """Rounds of made-up deliveries equal a plain replay row by row, for several ways to cut the stream."""
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(300):
        week, day = int(rng.integers(1, 5)), int(rng.integers(0, 60))
        rows.append((int(rng.integers(0, 120)), 1, f"data{week}", T0 + dt.timedelta(days=day, seconds=int(rng.integers(0, 9))), "gw",
                     [float(rng.integers(0, 3))], None))
    rows.sort(key=lambda r: r[3])
    lateness = dt.timedelta(days=10)
    values = {}
    for pid, _, chunk, at, _, coords, _ in rows:
        values.setdefault((pid, at), set()).add((chunk, *coords))
    want, round_of = set(), {}
    for pid, _, chunk, at, *_ in rows:
        if len(values[pid, at]) > 1:
            continue
        own, now = int(chunk[4:]), next(w for w in range(1, 99) if T0 + dt.timedelta(days=7 * w) + lateness > at)
        settled = round_of.setdefault(pid, max(own, now))
        if own < now:
            want.add((pid, at, settled if settled >= now else None))
    sets = spark.createDataFrame([(1, 1)], "set_id long, dims int")
    schema = "point_id long, set_id long, chunk_name string, arrived_at timestamp, source string, coords array<double>, truth int"
    for n, cuts in enumerate(([], [40, 41, 200])):
        stream = PointStream(spark, sets, None, str(tmp_path / f"state{n}"), START, lateness)
        stream.closed_weeks = lambda: []
        for epoch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            stream.store_batch(spark.createDataFrame(rows[a:b], schema), epoch)
        week = 1
        while week <= stream.last_week():
            stream.place_rows(week)
            week += 1
        got = {(r.point_id, r.arrived_at.replace(tzinfo=dt.timezone.utc), r.round_no) for r in too_late_rows(spark, stream.base)
               .selectExpr("point_id", "arrived_at", "round_no").collect()}
        assert got == want and any(r[2] is None for r in want) and any(r[2] for r in want)
        counted = stream.placed().where("week >= due").select("point_id", "week").distinct().collect()
        assert {(r.point_id, r.week) for r in counted} == set(round_of.items()) and len(counted) == len(round_of)
