"""Routing of made-up points in arrays against the column functions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkclust.functions.vectors import nearest_gated
from chunkclust.operators.routing import Gate, route, routed_summaries
from chunkclust.operators.summary import summarize


@pytest.mark.parametrize("equal_only", [False, True])
def test_routes_equal_the_column_functions(spark, equal_only):
    rng = np.random.default_rng(7)
    model, rows = {}, []
    for run, dims in ((3, 2), (8, 4)):
        gates = []
        for n, first in ((4, 0), (3 if run == 3 else 0, 5)):
            sds = rng.uniform(0.2, 1, (n, dims))
            sds[:1], sds[1:2, 0] = 0, 0
            gates.append(Gate(np.arange(first, first + n, dtype=np.int32), np.round(rng.normal(0, 3, (n, dims))), sds, 1.5, equal_only))
        model[run] = tuple(gates)
        rows += [(run, i, c) for i, c in enumerate(np.round(rng.normal(0, 3, (400, dims)), 1).tolist() + gates[0].centroids.tolist())]
    points = spark.createDataFrame(rows, "run_id long, point_id long, coords array<double>").repartition(3)

    gate = "array<struct<cid:int,c:array<double>,s:array<double>>>"
    packed = spark.createDataFrame([(run, *([(int(i), c, s) for i, c, s in zip(g.ids, g.centroids.tolist(), g.sds.tolist())] for g in gates))
                                    for run, gates in model.items()], f"run_id long, ds {gate}, cs {gate}")
    d, c = (nearest_gated(F.col("coords"), F.col(k), F.lit(1.5), equal_only)["cid"] for k in ("ds", "cs"))
    want = points.join(packed, "run_id").select("run_id", "point_id", "coords", d.alias("d"), c.alias("c")).selectExpr(
        "run_id", "point_id", "coords", "CASE WHEN d IS NOT NULL THEN 'DS' WHEN c IS NOT NULL THEN 'CS' ELSE 'RS' END AS set_kind", "coalesce(d, c) AS cluster_id")
    kept = want.withColumn("coords", F.when(F.col("set_kind") == "RS", F.col("coords")))
    assert sorted(map(tuple, route(points, model).collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)

    keys = ["run_id", "set_kind", "cluster_id"]
    sums, plain = ({tuple(r[:3]): r[3:] for r in t.collect()} for t in (routed_summaries(points, model), summarize(want, keys)))
    assert sums.keys() == plain.keys()
    for key, values in plain.items():
        assert all(np.allclose(a, b) for a, b in zip(sums[key], values))
