"""Points whose coordinates equal those of retained ones."""

from chunkclust.plans.chunked_queries import equal_to_any

POINT = "run_id long, point_id long, coords array<double>"


def test_equal_coordinates_meet_by_their_hash(spark):
    points = spark.createDataFrame([(1, 1, [0.0, 2.0]), (1, 2, [-0.0, 2.0]), (1, 3, [2.0, 0.0]), (2, 1, [0.0, 2.0])], POINT)
    vectors = spark.createDataFrame([(1, [0.0, 2.0])], "run_id long, coords array<double>")
    found = equal_to_any(points, vectors)
    assert {(r.run_id, r.point_id): r.retained for r in found.collect()} == {(1, 1): True, (1, 2): True, (1, 3): False, (2, 1): False}
    assert "xxhash64" in found._jdf.queryExecution().optimizedPlan().toString()
