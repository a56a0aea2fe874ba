"""The stored table of accepted points, day by day."""

import datetime as dt

from pyspark.sql import functions as F

from chunkclust.sources.accepted_changes import accepted, changes, update_accepted
from chunkclust.sources.points import clean_points
from chunkclust.sources.tables import Tables

SCHEMA = "point_id long, set_id long, chunk_name string, arrived_at timestamp, source string, coords array<double>, truth int"
DAY = dt.datetime(2026, 1, 5, 12)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_each_day_changes_what_it_delivers(spark, tmp_path):
    def row(point, day, *coords, hour=0):
        return point, 1, "data1", DAY + dt.timedelta(days=day, hours=hour), "gw", list(coords), None

    # Deliveries made up for the test: a correction, a conflict that is resolved later, a repeat and invalid rows.
    days = [[row(1, 0, 1.0), row(1, 0, 1.0), row(2, 0, 2.0), row(3, 0, 3.0), row(3, 0, 4.0), row(4, 0, float("nan"))],
            [row(1, 1, 1.5), row(2, 1, 2.5), row(2, 1, 2.6), row(5, 1, 1.0, 2.0)],
            [row(2, 2, 2.7), row(3, 2, 3.0, hour=1), row(3, 2, 9.0)]]
    sets = spark.createDataFrame([(1, 1)], "set_id long, dims int")
    whole = spark.createDataFrame(sum(days, []), SCHEMA)
    by_day, at_once = str(tmp_path / "by_day"), str(tmp_path / "at_once")
    for day in [*days, days[2]]:  # the last day is given twice
        update_accepted(spark.createDataFrame(day, SCHEMA), sets, by_day, snapshot_days=2)
    update_accepted(whole, sets, at_once)
    update_accepted(whole.limit(0), sets, at_once)
    found = [(r.point_id, r.day.day, r.change, r.coords) for r in changes(spark, by_day).orderBy("day", "point_id").collect()]
    assert found == [(1, 5, "added", [1.0]), (2, 5, "added", [2.0]), (1, 6, "corrected", [1.5]), (2, 6, "withdrawn", None),
                     (2, 7, "added", [2.7]), (3, 7, "added", [3.0])]
    assert rows(changes(spark, at_once)) == rows(changes(spark, by_day))
    want = clean_points(whole, sets)
    assert rows(accepted(spark, by_day).select(want.columns)) == rows(want)


def test_store_equals_validation_of_all_deliveries(spark, data_root, tmp_path):
    t, store = Tables(spark, f"{data_root}/sf0.001"), str(tmp_path / "store")
    middle = F.to_date("arrived_at") < F.lit(dt.date(2026, 2, 20))
    for part in (t.points.where(middle), t.points.where(~middle)):
        update_accepted(part, t.point_sets, store)
    want = clean_points(t.points, t.point_sets)
    assert rows(accepted(spark, store).select(want.columns)) == rows(want)
