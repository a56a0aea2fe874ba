"""Points read from text lines."""

import os

from chunkclust.sources.lines import accepted_text_points
from chunkclust.sources.tables import Tables


def test_numbers_of_a_line_are_read_once(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = accepted_text_points(t.chunk_files, t.chunk_lines, t.point_sets)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("transform(fields") == 1


def test_odd_number_spellings_are_no_points(spark):
    # Made-up lines: spellings that some parsers take for numbers, and some plain ones.
    lines = ["1,1d,2", "2,0x1p3,2", "3,1e999,2", "4,nan,2", "5,1 2,2", "6,,2", "7, +.5 ,2.", "8,-1E+2,3", "9,1_0,2"]
    rows = spark.createDataFrame([("s/d0/data1", i, v) for i, v in enumerate(lines)], "file_name string, line_no int, line string")
    files = spark.createDataFrame([("s/d0/data1", 1)], "file_name string, set_id long")
    sets = spark.createDataFrame([(1, 2)], "set_id long, dims int")
    assert {r.point_id: r.coords for r in accepted_text_points(files, rows, sets).collect()} == {7: [0.5, 2.0], 8: [-100.0, 3.0]}
