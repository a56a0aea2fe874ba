"""Folders of made-up chunk files in, label and log files out."""

import csv
import glob
import json

import numpy as np

from chunkclust.plans.folder_job import cluster_folders, read_label_objects, read_lines


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    (tmp_path / "in" / "a b+c").mkdir(parents=True)
    lines = [f"{i}," + "x" * (i % 50) for i in range(2000)]
    (tmp_path / "in" / "a b+c" / "data1").write_text("\n".join(lines))
    (tmp_path / "in" / "data2").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_lines(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(("a b+c/data1", i + 1, line) for i, line in enumerate(lines))


def test_result_files(spark, tmp_path):
    rng = np.random.default_rng(6)
    ids = {"left": [], "right": []}
    for name, dims in (("left", 2), ("right", 3)):
        for chunk in range(1, 4):
            (tmp_path / name / "drop1").mkdir(parents=True, exist_ok=True)
            new = range(len(ids[name]) - 5, len(ids[name]) + 115)
            ids[name] += new
            rows = [",".join(map(str, [i, *np.round(rng.normal(20 * (i % 3), 1, dims), 4)])) for i in new]
            (tmp_path / name / "drop1" / f"data{chunk}").write_text("\n".join([*rows, "not,a,point,at,all", ""]))
        (tmp_path / name / "README.txt").write_text("made-up notes\n")
    out = str(tmp_path / "out")
    cluster_folders(spark, {"left": (str(tmp_path / "left"), 2), "right": (str(tmp_path / "right"), 3)}, out, k=3, init="farthest")
    back = read_label_objects(spark, f"{out}/labels").toPandas()
    for name, wanted in ids.items():
        text = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/labels/set_name={name}/part-*")))
        labels = json.loads(text)
        assert set(labels) == {str(i) for i in wanted} and set(labels.values()) <= {-1, 0, 1, 2}
        mine = back[back.set_name == name]
        assert dict(zip(mine.point_id.astype(str), mine.label)) == labels
        [log] = glob.glob(f"{out}/round_log/set_name={name}/part-*")
        rows = list(csv.DictReader(open(log)))
        assert [r["round_id"] for r in rows] == ["0", "1", "2"]
        assert sum(int(v) for c, v in rows[-1].items() if c.startswith("nof_point")) == len(labels)
    rejected = spark.read.parquet(f"{out}/rejected").groupBy("set_name", "file_name").count().collect()
    assert ("left", "README.txt", 1) in {tuple(r) for r in rejected}
