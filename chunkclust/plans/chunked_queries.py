"""Jobs over chunked runs: the fit, its per-round state, labels and reports.

``fitted_chunked`` runs every valid chunked run of a folder in one
:class:`~chunkclust.plans.chunked.ChunkedJob` (memoised per input files); the
other jobs read its tables.  Labels are computed on the executors, where every
accepted point meets the final centroids of its run.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkclust.functions.vectors import centroid, mahalanobis, squares, std_dev, variance
from chunkclust.operators.assign import MAX_BROADCAST_ROWS, bounded_broadcast, place
from chunkclust.operators.merge import (
    cs_into_ds as _cs_into_ds, cs_into_ds_sequential as _cs_seq, cs_merge as _cs_merge,
    cs_pairs as _cs_pairs, cs_to_ds_target as _cs_target, rs_into_ds as _rs_into_ds,
)
from chunkclust.operators.sample import mark_smallest, unsampled_values
from chunkclust.plans.chunked import RUN_COLUMNS, ChunkedJob, ChunkedOptions, ChunkedResult
from chunkclust.plans.common import cached, input_fingerprint, results_folder, stored_points, valid_runs
from chunkclust.plans.kmeans_runs import fitted_runs, labelled_points
from chunkclust.sources.accepted import chunk_rounds, with_rounds
from chunkclust.session import checkpoint_root, ship_package, side_by_side, work_folder


def _runs_pdf(spark: SparkSession, folder: str) -> pd.DataFrame:
    return valid_runs(spark, folder, "chunked").select(*RUN_COLUMNS).toPandas()


def run_chunked(spark: SparkSession, folder: str, options: ChunkedOptions | None = None,
                job_dir: str | None = None) -> ChunkedResult:
    """Runs (or resumes) every valid chunked run of the folder."""
    acc = with_rounds(stored_points(spark, folder))
    rounds = chunk_rounds(stored_points(spark, folder)).toPandas()
    key = repr((folder, input_fingerprint(spark, folder)))
    job = ChunkedJob(spark, acc, _runs_pdf(spark, folder), rounds, options, job_dir=job_dir, key=key)
    return job.run()


def fitted_chunked(spark: SparkSession, folder: str) -> ChunkedResult:
    """The default fit of every valid chunked run (memoised per input files)."""
    return cached(spark, folder, "chunked", lambda: run_chunked(spark, folder))


def chunked_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Final discard clusters of every valid chunked run: n, sum, sumsq per cluster."""
    return fitted_chunked(spark, folder).final_ds().select("run_id", "cluster_id", "n", "sum", "sumsq")


def chunked_round_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round counts of discard / compression clusters and points and retained points; also left as CSV files."""
    write_round_log_csv(fitted_chunked(spark, folder), f"{results_folder(spark, folder, 'round-log')}/csv")
    return fitted_chunked(spark, folder).log().select(
        "run_id", "round_id", "nof_cluster_discard", "nof_point_discard", "nof_cluster_compression",
        "nof_point_compression", "nof_point_retained")


#: Columns of the round log's file.
ROUND_LOG = ["round_id", "nof_cluster_discard", "nof_point_discard", "nof_cluster_compression", "nof_point_compression", "nof_point_retained"]


def write_round_log_csv(res: ChunkedResult, out: str) -> None:
    """The round log as CSV with a header, one folder per run."""
    (res.log().orderBy("run_id", "round_id").write.mode("overwrite").partitionBy("run_id")
     .option("header", True).csv(out))


def _init_rows(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    res = fitted_chunked(spark, folder)
    runs = res.runs_df().where(F.col("start_mode") == mode).select("run_id")
    started = res.model().where("stage = 'init' and set_kind <> 'RS'").join(runs, "run_id")
    summ = started.select(
        "run_id", "set_kind", "cluster_id", F.lit(None).cast("long").alias("point_id"), "n", "sum", "sumsq")
    rs = res.rs_added().join(started.select("run_id", "round_id").distinct(), ["run_id", "round_id"]).select(
        "run_id", F.lit("RS").alias("set_kind"), F.lit(None).cast("int").alias("cluster_id"), "point_id",
        F.lit(1).cast("long").alias("n"), F.col("coords").alias("sum"), squares("coords").alias("sumsq"))
    return summ.unionByName(rs)


def chunked_init_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 state of complement-mode runs: DS and CS summaries and RS points."""
    return _init_rows(spark, folder, "complement")


def chunked_init_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 state of outlier-mode runs after the rest of the first chunk is routed."""
    return _init_rows(spark, folder, "outliers")


def chunked_round(spark: SparkSession, folder: str) -> DataFrame:
    """Routing decision of every point of rounds 1.. against the model of the round before."""
    return fitted_chunked(spark, folder).routes().where(F.col("round_id") >= 1).select(
        "run_id", "round_id", "point_id", "set_kind", "cluster_id")


def rs_recluster(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the latest re-clustering of each retained point: new CS or still RS."""
    r = fitted_chunked(spark, folder).reclusters()
    last = r.groupBy("run_id", "point_id").agg(
        F.max_by(F.struct("round_id", "set_kind", "cluster_id"), F.col("round_id")).alias("x"))
    return last.select("run_id", F.col("x.round_id").alias("round_id"), "point_id",
                       F.col("x.set_kind").alias("set_kind"), F.col("x.cluster_id").alias("cluster_id"))


_FOLDED = ["run_id", "cluster_id", "n", "sum", "sumsq"]


def _thresholds(res: ChunkedResult) -> DataFrame:
    return res.runs_df().select("run_id", (F.col("alpha") * F.sqrt(F.col("dims").cast("double"))).alias("thr"))


def _summaries(res: ChunkedResult, stage: str, kind: str) -> DataFrame:
    return res.stage(stage, kind)


def cs_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-cluster pairs of the last round whose mutual nearness is below the gate."""
    res = fitted_chunked(spark, folder)
    return _cs_pairs(_summaries(res, "routed", "CS"), _thresholds(res))


def cs_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One greedy merge pass over the last round's mini-clusters of merge_cs runs."""
    res = fitted_chunked(spark, folder)
    runs = res.runs_df().where("merge_cs").select("run_id")
    cs = _summaries(res, "routed", "CS").join(runs, "run_id")
    return _cs_merge(cs, _thresholds(res)).select("run_id", "members", "n", "sum", "sumsq")


def cs_to_ds_target(spark: SparkSession, folder: str) -> DataFrame:
    """For each mini-cluster left after the last round: the DS it joins and the distance."""
    res = fitted_chunked(spark, folder)
    return _cs_target(_summaries(res, "merged", "DS"), _summaries(res, "merged", "CS"))


def cs_into_ds(spark: SparkSession, folder: str) -> DataFrame:
    """Last-round fold of every mini-cluster into its nearest DS, measured before any joins."""
    res = fitted_chunked(spark, folder)
    return _cs_into_ds(_summaries(res, "merged", "DS"), _summaries(res, "merged", "CS")).select(*_FOLDED, "n_cs")


def cs_into_ds_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Last-round fold in mini-cluster id order, each join moving its target first."""
    res = fitted_chunked(spark, folder)
    return _cs_seq(_summaries(res, "merged", "DS"), _summaries(res, "merged", "CS")).select(*_FOLDED, "n_cs")


def rs_into_ds(spark: SparkSession, folder: str) -> DataFrame:
    """Optional end step: every retained point folded into its nearest final DS."""
    res = fitted_chunked(spark, folder)
    return _rs_into_ds(res.final_ds(), res.retained().select("run_id", "point_id", "coords")).select(*_FOLDED, "n_rs")


def _run_points(spark: SparkSession, folder: str, res: ChunkedResult) -> DataFrame:
    runs = res.runs_df().select("run_id", "set_id", "label_retained")
    return stored_points(spark, folder).select("set_id", "point_id", "coords", "truth").join(runs, "set_id")


def label_points(points: DataFrame, final_ds: DataFrame, retained: DataFrame | None) -> DataFrame:
    """Label of every point: nearest final DS centroid, or -1 when retained and labelled so.

    ``points``: run_id, point_id, coords, label_retained.  ``retained``:
    (run_id, point_id) of the final retained set, or None.
    """
    models: dict = {}
    for run, c in final_ds.select("run_id", "cluster_id", centroid("sum", "n").alias("c")).toPandas().sort_values("cluster_id").groupby("run_id"):
        models[int(run)] = [(int(run), c.cluster_id.to_numpy(), np.array(c.c.tolist(), float))]
    p = place(points, "run_id", models).drop("fit")
    label = F.col("cluster_id")
    if retained is not None:
        p = p.join(retained.select("run_id", "point_id", F.lit(True).alias("_rs")), ["run_id", "point_id"], "left")
        label = F.when(F.col("label_retained") & F.col("_rs").isNotNull(), F.lit(-1)).otherwise(label)
    return p.withColumn("label", label.cast("int")).drop("cluster_id", "_rs")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    res = fitted_chunked(spark, folder)
    return label_points(_run_points(spark, folder, res), res.final_ds(), res.retained())


def chunked_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Final label of every accepted point of each chunked run (-1 = retained outlier)."""
    return _labels(spark, folder).select("run_id", "point_id", "label")


def retained_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted point ended in the final retained set, and in which round it came."""
    res = fitted_chunked(spark, folder)
    rs = res.retained().select("run_id", "point_id", "round_id")
    return (_run_points(spark, folder, res).join(rs, ["run_id", "point_id"], "left")
            .select("run_id", "point_id", F.col("round_id").isNotNull().alias("retained"), "round_id"))


def retained_flag_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose coordinates equal those of any final retained point."""
    res = fitted_chunked(spark, folder)
    rs = res.retained().select("run_id", "coords").distinct()
    return equal_to_any(_run_points(spark, folder, res), rs).select("run_id", "point_id", "retained")


def equal_to_any(points: DataFrame, vectors: DataFrame) -> DataFrame:
    """``points`` with ``retained``: whether the distinct ``vectors`` (run_id, coords) of their run hold their coordinates.

    Rows meet by a hash of the coordinates, which sorts far faster than they do, and are then compared in full.
    """
    p, v = (df.withColumn("_h", F.xxhash64("coords")) for df in (points, vectors))
    v = v.select(F.col("run_id").alias("_run"), F.col("_h").alias("_vh"), F.col("coords").alias("_v"))
    same = (F.col("run_id") == F.col("_run")) & (F.col("_h") == F.col("_vh")) & (F.col("coords") == F.col("_v"))
    return p.join(v, same, "left").withColumn("retained", F.col("_run").isNotNull()).drop("_h", "_run", "_vh", "_v")


def assignments_json(spark: SparkSession, folder: str, buckets: int = 256) -> DataFrame:
    """One JSON object per run mapping point id text to label.

    Fragments are built per (run, hash bucket) first, so no single task
    concatenates more than a bucket's entries before the final join.
    """
    lab = chunked_labels(spark, folder)
    entry = F.concat(F.lit('"'), F.col("point_id").cast("string"), F.lit('":'), F.col("label").cast("string"))
    frag = (lab.withColumn("b", F.pmod(F.xxhash64("point_id"), F.lit(buckets)))
            .groupBy("run_id", "b").agg(F.concat_ws(",", F.collect_list(entry)).alias("f"),
                                        F.count(F.lit(1)).alias("n")))
    return frag.groupBy("run_id").agg(
        F.concat(F.lit("{"), F.concat_ws(",", F.collect_list("f")), F.lit("}")).alias("assignments"),
        F.sum("n").alias("n_points"))


def write_assignments_json(spark: SparkSession, folder: str, out: str) -> None:
    """One JSON file per run (folder run_id=<id>) holding the assignments object."""
    assignments_json(spark, folder).select("run_id", "assignments").write.mode("overwrite").partitionBy(
        "run_id").text(out)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per final label next to the size of the DS with that id."""
    res = fitted_chunked(spark, folder)
    c = chunked_labels(spark, folder).groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("n_labelled"))
    ds = res.final_ds().select("run_id", F.col("cluster_id").alias("label"), F.col("n").alias("ds_n"))
    return c.join(ds, ["run_id", "label"], "left")


def _fit_all(spark: SparkSession, folder: str) -> None:
    """Fits the chunked runs and the kmeans runs at the same time; both read the stored points."""
    stored_points(spark, folder)
    ship_package(spark)
    side_by_side(spark, lambda: fitted_chunked(spark, folder), lambda: fitted_runs(spark, folder))


def all_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(run_id, point_id, label, coords, truth) of chunked runs and of kmeans runs."""
    _fit_all(spark, folder)
    km = labelled_points(spark, folder).withColumnRenamed("cluster_id", "label")
    columns = ["run_id", "point_id", "label", "coords", "truth"]
    return _labels(spark, folder).select(*columns).unionByName(km.select(*columns))


def nmi_from_pairs(pairs: DataFrame, key: list[str], a: str, b: str) -> DataFrame:
    """Normalised mutual information per key from rows of two labelings ``a`` and ``b``."""
    return nmi_from_counts(pairs.groupBy(*key, a, b).agg(F.count(F.lit(1)).alias("nab")), key, a, b)


def nmi_from_counts(cont: DataFrame, key: list[str], a: str, b: str) -> DataFrame:
    """Normalised mutual information from the number of rows ``nab`` per pair of labels.

    Marginals and entropies are aggregates over this small table.
    """
    na = cont.groupBy(*key, a).agg(F.sum("nab").alias("na"))
    nb = cont.groupBy(*key, b).agg(F.sum("nab").alias("nb"))
    tot = cont.groupBy(*key).agg(F.sum("nab").alias("N"))
    c = cont.join(na, key + [a]).join(nb, key + [b]).join(tot, key)
    mi = c.groupBy(*key).agg(F.sum(F.col("nab") / F.col("N") * F.log(F.col("N") * F.col("nab")
                                                                     / (F.col("na") * F.col("nb")))).alias("I"))
    ha = na.join(tot, key).groupBy(*key).agg(F.sum(-F.col("na") / F.col("N") * F.log(F.col("na") / F.col("N"))).alias("ha"))
    hb = nb.join(tot, key).groupBy(*key).agg(F.sum(-F.col("nb") / F.col("N") * F.log(F.col("nb") / F.col("N"))).alias("hb"))
    r = mi.join(ha, key).join(hb, key).join(tot, key)
    h = (F.col("ha") + F.col("hb")) / 2
    nmi = F.when(h <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("I") / h)))
    return r.select(*key, nmi.alias("nmi"), F.col("N").alias("n_points"))


def nmi(spark: SparkSession, folder: str) -> DataFrame:
    """NMI between each run's labels and the planted truth (truth null or -1 left out).

    A labelled run without any usable truth has nothing to disagree with: nmi 1 over 0 points.
    """
    counts = all_labels(spark, folder).groupBy("run_id", "label", "truth").agg(F.count(F.lit(1)).alias("nab")).persist()
    found = nmi_from_counts(counts.where("truth <> -1"), ["run_id"], "label", "truth")
    return counts.select("run_id").distinct().join(found, "run_id", "left").select(
        "run_id", F.coalesce("nmi", F.lit(1.0)).alias("nmi"), F.coalesce("n_points", F.lit(0)).alias("n_points"))


def label_truth_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Points per (run, label, truth); null truth is its own value."""
    return all_labels(spark, folder).groupBy("run_id", "label", "truth").agg(F.count(F.lit(1)).alias("n"))


def chunked_kmeans_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """NMI between the labels of each chunked run and each kmeans run on the same set."""
    _fit_all(spark, folder)
    # Labelled points go on to the centroids of the k-means runs, so the two labelings need no join by point.
    chunked = _labels(spark, folder).select(F.col("set_id").alias("gid"), "coords", F.col("run_id").alias("chunked_run_id"), F.col("label").alias("a"))
    pairs = fitted_runs(spark, folder).assign(chunked).select("chunked_run_id", F.col("gid").alias("kmeans_run_id"), "a", F.col("cluster_id").alias("b"))
    return nmi_from_pairs(pairs, ["chunked_run_id", "kmeans_run_id"], "a", "b")


def chunked_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per final DS cluster: size, centroid, population sd per dimension and radius."""
    ds = fitted_chunked(spark, folder).final_ds()
    sd = std_dev("m2", "n")
    return ds.select("run_id", "cluster_id", "n", centroid("sum", "n").alias("centroid"), sd.alias("sd"),
                     F.sqrt(F.aggregate(variance("m2", "n"), F.lit(0.0), lambda a, v: a + v)).alias("radius"))


def retained_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per round: points retained in that round and how many are still retained at the end."""
    res = fitted_chunked(spark, folder)
    rounds = chunk_rounds(stored_points(spark, folder)).join(res.runs_df().select("run_id", "set_id"), "set_id")
    added = res.rs_added().groupBy("run_id", "round_id").agg(F.count(F.lit(1)).alias("n_retained_in_round"))
    still = res.retained().groupBy("run_id", "round_id").agg(F.count(F.lit(1)).alias("n_still_retained"))
    return (rounds.select("run_id", "round_id").join(added, ["run_id", "round_id"], "left")
            .join(still, ["run_id", "round_id"], "left")
            .select("run_id", "round_id", F.coalesce("n_retained_in_round", F.lit(0)).alias("n_retained_in_round"),
                    F.coalesce("n_still_retained", F.lit(0)).alias("n_still_retained")))


def label_new_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each run's newest chunk against its final model: label, distance, md, inside gate."""
    res = fitted_chunked(spark, folder)
    acc = with_rounds(stored_points(spark, folder))
    pts = acc.where(F.col("round_id") == F.col("last_round")).join(res.runs_df(), "set_id")
    ds = res.final_ds()
    lab = label_points(pts, ds, None)
    st = ds.select("run_id", F.col("cluster_id").alias("label"), centroid("sum", "n").alias("c"),
                   std_dev("m2", "n").alias("s"))
    j = lab.join(bounded_broadcast(st), ["run_id", "label"])
    md = mahalanobis("coords", "c", "s")
    thr = F.col("alpha") * F.sqrt(F.col("dims").cast("double"))
    return j.select("run_id", "point_id", "label", "dist", md.alias("md"), (md < thr).alias("inside"))


# ---------------------------------------------------------------------------
# Runs over the shared tables and job variants.

def _single_run(run_id: int, set_id: int, dims: int, k: int = 10, alpha: float = 2.0, seed: int = 0) -> pd.DataFrame:
    return pd.DataFrame([dict(run_id=run_id, set_id=set_id, dims=dims, k=k, large_k=3 * k, max_iter=10,
                              init="random", very_few=500, alpha=alpha, sample_ratio=0.7,
                              start_mode="complement", merge_cs=False, label_retained=True, seed=seed)])


def _rounds_of(points: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Dense-rank the integer chunk column of ``points`` into round ids."""
    r = points.groupBy("set_id", "chunk").agg(F.count(F.lit(1)).alias("n_points"))
    r = r.withColumn("round_id", (F.dense_rank().over(Window.partitionBy("set_id").orderBy("chunk")) - 1).cast("int"))
    pdf = r.toPandas()
    rmap = r.select("set_id", "chunk", "round_id")
    rmap = F.broadcast(rmap) if len(pdf) <= MAX_BROADCAST_ROWS else rmap
    return points.join(rmap, ["set_id", "chunk"]), pdf[["set_id", "round_id", "n_points"]]


def event_points(spark: SparkSession, folder: str, week_start: str = "2024-01-01") -> DataFrame:
    """Points of the shared events table: [value, props.k], weekly chunks from ``week_start``.

    Rows equal in every column count once; distinct rows sharing an
    event_id are conflicts and are dropped.
    """
    e = spark.read.parquet(f"{folder.rstrip('/')}/events.parquet").dropDuplicates()
    k = F.get_json_object("props", "$.k").try_cast("double")
    p = e.select(F.col("event_id").alias("point_id"), F.array(F.col("value"), k).alias("coords"),
                 F.floor(F.datediff(F.col("ts"), F.to_date(F.lit(week_start))) / 7).cast("int").alias("chunk"))
    from chunkclust.functions.vectors import all_finite
    p = p.where(F.col("chunk").isNotNull() & all_finite("coords"))
    ok = e.groupBy("event_id").count().where("count = 1").select(F.col("event_id").alias("point_id"))
    return p.join(ok, "point_id").withColumn("set_id", F.lit(0).cast("long"))


#: Chunk of the order lines without a ship date; it follows every year.
UNDATED = 1_000_000


def lineitem_points(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised [quantity, price, discount, tax] per lineitem row; chunk = ship year.

    Rows without a ship date form a chunk of their own after the last year.

    point_id is the row's 0-based position in (l_orderkey, l_linenumber,
    l_shipdate, measures) order, computed as a range-partitioned sort plus
    per-partition offsets -- no single task ranks all rows.
    """
    checkpoint_root(spark)
    li = spark.read.parquet(f"{folder.rstrip('/')}/lineitem.parquet")
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    li = li.where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    stats = li.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    coords = F.array(*[(F.col(c) - F.lit(stats[f"m{i}"])) / F.lit(stats[f"s{i}"] or 1.0) for i, c in enumerate(cols)])
    order = ["l_orderkey", "l_linenumber", "l_shipdate"] + cols
    srt = (li.repartitionByRange(*order).sortWithinPartitions(*order)
           .select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mono"),
                   coords.alias("coords"), F.coalesce(F.year("l_shipdate"), F.lit(UNDATED)).alias("chunk")))
    srt = srt.checkpoint()
    offs = srt.groupBy("part").agg(F.count(F.lit(1)).alias("c"), F.min("mono").alias("m0")).toPandas()
    offs = offs.sort_values("part")
    offs["off"] = offs.c.cumsum() - offs.c
    odf = F.broadcast(spark.createDataFrame([(int(r.part), int(r.m0), int(r.off)) for r in offs.itertuples()],
                                            "part int, m0 long, off long"))
    return (srt.join(odf, "part").select((F.col("mono") - F.col("m0") + F.col("off")).alias("point_id"), "coords",
                                         "chunk")
            .withColumn("set_id", F.lit(0).cast("long")))


def _flagship(spark: SparkSession, points: DataFrame, runs: pd.DataFrame, key: str) -> DataFrame:
    pts, rounds = _rounds_of(points)
    job = ChunkedJob(spark, pts, runs, rounds, key=key)
    res = job.run()
    p = pts.join(res.runs_df(), "set_id")
    return label_points(p, res.final_ds(), res.retained()).select("point_id", "label")


def chunked_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship run on the shared events: 2-d points, weekly chunks, k 10, alpha 2."""
    pts = event_points(spark, folder)
    return _flagship(spark, pts, _single_run(1, 0, 2, alpha=2.0),
                     repr(("events", folder, input_fingerprint(spark, folder, ("events",)))))


def chunked_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Run over standardised order-line measures, one chunk per ship year, alpha 1."""
    pts = lineitem_points(spark, folder)
    return _flagship(spark, pts, _single_run(2, 0, 4, alpha=1.0),
                     repr(("lineitem", folder, input_fingerprint(spark, folder, ("lineitem",)))))


def chunked_resume(spark: SparkSession, folder: str, stop_after: int = 5) -> DataFrame:
    """Stops the fit after round ``stop_after``, then resumes it in the same folder to the end."""
    d = work_folder(spark, "chunked-resume")
    run_chunked(spark, folder, ChunkedOptions(stop_after_round=stop_after), job_dir=d)
    return run_chunked(spark, folder, ChunkedOptions(), job_dir=d).final_ds().select("run_id", "cluster_id", "n", "sum", "sumsq")


def chunked_sub_batches(spark: SparkSession, folder: str, sub_batches: int = 4) -> DataFrame:
    """Fit where each chunk is routed in hash-cut sub-batches, each against the model at its start."""
    res = cached(spark, folder, f"chunked-sub{sub_batches}",
                 lambda: run_chunked(spark, folder, ChunkedOptions(sub_batches=sub_batches)))
    return res.final_ds().select("run_id", "cluster_id", "n", "sum", "sumsq")


def chunked_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The model that each chunked run would have ended with after every round, for releases while the run goes on."""
    return fitted_chunked(spark, folder).snapshots().select("run_id", "round_id", "cluster_id", "n", "sum", "sumsq", "n_retained")


def chunked_recluster_every_round(spark: SparkSession, folder: str) -> DataFrame:
    """Round log of runs that re-cluster their retained points after every round, so outliers do not pile up."""
    res = cached(spark, folder, "chunked-recluster", lambda: run_chunked(spark, folder, ChunkedOptions(recluster_always=True)))
    return res.log()


def chunked_equal_points_only(spark: SparkSession, folder: str) -> DataFrame:
    """Routing of runs in which a cluster of equal points takes in only points equal to them.

    ``no_spread`` tells whether the cluster that a point joined was one of those when the round began.
    """
    res = cached(spark, folder, "chunked-equal", lambda: run_chunked(spark, folder, ChunkedOptions(equal_only=True)))
    clusters = res.model().where("stage = 'final' and set_kind <> 'RS'").select(
        "run_id", (F.col("round_id") + 1).alias("round_id"), "set_kind", "cluster_id", (F.col("lo") == F.col("hi")).alias("no_spread"))
    return res.routes().where("round_id > 0").join(bounded_broadcast(clusters), ["run_id", "round_id", "set_kind", "cluster_id"], "left").select(
        "run_id", "round_id", "point_id", "set_kind", "cluster_id", "no_spread")


def _first_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 points of every valid chunked run, with ``sampled``: whether the run's seeded sample has the point."""
    acc = with_rounds(stored_points(spark, folder)).where(F.col("round_id") == 0)
    runs = _runs_pdf(spark, folder)
    rounds = chunk_rounds(stored_points(spark, folder)).where("round_id = 0").toPandas()
    n0 = rounds.set_index("set_id").n_points.to_dict()
    sizes = {int(r.run_id): math.floor(Decimal(repr(float(r.sample_ratio))) * int(n0.get(r.set_id, 0)))
             for r in runs.itertuples()}
    rdf = F.broadcast(spark.createDataFrame([(int(r.run_id), int(r.set_id), int(r.seed)) for r in runs.itertuples()],
                                            "run_id long, set_id long, seed long"))
    p = acc.join(rdf, "set_id").withColumn(
        "h", F.xxhash64(F.col("seed"), F.col("run_id"), F.lit("sample"), F.col("point_id")))
    return mark_smallest(spark, p, "run_id", sizes).select("run_id", "point_id", "coords", "sampled")


def exact_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-size seeded sample of round 0 drawn for every valid chunked run."""
    return _first_chunk(spark, folder).where("sampled").drop("sampled")


def sample_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 points not in the sample, by point identity."""
    return _first_chunk(spark, folder).where("not sampled").drop("sampled")


def sample_complement_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct round-0 coordinate vectors equal to no sampled point (the set difference on values)."""
    return unsampled_values(_first_chunk(spark, folder))
