"""Merging of cluster summaries: mini-cluster pairs, greedy pairwise merge and folds.

Inputs are tables of summaries (see ``operators.summary``) with run_id and
cluster_id; their size is bounded by the run settings (k discard clusters, a few times k
mini-clusters per run), not by the number of points.  The candidate pairs
of ``cs_pairs`` are therefore pairs of summaries of one run; the greedy
matching that follows is order dependent, so it runs per run inside an
Arrow-batched ``applyInPandas`` over that run's pairs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkclust.functions.vectors import centroid, mahalanobis, nearest, std_dev
from chunkclust.operators.assign import bounded_broadcast, pack_centroids
from chunkclust.operators.model import Summary, fold, greedy_pairs
from chunkclust.operators.summary import SUMMARY, SUMMARY_TYPES, merge_summaries, summarize
from chunkclust.session import ship_package


def cs_pairs(cs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Pairs a < b of one run's summaries with nearness strictly below the run's threshold.

    nearness = (md(centroid a -> b) + md(centroid b -> a)) / 2.
    ``thresholds``: (run_id, thr).
    """
    s = cs.select("run_id", "cluster_id", centroid("sum", "n").alias("c"),
                  std_dev("m2", "n").alias("s"))
    a, b = s.alias("a"), s.alias("b")
    j = a.join(b, (F.col("a.run_id") == F.col("b.run_id")) & (F.col("a.cluster_id") < F.col("b.cluster_id")))
    near = (mahalanobis(F.col("a.c"), F.col("b.c"), F.col("b.s"))
            + mahalanobis(F.col("b.c"), F.col("a.c"), F.col("a.s"))) / 2
    return (j.select(F.col("a.run_id").alias("run_id"), F.col("a.cluster_id").alias("cs_a"),
                     F.col("b.cluster_id").alias("cs_b"), near.alias("nearness"))
            .join(thresholds, "run_id").where(F.col("nearness") < F.col("thr")).drop("thr"))


_MATCH_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("cs_a", T.IntegerType()),
    T.StructField("cs_b", T.IntegerType()), T.StructField("taken_order", T.IntegerType()),
])


def _greedy(pdf: pd.DataFrame) -> pd.DataFrame:
    taken = greedy_pairs(list(zip(pdf.nearness, pdf.cs_a, pdf.cs_b)))
    return pd.DataFrame([(pdf.run_id.iloc[0], a, b, i) for i, (a, b) in enumerate(taken)], columns=["run_id", "cs_a", "cs_b", "taken_order"])


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Taken pairs (run_id, cs_a, cs_b, taken_order) of the greedy pass per run."""
    ship_package(pairs.sparkSession)
    return pairs.groupBy("run_id").applyInPandas(_greedy, _MATCH_SCHEMA)


def cs_merge(cs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One greedy merge pass: (run_id, members, summary, merge_order).

    members is the sorted array of former ids; taken pairs come first in the
    order they were taken, untouched clusters follow by id.
    """
    taken = greedy_matching(cs_pairs(cs, thresholds))
    member = taken.select("run_id", F.explode(F.array("cs_a", "cs_b")).alias("cluster_id"),
                          F.array_sort(F.array("cs_a", "cs_b")).alias("members"), "taken_order")
    tagged = (cs.join(member, ["run_id", "cluster_id"], "left")
              .withColumn("members", F.coalesce("members", F.array(F.col("cluster_id").cast("int"))))
              .withColumn("merge_order", F.coalesce("taken_order", F.lit(1 << 30) + F.col("cluster_id"))))
    merged = merge_summaries(tagged.select("run_id", "members", *SUMMARY), ["run_id", "members"])
    order = tagged.groupBy("run_id", "members").agg(F.min("merge_order").alias("merge_order"))
    return merged.join(order, ["run_id", "members"])


def cs_to_ds_target(ds: DataFrame, cs: DataFrame) -> DataFrame:
    """For each mini-cluster: the discard cluster with the nearest centroid (Euclidean)."""
    packed = pack_centroids(ds.select("run_id", "cluster_id", centroid("sum", "n").alias("coords")), ["run_id"])
    best = nearest(centroid("sum", "n"), F.col("cents"))
    return (cs.join(bounded_broadcast(packed), "run_id").withColumn("_b", best)
            .select("run_id", F.col("cluster_id").alias("cs_id"), F.col("_b.cid").alias("ds_id"),
                    F.col("_b.dist").alias("dist")))


def cs_into_ds(ds: DataFrame, cs: DataFrame) -> DataFrame:
    """Every mini-cluster added to its nearest discard cluster, measured before any joined.

    Returns (run_id, cluster_id, summary, n_cs).
    """
    t = cs_to_ds_target(ds, cs)
    add = (cs.join(t.select("run_id", F.col("cs_id").alias("cluster_id"), "ds_id"), ["run_id", "cluster_id"])
           .select("run_id", F.col("ds_id").alias("cluster_id"), *SUMMARY))
    n_cs = add.groupBy("run_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_cs"))
    both = ds.select("run_id", "cluster_id", *SUMMARY).unionByName(add)
    return (merge_summaries(both, ["run_id", "cluster_id"]).join(n_cs, ["run_id", "cluster_id"], "left")
            .withColumn("n_cs", F.coalesce("n_cs", F.lit(0)).cast("bigint")))


_FOLD_SCHEMA = f"run_id long, cluster_id int, {SUMMARY_TYPES}, n_cs long"


def _fold_sequential(pdf: pd.DataFrame) -> pd.DataFrame:
    ds, cs = ({int(r.cluster_id): Summary.of(r) for r in rows.itertuples()} for rows in (pdf[pdf.kind == "DS"], pdf[pdf.kind == "CS"]))
    joined = dict.fromkeys(ds, 0)
    for c in sorted(cs):
        moved = fold(ds, {c: cs[c]}, k=0)
        joined[next(d for d in ds if moved[d] is not ds[d])] += 1
        ds = moved
    return pd.DataFrame([(pdf.run_id.iloc[0], c, *s.values(), joined[c]) for c, s in sorted(ds.items())],
                        columns=["run_id", "cluster_id", *SUMMARY, "n_cs"])


def cs_into_ds_sequential(ds: DataFrame, cs: DataFrame) -> DataFrame:
    """Mini-clusters placed one by one in id order; each placement moves its target centroid."""
    both = (ds.withColumn("kind", F.lit("DS")).unionByName(cs.withColumn("kind", F.lit("CS")))
            .select("run_id", "kind", "cluster_id", *SUMMARY))
    ship_package(ds.sparkSession)
    has_ds = ds.select("run_id").distinct()
    return both.join(has_ds, "run_id").groupBy("run_id").applyInPandas(_fold_sequential, _FOLD_SCHEMA)


def rs_into_ds(ds: DataFrame, rs: DataFrame) -> DataFrame:
    """Every retained point added to the discard cluster with the nearest centroid.

    ``rs``: (run_id, point_id, coords).  Returns (run_id, cluster_id, summary, n_rs).
    """
    packed = pack_centroids(ds.select("run_id", "cluster_id", centroid("sum", "n").alias("coords")), ["run_id"])
    a = (rs.join(bounded_broadcast(packed), "run_id").withColumn("_b", nearest(F.col("coords"), F.col("cents")))
         .select("run_id", F.col("_b.cid").alias("cluster_id"), "coords"))
    add = summarize(a, ["run_id", "cluster_id"])
    both = ds.select("run_id", "cluster_id", *SUMMARY).unionByName(add)
    n_rs = add.select("run_id", "cluster_id", F.col("n").alias("n_rs"))
    return (merge_summaries(both, ["run_id", "cluster_id"]).join(n_rs, ["run_id", "cluster_id"], "left")
            .withColumn("n_rs", F.coalesce("n_rs", F.lit(0)).cast("bigint")))
