"""Merkle manifest of a dataset: one root for all documents, and a proof for each.

Documents are the leaves of one tree per source, in the order of their ids;
the roots of those trees are the leaves of the last tree.  A node is the hash
of up to ``FANOUT`` consecutive nodes of the level below.

Leaves are cut into aligned blocks.  A task builds the lower levels of a whole
block.  Above the blocks, the tree grows by a butterfly exchange: in each
round, blocks at the same place of neighbouring subtrees send each other their
subtree's root, and each hashes the common parent for itself.  So after the
last round every block holds the root and its own upper proof, and nothing has
to be passed down again.

A proof is an array with one entry per level: the hashes that stand before and
after the own node.  ``fold`` applies it to a leaf, in SQL alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkclust.llm.groups import whole_groups
from chunkclust.llm.set_join import save, small_ids
from chunkclust.session import ship_package

FANOUT = 3
#: Levels built inside one task: blocks hold FANOUT ** LEVELS leaves at most.
LEVELS = 7
PROOF = "array<struct<before:string,after:string>>"


def leaf(*columns: Column | str) -> Column:
    """Hash of a row: every value with its length in bytes, ``-`` for null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf gives with the hashes of a proof."""
    return F.aggregate(proof, start, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def manifest(docs: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, proof) of every row, and the ``carried`` columns.

    ``docs`` has doc_id, source and the row's ``leaf``.  Rows without a source
    form a tree of their own, which comes first.  Rows without a doc_id come
    first in their tree; rows that share one stand in the order of their
    hashes, so repeated rows change nothing but the number of leaves.  Other
    columns are left out unless carried; a carried column may not have one of
    the names above.  An empty table gives an empty manifest.
    """
    ship_package(docs.sparkSession)
    # Names of trees sort like their sources, with the missing source first.
    rows = docs.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), "doc_id", "source", "leaf", *carried)
    placed = _placed(save(rows, "leaves"), "doc_id", "leaf")
    upper = _upper(placed)
    # The roots of the sources are the leaves of the last tree.
    subroots = upper.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    last = _placed(save(subroots, "subroots"), "name")
    top = _proved(last, _upper(last)).select(F.col("name").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("top"))
    upper = upper.join(small_ids(save(top, "top")), "tree")
    found = _proved(placed, save(upper, "upper"))
    return found.select("doc_id", "source", "leaf", F.col("node").alias("subroot"), "root", F.concat("proof", "top").alias("proof"), *carried)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the number of leaves and the block; no task ranks a whole tree."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = save(ordered.withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()), "ordered")
    parts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
    whole = Window.partitionBy("tree")
    starts = parts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("leaves"))
    place = F.col("line") + F.col("shift")
    return ordered.join(small_ids(save(starts, "starts")), ["tree", "part"]) \
        .withColumn("place", place).withColumn("block", F.floor(place / FANOUT ** LEVELS)).drop("part", "line", "shift")


def _upper(placed: DataFrame) -> DataFrame:
    """(tree, block, node, upper): the tree's root and the upper proof of every block, by butterfly exchange."""
    cut = placed.select("tree", "block", "leaves", "place", "leaf").repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    size = F.ceil(F.col("leaves") / FANOUT ** LEVELS)
    nodes = save(cut.mapInArrow(_block_roots, "tree string, block long, leaves long, node string")
                 .select("tree", "block", size.alias("blocks"), "node", F.array().cast(PROOF).alias("upper")), "blocks")
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        nodes = _exchange(nodes, width)
        width *= FANOUT
    return save(nodes.drop("blocks"), "upper")


def _exchange(nodes: DataFrame, width: int) -> DataFrame:
    """One round: subtrees of ``width`` blocks swap roots with their neighbours, and every block hashes the parent."""
    own = F.floor(F.col("block") / width)
    low = F.col("block") - own * width
    held = F.least(F.lit(width), F.col("blocks") - own * width)
    first = F.floor(own / FANOUT) * FANOUT
    sent = nodes.withColumn("own", own).withColumn("low", low).withColumn("held", held) \
        .withColumn("other", F.explode(F.when(F.col("blocks") > width, F.sequence(first, first + (FANOUT - 1))).otherwise(F.array(own))))
    # The last block of a shorter subtree also serves the places that it lacks.
    reach = F.when((F.col("other") != F.col("own")) & (F.col("low") == F.col("held") - 1), F.lit(width - 1)).otherwise(F.col("low"))
    sent = sent.withColumn("place", F.explode(F.sequence("low", reach))).withColumn("to", F.col("place") + F.col("other") * width).where("to < blocks")
    mine = F.col("other") == F.col("own")
    got = sent.groupBy("tree", F.col("to").alias("block")).agg(
        F.first("blocks").alias("blocks"), F.array_sort(F.collect_list(F.struct("own", "node"))).alias("run"),
        F.max(F.when(mine, F.col("own"))).alias("own"), F.max(F.when(mine, F.col("upper"))).alias("upper"))

    def joined(side: Column) -> Column:
        return F.array_join(F.transform(side, lambda x: x["node"]), "")

    level = F.struct(joined(F.filter("run", lambda x: x["own"] < F.col("own"))).alias("before"),
                     joined(F.filter("run", lambda x: x["own"] > F.col("own"))).alias("after"))
    grows = F.col("blocks") > width
    return got.select("tree", "block", "blocks", F.when(grows, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
                      F.when(grows, F.concat("upper", F.array(level))).otherwise(F.col("upper")).alias("upper"))


def _proved(placed: DataFrame, upper: DataFrame) -> DataFrame:
    """Adds the columns of ``upper`` and every leaf's proof; the rows of a block are in one task."""
    kept = [c for c in placed.columns if c not in ("leaves", "place", "block")]
    more = [c for c in upper.columns if c not in ("tree", "block", "upper")]
    rows = placed.repartition("tree", "block").join(small_ids(upper), ["tree", "block"]).sortWithinPartitions("tree", "block", "place")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(_leaf_proofs, ", ".join(f"`{c}` {types[c]}" for c in kept + more) + f", proof {PROOF}")


def _starts(table: pa.Table) -> np.ndarray:
    """Marks the rows with which a block begins: its places start at a multiple of the block's size."""
    return table["place"].to_numpy() % FANOUT ** LEVELS == 0


def _levels(hashes: list[str], leaves: int) -> list[list[str]]:
    """All levels of one block, from its leaves to its root."""
    levels, nodes = [hashes], leaves
    while len(levels) <= LEVELS and nodes > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        nodes = -(-nodes // FANOUT)
    return levels


def _block_levels(table: pa.Table) -> Iterator[tuple[int, list[list[str]]]]:
    """First row and levels of every block of a table."""
    starts = np.flatnonzero(_starts(table))
    hashes = table["leaf"].to_pylist()
    for a, b in zip(starts, [*starts[1:], len(hashes)]):
        yield a, _levels(hashes[a:b], table["leaves"][a].as_py())


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, _starts):
        first, levels = zip(*_block_levels(table))
        found = table.select(["tree", "block", "leaves"]).take(pa.array(first)).append_column("node", pa.array([x[-1][0] for x in levels]))
        yield from found.to_batches()


def _leaf_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, _starts):
        before, after, size = [], [], []
        upper = table["upper"]
        for first, levels in _block_levels(table):
            above = upper[int(first)].as_py()
            above = [x["before"] for x in above], [x["after"] for x in above]
            for i in range(len(levels[0])):
                for below in levels[:-1]:
                    run = i - i % FANOUT
                    before.append("".join(below[run:i]))
                    after.append("".join(below[i + 1:run + FANOUT]))
                    i //= FANOUT
                before += above[0]
                after += above[1]
                size.append(len(levels) - 1 + len(above[0]))
        off = pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32))
        proofs = pa.ListArray.from_arrays(off, pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        found = table.drop_columns(["leaves", "place", "block", "upper"])
        yield from found.append_column("proof", proofs).to_batches()
