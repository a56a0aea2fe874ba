"""Near-duplicate vectors: sign hashing in several tables, exact cosines, connected components.

The signature of a vector has one bit for each of 128 random hyperplanes: the
side on which it lies.  Every byte of the signature is the key of one hash
table.  At a cosine of 0.93, two vectors share a given byte with a chance of
36 %, and at least one of twelve with 99.5 %; above it, sooner.

Signatures alone travel to the tables.  There, whole signatures rule out most
pairs, and only vectors that are left with a partner are fetched and compared
exactly.  A pair that meets in several tables counts in the first.  Equal
vectors are one item throughout.  Crowded buckets are compared in blocks by
several tasks, and tasks return sums and one link per vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.groups import changes, join_by_size, whole_groups
from chunkclust.llm.set_join import components, save, small_ids
from chunkclust.session import ship_package, table_path

TABLES = 12
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 4096
_ROWS = 512


def near_duplicates(df: DataFrame, least: float = 0.93, tables: int = TABLES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row; ``df`` has vec_id, label and embedding.

    Vectors link where their labels are equal and their cosine is ``least`` or
    more.  ``component_id`` is the smallest vec_id that links lead to, and the
    row that has it is kept.  Equal vectors link with each other, repeated rows
    too.  A row links with nothing if its id, label or vector is null, or if
    the vector is zero, or holds a null or non-finite component; without an id
    it is kept and has no component.  Vectors of different lengths do not link.
    Other columns are ignored.
    """
    ship_package(df.sparkSession)
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = F.coalesce(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    vectors = df.select("vec_id", "label", F.when(usable, x).alias("v")) \
        .withColumns({name: F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(name), "label", "v")) for name in ("a", "b")})
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    rows = save(vectors.mapInArrow(_signatures, f"vec_id {kinds['vec_id']}, label {kinds['label']}, a long, b long, left long, right long"), "signatures")
    items = rows.where("a is not null").groupBy("a", "b").agg(
        F.first("label").alias("label"), F.first("left").alias("left"), F.first("right").alias("right"),
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    items = save(items.withColumn("item", F.monotonically_increasing_id()), "items")

    near = save(_in_blocks(items, tables).mapInArrow(_with_partner(least), "home long, side int, item long, left long, right long"), "near")
    wanted = near.select("item").distinct().join(items.select("item", "a", "b", F.col("first").alias("vec_id"), "copies"), "item")
    found = vectors.join(small_ids(save(wanted, "wanted")), ["a", "b", "vec_id"]).select("item", "label", "copies", "v").dropDuplicates(["item"])
    dealt = near.join(found, "item").repartition("home").sortWithinPartitions("home")
    linked = save(dealt.mapInArrow(_compare(least), "item long, links long, head long"), "linked")

    links = linked.groupBy("item").agg(F.sum("links").alias("links"))
    roots = components(linked.where("item <> head").select(F.col("head").alias("a"), F.col("item").alias("b"))).join(items.select("item", "first"), "item")
    least_id = roots.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("size"))
    groups = join_by_size(save(roots, "roots"), save(least_id, "least"), ["root"], "size").select("item", "component_id")
    known = items.join(links, "item", "left").join(groups, "item", "left").select(
        "a", "b", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    out = join_by_size(rows.select("vec_id", "a", "b"), save(known, "known"), ["a", "b"], "copies")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


@cache
def _planes(dims: int) -> np.ndarray:
    return np.random.default_rng(dims).standard_normal((dims, 128))


def _units(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component is scaled first, so no square overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        v = batch.column("v")
        size = np.asarray(v.value_lengths().fill_null(0))
        values, ends = v.flatten().to_numpy(), np.cumsum(size)
        sign = np.zeros((len(size), 2), np.int64)
        for dims in np.unique(size[size > 0]):
            at = np.flatnonzero(size == dims)
            x = _units(values[(ends[at] - dims)[:, None] + np.arange(dims)])
            sign[at] = np.packbits(x @ _planes(int(dims)) > 0, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "a", "b")), pa.array(sign[:, 0]), pa.array(sign[:, 1])],
                                         ["vec_id", "label", "a", "b", "left", "right"])


def _in_blocks(items: DataFrame, tables: int) -> DataFrame:
    """(home, side, item, left, right): the items of each bucket side by side, crowded buckets in pairs of blocks.

    The last four bits of ``home`` name the table.  Items with a side are
    compared only with those of the other side.
    """
    keys = F.array(*(F.struct(F.lit(t).alias("table"), F.shiftright("left" if t < 8 else "right", t % 8 * 8).bitwiseAND(F.lit(255)).alias("key")) for t in range(tables)))
    rows = items.select("label", "item", "left", "right", F.explode(keys).alias("k"))
    home = F.shiftleft(F.shiftright(F.xxhash64("label", "k"), 4), 4).bitwiseOR(F.col("k.table").cast("long"))
    rows = rows.select(home.alias("home"), "item", "left", "right")
    crowded = rows.groupBy("home").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("home", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.join(small_ids(save(crowded, "crowded")), "home", "left").withColumn("own", F.pmod(F.xxhash64("item"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pair = F.shiftleft(F.shiftright(F.xxhash64("home", F.least("own", "other"), F.greatest("own", "other")), 4), 4).bitwiseOR(F.col("home").bitwiseAND(F.lit(15)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return rows.select(F.when(F.col("blocks").isNull(), F.col("home")).otherwise(pair).alias("home"), side.alias("side"), "item", "left", "right") \
        .repartition("home").sortWithinPartitions("home")


def _homes(table: pa.Table) -> np.ndarray:
    return changes(table["home"].to_numpy())


def _first_table(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The first table in which two signatures meet, from the bits in which they differ."""
    return (np.stack([x, y], axis=-1).view(np.uint8) == 0).argmax(axis=-1)


def _with_partner(least: float):
    """Keeps the items whose signature allows a partner that they first meet in this bucket."""
    share = np.arccos(least) / np.pi
    # Six standard deviations above the expected number of differing bits.
    most = 128 * share + 6 * np.sqrt(128 * share * (1 - share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _homes):
            home, side, left, right = (table[c].to_numpy() for c in ("home", "side", "left", "right"))
            left, right = left.view(np.uint64), right.view(np.uint64)
            starts = np.flatnonzero(changes(home))
            after = np.repeat(np.append(starts[1:], len(home)), np.diff(np.append(starts, len(home)))) - np.arange(len(home)) - 1
            found = np.zeros(len(home), bool)
            step, at = 1, np.flatnonzero(after)
            while len(at):
                # All pairs of rows that lie ``step`` apart, in all buckets at once; found ones need no further pair.
                i = at[~(found[at] & found[at + step])]
                x, y = left[i] ^ left[i + step], right[i] ^ right[i + step]
                near = (np.bitwise_count(x) + np.bitwise_count(y) <= most) & ((side[i] == 0) | (side[i] != side[i + step]))
                i = i[near]
                i = i[_first_table(x[near], y[near]) == home[i] & 15]
                found[i] = found[i + step] = True
                step += 1
                at = at[after[at] >= step]
            yield from table.filter(pa.array(found)).to_batches()
    return run


def _compare(least: float):
    """Links of every vector within its bucket, each counted as often as the partner has copies, and one vector of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _homes):
            starts = np.flatnonzero(_homes(table))
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                yield within(table.slice(a, b - a))

    def within(group: pa.Table) -> pa.RecordBatch:
        item, side, left, right, copies = (group[c].to_numpy() for c in ("item", "side", "left", "right", "copies"))
        vectors, label = group["v"].combine_chunks(), group["label"].combine_chunks().dictionary_encode().indices
        kind = label.to_numpy().astype(np.int64) << 32 | vectors.value_lengths().to_numpy()
        links, head, rows = np.zeros(len(item), np.int64), np.arange(len(item)), []
        for one in np.unique(kind):
            at = np.flatnonzero(kind == one)
            x = _units(vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1))
            for a in range(0, len(at), _ROWS):
                i = at[a:a + _ROWS]
                near = (x[a:a + _ROWS] @ x.T >= least) & ((side[i] == 0)[:, None] | (side[i][:, None] != side[at])) & (i[:, None] != at)
                p, q = np.nonzero(near)
                first = _first_table(left[i[p]] ^ left[at[q]], right[i[p]] ^ right[at[q]])
                near[p, q] = first == group["home"][0].as_py() & 15
                links[i] = near @ copies[at]
                rows.append((i, at, np.packbits(near, axis=1)))
        # The smallest place that links within this bucket lead to.
        while True:
            before = head.copy()
            for i, at, near in rows:
                reached = np.where(np.unpackbits(near, axis=1, count=len(at)).astype(bool), head[at], len(item)).min(axis=1)
                head[i] = np.minimum(head[i], reached)
            head = head[head]
            if (head == before).all():
                break
        some = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(item[some]), pa.array(links[some]), pa.array(item[head[some]])], ["item", "links", "head"])
    return run


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those of its label, at a cosine of 0.93 or more."""
    return near_duplicates(spark.read.parquet(table_path(folder, "embeddings")))
