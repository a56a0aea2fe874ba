"""Mixing sources to target weights, as DataFrame operations only.

Each source's documents are dealt to blocks by hash.  A source's quota says
how many of its blocks, in a random order, enter the mix (more than all of
them when documents repeat).  A splitting tree divides the quotas among the
output shards: every node halves its blocks by drawing without replacement,
so the counts per source follow the multivariate hypergeometric distribution
and each shard has the mix's proportions.  A shard takes its share of blocks
from the permuted order and is shuffled on its own.

Null texts have size 0.  Rows without a source form a source of their own,
the last in order.  Repeated rows are mixed like any others.  An empty table
gives an empty result.  Reruns with one seed agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chunkclust.llm.text import WORD, documents

SEED = 11


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_repeats: float) -> DataFrame:
    """Adds the target of each (source, source_size) row.

    Sources in order of code point, null last, weigh ``weights`` in turn and
    share ``total_share`` of all words.  No target exceeds ``most_repeats``
    times its source; what is cut off goes to the others by weight.  That
    ends with a common level per unit of weight, found from running sums
    over the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.hex(F.encode("source", "UTF-8")))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most_repeats))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(whole) * float(total_share) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    # A source is at its limit exactly if the level of those still open reaches it.
    rows = rows.withColumn("_level", rest / open_weight)
    rows = rows.withColumn("_full", F.col("_level") * F.col("_weight") >= F.col("_limit"))
    # Behind the first open source the running level only falls, so the largest one is the common level.
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(whole)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight"))
    return rows.withColumn("target", target).drop("_weight", "_limit", "_level", "_full")


def _uniform(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / float(1 << 40)


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Divides each source's block quota among ``2 ** levels`` shards.

    ``quotas`` has (source, quota).  At each node the left half gets half of
    the node's blocks; how many of each source is drawn block by block
    without replacement, carried along the sources of the node.  The tree
    works on counts alone: its rows are sources by nodes.
    """
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "quota"))).alias("q")) \
        .select(F.lit(0).alias("shard"), "q")
    for level in range(levels):
        total = F.aggregate("q", F.lit(0).cast("long"), lambda s, x: s + x["quota"])
        tree = tree.withColumn("_n", total).withColumn("_half", F.expr("_n div 2") + F.when(
            (F.col("_n") % 2 == 1) & (_uniform(F.lit(seed), F.lit(level), F.col("shard")) < 0.5), 1).otherwise(0))
        # Per source: walk over its blocks; each goes left with probability (left places open) / (blocks to come).
        draws = F.expr(f"""
            aggregate(q,
              named_struct('seen', 0L, 'open', cast(_half as bigint), 'left', cast(array() as array<bigint>)),
              (s, x) -> named_struct(
                'seen', s.seen + x.quota,
                'open', s.open - aggregate(IF(x.quota > 0, sequence(1L, x.quota), cast(array() as array<bigint>)), 0L, (k, i) ->
                    k + IF((pmod(xxhash64({seed}, {level}, shard, s.seen + i), 1099511627776L) / 1099511627776D)
                           * (_n - s.seen - i + 1) < s.open - k, 1L, 0L)),
                'left', array_append(s.left, s.open)))""")
        # Places open before each source; the difference to the next one is the source's draw.
        tree = tree.withColumn("_d", draws)
        nexts = F.concat(F.slice(F.col("_d.left"), 2, F.greatest(F.size("q"), F.lit(1))), F.array(F.col("_d.open")))
        left = F.zip_with(F.col("_d.left"), nexts, lambda a, b: a - b)
        goes_left = F.zip_with("q", left, lambda x, k: x.withField("quota", k))
        goes_right = F.zip_with("q", left, lambda x, k: x.withField("quota", x["quota"] - k))
        sides = [F.struct((F.col("shard") * 2 + i).alias("shard"), q.alias("q")) for i, q in enumerate((goes_left, goes_right))]
        tree = tree.select(F.explode(F.array(*sides)).alias("t")).select("t.shard", "t.q")
    return tree.select("shard", F.explode("q").alias("x")).select("shard", F.col("x.source").alias("source"), F.col("x.quota").alias("quota"))


def plan_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2,
             block_docs: int = 64, most_blocks: int = 4096, shard_levels: int = 3, seed: int = SEED) -> DataFrame:
    """Plans the mix of (doc_id, source, size) rows.

    Adds source_size, target and ``placements``: one (shard, position) for
    each time the mix takes the document, none if it does not.  Whole blocks
    are taken while they fit the source's target; the next one is taken
    document by document up to the target.  Other columns of ``docs`` stay,
    whatever their names, unless they are called like an added one.
    """
    added = ("source_size", "target", "placements")
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size", *added)]
    docs = docs.select("doc_id", "source", "size", F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("_others"))
    key = F.xxhash64("doc_id", F.lit(seed))
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(per_source.where("source_size is not null"), list(weights), total_share, most_repeats)
    targets = targets.withColumn("_blocks", F.least(F.ceil(F.col("_docs") / block_docs), F.lit(most_blocks)))
    same = docs["source"].eqNullSafe(targets["source"])
    rows = docs.join(targets, same, "left").drop(targets["source"]).withColumn("_block", F.pmod(key, F.col("_blocks")))

    blocks = rows.groupBy("source", "_block").agg(F.sum("size").alias("_size"), F.first("source_size").alias("source_size"),
                                                  F.first("target").alias("target"))
    order = Window.partitionBy("source").orderBy(F.xxhash64("_block", F.lit(seed + 1)), "_block")
    blocks = (blocks.withColumn("_rank", F.row_number().over(order) - 1)
              .withColumn("_before", F.sum("_size").over(order) - F.col("_size")))
    # Whole passes over the source, then what is left of the target.
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = blocks.withColumn("_turns", turns).withColumn("_room", F.col("target") - F.col("_turns") * F.col("source_size") - F.col("_before"))
    blocks = blocks.withColumn("_copies", F.col("_turns") + F.when(F.col("_room") > 0, 1).otherwise(0))

    quotas = blocks.groupBy("source").agg(F.sum("_copies").cast("long").alias("quota"), F.count(F.lit(1)).alias("_n"))
    shards = split_quotas(quotas.select("source", "quota"), shard_levels, seed)
    upto = Window.partitionBy("source").orderBy("shard")
    ends = (shards.withColumn("_end", F.sum("quota").over(upto)).groupBy("source")
            .agg(F.sort_array(F.collect_list("_end")).alias("_ends"), F.sum("quota").alias("_quota")))
    placed = blocks.join(ends, blocks["source"].eqNullSafe(ends["source"])).drop(ends["source"])
    # Copy c of the block of rank r is the source's draw number r + c * (blocks of the source).
    count = Window.partitionBy("source")
    placed = placed.withColumn("_n", F.count(F.lit(1)).over(count))
    shard_of = F.transform(F.sequence(F.lit(0), F.greatest(F.col("_copies") - 1, F.lit(0)).cast("int")),
                           lambda c: F.size(F.filter("_ends", lambda e: e <= F.col("_rank") + c * F.col("_n"))))
    placed = placed.select("source", "_block", "_turns", "_room", F.when(F.col("_copies") > 0, shard_of).otherwise(
        F.array().cast("array<int>")).alias("_shards"), F.col("_size").alias("_block_size"))

    out = rows.join(placed, rows["source"].eqNullSafe(placed["source"]) & (rows["_block"] == placed["_block"])) \
        .drop(placed["source"]).drop(placed["_block"])
    inside = Window.partitionBy("source", "_block").orderBy(F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id", "size")
    run = F.sum("size").over(inside) - F.col("size")
    # In the block that crosses the target, documents whose middle lies below it are taken once more.
    extra = (F.col("_room") > 0) & ((F.col("_block_size") <= F.col("_room")) | (run + F.col("size") / 2 <= F.col("_room")))
    copies = F.col("_turns") + F.when(extra, 1).otherwise(0)
    place = F.transform(F.slice("_shards", F.lit(1), copies.cast("int")), lambda s, c: F.struct(
        s.alias("shard"), F.xxhash64("doc_id", c, F.lit(seed + 3)).alias("position")))
    kept = (F.col("_others").getField(c).alias(c) for c in others)
    return out.withColumn("placements", place).select("doc_id", "source", "size", *kept, *added)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    docs = documents(spark, folder, "doc_id", "source", "text").select("doc_id", "source", word_count().alias("size"))
    mix = plan_mix(docs)
    return mix.select("doc_id", "size", "source_size", "target", (F.size("placements") * F.col("size")).cast("long").alias("taken"),
                      "source", "placements")
