"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the next stage's
documents; ``run`` writes every stage's result as Parquet below the shared
checkpoint folder and reads it back, so a lost executor costs one task and
not the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm import language_id, line_dedup, mixing, packing, shingle_join
from chunkclust.llm.groups import free_name
from chunkclust.llm.set_join import save, small_ids
from chunkclust.llm.text import documents

#: Text of one shard of the mix.
SHARD_BYTES = 32 << 20


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that their own labels teach; texts without letters go."""
    return language_id.keep_identified(docs, language_id.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those with no words left go."""
    cut = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of similar ones, and one row of repeated ones.

    Documents are similar from 80 % of shared five-word shingles, so a copy with a fifth of its text cut off goes too.
    """
    groups = shingle_join.similar_documents(docs, words=5, percent=80, count_links=False)
    kept = save(groups.where("doc_id = component_id or component_id is null").select("doc_id").distinct(), "kept")
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
    return known.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in shards of about SHARD_BYTES, each in shuffled order.

    The plan is made on narrow rows with a key of their own, so null and repeated ids are mixed like any others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    levels = (size // SHARD_BYTES).bit_length()
    key = free_name(docs, "row_key")
    rows = save(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    # What is taken depends on the documents alone, not on their keys.
    sizes = save(rows.select(F.xxhash64("doc_id", "text").alias("doc_id"), "source", mixing.word_count().alias("size"), key), "sizes")
    plan = mixing.plan_mix(sizes, shard_levels=levels, most_blocks=max(4096, 16 << levels))
    places = save(plan.select(key, F.explode("placements").alias("place")).select(key, "place.*"), "places")
    shard, position = free_name(docs, "shard"), free_name(docs, "position")
    mix = rows.join(small_ids(places.toDF(key, shard, position)), key)
    return mix.repartition(shard).sortWithinPartitions(shard, position).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence of every document of the mix."""
    return packing.pack_documents(docs.select("doc_id", mixing.word_count().alias("size")))


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("shingle join", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packing."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
