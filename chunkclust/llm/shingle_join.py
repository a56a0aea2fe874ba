"""Exact Jaccard join of documents on word shingles.

Documents link when their sets of four-word shingles overlap in 85 % of the
union or more.  Rare shingles are indexed alone: similar sets share one among
the first few in a common order.  Where a set's prefix runs into frequent
shingles, runs of two in that order are indexed instead, over a longer
prefix: so few tokens differ that some two shared ones stand side by side.
Candidates are verified on the full sets.

Null texts and texts without words have an empty set and link with nothing.
Texts shorter than a shingle form one shingle.  Equal sets always link.  An
empty table gives an empty result.  Rows without doc_id join their group but
never name it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.set_join import (PIVOTS, TokenSets, candidate_lists, components, link_counts, measured_sets, pairs_across,
                                     pivot_pairs, save, verified_pairs)
from chunkclust.llm.text import documents, mix, shingles, word_hashes


def _sets_of(words: int):
    def extract(part: pa.RecordBatch, frequent: np.ndarray | None) -> TokenSets:
        tokens, off = shingles(*word_hashes(part.column("text"), lower=True), words)
        return TokenSets(tokens, off, np.arange(part.num_rows), frequent)
    return extract


def _combination_keys(percent: int):
    """Index keys: single rare tokens, and neighbouring pairs of frequent ones."""

    def keys(sets: TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = sets.n
        owner = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(owner)) - sets.off[:-1][owner]
        # Tokens of a set that a similar one may lack, and tokens that may differ between both.
        lacks = n - -(-percent * n // 100)
        differ = (100 - percent) * n // percent
        rare = np.bincount(owner[~sets.common], minlength=len(n))
        single = np.flatnonzero(~sets.common & (at <= lacks[owner]))
        follows = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
        pair = np.flatnonzero(sets.common & follows & (rare <= lacks)[owner] & (at - rare[owner] <= 2 * differ[owner]))
        value = np.concatenate((mix(sets.tokens[single]), mix(mix(sets.tokens[pair]) + sets.tokens[pair + 1] if len(pair) else sets.tokens[:0])))
        return value, owner[np.concatenate((single, pair))], np.concatenate((at[single], np.zeros(len(pair), np.int64)))

    return keys


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, count_links: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every (doc_id, text) row.

    ``component_id`` is the smallest doc_id that links lead to, ``n_links``
    the number of other sets that are similar to the row's set.  Groups are
    known before all their pairs are compared; callers that need no
    ``n_links`` save that work and get no such column.
    """
    extract = _sets_of(words)

    docs = docs.select("doc_id", "text")
    sizes, frequent = measured_sets(docs, extract, "sizes")
    first = save(sizes.where("n > 0").groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "items")
    n_items = first.count()

    lists = save(candidate_lists(docs, extract, _combination_keys(percent), frequent, percent), "lists")
    links = verified_pairs(docs, pivot_pairs(lists), first, extract, percent)
    roots = components(links, n_items)
    # In a group of copies that differ much, a few more pivots join nearly all; each costs one pair per open member at most.
    group = [roots.toDF(x, f"root_{x}") for x in ("a", "b")]
    open_pairs = pivot_pairs(lists, 2, PIVOTS).join(group[0], "a", "left").join(group[1], "b", "left") \
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    more = verified_pairs(docs, open_pairs, first, extract, percent)
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links, n_items)

    # Members of one list that are still apart are compared across their components.
    apart = pairs_across(lists, roots, first, percent)
    more = verified_pairs(docs, apart, first, extract, percent)
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links, n_items)

    classes = first.select("item", "doc_id").join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
    names = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(names, "root").select("item", "component_id")
    if count_links:
        classes = classes.join(link_counts(docs, roots, first, extract, percent), "item", "left").fillna(0, "n_links")
    alone = sizes.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    return sizes.where("n > 0").join(classes, "item").withColumnRenamed("n", "n_shingles").select(columns).union(alone.select(columns))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents: the group and the number of links of every document."""
    return similar_documents(documents(spark, folder, "doc_id", "text"))
