"""Removal of repeated and nearly repeated lines across a corpus.

A line's tokens are its runs of five words (a shorter line is one token).
An exact set-similarity join finds lines whose token sets have a Jaccard
similarity of 0.8 or more: tokens are ordered by rarity, the first few of
each line are indexed, sizes and positions rule out pairs, and the rest is
verified.  A line goes when an equal or similar one stands earlier: in a
document with a smaller doc_id, or further up in the same one.

Lines without words stay, and so do null texts.  Rows that share a doc_id
count as one document, so repeated rows keep the same lines.  Rows without
doc_id are never changed.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.groups import free_name
from chunkclust.llm.set_join import (PIVOTS, TokenSets, candidate_lists, measured_sets, pairs_across, pivot_pairs, save, small,
                                     verified_pairs)
from chunkclust.llm.text import SpanHasher, documents, shingles, slices, utf8, word_bounds


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, the offset of every line, and the text of each line."""
    data, off = utf8(column)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((off[:-1], breaks)), kind="stable")
    # A line break that ends a text opens a last, empty line there; it has no words and is left out later.
    return data, np.append(starts, len(data)), np.searchsorted(off, starts, side="right") - 1


def _sets_of(words: int):
    def extract(part: pa.RecordBatch, frequent: np.ndarray | None) -> TokenSets:
        data, lines, rows = _lines(part.column("text"))
        starts, ends, first = word_bounds(data, lines)
        tokens, off = shingles(SpanHasher(data)(starts, ends), first, words)
        some = np.flatnonzero(np.diff(off))
        return TokenSets(tokens, np.append(off[some], len(tokens)), rows[some], frequent)
    return extract


def _prefix_keys(percent: int):
    """The tokens of a line that a similar one cannot all lack."""

    def keys(sets: TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lacks = sets.n - -(-percent * sets.n // 100)
        owner = np.repeat(np.arange(len(sets.n)), lacks + 1)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(lacks + 1) - lacks - 1, lacks + 1)
        return sets.tokens[sets.off[:-1][owner] + at], owner, at

    return keys


def repeated_lines(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, items): hashes of the lines of each document that stand earlier in another one."""
    extract = _sets_of(words)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    spread = max(1, (high or 0) - (low or 0))
    rank = ((F.col("doc_id") - F.lit(low or 0)) / float(spread) * 4e9).cast("long")
    docs = docs.withColumn("rank", rank)

    lines, frequent = measured_sets(docs, extract, "lines")
    first = save(lines.groupBy("item").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.first("n").alias("n"), F.first("bits").alias("bits"))
                 .select("item", F.col("at.doc_id").alias("doc_id"), "at", "n", "bits"), "first")
    place = first.select("item", "at")

    def later(links: DataFrame) -> DataFrame:
        """The later line of each pair."""
        both = links.join(place.toDF("a", "at_a"), "a").join(place.toDF("b", "at_b"), "b")
        return both.select(F.when(F.col("at_a") <= F.col("at_b"), F.col("b")).otherwise(F.col("a")).alias("item")).distinct()

    lists = save(candidate_lists(docs, extract, _prefix_keys(percent), frequent, percent, order="rank"), "lists")
    gone = save(later(verified_pairs(docs, pivot_pairs(lists), first, extract, percent)), "gone")
    open_pairs = pivot_pairs(lists, 2, PIVOTS).join(gone.toDF("b"), "b", "left_anti").select("a", "b")
    gone = save(gone.union(later(verified_pairs(docs, open_pairs, first, extract, percent))).distinct(), "gone")
    # Lines still kept are compared with all others of their lists; removed ones need no further comparison.
    apart = pairs_across(lists, gone.withColumn("root", F.lit(0).cast("long")), first, percent)
    gone = gone.union(later(verified_pairs(docs, apart, first, extract, percent))).distinct().withColumn("gone", F.lit(True))
    known = place.join(gone, "item", "left")
    elsewhere = lines.select("doc_id", "item").distinct().join(known, "item") \
        .where("gone or doc_id <> at.doc_id")
    return elsewhere.groupBy("doc_id").agg(F.collect_set("item").alias("items"))


def remove_lines(docs: DataFrame, repeated: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` without the lines in ``repeated`` and without repeats inside a text; sets ``lines_removed``."""
    extract = _sets_of(words)
    docs = docs.drop("lines_removed")
    found = free_name(docs, "items")
    joined = docs.join(small(save(repeated, "repeated")).withColumnRenamed("items", found), "doc_id", "left").select(*(F.col(f"`{c}`") for c in docs.columns), found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = extract(part, None)
                bounds = np.searchsorted(sets.rows, np.arange(part.num_rows + 1))
                texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
                drop, ids = part.column(found).to_pylist(), part.column("doc_id").is_valid().to_pylist()
                for i, text in enumerate(texts):
                    items = sets.items[bounds[i]:bounds[i + 1]].tolist()
                    seen = set(drop[i] or ())
                    if not ids[i] or (not seen and len(set(items)) == len(items)):
                        continue
                    kept, at = [], iter(items)
                    for line in text.split("\n"):
                        if line.strip(" \t\r\v\f"):
                            item = next(at)
                            if item in seen:
                                removed[i] += 1
                                continue
                            seen.add(item)
                        kept.append(line)
                    texts[i] = "\n".join(kept)
                columns = [pa.array(texts, pa.string()) if f.name == "text" else part.column(f.name) for f in part.schema if f.name != found]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*(f.name for f in part.schema if f.name != found), "lines_removed"])

    return joined.mapInArrow(cut, docs.withColumn("lines_removed", F.lit(0).cast("long")).schema)


def dedup_lines(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    return remove_lines(docs, repeated_lines(docs, words, percent), words)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return dedup_lines(documents(spark, folder, "doc_id", "text"))
