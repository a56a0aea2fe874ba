"""MinHash fingerprints of texts, and near duplicates found through them.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions,
the smallest value over the text's shingles of five words.  The share of
equal values estimates the Jaccard similarity of two shingle sets.

Null and empty texts share one fingerprint; their likeness to each other is
1, and to any text with words about 0.  Equal texts always have equal
fingerprints, whatever the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.text import documents, shingles, slices, word_hashes

PERMUTATIONS = 128
WORDS = 5
BANDS = 32
_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit values for each text."""
    hashes, off = word_hashes(texts)
    value, off = shingles(hashes, off, WORDS)
    value = (value >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(off))
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    if len(full):
        for j in range(PERMUTATIONS):
            least = np.minimum.reduceat(value * _FACTORS[j] + _OFFSETS[j], off[full])
            out[full, j] = (least * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values, less what 16-bit values agree on by chance."""
    chance = 2.0 ** -16
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in np.ascontiguousarray(rows, np.uint16)]


def with_bands(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, bands) of every (doc_id, text) row; texts that share a band are candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = signatures(part.column("text"))
                wide = rows.reshape(len(rows), BANDS, -1).astype(np.uint64)
                key = np.zeros(wide.shape[:2], np.uint64)
                for j in range(wide.shape[2]):
                    key = key << np.uint64(16) | wide[:, :, j]
                key = key * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(_hex(rows)), pa.array(list(key.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "fingerprint", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string, bands array<long>")


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, like, similarity): each document with the first one of a band it shares, when truly similar.

    Every band's documents are compared with its smallest doc_id only, so a
    large group of copies gives one row per member and not one per pair.
    The Jaccard similarity is computed from the words of both texts.
    """
    bands = with_bands(docs.where("doc_id is not null and text is not null")).select("doc_id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("like"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = bands.join(heads, "band").where("doc_id > like").select("doc_id", "like").distinct()
    text = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    both = pairs.join(text, "doc_id").join(text.select(F.col("doc_id").alias("like"), F.col("text").alias("other")), "like")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [shingles(*word_hashes(part.column(c)), WORDS) for c in ("text", "other")]
                share = []
                for i in range(part.num_rows):
                    a, b = (np.unique(v[o[i]:o[i + 1]]) for v, o in sets)
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    share.append(common / max(1, len(a) + len(b) - common))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("like"), pa.array(share, pa.float64())],
                                                 ["doc_id", "like", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = both.select("doc_id", "like", "text", "other").mapInArrow(verify, f"doc_id {kind}, like {kind}, similarity double")
    return found.where(F.col("similarity") >= min_similarity)


def _neighbour_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Deals rows to blocks of consecutive doc_ids, each with the first row of the next block.

    Blocks run from the largest doc_id down and the last is followed by the
    first, so every row meets its successor inside a block and the texts are
    shuffled once.  Only the block bounds pass through the driver.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.withColumn("_key", key)
    bounds = sorted(set(docs.approxQuantile("_key", [i / blocks for i in range(1, blocks)], 0.2 / blocks)), reverse=True)
    wide = max(1, int(len(bounds) ** 0.5))
    groups = [[int(b) for b in bounds[i:i + wide]] for i in range(0, len(bounds), wide)]
    if groups:
        # Two short lookups instead of one over all bounds.
        outer = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda b: b > F.col("_key")))
        inner = F.size(F.filter(F.try_element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.col("_group") + 1),
                                lambda b: b > F.col("_key")))
        docs = docs.withColumn("_group", outer)
        docs = docs.withColumn("_block", F.col("_group") * wide + F.greatest(inner, F.lit(0))).drop("_group")
    else:
        docs = docs.withColumn("_block", F.lit(0))
    tops = sorted((r[0], r[1]) for r in docs.groupBy("_block").agg(F.max("_key")).collect())
    before = {top: tops[i - 1][0] for i, (_, top) in enumerate(tops)}
    if not before:
        return docs.withColumn("_ahead", F.lit(False))
    copy_to = F.create_map(*[F.lit(x) for kv in before.items() for x in kv])[F.col("_key")]
    places = F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("a")), F.struct(copy_to.alias("b"), F.lit(True).alias("a")))
    docs = docs.withColumn("_place", F.explode(F.filter(places, lambda p: p["b"].isNotNull())))
    docs = docs.withColumn("_block", F.col("_place.b")).withColumn("_ahead", F.col("_place.a")).drop("_place")
    return docs.repartition(blocks, "_block").sortWithinPartitions("_block", "_ahead", F.desc("_key"), F.xxhash64("text"))


def edit_with_next(text: str, following: str) -> str:
    """The text with its last third replaced by as many first characters of the following one."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def edited_fingerprints(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprints of every text, of its edited form, and how alike both and its successor are.

    A document's successor is the one with the next smaller doc_id; the last
    is followed by the first.  Null ids come last; rows that share an id are
    ordered by a hash of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in slices(batch):
                rows = pa.Table.from_batches([part]).append_column("sign", pa.array(list(signatures(part.column("text"))), pa.list_(pa.uint16())))
                rows = pa.concat_tables([held, rows]) if held is not None else rows
                held = rows.slice(rows.num_rows - 1)
                if rows.num_rows > 1:
                    yield finish(rows)

    def finish(rows: pa.Table) -> pa.RecordBatch:
        block, ahead = rows["_block"].to_numpy(), rows["_ahead"].to_numpy()
        own = np.flatnonzero((block[1:] == block[:-1]) & ~ahead[:-1])
        texts = [t or "" for t in rows["text"].to_pylist()]
        sign = np.array(rows["sign"].combine_chunks().flatten()).reshape(-1, PERMUTATIONS)
        edited = [edit_with_next(texts[i], texts[i + 1]) for i in own]
        changed = np.concatenate([signatures(p.column("text")) for p in slices(pa.record_batch([pa.array(edited, pa.string())], ["text"]))]
                                 or [sign[:0]])
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks().take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array(_hex(sign[own]), pa.string()), pa.array(_hex(changed), pa.string()),
             pa.array(likeness(sign[own], changed)), pa.array(likeness(sign[own], sign[own + 1]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = _neighbour_blocks(docs.select("doc_id", "text"), blocks).select("doc_id", "text", "_block", "_ahead")
    return dealt.mapInArrow(run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of its edited text."""
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(documents(spark, folder, "doc_id", "text"), blocks)
