"""Words, hashes and shingles of a whole Arrow batch of texts, in NumPy.

A word is a run of characters other than space and U+0009 to U+000D.  All
functions work on the UTF-8 bytes of many texts at once, so the cost per text
stays small, and a text is never cut: a slice holds whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from ctypes import CDLL

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chunkclust.session import ship_package, table_path

SLICE_BYTES = 1 << 18
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents table of a folder, or some of its columns."""
    ship_package(spark)
    df = spark.read.parquet(table_path(folder, "documents"))
    return df.select(*columns) if columns else df


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.maximum(0, np.cumsum(sizes) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
    # Workers wait for their next task between stages; what Arrow and the C library hold in reserve would stay with them.
    pa.default_memory_pool().release_unused()
    trim = getattr(CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def word_bounds(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offset of each text's first word."""
    solid = ~GAP[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = off[(off > 0) & (off < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, off)


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any byte spans of one slice, each in constant time."""

    def __init__(self, data: np.ndarray):
        forward, self._back = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and each text's offset; ``lower`` folds A to Z only."""
    data, off = utf8(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, words = word_bounds(data, off)
    return SpanHasher(data)(starts, ends), words


def shingles(hashes: np.ndarray, off: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within a text, and each text's offset.

    A text with fewer words gives one shingle of all of them; one without words none.
    """
    n = np.diff(off)
    each = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    out = np.concatenate(([0], np.cumsum(each)))
    at = np.arange(out[-1]) + np.repeat(off[:-1] - out[:-1], each)
    length = np.repeat(np.minimum(n, k), each)
    value = np.zeros(len(at), np.uint64)
    for j in range(k):
        inside = j < length
        step = hashes[np.where(inside, at + j, at)]
        value = value * np.uint64(_BASE_INVERSE) + np.where(inside, step, np.uint64(j))
    return mix(value), out
