"""Best-fit packing of texts into training sequences of several permitted lengths.

Documents are packed in batches, longest first.  Each goes to the open
sequence that it fills best.  When none has room, the length that costs least
per word it can still hold is opened; in the end each sequence shrinks to the
shortest permitted length that holds its contents.

A document longer than the longest sequence is cut into pieces; no word is
lost.  Documents without words get one row without a sequence.  Repeated rows
are packed like any others; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chunkclust.llm.mixing import word_count
from chunkclust.llm.text import documents

LENGTHS = (256, 512, 1024, 2048, 4096, 8192)


def sequence_cost(length: int, overhead: float = 64, attention: float = 1 / 16384) -> float:
    """Cost of one sequence: a fixed part, its words, and attention, which grows with the square."""
    return overhead + length + attention * length * length


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each size, and the length of each sequence.

    Sizes lie between 1 and the longest permitted length.
    """
    lengths = tuple(sorted(lengths))
    costs = [sequence_cost(c) for c in lengths]
    number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []
    waiting = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, seq = room.pop(at)
        else:
            length = min((cost / min(c, waiting), -c) for c, cost in zip(lengths, costs) if c >= size)[1]
            free, seq = -length, len(used)
            used.append(0)
        number[i], offset[i] = seq, used[seq]
        used[seq] += size
        waiting -= size
        if free > size:
            insort(room, (free - size, seq))
    ends = np.array(used, np.int64)
    return number, offset, np.array(lengths)[np.searchsorted(lengths, ends)]


def pack_documents(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS, batch_docs: int = 50_000) -> DataFrame:
    """Packs (doc_id, size) rows; one row per piece of a document.

    ``start`` and ``n_words`` give the piece within the document,
    ``sequence`` and ``offset`` its place, ``length`` the sequence's final
    length.  Batches hold up to ``batch_docs`` documents; each leaves a few
    short sequences, so larger batches waste less.
    """
    longest = max(lengths)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        for ids, size in batches(parts):
            pieces = np.maximum(1, -(-size // longest))
            row = np.repeat(np.arange(len(size)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
            words = np.minimum(size[row] - start, longest)
            full = words > 0
            number, offset, length = pack(words[full], lengths)
            columns = []
            for values in (first + number, offset, length[number]):
                column = np.zeros(len(row), np.int64)
                column[full] = values
                columns.append(pa.array(column, mask=~full))
            first += len(length)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(start), pa.array(words), *columns],
                                             ["doc_id", "start", "n_words", "sequence", "offset", "length"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        held, n = [], 0
        for part in parts:
            held.append(part)
            n += part.num_rows
            if n >= batch_docs:
                yield whole(held)
                held, n = [], 0
        if n:
            yield whole(held)

    def whole(held: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
        table = pa.Table.from_batches(held)
        return pa.concat_arrays(table["doc_id"].chunks), pc.fill_null(table["size"], 0).to_numpy().astype(np.int64)

    kind = sizes.schema["doc_id"].dataType.simpleString()
    # Narrow rows: the hint merges them into few partitions, so that batches are full.
    return sizes.select("doc_id", "size").hint("rebalance").mapInArrow(
        run, f"doc_id {kind}, start long, n_words long, sequence long, offset long, length long")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every document, or of every piece of a long one."""
    return pack_documents(documents(spark, folder, "doc_id", "text").select("doc_id", word_count().alias("size")))
