"""Groups of rows that lie side by side in sorted partitions, and joins on keys that many rows may share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], starts: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.Table]:
    """The rows of a partition in tables that hold whole groups; ``starts`` marks the first row of each group."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        last = np.flatnonzero(starts(table))[-1]
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None:
        yield held


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


def changes(values: np.ndarray) -> np.ndarray:
    """Marks the first of every run of equal values."""
    return np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))


def join_by_size(rows: DataFrame, table: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join with a table of unique keys, each with the number of its ``rows``.

    Keys of more than a thousandth of the rows, a thousand at most, are
    broadcast, so no task takes in all rows of a frequent key.
    """
    many = F.col(size) * 1000 > rows.count()
    frequent = F.broadcast(table.where(many))
    others = rows.join(frequent, keys, "left_anti").join(table.where(~many), keys, "left")
    return rows.join(frequent, keys).unionByName(others)
