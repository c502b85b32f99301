"""Small helpers between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def texts(column) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; nulls are empty."""
    kind = pa.large_binary()
    return [value or b"" for value in column.cast(pa.large_string()).cast(kind).to_pylist()]


def ids(column) -> np.ndarray:
    """A column of integer ids as int64; a null id counts as the smallest number."""
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def chunks(values: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive values that hold at most ``limit`` bytes, or one value."""
    start = total = 0
    for i, value in enumerate(values):
        if i > start and total + len(value) > limit:
            yield start, i
            start, total = i, 0
        total += len(value)
    if start < len(values):
        yield start, len(values)


def lists(parts: Iterable[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list value for each array."""
    parts = list(parts)
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, by which large exchanges are sized."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
