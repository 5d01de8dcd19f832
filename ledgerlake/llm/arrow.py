"""Helpers for functions that read Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

import ledgerlake
from ledgerlake.session import ship_package


def ship_code(spark: SparkSession) -> None:
    """Make this library importable by the Python workers of every executor."""
    ship_package(spark, ledgerlake)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset where each begins
    (one more at the end).  A null text has no bytes."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, limit: int = 2_000_000, rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``limit`` bytes of
    text (or one row), so that a task's memory doesn't grow with its input."""
    for batch in batches:
        if not len(batch):
            continue
        _, offsets = utf8_bytes(batch.column(text_col))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), first + rows, len(batch))
            yield batch.slice(first, last - first)
            first = last


def replace_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the column ``name`` exchanged for ``values``."""
    columns = [values if field.name == name else batch.column(i) for i, field in enumerate(batch.schema)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """A list column whose i-th list holds the next ``lengths[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
