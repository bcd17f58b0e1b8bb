"""Small matrices summed up over a whole table.

Each task reduces its rows to one matrix.  The matrices are merged in tasks
again, in a fixed order and one at a time, so the driver receives a bounded
number of them however many partitions the table has.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_LANES = 32
_SCHEMA = pa.schema([("part", pa.int32()), ("kind", pa.string()), ("columns", pa.int32()), ("data", pa.binary())])


def number_rows(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix, one row for each list."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _pack(part: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "kind": matrix.dtype.str, "columns": matrix.shape[1], "data": matrix.tobytes()}], _SCHEMA)


def _unpack(row: dict) -> np.ndarray:
    return np.frombuffer(row["data"], row["kind"]).reshape(-1, row["columns"])


def merge_parts(rows: DataFrame, reduce: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
                merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> np.ndarray | None:
    """``reduce`` the batches of each partition to a matrix (None: nothing), then ``merge`` the matrices.

    Returns None if there is none.  ``merge`` takes two matrices, in the order
    of their partitions.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = reduce(batches)
        if matrix is not None:
            yield _pack(TaskContext.get().partitionId(), matrix)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, total = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                low, total = (row["part"], _unpack(row)) if total is None else (low, merge(total, _unpack(row)))
        if total is not None:
            yield _pack(low, total)

    ddl = "part int, kind string, columns int, data binary"
    parts = rows.mapInArrow(first, ddl).repartition(_LANES, "part").sortWithinPartitions("part").mapInArrow(second, ddl).collect()
    found = [_unpack(r) for r in sorted(parts, key=lambda r: r["part"])]
    return functools.reduce(merge, found) if found else None
