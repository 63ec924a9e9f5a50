"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa


@cache
def settle_worker() -> None:
    """Exclude the objects this Python worker has loaded so far from garbage collection.

    Spark runs a full collection after every task. With pandas and Arrow imported, that takes longer
    than a short task itself.
    """
    gc.collect()
    gc.freeze()


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of `batch_size` rows; the last may be shorter."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            slice_rows = min(batch.num_rows, batch_size - buffered_rows)
            buffer.append(batch.slice(0, slice_rows))
            batch = batch.slice(slice_rows)
            buffered_rows = buffered_rows + slice_rows
            if buffered_rows == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
