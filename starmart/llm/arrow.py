"""Numpy views of Arrow text columns, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def flat(column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The values of a text or binary column in a row, and where each begins (n + 1 offsets).

    A null is empty.  Offsets count items of ``dtype``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    cuts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    cuts = cuts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if cuts[0] == cuts[-1]:
        return np.zeros(0, dtype), cuts - cuts[0]
    width = np.dtype(dtype).itemsize
    values = np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]].view(dtype)
    return values, (cuts - cuts[0]) // width


def binary(values: np.ndarray, cuts: np.ndarray, empty_is_null: bool = False) -> pa.Array:
    """A binary column of ``values[cuts[i]:cuts[i + 1]]``: the reverse of ``flat``."""
    ends = (cuts * values.dtype.itemsize).astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]
    )
    if empty_is_null:
        column = pa.array(
            [x.as_py() if n else None for x, n in zip(column, np.diff(cuts), strict=True)],
            pa.binary(),
        )
    return column.cast(pa.binary())


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that the texts of a piece take about ``size`` bytes.

    A text is never cut; one longer than ``size`` makes a piece of its own.
    """
    for batch in batches:
        _, cuts = flat(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(cuts, cuts[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker may go on to another stage


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``key``, with the groups' n + 1 edges."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(edges):
            yield table.slice(0, edges[-1]), np.concatenate(([0], edges))
            table = table.slice(edges[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])
