"""Small helpers for Arrow columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(column: pa.Array, rows: int = 1000) -> Iterator[pa.Array]:
    """Cut a column into pieces, so that work on one piece needs little memory."""
    for at in range(0, len(column), rows):
        yield column.slice(at, rows)


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array from pieces; an empty one when there are none."""
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def packed(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed binaries (null: empty), and where each row starts (one more at the end)."""
    column = column.cast(pa.binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4) if len(column) else np.zeros(1, np.int32)
    width = np.dtype(dtype).itemsize
    size = int(offsets[-1] - offsets[0])
    data = column.buffers()[2] if len(column) else None
    numbers = np.frombuffer(data, dtype, size // width, int(offsets[0])) if size else np.empty(0, dtype)
    return numbers, ((offsets - offsets[0]) // width).astype(np.int64)


def release_unused() -> None:
    """Give memory of finished columns back, as several workers share a machine's."""
    pa.default_memory_pool().release_unused()
