"""Zero-copy splitting and concatenation of Arrow binary arrays, using their data buffer and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockline.llm.workers import Batches


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets, from 0 to the total length. ``values`` must have no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into one binary value per pair of consecutive byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate each group ``values[group_offsets[i]:group_offsets[i + 1]]`` into one binary value."""
    data, offsets = flatten_binary(values)
    return split_at_offsets(data, offsets[group_offsets])


def row_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, stop) row ranges, each with a total size of at most ``limit`` plus one row."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(batches: Batches, column: str, limit: int) -> Batches:
    """Yield batch slices with about ``limit`` bytes in ``column`` to bound memory usage per task."""
    for batch in batches:
        for start, stop in row_ranges(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)
