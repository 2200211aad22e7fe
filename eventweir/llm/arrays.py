"""Utilities for ragged arrays stored as flat NumPy arrays, and conversion to and from Arrow.

List ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``. Each list is passed between
Spark and Python as a single binary value, which avoids per-element serialization.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bytes of text that a task processes per batch. Its working memory is a fixed multiple of this,
# or of the longest single text.
BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i], ..., starts[i] + lengths[i] - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def pack_binary_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack each list into one binary value (zero-copy). Without ``offsets``, pack a single list."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    lists: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary column into values and offsets; inverse of ``pack_binary_array``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lists = lists.cast(pa.large_binary())
    _, byte_offsets, data = lists.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        lists.offset : lists.offset + len(lists) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of roughly equal total size, each at most ``limit`` plus its last row."""
    offsets = lengths_to_offsets(np.maximum(sizes, 1))
    if total_size := int(offsets[-1]):
        num_slices = -(-total_size // limit)
        for start, stop in pairwise(
            find_run_offsets(offsets[:-1] * num_slices // total_size).tolist()
        ):
            yield slice(start, stop)


def iter_slices_by_bytes(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Apply ``iter_balanced_slices`` to the byte lengths of a binary column's values."""
    return iter_balanced_slices(pc.binary_length(column).to_numpy(), limit)


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Decode a binary column as UTF-8; malformed bytes become replacement characters."""
    for row_slice in iter_slices_by_bytes(texts):
        for text in texts[row_slice].to_numpy(zero_copy_only=False):
            yield text.decode(errors="replace")
