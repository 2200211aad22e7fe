"""Stream VByte codec for unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its byte length minus one is stored as a
2-bit code in a separate stream of control bytes, least significant bits first. Every list starts
on a new control byte, so lists can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from eventweir.llm.arrays import (
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    unpack,
)

# Maps a size code to a mask of the value's stored bytes, packed as four flags in a uint32.
_BYTE_MASKS = np.array([0x01, 0x0101, 0x010101, 0x01010101], "<u4")
# Maps a control byte to the masks of its four values.
_BYTE_MASKS_BY_CONTROL = _BYTE_MASKS[
    (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
]


def encode_lists(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode integer lists, returning the control bytes and data bytes of each."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = np.compress(_BYTE_MASKS.take(codes).view(bool), values.view(np.uint8))
    lengths = np.diff(offsets)
    code_groups = np.insert(codes, np.repeat(offsets[1:], -lengths % 4), 0).reshape(
        -1, 4
    )
    control = (
        code_groups[:, 0]
        | code_groups[:, 1] << 2
        | code_groups[:, 2] << 4
        | code_groups[:, 3] << 6
    )
    return pack_binary_array(
        control, compute_control_offsets(lengths)
    ), pack_binary_array(data, offsets + lengths_to_offsets(codes)[offsets])


def decode_lists(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode consecutive lists into a flat array from their concatenated control and data bytes."""
    lengths = lengths.astype(np.int64)
    padding_indices = concat_ranges(
        4 * compute_control_offsets(lengths)[:-1] + lengths, -lengths % 4
    )
    byte_masks = np.delete(
        _BYTE_MASKS_BY_CONTROL.take(control, axis=0).ravel(), padding_indices
    )
    values = np.zeros(len(byte_masks), "<u4")
    values.view(np.uint8)[np.flatnonzero(byte_masks.view(bool))] = data
    return values


def decode_rows(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Apply ``decode_lists`` to rows that each store a list as ``n``, ``control`` and ``data``."""
    (control, _), (data, _) = unpack(rows["control"]), unpack(rows["data"])
    return decode_lists(control, data, rows["n"].to_numpy())


def compute_control_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the control byte offsets for lists of the given lengths."""
    return lengths_to_offsets((lengths + 3) // 4)
