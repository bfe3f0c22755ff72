"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in 1-4 bytes, with lengths stored separately.

Each control byte stores ``length - 1`` for four integers, using two bits each and starting from the lowest bits.
The integers' little-endian bytes are concatenated in a separate data stream. Each row is zero-padded to a
multiple of four values so that it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from geotrail.llm.batches import (
    numpy_to_binary,
    sizes_to_offsets,
    expand_ranges,
    binary_to_numpy,
)

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the lengths of its four integers, and which of their 16 bytes are in the data stream.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row of values into control bytes and data bytes."""
    padding = -np.diff(offsets) % 4
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], padding), 0
    )
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = np.compress(
        _STORED_BYTES.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    control_offsets = (offsets + sizes_to_offsets(padding)) // 4
    data_offsets = sizes_to_offsets(_LENGTHS.sum(axis=1)[control])[control_offsets]
    return numpy_to_binary(control, control_offsets), numpy_to_binary(
        data, data_offsets
    )


def decode(
    control: pa.Array, data: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode`` into rows of ``counts`` values, using one table lookup for all byte positions."""
    control_bytes, control_offsets = binary_to_numpy(control)
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[np.flatnonzero(_STORED_BYTES.take(control_bytes, axis=0))] = binary_to_numpy(
        data
    )[0]
    padding_indices = expand_ranges(4 * control_offsets[:-1] + counts, -counts % 4)
    return np.delete(padded.view("<u4"), padding_indices), sizes_to_offsets(counts)
