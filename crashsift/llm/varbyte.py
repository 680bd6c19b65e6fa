"""Byte-aligned variable-length coding with separate control bytes.

Each value takes one to four little-endian data bytes. One control byte holds the lengths of four
values, two bits each with the first value lowest (Stream VByte; Lemire, Kurz and Rupp, 2018).
Decoding needs no branch per value: the control byte is an index into a table.
"""

import numpy as np

from crashsift.llm.arrays import lengths_to_offsets, concat_ranges

GROUP = 4

_LENGTHS = ((np.arange(256)[:, None] >> 2 * np.arange(GROUP)) & 3) + 1
# Indexed by control byte: the number of data bytes, and their positions within four 32-bit values.
DATA_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and the data bytes of whole groups of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::GROUP] << 2 * i for i in range(GROUP))
    return control, values.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by `encode`."""
    positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(positions) != len(data):
        raise ValueError(
            f"the control bytes describe {len(positions)} data bytes, not {len(data)}"
        )
    values = np.zeros(len(control) * GROUP, "<u4")
    values.view(np.uint8)[positions] = data
    return values


def encode_rows(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Encode rows of the given lengths, returning control and data bytes, each with row offsets.

    Each row is zero-padded to complete groups so that it can be moved or decoded independently.
    """
    group_offsets = _group_offsets(lengths)
    padded = np.zeros(group_offsets[-1] * GROUP, "<u4")
    padded[concat_ranges(group_offsets[:-1] * GROUP, lengths)] = values
    control, data = encode(padded)
    return (control, group_offsets), (
        data,
        lengths_to_offsets(DATA_BYTES.take(control))[group_offsets],
    )


def decode_rows(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the bytes produced by `encode_rows` and strip the padding."""
    return decode(control, data)[
        concat_ranges(_group_offsets(lengths)[:-1] * GROUP, lengths)
    ]


def _group_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths_to_offsets((lengths + GROUP - 1) // GROUP)
