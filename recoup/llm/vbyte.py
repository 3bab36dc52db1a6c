"""Byte-aligned variable-length integer encoding with separate control bytes (Stream VByte; Lemire, Kurz and Rupp 2018).

Each 32-bit integer is stored as its one to four low-order bytes. A control byte holds the byte lengths of four
integers, two bits each, starting from the least significant bits. The control byte alone determines which of their
sixteen bytes are stored, so decoding is one lookup in a 256-row table and one scatter, with no data-dependent branches.
"""

import numpy as np

VALUE_DTYPE = np.dtype("<u4")

BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(4) & 3) + 1
STORED_BYTE_MASK = (np.arange(4) < BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values into control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(4 * control_size(len(values)), VALUE_DTYPE)
    padded[: len(values)] = values
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, padded.view(np.uint8).compress(
        STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the output of ``encode``."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[np.flatnonzero(STORED_BYTE_MASK.take(control, axis=0))] = data
    return buffer.view(VALUE_DTYPE)[:count]
