"""Golomb-Rice codes: sorted whole numbers in little more than ``log2(range / count)`` bits each.

The gap between two numbers is split at a bit that fits the average gap.  The
high part is written in unary, the low part as it is.  All unary parts come
first, so that numpy reads and writes whole lists at once.
"""

from __future__ import annotations

import numpy as np


def _low_bits(count: int, width: int) -> int:
    return max(0, width - max(1, count).bit_length())


def encode(numbers: np.ndarray, width: int) -> bytes:
    """Code sorted numbers from 0 to ``2**width - 1`` (``width`` up to 62)."""
    if not len(numbers):
        return b""
    gaps, low = np.diff(numbers.astype(np.int64), prepend=0), _low_bits(len(numbers), width)
    ends = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    return np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def decode(code: bytes, count: int, width: int) -> np.ndarray:
    """The ``count`` numbers that :func:`encode` was given."""
    if not count:
        return np.empty(0, np.int64)
    bits, low = np.unpackbits(np.frombuffer(code, np.uint8)), _low_bits(count, width)
    ends = np.flatnonzero(bits)[:count]
    start = ends[-1] + 1
    rest = bits[start : start + count * low].reshape(count, low) @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum(((np.diff(ends, prepend=-1) - 1) << low) + rest)
