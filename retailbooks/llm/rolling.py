"""Hashes of any stretch of a batch of texts, from one running sum over its bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: White space that separates words: blank, tab and the line and page breaks.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Each byte with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64; kept and extended as needed."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Rolling:
    """Hashes of stretches of `data`; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        forward, self.back = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * forward[:-1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of the `length` bytes from each place on where so many are left."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a blank, and where each begins (with the end as last entry)."""
    end, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(end), end, blank)
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, np.int64, len(joined) + 1, joined.offset * 8)
    return np.frombuffer(data, np.uint8, starts[-1]) if len(joined) else np.zeros(0, np.uint8), starts


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words between white space begin and end, in bytes that end with white space."""
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False))
    return edges[::2], edges[1::2]
