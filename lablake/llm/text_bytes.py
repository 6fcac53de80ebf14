"""Hashes of bytes, words and runs of words, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts held at once; each of their bytes takes some 50 more while it is hashed.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values after which all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base)))
    return powers(_BASE), powers(_INVERSE)


class TextBytes:
    """The bytes of all texts of a block in one array, with the place where each text starts."""

    def __init__(self, texts: pa.LargeStringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
        size = 1 << max(BLOCK_BYTES, len(self.data)).bit_length()
        powers, inverse = _powers(size if size > 2 * BLOCK_BYTES else 2 * BLOCK_BYTES)
        if self._sums is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)]
            self._sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, runs of anything but ASCII white space, and how many each text has."""
        inside = np.append(~_SPACES[self.data], False)
        before = np.append(False, inside[:-1])
        before[self.offsets] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.append(inside[1:], False)
        after[self.offsets[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))
