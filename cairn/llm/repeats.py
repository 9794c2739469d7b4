"""Fingerprints of all fixed-length strings in a text."""

from __future__ import annotations

import numpy as np

from cairn.llm.shingles import mix

#: Bits of a packed value that hold a position; a cell of a table has under 2**31 bytes.
_PLACE = np.uint64(31)
_PLACE_MASK = np.uint64((1 << 31) - 1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Prints:
    """Fingerprints of one text, from the running sum of a polynomial in 64-bit arithmetic."""

    def __init__(self, raw: bytes):
        self.size = len(raw)
        terms = _BYTES[np.frombuffer(raw, np.uint8)] * _power(_BASE, self.size)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def of(self, length: int, starts: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A fingerprint for each string of ``length`` bytes, or for those at ``starts``."""
        n = max(0, self.size - length + 1)
        if isinstance(starts, slice):
            return mix((self._sums[length:length + n] - self._sums[:n]) * _power(_INVERSE, n))
        return mix((self._sums[starts + length] - self._sums[starts]) * _power(_INVERSE, n)[starts])


def anchors(prints: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours the place of the least print, the first if several are least.

    The choice depends only on what the neighbours are, so equal strings choose alike.
    """
    n = len(prints)
    if n < width:
        return np.zeros(0, np.int64)
    packed = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    packed[:n] = ((prints >> _PLACE) << _PLACE) | np.arange(n, dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & _PLACE_MASK).astype(np.int64)
