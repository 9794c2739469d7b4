"""Hashed words and word shingles of a text."""

from __future__ import annotations

import numpy as np
import xxhash

from cairn.llm.common import keep_only

SHINGLE = 5
#: Words to remember; then a worker starts afresh.  About 40 MB.
REMEMBERED = 250_000

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = _WordHashes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits, one to one."""
    h = (h ^ (h >> np.uint64(31))) * _ODD
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash per word.  A-Z count as a-z; white space is the six ASCII characters, as in ``bytes.split``."""
    if len(_HASHES) > REMEMBERED:
        _HASHES.clear()
    if not _HASHES:
        keep_only("words", _HASHES.clear)
    words = text.encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    end = len(words) - size + 1
    found = words[:end].copy()
    for i in range(1, size):
        found *= _ODD
        found += words[i:end + i]
    return np.unique(mix(found))
