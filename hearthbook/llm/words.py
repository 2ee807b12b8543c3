"""Words, word hashes and shingles of a text.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``, with A-Z
lower-cased; these are the rules of ``bytes.split`` and ``bytes.lower``.
"""

from __future__ import annotations

import numpy as np
import xxhash

from hearthbook.functions.shipping import ship_by_value

ship_by_value(__name__)


class WordHashes(dict):
    """64-bit hashes of words; remembers up to ``limit`` words."""

    def __init__(self, limit: int = 1 << 18):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order and with repeats.

    A shorter text is one shingle; a text without words has none.
    """
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out + words[i:count + i])
    return out
