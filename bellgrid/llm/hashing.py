"""Words of a text and 64-bit hashes of words and word windows, in numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words met lately; forgets them all when ``most`` words are held."""

    def __init__(self, most: int = 300_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words; none for shorter texts."""
    count = max(len(words) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * STEP + words[i : i + count]
    return mixed(out)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct window hashes; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    return np.unique(windows(words, min(width, len(words))))
