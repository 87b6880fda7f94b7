"""Words of texts as 64-bit hashes, and runs of words (shingles, n-grams) from them."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a task keeps; beyond that it starts anew.
KEPT_WORDS = 500_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LEFT, _RIGHT = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Hashes of the words of a text, kept by word.

    Words are what stands between ASCII white space; letters A-Z count as lower case.
    """

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers after which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _LEFT
    values = (values ^ (values >> np.uint64(27))) * _RIGHT
    return values ^ (values >> np.uint64(31))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word; none where there are fewer."""
    count = max(0, len(words) - size + 1)
    found = np.full(count, size, np.uint64)
    for i in range(size):
        found = found * SPREAD + words[i : i + count]
    return mixed(found)
