"""An FM-index over the words of many texts: finds every occurrence of a phrase in a compressed form of the texts.

Words are numbered from 1, and each text ends in a mark of its own. The words that stand before
the sorted suffixes (the Burrows-Wheeler transform) are kept as a wavelet matrix, a row of bits
per binary digit. Counting the ones before a place takes one look at a counter and one at 64
bits, and a phrase is found from its last word to its first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: One in so many places of the texts is stored; others are found by stepping back to one.
SAMPLED = 8
ONE, LOW = np.uint64(1), np.uint64(63)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Places of the suffixes of ``codes`` in order. The last code must occur once.

    Suffixes sorted by their first words are sorted by twice as many in each round; those whose
    place is settled take no further part.
    """
    count = len(codes)
    bits = max(1, int(count).bit_length())

    def ordered(first, second, at):
        if 3 * bits <= 63:  # sorting plain numbers is much faster than sorting places by them
            packed = np.sort(((first << bits | second) << bits) | at)
            return packed & ((1 << bits) - 1), packed >> bits
        key = first << bits | second
        order = np.lexsort((at, key))
        return at[order], key[order]

    rank = codes.astype(np.int64)
    at, open_at, step = np.arange(count), np.arange(count), 1
    slots = np.arange(count)
    while len(open_at):
        following = open_at + step
        second = np.where(following < count, rank[np.minimum(following, count - 1)] + 1, 0)
        found, key = ordered(rank[open_at], second, open_at)
        at[slots] = found
        first = np.concatenate([[True], key[1:] != key[:-1]])
        starts = slots[first]
        rank[found] = starts[np.cumsum(first) - 1]
        alone = first & np.concatenate([first[1:], [True]])
        # In the first round, ranks turn from codes into places.
        open_at, slots, step = found[~alone], slots[~alone], step * 2
    return at


def _ones(bits: np.ndarray) -> np.ndarray:
    """Ones before each run of 64 bits, and in all."""
    return np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])


def _packed(flags: np.ndarray) -> np.ndarray:
    """Flags as runs of 64 bits, with one run to spare."""
    out = np.zeros((len(flags) // 64 + 1) * 8, np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[: len(packed)] = packed
    return out.view("<u8")


@dataclass
class WordIndex:
    """``levels`` holds the bits of each digit, highest first; ``marked`` the suffixes whose places are ``sampled``."""

    size: int
    texts: int
    words: int
    levels: np.ndarray
    marked: np.ndarray
    sampled: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, ends: np.ndarray, words: int) -> WordIndex:
        """``codes`` are numbers from 1 to ``words``, and 0 at the places ``ends``, behind each text."""
        texts, size = len(ends), len(codes)
        plain = codes.astype(np.int64) + texts - 1
        plain[ends] = np.arange(texts)
        order = suffix_order(plain)
        before = codes[order - 1].astype(np.int32)
        levels = []
        for digit in range(max(1, words.bit_length()) - 1, -1, -1):
            bit = (before >> digit & 1).astype(bool)
            levels.append(_packed(bit))
            before = np.concatenate([before[~bit], before[bit]])
        kept = order % SAMPLED == 0
        starts = np.zeros(size, bool)
        starts[0], starts[ends[:-1] + 1] = True, True
        kept |= starts[order]
        return cls(size, texts, words, np.array(levels), _packed(kept), order[kept].astype(np.int32))

    def __post_init__(self):
        self.before = [_ones(level) for level in self.levels]
        self.zeros = [self.size - int(ones[-1]) for ones in self.before]
        self.marked_before = _ones(self.marked)
        every = np.arange(self.words + 1)
        self.bottom = self._down(every, np.zeros_like(every))
        held = self._down(every, np.full_like(every, self.size)) - self.bottom
        # Suffixes that begin with an end mark come first, then those of each word.
        self.first = np.concatenate([[0], np.cumsum(held)[:-1]])

    @staticmethod
    def _rank(bits: np.ndarray, before: np.ndarray, row: np.ndarray) -> np.ndarray:
        run = row >> 6
        below = (ONE << (row.astype(np.uint64) & LOW)) - ONE
        return before[run] + np.bitwise_count(bits[run] & below)

    def _down(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        for i, (level, before) in enumerate(zip(self.levels, self.before)):
            ones = self._rank(level, before, row)
            row = np.where(word >> (len(self.levels) - 1 - i) & 1, self.zeros[i] + ones, row - ones)
        return row

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row of word numbers, filled up behind its length) the first and last + 1 of its suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for i in range(phrases.shape[1] - 1, -1, -1):
            asked = np.flatnonzero((lengths > i) & (low < high))
            word = phrases[asked, i]
            for end in (low, high):
                end[asked] = self.first[word] + self._down(word, end[asked]) - self.bottom[word]
        return low, high

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes ``rows`` begin in the texts."""
        found, steps = np.zeros(len(rows), np.int64), 0
        left, rows = np.arange(len(rows)), rows.copy()
        while len(left):
            known = (self.marked[rows >> 6] >> (rows.astype(np.uint64) & LOW) & ONE).astype(bool)
            found[left[known]] = self.sampled[self._rank(self.marked, self.marked_before, rows[known])] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            word, row = np.zeros(len(rows), np.int64), rows
            for i, (level, before) in enumerate(zip(self.levels, self.before)):
                bit = (level[row >> 6] >> (row.astype(np.uint64) & LOW) & ONE).astype(bool)
                ones = self._rank(level, before, row)
                row, word = np.where(bit, self.zeros[i] + ones, row - ones), word << 1 | bit
            rows = self.first[word] + row - self.bottom[word]
        return found
