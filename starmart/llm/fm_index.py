"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet matrix.

It answers, for many word sequences at once, where in the sorted suffixes they
stand, by backward search. Suffixes are sorted by their first ``DEPTH`` words,
which is exact for sequences up to that length.
"""

from __future__ import annotations

import numpy as np

DEPTH = 32


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``DEPTH`` symbols."""
    rank, reach = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        ahead = np.zeros_like(rank)
        if reach < DEPTH:
            ahead[:len(rank) - reach] = rank[reach:]
        key = rank * (len(rank) + 2) + ahead
        order = np.argsort(key, kind="stable")
        if reach >= DEPTH:
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) > 0]))
        reach *= 2


class WaveletMatrix:
    """Counts of a symbol before any position, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels = max(1, int(alphabet - 1).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[:len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.words.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        every = np.arange(alphabet)
        self.first = self._follow(every, np.zeros(alphabet, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, words, before, zeros in zip(reversed(range(self.levels)), self.words, self.before, self.zeros):
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._follow(symbol, at) - self.first[symbol]


class FMIndex:
    """The index of a text of symbols from 0 to ``alphabet`` - 1."""

    def __init__(self, text: np.ndarray, alphabet: int) -> None:
        ended = np.append(text + 1, 0)  # a symbol of its own closes the text
        self.suffixes = sorted_suffixes(ended)
        self.tree = WaveletMatrix(ended[self.suffixes - 1], alphabet + 1)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(ended, minlength=alphabet + 1))])

    def search(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search ``text[a:a + length]`` backwards for each ``a`` in ``at``.

        Gives the range of suffixes that begin with what was matched, and its
        length. A search ends early when one occurrence or none is left.
        """
        last = text[at + length - 1] + 1
        low, high, matched = self.starts[last], self.starts[last + 1], np.ones(len(at), np.int64)
        going = np.flatnonzero(high - low > 1)
        for step in range(2, length + 1):
            symbol = text[at[going] + length - step] + 1
            low[going] = self.starts[symbol] + self.tree.count(symbol, low[going])
            high[going] = self.starts[symbol] + self.tree.count(symbol, high[going])
            matched[going] = step
            going = going[high[going] - low[going] > 1]
        return low, high, matched


def earlier_occurrence(text: np.ndarray, alphabet: int, at: np.ndarray, length: int) -> np.ndarray:
    """For each ``a`` in ``at``, whether ``text[a:a + length]`` also starts at a smaller position."""
    index = FMIndex(text, alphabet)
    low, high, matched = index.search(text, at, length)
    found = np.zeros(len(at), bool)
    several = np.flatnonzero((matched == length) & (high - low > 1))
    if len(several):
        lows, which = np.unique(low[several], return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[which] = high[several]
        edges = np.stack([lows, highs], 1).ravel()
        # Equal sequences share a range, and ranges do not overlap.
        first = np.minimum.reduceat(np.append(index.suffixes, len(text)), edges)[::2]
        found[several] = first[which] < at[several]
    return found
