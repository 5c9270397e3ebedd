"""A compressed full-text index over numbers, searched for many patterns at once.

The text's last column (the symbol before each suffix, in suffix order) is held in a wavelet
matrix of packed bits. One step of backward search extends every active pattern by one symbol.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by doubling the compared length."""
    n = len(text)
    rank, width = text.astype(np.int64) + 1, 1
    while True:
        key = rank * (n + 2)
        key[: n - width] += rank[width:] if width < n else 0
        order = np.argsort(key)
        found = key[order]
        new = np.concatenate([[1], found[1:] != found[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        width *= 2


class _Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class FmIndex:
    """Index over ``text``, an array of whole numbers from 0 to less than its length."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        column = text[suffix_order(text) - 1]
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit & 1).astype(np.uint8)
            self._levels.append((bit, _Bits(ones)))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self._first = np.searchsorted(column, np.arange(len(self._smaller) - 1)) if self._is_sorted(column) else self._starts(column)

    @staticmethod
    def _is_sorted(column: np.ndarray) -> bool:
        return bool((column[1:] >= column[:-1]).all())

    def _starts(self, column: np.ndarray) -> np.ndarray:
        """Where each symbol's run begins after the last level."""
        first = np.zeros(len(self._smaller) - 1, np.int64)
        at = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        first[column[at]] = at
        return first

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with ``symbol`` put before them."""
        both = np.concatenate([low, high])
        twice = np.concatenate([symbol, symbol])
        for bit, bits in self._levels:
            ones = bits.ones(both)
            both = np.where(twice >> bit & 1, bits.zeros + ones, both - ones)
        both += (self._smaller[:-1] - self._first)[twice]
        return both[: len(low)], both[len(low) :]


def repeated_starts(text: np.ndarray, begin: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Mark each start of a ``width``-symbol window that occurs elsewhere in ``text`` too.

    Passage i has its windows at ``begin[i]`` and the ``windows[i] - 1`` places after it. Passages
    are streamed against the index: from a window's end, the match is extended backward until
    it occurs once only. Every window that holds the unmatched stretch is then settled at once;
    after a match, the next search tries a longer stretch.
    """
    index = FmIndex(text)
    marked = np.zeros(len(text) + 1, np.int64)
    low, last, stride = begin.astype(np.int64), (begin + windows - 1).astype(np.int64), np.zeros(len(begin), np.int64)
    while len(low):
        end = np.minimum(low + stride, last) + width - 1
        place, active = end.copy(), np.arange(len(low))
        a, b = np.zeros(len(low), np.int64), np.full(len(low), index.size, np.int64)
        while len(active):
            a, b = index.extend(text[place[active]], a, b)
            more = b - a >= 2
            active, a, b = active[more], a[more], b[more]
            place[active] -= 1
            more = place[active] >= low[active]
            active, a, b = active[more], a[more], b[more]
        whole = place < low  # everything from low to end occurs twice
        np.add.at(marked, low[whole], 1)
        np.add.at(marked, end[whole] - width + 2, -1)
        single = stride == 0
        low = np.where(whole, end - width + 2, np.where(single, place + 1, low))
        stride = np.where(whole, np.minimum(2 * stride + 8, 4 * width), 0)
        left = low <= last
        low, last, stride = low[left], last[left], stride[left]
    return np.cumsum(marked[:-1]) > 0
