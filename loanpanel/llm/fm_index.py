"""An FM-index over a sequence of small integers: finds phrases without reading the sequence again.

The sequence is stored as its Burrows-Wheeler transform in a wavelet matrix.
A phrase is matched from its last symbol to its first, each step narrowing a
range of rows by two rank queries. Positions of matches come from sampled
suffix positions, reached by stepping back through the sequence. All queries
take many phrases or rows at once.
"""

from __future__ import annotations

import numpy as np

GAP = 0  # a symbol that no phrase contains, put after each run of symbols


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by doubling the compared length."""
    n, reach = len(symbols), 1
    key = symbols.astype(np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[1, np.diff(key[order]) != 0][:n])
        if not n or rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[: n - reach] += rank[reach:]  # a suffix that ends sooner comes first
        reach *= 2


class FMIndex:
    """Index of `symbols`, runs of positive integers with a `GAP` after each run.

    `runs` holds the start of every run. Suffix positions are sampled there and
    at every `step`-th place, so locating a match never leaves its run.
    """

    def __init__(self, symbols: np.ndarray, runs: np.ndarray, step: int = 16):
        n = len(symbols)
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self._bits = max(1, int(symbols.max(initial=1)).bit_length())
        self._smaller = np.r_[0, np.bincount(symbols, minlength=(1 << self._bits) + 1).cumsum()]
        self._zeros = np.zeros((self._bits, n + 1), np.int32)  # for each bit, zeros before each row
        row = last
        for level in range(self._bits):
            bit = (row >> (self._bits - 1 - level)) & 1
            np.cumsum(1 - bit, out=self._zeros[level, 1:])
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        sampled = np.zeros(n, bool)
        sampled[::step] = True
        sampled[runs] = True
        self._is_sampled = sampled[order]
        self._sample = np.where(self._is_sampled, order, -1)

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        first = np.zeros_like(row)
        for level in range(self._bits):
            zeros = self._zeros[level]
            one = ((symbol >> (self._bits - 1 - level)) & 1).astype(bool)
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
        return row - first

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol at each row."""
        symbol = np.zeros_like(row)
        for level in range(self._bits):
            zeros = self._zeros[level]
            one = zeros[row + 1] == zeros[row]
            symbol = 2 * symbol + one
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return symbol

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows [low, high) whose suffixes start with each phrase.

        A phrase is a row of `phrases`, filled up with `GAP` on its right.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._is_sampled), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            at = alive[column < length[alive]]
            symbol = phrases[at, column]
            known = symbol < 1 << self._bits
            low[at[~known]] = high[at[~known]] = 0
            at, symbol = at[known], symbol[known]
            low[at] = self._smaller[symbol] + self._rank(symbol, low[at])
            high[at] = self._smaller[symbol] + self._rank(symbol, high[at])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes at these rows."""
        position = np.empty(len(row), np.int64)
        left, back = np.arange(len(row)), 0
        row = row.astype(np.int64)
        while len(left):
            found = self._is_sampled[row]
            position[left[found]] = self._sample[row[found]] + back
            left, row, back = left[~found], row[~found], back + 1
            symbol = self._symbol(row)
            row = self._smaller[symbol] + self._rank(symbol, row)
        return position
