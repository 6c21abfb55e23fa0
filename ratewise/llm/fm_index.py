"""A full-text index over symbol sequences: wavelet-tree ranks, backward search, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step = min(2 * step, n)


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, one bit of the symbol per level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (sequence >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), int(len(ones) - ones.sum())))
            sequence = np.concatenate((sequence[ones == 0], sequence[ones == 1]))
        self.begins = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones[place], place - ones[place])
        return place

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given end."""
        return self._descend(symbol, end) - self.begins[symbol]


class FMIndex:
    """Index of a sequence of symbols from 1 to ``symbols`` - 1; 0 ends the sequence."""

    def __init__(self, sequence: np.ndarray, symbols: int, sample_every: int = 8):
        text = np.append(sequence.astype(np.int64), 0)
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.tree = WaveletTree(self.last, symbols)
        sampled = suffixes % sample_every == 0
        self.sampled = sampled
        self.sample_of = np.cumsum(sampled) - 1
        self.samples = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase.

        One phrase per row, aligned right and filled with 0 on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol > 0) & (low < high))
            one = symbol[live]
            low[live] = self.first[one] + self.tree.rank(one, low[live])
            high[live] = self.first[one] + self.tree.rank(one, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the given suffixes: step back until a sampled one is met."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.last[rows[open_]]
            rows[open_] = self.first[symbol] + self.tree.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_of[rows]] + steps
