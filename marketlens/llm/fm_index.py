"""An FM-index over a sequence of integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from marketlens.llm.text import ranges


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    The last value has to be smaller than all others. The number of rounds is
    the logarithm of the longest repeated stretch.
    """
    n = len(sequence)
    rank, width = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros(n, np.int64)
        later[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Backward search by wavelet-matrix ranks; positions come from every ``step``-th suffix.

    ``sequence`` holds integers from 1 up; 0 is kept for its end.
    """

    def __init__(self, sequence: np.ndarray, step: int = 8):
        text = np.append(sequence.astype(np.int64), 0)
        order = suffix_order(text)
        self.size, self.step = len(text), step
        self.last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        rest = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), int(len(rest) - ones.sum())))
            rest = np.concatenate((rest[~ones], rest[ones]))
        self.sampled = order % step == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, value: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each value occurs among the preceding symbols of the rows before ``row``."""
        low, high = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one, a, b = (value >> bit & 1).astype(bool), ones[low], ones[high]
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return high - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low:high`` of the suffixes that begin with each pattern (a row of a matrix)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        live = np.flatnonzero((patterns < len(self.first) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), live)] = 0
        for value in patterns.T[::-1]:
            value = value[live]
            low[live] = self.first[value] + self.rank(value, low[live])
            high[live] = self.first[value] + self.rank(value, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The positions in the sequence of the rows ``low:high``, range after range."""
        row = ranges(low, high - low)
        found, walked, live = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(live):
            here = self.sampled[row]
            found[live[here]] = self.samples[self.sample_rank[row[here]]] + walked
            live, row = live[~here], row[~here]
            row = self.first[self.last[row]] + self.rank(self.last[row], row)
            walked += 1
        return found
