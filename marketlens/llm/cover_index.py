"""How far two places of a sequence read alike, answered from a sample of its suffixes.

A difference cover is a set of residues such that any two places reach sampled
ones after the same few steps. Only suffixes at sampled places are sorted. Two
places are compared word by word up to the next pair of samples; from there the
answer is the smallest common prefix between neighbours in the sorted order.
"""

from __future__ import annotations

import numpy as np


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].ravel().astype(np.int32)


def alike(sequence: np.ndarray, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
    """How many of the next ``most`` symbols from ``i`` and ``j`` on are equal, up to the first that isn't."""
    found = np.zeros(len(i), np.int64)
    for begin in range(0, len(i), 1 << 14):
        part, steps = slice(begin, begin + (1 << 14)), np.arange(most)
        a, b = (np.minimum(x[part, None] + steps, len(sequence) - 1) for x in (i, j))
        differs = np.ones((a.shape[0], most + 1), bool)
        differs[:, :most] = sequence[a] != sequence[b]
        found[part] = differs.argmax(axis=1)
    return found


class CoverIndex:
    """``extension(i, j)`` for a sequence whose last symbol occurs nowhere else in it."""

    def __init__(self, sequence: np.ndarray, side: int = 6):
        self.sequence = _ranks(sequence)
        n, self.modulus = len(sequence), side * side
        cover = np.zeros(self.modulus, bool)
        cover[:side] = cover[side - 1::side] = True
        residue = np.arange(self.modulus)
        self.steps = np.zeros((self.modulus, self.modulus), np.int64)
        for step in range(self.modulus - 1, -1, -1):
            sampled = cover[(residue + step) % self.modulus]
            self.steps[sampled[:, None] & sampled] = step
        places = np.flatnonzero(cover[np.arange(n) % self.modulus])
        number = np.zeros(n, np.int64)
        number[places] = np.arange(len(places))

        # Ranks by the next 1, 2, 4, ... blocks of words; a place one block on is sampled as well.
        padded = np.concatenate((self.sequence + 1, np.zeros(self.modulus, np.int32))).astype(">u4")
        block = np.lib.stride_tricks.sliding_window_view(padded, self.modulus)[places]
        levels = [_ranks(np.ascontiguousarray(block).view(f"S{4 * self.modulus}").ravel())]
        while levels[-1].max() + 1 < len(places):
            later = places + (self.modulus << len(levels) - 1)
            inside = later < n
            second = np.zeros(len(places), np.int64)
            second[inside] = levels[-1][number[later[inside]]] + 1
            levels.append(_ranks(levels[-1] * np.int64(len(places) + 1) + second))
        self.rank = np.zeros(n, np.int64)
        self.rank[places] = levels[-1]

        order = places[np.argsort(levels[-1])]
        a, b, common = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks = levels[level]
            common += (ranks[number[a + common]] == ranks[number[b + common]]) * (self.modulus << level)
        self.least = [(common + alike(self.sequence, a + common, b + common, self.modulus)).astype(np.int32)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal symbols from ``i`` and ``j`` on, for arrays of different places."""
        found, step = alike(self.sequence, i, j, self.modulus), self.steps[i % self.modulus, j % self.modulus]
        far = np.flatnonzero(found >= step)
        a, b = self.rank[i[far] + step[far]], self.rank[j[far] + step[far]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = level == k
            table = self.least[k]
            found[far[own]] = step[far[own]] + np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return found
