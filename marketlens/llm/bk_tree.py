"""BK-trees over 64-bit fingerprints: groups of values that few bits separate.

Many trees are built and searched together, one level at a time, so the work is
array arithmetic. A tree's children are keyed by their Hamming distance to the
parent, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from marketlens.llm.text import mixed, ranges

EDGES = 65
#: Pairs of a search and a node, and flipped values, that are held at a time.
BLOCK = 4_000_000


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked members, and all that are labelled alike, their smallest label."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


class Forest:
    """One BK-tree for each stretch of ``values``; a stretch begins at each of ``begins``."""

    def __init__(self, values: np.ndarray, begins: np.ndarray):
        self.values = values
        self.root = np.repeat(begins, np.diff(np.append(begins, len(values))))
        waiting = np.setdiff1d(np.arange(len(values)), begins, assume_unique=True)
        at, keys, children = self.root[waiting], [], []
        while len(waiting):
            key, first, which = np.unique(at * EDGES + _distance(values[waiting], values[at]), return_index=True, return_inverse=True)
            child = waiting[first]
            keys.append(key)
            children.append(child)
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, at = waiting[rest], child[which[rest]]
        keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], np.concatenate(children)[order] if len(keys) else keys

    def search(self, member: np.ndarray, radius: int):
        """Yields linked pairs: each of ``member`` with the values of its tree within ``radius`` bits."""
        node = self.root[member]
        while len(member):
            distance = _distance(self.values[member], self.values[node])
            near = distance <= radius
            yield member[near], node[near]
            low = np.searchsorted(self.keys, node * EDGES + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.keys, node * EDGES + np.minimum(distance + radius, EDGES - 1), side="right") - low
            member, node = np.repeat(member, count), self.children[ranges(low, count)]


def _link_dense(values: np.ndarray, free: int, radius: int, label: np.ndarray, offset: int) -> None:
    """Links all values within ``radius`` bits, in time proportional to their number.

    Two values are that close exactly if flipping half of the bits in each can
    make them equal. ``free`` has the bits in which they may differ.
    """
    bits = [1 << i for i in range(64) if free >> i & 1]
    flips = [(sum(chosen), n) for n in range((radius + 1) // 2 + 1) for chosen in combinations(bits, n)]
    flip, weight = np.array([f for f, _ in flips], np.uint64), np.array([n for _, n in flips])
    passes = -(-len(values) * len(flips) // BLOCK)
    step = max(1, BLOCK // len(flips))
    for turn in range(passes):
        parts = []
        for start in range(0, len(values), step):
            key = values[start:start + step, None] ^ flip
            row, column = np.nonzero(mixed(key) % np.uint64(passes) == turn)
            parts.append((key[row, column], weight[column], row + start))
        key, cost, member = map(np.concatenate, zip(*parts))
        order = np.lexsort((cost, key))
        key, cost, member = key[order], cost[order], member[order]
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        count = np.diff(np.append(begins, len(key)))
        linked = np.repeat(cost[begins] <= radius // 2, count)
        _merge(label, member[linked] + offset, np.repeat(member[begins], count)[linked] + offset)


def linked_groups(values: np.ndarray, begins: np.ndarray, free: np.ndarray, radius: int, dense: int = 5000) -> np.ndarray:
    """For each value, the position of the first one that it is linked with by steps of at most ``radius`` bits.

    Only values of the same stretch are compared; they are distinct and differ
    only in the bits ``free`` of their stretch. A stretch of over ``dense`` values,
    which may all be close, goes another exact way, as a tree would visit all pairs.
    """
    label = np.arange(len(values))
    size = np.diff(np.append(begins, len(values)))
    for i in np.flatnonzero(size > dense):
        _link_dense(values[begins[i]:begins[i] + size[i]], int(free[i]), radius, label, int(begins[i]))
    forest = Forest(values, begins)
    member = np.flatnonzero(np.repeat((size > 1) & (size <= dense), size))
    block = np.cumsum(np.repeat(size, size)[member]) // BLOCK
    for part in np.split(member, np.flatnonzero(np.diff(block)) + 1):
        for a, b in forest.search(part, radius):
            _merge(label, a, b)
    return label
