"""Suffix arrays over sequences of word numbers, built and searched with NumPy."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of a sequence of numbers in lexicographic order.

    Prefix doubling: each pass orders suffixes by twice as many numbers as the one before, and sorts
    only those that are still tied. With `depth`, suffixes equal in that many numbers may stay in
    any order. `levels` keeps the ranks of every pass for common-prefix lengths.
    """

    def __init__(self, numbers: np.ndarray, depth: int | None = None, keep_levels: bool = False):
        n = len(numbers)
        self.numbers = numbers
        order = np.argsort(numbers)
        head = np.ones(n, bool)
        head[1:] = numbers[order[1:]] != numbers[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
        self.levels = []
        length = 1
        while True:
            if keep_levels:
                self.levels.append(rank.astype(np.int32))
            tied = np.flatnonzero(~(head & np.append(head[1:], True)))
            if not len(tied) or (depth and length >= depth):
                break
            at = order[tied]
            follow = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
            keys = rank[at] * (n + 1) + follow
            by = np.argsort(keys)
            keys, at = keys[by], at[by]
            order[tied] = at
            new = np.ones(len(at), bool)
            new[1:] = keys[1:] != keys[:-1]
            head[tied] = new
            rank = rank.copy() if keep_levels else rank
            rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
            length *= 2
        self.order = order

    def neighbour_prefixes(self) -> np.ndarray:
        """Length of the common prefix of each suffix in order and the one before it (0 for the first)."""
        n = len(self.order)
        common = np.zeros(n, np.int64)
        if n < 2:
            return common
        first = self.levels[0]
        slots = np.flatnonzero(first[self.order[1:]] == first[self.order[:-1]]) + 1
        a, b = self.order[slots], self.order[slots - 1]
        shared = np.zeros(len(slots), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            rank = self.levels[level]
            x, y = a + shared, b + shared
            within = (x < n) & (y < n)
            same = np.zeros(len(slots), bool)
            same[within] = rank[x[within]] == rank[y[within]]
            shared[same] += 1 << level
        common[slots] = shared
        return common

    def lower_bounds(self, patterns: np.ndarray) -> np.ndarray:
        """Binary search: for each row of `patterns`, how many suffixes come before it.

        Rows are padded with 0, which must stand for nothing that a pattern holds.
        """
        padded = np.concatenate([self.numbers, np.zeros(patterns.shape[1], self.numbers.dtype)])
        window = np.arange(patterns.shape[1])
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.order), np.int64)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            found = padded[self.order[middle][:, None] + window]
            wanted = patterns[open_]
            at = (found != wanted).argmax(axis=1)
            rows = np.arange(len(open_))
            before = found[rows, at] < wanted[rows, at]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low
