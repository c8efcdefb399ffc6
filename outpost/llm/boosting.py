"""Histogram gradient-boosted trees for a yes-or-no label, kept as flat arrays."""

from __future__ import annotations

import numpy as np

TREES = 120
DEPTH = 4
BINS = 64
RATE = 0.15
#: Penalty on the size of leaf values, and the least second derivative on each side of a split.
SHRINK, LEAST = 1.0, 1.0


class Trees:
    """Complete trees of one depth: node i has the children 2i + 1 and 2i + 2, and rows above ``cut`` go to the latter.

    ``column`` and ``cut`` are (trees, inner nodes), ``leaf`` is (trees, leaves).
    """

    def __init__(self, column: np.ndarray, cut: np.ndarray, leaf: np.ndarray, base: float):
        self.column, self.cut, self.leaf, self.base = column, cut, leaf, base

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for column, cut, leaf in zip(self.column, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(column):
                node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
            total += leaf[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE) -> Trees:
    """Trees for rows ``x`` with labels ``y``; without both labels, the share of ones for every row, 0.5 if there are none."""
    inner = 2**depth - 1
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    columns, total = x.shape[1], np.full(len(x), base)
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        column, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            place = ((node - first)[:, None] * columns + np.arange(columns)) * BINS + binned
            g, h = (np.bincount(place.ravel(), np.repeat(w, columns), n * columns * BINS).reshape(n, columns, BINS).cumsum(axis=2) for w in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SHRINK) + (all_g - g)**2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            gain[(h < LEAST) | (all_h - h < LEAST)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(n, -1).max(axis=1) > 1e-9):
                column[first + i], at = divmod(int(best[i]), BINS)
                cut[first + i] = edges[column[first + i]][at]
            node = 2 * node + 1 + (x[np.arange(len(x)), column[node]] > cut[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaf = -rate * g / (h + SHRINK)
        total += leaf[node - inner]
        made.append((column, cut, leaf))
    return Trees(*(np.stack(a) for a in zip(*made)), base)
