"""Histogram gradient-boosted decision trees in flat arrays.

Values are put into bins once; a split is then chosen from sums of gradients
per bin. All trees have the same shape, so scoring walks all rows down one
tree at a time with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node ``i`` has the children ``2i + 1`` (value <= threshold) and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; infinite: all rows go left
    value: np.ndarray  # trees x leaves
    start: float  # log-odds before the first tree

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cut points between neighbouring values, at most ``bins - 1``."""
    values = np.unique(column)
    if len(values) > bins:
        values = np.unique(np.quantile(column, np.linspace(0, 1, bins)))
    return (values[1:] + values[:-1]) / 2


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, min_rows: int = 20, ridge: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss of 0/1 ``labels``.

    Without rows of both labels there is nothing to split, and every score is
    the share of label 1 (one half without any rows).
    """
    n, width = rows.shape
    mean = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(mean / (1 - mean)))
    inner, leaves = 2**depth - 1, 2**depth
    if n == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    edges = [_edges(rows[:, f], bins) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], 1) + np.arange(width) * bins
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    total = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + binned).ravel()
            # Sums per node, feature and bin, then of everything up to each bin.
            g, h, c = (np.bincount(cell, np.repeat(w, width), wide * width * bins).reshape(wide, width, bins).cumsum(2) for w in (gradient, weight, np.ones(n)))
            rest_g, rest_h, rest_c = g[:, :, -1:] - g, h[:, :, -1:] - h, c[:, :, -1:] - c
            gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + ridge)
            gain[(c < min_rows) | (rest_c < min_rows)] = 0
            best = gain.reshape(wide, -1).argmax(1)
            for i, cut in enumerate(best):
                feature, at = divmod(int(cut), bins)
                if gain[i, feature, at] > 1e-9:
                    out.feature[t, first + i], out.threshold[t, first + i] = feature, edges[feature][at]
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        total += out.value[t, leaf]
    return out
