"""Gradient-boosted trees over binned features, stored as flat arrays and walked for all rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4


@dataclass
class BoostedTrees:
    """Complete binary trees of ``DEPTH`` levels: node ``i`` has the children ``2i + 1`` (at most the threshold) and ``2i + 2``."""

    feature: np.ndarray  # (trees, 2**DEPTH - 1)
    threshold: np.ndarray  # (trees, 2**DEPTH - 1)
    leaf: np.ndarray  # (trees, 2**DEPTH)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Fit labels 0 and 1 by log loss. Splits are sought over histograms of ``bins`` quantile cells per feature.

    Without rows every score is one half; with labels of one kind, close to that kind.
    """
    positive = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(positive / (1 - positive)))
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(feature, threshold, leaf, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    cell = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])  # x <= edges[cell]
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, np.maximum(p * (1 - p), 1e-9)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, edge in enumerate(edges):
                if len(edge) == 0:
                    continue
                at = (node - first) * bins + cell[:, f]
                g = np.bincount(at, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(at, curvature, width * bins).reshape(width, bins).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge))[:, :len(edge)]
                cut = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                feature[t, first + better], threshold[t, first + better] = f, edge[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        node -= inner
        leaf[t] = rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, curvature, inner + 1) + ridge)
        total += leaf[t, node]
    return BoostedTrees(feature, threshold, leaf, start)
