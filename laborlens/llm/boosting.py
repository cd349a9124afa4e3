"""Gradient-boosted decision trees for a few thousand training rows."""

from __future__ import annotations

import numpy as np

L2 = 1.0


class BoostedTrees:
    """Binary classifier: an additive score of small trees under the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate = rounds, depth, rate
        self.trees: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0.03, 0.97, 24))) for c in x.T]
        score = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), np.arange(len(y)), self.depth)
            self.trees.append(tree)
            score += self._apply(tree, x)
        return self

    def _grow(self, x, gradient, curvature, rows, depth):
        g, h = gradient[rows].sum(), curvature[rows].sum()
        best = (1e-6, None, None)
        if depth:
            for feature, cuts in enumerate(self.cuts):
                values = x[rows, feature]
                for cut in cuts:
                    left = values <= cut
                    gl, hl = gradient[rows][left].sum(), curvature[rows][left].sum()
                    gain = gl**2 / (hl + L2) + (g - gl) ** 2 / (h - hl + L2) - g**2 / (h + L2)
                    if gain > best[0]:
                        best = (gain, feature, cut)
        if best[1] is None:
            return self.rate * g / (h + L2)
        left = x[rows, best[1]] <= best[2]
        return (
            best[1],
            best[2],
            self._grow(x, gradient, curvature, rows[left], depth - 1),
            self._grow(x, gradient, curvature, rows[~left], depth - 1),
        )

    def _apply(self, tree, x) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._apply(low, x), self._apply(high, x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self._apply(tree, x) for tree in self.trees)))
