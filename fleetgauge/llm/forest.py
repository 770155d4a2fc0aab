"""A small random forest for tables of numeric features that fit into one task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Trees of Gini splits, each grown on a bootstrap sample with a random part of the features at every split.

    Without training rows there is nothing to tell apart and every score is 1.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 6, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees if len(rows) else 0):
            own = draw.integers(0, len(rows), len(rows))
            self.trees.append(self._grow(rows[own], labels[own].astype(float), depth, draw))

    def _grow(self, rows: np.ndarray, labels: np.ndarray, depth: int, draw: np.random.Generator):
        share = labels.mean()
        if not depth or share in (0, 1):
            return share
        best = (share * (1 - share) * len(rows) - 1e-9, None, None)
        for feature in draw.choice(rows.shape[1], 1 + int(rows.shape[1] ** 0.5), replace=False):
            values = np.unique(rows[:, feature])
            for cut in np.unique(np.quantile((values[1:] + values[:-1]) / 2, np.linspace(0, 1, 9))) if len(values) > 1 else ():
                left = rows[:, feature] <= cut
                parts = [p for p in (labels[left], labels[~left]) if len(p)]
                impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in parts)
                if impurity < best[0]:
                    best = (impurity, feature, cut)
        if best[1] is None:
            return share
        left = rows[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(rows[left], labels[left], depth - 1, draw),
                self._grow(rows[~left], labels[~left], depth - 1, draw))

    def score(self, row: list[float]) -> float:
        """The mean share of label 1 in the leaves that ``row`` falls into."""
        total = 0.0
        for tree in self.trees:
            while isinstance(tree, tuple):
                feature, cut, low, high = tree
                tree = low if row[feature] <= cut else high
            total += tree
        return total / len(self.trees) if self.trees else 1.0
