"""Gradient-boosted decision trees for two classes, small enough to train on the driver."""

from __future__ import annotations

import numpy as np

DEPTH, ROUNDS, RATE, CUTS = 3, 40, 0.3, 24


class BoostedTrees:
    """Fits log-odds of a 0/1 label; every tree has depth 3."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in rows.T]
        self.trees, score = [], np.zeros(len(rows))
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
            feature, cut = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
            node = np.zeros(len(rows), np.int64)
            for k in range(len(feature)):
                mine = node == k
                feature[k], cut[k] = self._split(rows[mine], slope[mine], bend[mine], cuts)
                node[mine] = 2 * k + 1 + (rows[mine, feature[k]] > cut[k])
            leaf = node - len(feature)
            value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, bend, 2**DEPTH) + 1)
            self.trees.append((feature, cut, value))
            score += value[leaf]

    @staticmethod
    def _split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
        best, found = 1e-9, (0, np.inf)
        total, weight = slope.sum(), bend.sum()
        for feature, values in enumerate(cuts):
            place = np.searchsorted(values, rows[:, feature])
            left = np.cumsum(np.bincount(place, slope, len(values) + 1))[:-1]
            mass = np.cumsum(np.bincount(place, bend, len(values) + 1))[:-1]
            gain = left**2 / (mass + 1) + (total - left) ** 2 / (weight - mass + 1) - total**2 / (weight + 1)
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (feature, values[gain.argmax()])
        return found

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        score, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            score += value[node - len(feature)]
        return score
