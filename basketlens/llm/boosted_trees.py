"""Gradient-boosted decision trees for two classes, small enough to train on the driver."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of fixed depth over numeric features, fitted to the logistic loss."""

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.4, least_weight: float = 4.0):
        self.trees, self.depth, self.rate, self.least_weight = trees, depth, rate, least_weight

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        inner = (1 << self.depth) - 1
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.cut = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        score = np.zeros(len(y))
        for t in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, weight = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, count = (1 << level) - 1, 1 << level
                gains = np.zeros((x.shape[1], count, BINS))
                for f in range(x.shape[1]):
                    cell = (node - first) * BINS + binned[:, f]
                    left_s = np.bincount(cell, slope, count * BINS).reshape(count, BINS).cumsum(1)
                    left_w = np.bincount(cell, weight, count * BINS).reshape(count, BINS).cumsum(1)
                    right_s, right_w = left_s[:, -1:] - left_s, left_w[:, -1:] - left_w
                    gain = left_s**2 / (left_w + 1) + right_s**2 / (right_w + 1) - left_s[:, -1:] ** 2 / (left_w[:, -1:] + 1)
                    gains[f] = np.where((left_w >= self.least_weight) & (right_w >= self.least_weight), gain, 0)
                flat = gains.transpose(1, 0, 2).reshape(count, -1)
                best = flat.argmax(1)
                split = flat[np.arange(count), best] > 1e-9
                f, b = best // BINS, np.minimum(best % BINS, BINS - 2)
                self.feature[t, first : first + count] = f
                self.cut[t, first : first + count] = np.where(split, cuts[f, b], np.inf)
                own = node - first
                node = 2 * node + 1 + (x[np.arange(len(y)), f[own]] > self.cut[t, node])
            leaves = node - inner
            s, w = np.bincount(leaves, slope, inner + 1), np.bincount(leaves, weight, inner + 1)
            self.leaf[t] = self.rate * s / (w + 1)
            score += self.leaf[t, leaves]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, score = np.arange(len(x)), np.zeros(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += leaf[node - len(cut)]
        return score
