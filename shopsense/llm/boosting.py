"""A small boosted-tree classifier for a bounded number of training rows."""

from __future__ import annotations

import numpy as np

DEPTH, LEAVES = 3, 8


class BoostedTrees:
    """Trees of depth 3, each fitted to the error that the ones before leave, for yes-or-no labels."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, least: float = 5.0) -> None:
        self.features, self.cuts, self.leaves = [], [], []
        cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 25))) if len(c) else np.zeros(1) for c in x.T]
        total = np.zeros(len(x))
        share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        for _ in range(trees if len(x) else 0):
            p = 1 / (1 + np.exp(-(self.start + total)))
            error, weight = y - p, p * (1 - p)
            node, features, limits = np.zeros(len(x), int), [], []
            for depth in range(DEPTH):
                gains = []
                for f, column in enumerate(x.T):
                    for cut in cuts[f]:
                        side = node * 2 + (column > cut)
                        e, w = (np.bincount(side, v, 2 ** (depth + 1)) for v in (error, weight))
                        gains.append(((e * e / (w + least)).sum(), f, cut))
                _, f, cut = max(gains)
                features.append(f)
                limits.append(cut)
                node = node * 2 + (x[:, f] > cut)
            e, w = (np.bincount(node, v, LEAVES) for v in (error, weight))
            leaf = rate * e / (w + least)
            total += leaf[node]
            self.features.append(features)
            self.cuts.append(limits)
            self.leaves.append(leaf)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        total = np.full(len(x), self.start)
        for features, cuts, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            total += leaf[((x[:, features] > cuts) * [4, 2, 1]).sum(axis=1)]
        return 1 / (1 + np.exp(-total))
