"""Gradient-boosted regression trees over a bounded table, in numpy.

Trees are complete: every inner node of a level splits, or sends all its rows
left when no split helps.  So a tree is three short arrays (feature, cut, leaf)
and routing a row takes one comparison a level.  Missing values count as lower
than every number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
SHRINK = 1.0  # rows added to every leaf's count, which pulls small leaves to 0


@dataclass
class Trees:
    """A fitted model: one row per tree in each array."""

    base: float
    feature: np.ndarray  # (trees, 2^depth - 1), level by level
    cut: np.ndarray  # a row goes right when its value is above the cut
    gain: np.ndarray  # squared error taken away by the split
    leaf: np.ndarray  # (trees, 2^depth)

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.where(np.isnan(x), -np.inf, x)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        out = np.full(len(x), self.base)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - inner]
        return out

    def importances(self, features: int) -> np.ndarray:
        """Share of every feature in the error that all splits took away."""
        total = np.bincount(self.feature.ravel(), weights=self.gain.ravel(), minlength=features)
        return total / total.sum() if total.sum() > 0 else np.full(features, 1 / features)


def _cuts(column: np.ndarray) -> np.ndarray:
    """Up to BINS - 1 cut values between the distinct values of a column."""
    values = np.unique(column[np.isfinite(column)])
    if len(values) > BINS:
        values = np.unique(np.quantile(column[np.isfinite(column)], np.linspace(0, 1, BINS), method="lower"))
    return values[:-1]


def _best_splits(bins, node, residual, width, features):
    """Best (feature, bin, gain) of every node of a level."""
    cells = (node[:, None] * len(features) + np.arange(len(features))) * BINS + bins[:, features]
    shape = (width, len(features), BINS)
    size = width * len(features) * BINS
    n = np.bincount(cells.ravel(), minlength=size).reshape(shape).cumsum(axis=2)
    s = np.bincount(cells.ravel(), weights=np.repeat(residual, len(features)), minlength=size).reshape(shape).cumsum(axis=2)
    right_n, right_s = n[:, :, -1:] - n, s[:, :, -1:] - s
    gain = s**2 / (n + SHRINK) + right_s**2 / (right_n + SHRINK) - s[:, :, -1:] ** 2 / (n[:, :, -1:] + SHRINK)
    gain = np.where((n > 0) & (right_n > 0), gain, 0.0).reshape(width, -1)
    best = gain.argmax(axis=1)
    return features[best // BINS], best % BINS, gain[np.arange(width), best]


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, learning_rate: float,
          row_sampling: float, feature_sampling: float, seed: int) -> Trees:
    """Fit squared-error boosting.  Every tree sees its own share of rows and features."""
    rng = np.random.default_rng(seed)
    x = np.where(np.isnan(x), -np.inf, x)
    n, width = x.shape
    cuts = [np.append(_cuts(x[:, f]), np.inf) for f in range(width)]
    bins = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    values = np.stack([np.pad(c, (0, BINS - len(c)), constant_values=np.inf) for c in cuts])
    inner, some = 2**depth - 1, max(1, round(feature_sampling * width))
    out = Trees(float(y.mean()), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                np.zeros((trees, inner)), np.zeros((trees, inner + 1)))
    residual, rows = y - out.base, np.arange(n)
    for t in range(trees):
        used = np.flatnonzero(rng.random(n) < row_sampling)
        features = np.sort(rng.choice(width, some, replace=False))
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first = 2**level - 1
            feature, at, gain = _best_splits(bins[used], node[used], residual[used], first + 1, features)
            at = np.where(gain > 0, at, BINS - 1)
            here = slice(first, 2 * first + 1)
            out.feature[t, here], out.cut[t, here], out.gain[t, here] = feature, values[feature, at], np.maximum(gain, 0)
            node = 2 * node + (bins[rows, feature[node]] > at[node])
        count = np.bincount(node[used], minlength=inner + 1)
        total = np.bincount(node[used], weights=residual[used], minlength=inner + 1)
        out.leaf[t] = learning_rate * total / (count + SHRINK)
        residual = residual - out.leaf[t][node]
    return out
