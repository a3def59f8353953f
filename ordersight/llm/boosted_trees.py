"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete trees of one depth. Node i of a tree has children 2i + 1 and 2i + 2.

    A row goes right where its value of ``feature`` is above ``split``; ``leaf`` holds what the
    last level adds to the log-odds, which start at ``base``.
    """

    base: float
    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray
    leaf: np.ndarray  # trees x leaves


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
        least: float = 2.0, ridge: float = 1.0) -> Forest:
    """Fit trees to rows x and classes y (0 or 1) with logistic loss.

    Values are cut into ``bins`` by quantile, and splits are searched over sums of gradients by
    bin. ``least`` is the smallest sum of second derivatives in a child, ``ridge`` shrinks leaves.
    """
    rows, features = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    base = float(np.log((y.sum() + 1) / (rows - y.sum() + 1)))
    odds = np.full(rows, base)
    inner, at_feature = 2**depth - 1, np.arange(features)
    feature, split = np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        g, h = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = ((node - first)[:, None] * features + at_feature) * bins + binned
            size = width * features * bins
            both = [np.bincount(key.ravel(), np.repeat(v, features), size).reshape(width, features, bins).cumsum(2) for v in (g, h)]
            (gl, hl), (gt, ht) = both, (b[:, :, -1:] for b in both)
            gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
            gain[(hl < least) | (ht - hl < least)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for i, b in enumerate(best):
                f, cut = divmod(int(b), bins)
                if gain[i, f, cut] > 1e-6 and cut < len(edges[f]):
                    feature[t, first + i], split[t, first + i] = f, edges[f][cut]
            right = x[np.arange(rows), feature[t, node]] > split[t, node]
            node = 2 * node + 1 + right
        node -= inner
        leaf[t] = rate * np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + ridge)
        odds += leaf[t, node]
    return Forest(base, feature, split, leaf)


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row, all rows stepping down each tree together."""
    odds, at = np.full(len(x), forest.base), np.arange(len(x))
    inner = forest.feature.shape[1]
    for feature, split, leaf in zip(forest.feature, forest.split, forest.leaf, strict=True):
        node = np.zeros(len(x), np.int64)
        while len(x) and node[0] < inner:
            node = 2 * node + 1 + (x[at, feature[node]] > split[node])
        odds += leaf[node - inner]
    return 1 / (1 + np.exp(-odds))
