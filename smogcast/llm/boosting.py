"""Gradient-boosted trees for two classes, small enough to send to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of equal depth: `feature` and `border` have a column for each inner node."""

    feature: np.ndarray
    border: np.ndarray
    leaf: np.ndarray
    start: float


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24) -> Trees:
    """Boost trees on the logistic loss, with Newton leaves and borders at the features' quantiles."""
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(b, column, "left") for b, column in zip(borders, rows.T, strict=True)], 1)
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(labels), start)
    inner, width = 2**depth - 1, bins + 1
    feature, border = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            base, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for column, own in enumerate(borders):
                place = (node - base) * width + binned[:, column]
                sums = [
                    np.bincount(place, w, count * width).reshape(count, width).cumsum(1) for w in (slope, curve)
                ]
                left_s, left_c = sums[0][:, : len(own)], sums[1][:, : len(own)]
                all_s, all_c = sums[0][:, -1:], sums[1][:, -1:]
                gain = (
                    left_s**2 / (left_c + 1) + (all_s - left_s) ** 2 / (all_c - left_c + 1) - all_s**2 / (all_c + 1)
                )
                top = gain.argmax(1)
                value = gain[np.arange(count), top]
                better = np.flatnonzero(value > best)
                best[better] = value[better]
                feature[tree, base + better] = column
                border[tree, base + better] = own[top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > border[tree, node])
        sums = [np.bincount(node - inner, w, inner + 1) for w in (slope, curve)]
        leaf[tree] = rate * sums[0] / (sums[1] + 1)
        margin += leaf[tree, node - inner]
    return Trees(feature, border, leaf, start)


def log_odds(model: Trees, rows: np.ndarray) -> np.ndarray:
    total = np.full(len(rows), model.start)
    every, inner = np.arange(len(rows)), model.feature.shape[1]
    for feature, border, leaf in zip(model.feature, model.border, model.leaf, strict=True):
        node = np.zeros(len(rows), dtype=np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (rows[every, feature[node]] > border[node])
        total += leaf[node - inner]
    return total
