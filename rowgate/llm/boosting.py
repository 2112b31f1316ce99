"""Gradient-boosted trees over counted feature combinations, applied as column expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf's value, or (feature, highest value that goes left, left, right).
Tree = float | tuple


def _grow(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> Tree:
    """A regression tree by second-order gains; ``rows`` are small whole numbers."""
    g, h = slope.sum(), weight.sum()
    best, split = 1e-6, None
    for feature in range(rows.shape[1] if depth else 0):
        values = rows[:, feature]
        left_g = np.cumsum(np.bincount(values, weights=slope))[:-1]
        left_h = np.cumsum(np.bincount(values, weights=weight))[:-1]
        gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
        gain[(left_h < 1) | (h - left_h < 1)] = 0
        if len(gain) and gain.max() > best:
            best, split = gain.max(), (feature, int(gain.argmax()))
    if split is None:
        return float(rate * g / (h + 1))
    left = rows[:, split[0]] <= split[1]
    return (*split, *(_grow(rows[x], slope[x], weight[x], depth - 1, rate) for x in (left, ~left)))


def _values(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, most, left, right = tree
    return np.where(rows[:, feature] <= most, _values(left, rows), _values(right, rows))


def fit_trees(rows: np.ndarray, positive: np.ndarray, negative: np.ndarray, rounds: int = 12, depth: int = 3, rate: float = 0.5) -> list[Tree]:
    """Trees whose sum is the log odds of a positive; each row stands for so many positives and negatives."""
    trees: list[Tree] = []
    score, count = np.zeros(len(rows)), positive + negative
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        trees.append(_grow(rows, positive - count * chance, count * chance * (1 - chance), depth, rate))
        score += _values(trees[-1], rows)
    return trees


def log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return sum((_values(x, rows) for x in trees), np.zeros(len(rows)))


def log_odds_column(trees: list[Tree], features: list[Column]) -> Column:
    """The same sum as an expression over feature columns."""

    def value(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, most, left, right = tree
        return F.when(features[feature] <= most, value(left)).otherwise(value(right))

    total = F.lit(0.0)
    for tree in trees:
        total = total + value(tree)
    return total
