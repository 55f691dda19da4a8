"""Gradient-boosted trees over counted feature combinations.

Features are small whole numbers, so a table of any size shrinks to the
distinct combinations with their numbers of positive and negative rows.
Trees are fitted to that summary and become one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, functions as F


@dataclass
class Leaf:
    value: float


@dataclass
class Split:
    feature: int
    limit: int
    low: "Leaf | Split"
    high: "Leaf | Split"


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> Leaf | Split:
    """A regression tree for the Newton steps of logistic loss."""
    gain_of = lambda g, h: g * g / (h + 1.0)
    total, best = gain_of(gradient.sum(), weight.sum()), (1e-3, None, None)
    if depth:
        for feature in range(x.shape[1]):
            for limit in np.unique(x[:, feature])[:-1]:
                low = x[:, feature] <= limit
                gain = gain_of(gradient[low].sum(), weight[low].sum()) + gain_of(gradient[~low].sum(), weight[~low].sum()) - total
                if gain > best[0]:
                    best = (gain, feature, int(limit))
    if best[1] is None:
        return Leaf(rate * float(gradient.sum() / (weight.sum() + 1.0)))
    low = x[:, best[1]] <= best[2]
    return Split(best[1], best[2], _grow(x[low], gradient[low], weight[low], depth - 1, rate),
                 _grow(x[~low], gradient[~low], weight[~low], depth - 1, rate))


def _apply(tree: Leaf | Split, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, Leaf):
        return np.full(len(x), tree.value)
    return np.where(x[:, tree.feature] <= tree.limit, _apply(tree.low, x), _apply(tree.high, x))


@dataclass
class Boosted:
    base: float
    trees: list[Leaf | Split]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of features."""
        return self.base + sum((_apply(t, x) for t in self.trees), np.zeros(len(x)))

    def expression(self, features: list[Column]) -> Column:
        """The same as a column."""
        def of(tree: Leaf | Split) -> Column:
            if isinstance(tree, Leaf):
                return F.lit(tree.value)
            return F.when(features[tree.feature] <= tree.limit, of(tree.low)).otherwise(of(tree.high))

        total = F.lit(self.base)
        for tree in self.trees:
            total = total + of(tree)
        return total


def fit(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3) -> Boosted:
    """Fit to feature rows that stand for so many positive and negative ones."""
    total = positive + negative
    rate_all = (positive.sum() + 0.5) / (total.sum() + 1)
    model = Boosted(float(np.log(rate_all / (1 - rate_all))), [])
    score = model.scores(x)
    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, positive - total * p, total * p * (1 - p), depth, rate)
        model.trees.append(tree)
        score = score + _apply(tree, x)
    return model


def threshold(score: np.ndarray, positive: np.ndarray, negative: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least this share of the rows is
    positive; infinite if there is none."""
    order = np.argsort(-score, kind="stable")
    hits, rows = np.cumsum(positive[order]), np.cumsum((positive + negative)[order])
    last = np.append(np.diff(score[order]) != 0, True) if len(order) else np.zeros(0, bool)
    good = np.flatnonzero(last & (hits >= precision * np.maximum(rows, 1)) & (rows > 0))
    return float(score[order][good[-1]]) if len(good) else float("inf")
