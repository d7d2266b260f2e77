"""A decision tree for small labelled tables that tasks can apply to NumPy rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf with its ``verdict``, or a split: rows with ``feature <= threshold`` go ``low``."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        verdicts = np.full(len(rows), self.verdict)
        if self.feature is not None:
            is_low = rows[:, self.feature] <= self.threshold
            verdicts[is_low] = self.low.predict(rows[is_low])
            verdicts[~is_low] = self.high.predict(rows[~is_low])
        return verdicts


def fit_tree(
    rows: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    flags: Sequence[int] = (),
) -> Tree:
    """Split on the 0/1 features ``flags`` in turn, then greedily by Gini impurity.

    On a small table a greedy choice can prefer a threshold that fits by luck to a flag that is
    known to matter. The first of equal splits wins, and a tied leaf is false.
    """
    leaf = Tree(bool(2 * labels.sum() > len(labels)))
    if max_depth == 0 or labels.sum() in (0, len(labels)):
        return leaf
    varying = ((flag, 0.5) for flag in flags if np.ptp(rows[:, flag]))
    split = next(varying, None) or _find_best_split(rows, labels, min_leaf)
    if not split:
        return leaf
    is_low = rows[:, split[0]] <= split[1]
    low, high = (
        fit_tree(rows[side], labels[side], max_depth - 1, min_leaf, flags)
        for side in (is_low, ~is_low)
    )
    return low if low == high else Tree(leaf.verdict, *split, low, high)


def _find_best_split(
    rows: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    n = len(labels)
    order = np.argsort(rows.T, axis=1, kind="stable")
    values = np.take_along_axis(rows.T, order, axis=1)
    n_low = np.arange(1, n)
    true_low = np.cumsum(labels[order], axis=1)[:, :-1]
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / n_low) + true_high * (
        1 - true_high / (n - n_low)
    )
    is_possible = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(n_low, n - n_low) >= min_leaf
    )
    if not is_possible.any():
        return None
    feature, place = divmod(
        int(np.where(is_possible, impurity, np.inf).argmin()), n - 1
    )
    return feature, float(values[feature, place : place + 2].mean())
