"""Gradient-boosted trees that are fitted to a small table of counts and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class SplitNode:
    """A decision tree split: rows go `below` if their `feature` is at most `limit`, else `above`. Leaves are floats."""

    feature: int
    limit: int
    below: SplitNode | float
    above: SplitNode | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[SplitNode | float]:
    """Fit trees by Newton boosting on the logistic loss. Each row of integer features represents `totals` examples."""

    def build_tree(rows: np.ndarray, remaining_depth: int) -> SplitNode | float:
        residual_sum = residuals[rows].sum()
        hessian_sum = hessians[rows].sum()
        best_split = None
        best_gain = residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY) + _MIN_SPLIT_GAIN
        for feature in range(features.shape[1] if remaining_depth else 0):
            thresholds, bin_indices = np.unique(
                features[rows, feature], return_inverse=True
            )
            left_residual, left_hessian = (
                np.bincount(bin_indices, values[rows]).cumsum()
                for values in (residuals, hessians)
            )
            gains = left_residual**2 / (left_hessian + _LEAF_L2_PENALTY)
            gains += (residual_sum - left_residual) ** 2 / (
                hessian_sum - left_hessian + _LEAF_L2_PENALTY
            )
            if gains.max(initial=0) > best_gain:
                best_split = (feature, int(thresholds[gains.argmax()]))
                best_gain = gains.max()
        if best_split is None:
            return float(
                learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
            )
        is_below = features[rows, best_split[0]] <= best_split[1]
        return SplitNode(
            *best_split,
            build_tree(rows[is_below], remaining_depth - 1),
            build_tree(rows[~is_below], remaining_depth - 1),
        )

    fitted_trees = []
    margins = np.zeros(len(features))
    for _ in range(trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = (
            positives - totals * probabilities,
            totals * probabilities * (1 - probabilities),
        )
        fitted_trees.append(build_tree(np.arange(len(features)), depth))
        margins += _predict_tree(fitted_trees[-1], features)
    return fitted_trees


def predict_margins(
    trees: Sequence[SplitNode | float], features: np.ndarray
) -> np.ndarray:
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def margin_sql(trees: Sequence[SplitNode | float], features: str) -> str:
    """Build the SQL equivalent of `predict_margins`, where `features` is a SQL array expression."""

    def tree_to_sql(tree: SplitNode | float) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        return f"if({features}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.below)}, {tree_to_sql(tree.above)})"

    return f"({' + '.join(map(tree_to_sql, trees))})"


def fit_calibration(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out rows, returning the slope and intercept that map margins to log odds.

    An L2 penalty shrinks the slope towards 1 and the intercept towards 0, so margins stay essentially unchanged when
    there is little or no data.
    """
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return (totals * np.logaddexp(0, logits) - positives * logits).sum() + (
            (params - prior) ** 2
        ).sum() / 2

    params = prior
    for _ in range(25):
        probabilities = _sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * (totals * probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(2)
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (positives - totals * probabilities) - (params - prior),
        )
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
    return float(params[0]), float(params[1])


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    is_below = features[:, tree.feature] <= tree.limit
    return np.where(
        is_below,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
