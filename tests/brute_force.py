"""Single-machine reference implementations of model fitting and metrics, written independently of the library's."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from touchline.sources.schemas import FEATURES

Predictor = Callable[[pd.DataFrame], np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_reference_logistic(
    train_df: pd.DataFrame,
    c: float = 1.0,
    scale_by: pd.DataFrame | None = None,
    without: str = "",
) -> Predictor:
    """Fit intercepts and L2-regularized weights for all three outcomes by Newton's method, until convergence."""
    feature_cols = [feature for feature in FEATURES if feature != without]
    scaling_df = (train_df if scale_by is None else scale_by)[feature_cols]
    mean = scaling_df.mean()
    scale = scaling_df.std(ddof=0).where(scaling_df.nunique() > 1, 1.0)

    def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(rows)), (rows[feature_cols] - mean) / scale]
        )

    x = build_design_matrix(train_df)
    y = np.eye(3)[train_df["match_outcome"]]
    penalty_mask = np.tile(np.arange(x.shape[1]) > 0, 3)
    weights = np.zeros(3 * x.shape[1])
    for _ in range(500):
        probs = softmax(x @ weights.reshape(3, -1).T)
        gradient = c * ((probs - y).T @ x).ravel() + penalty_mask * weights
        if np.abs(gradient).max() < 1e-9 * max(c, 1):
            return lambda rows: softmax(
                build_design_matrix(rows) @ weights.reshape(3, -1).T
            )
        hessian_blocks = [
            [c * (x.T * probs[:, j] * ((j == k) - probs[:, k])) @ x for k in range(3)]
            for j in range(3)
        ]
        step = np.linalg.lstsq(
            np.block(hessian_blocks) + np.diag(penalty_mask), gradient, rcond=1e-12
        )[0]
        weights -= step / max(1, np.abs(step).max())
    raise AssertionError("The brute-force fit did not converge")


def predictor_from_record(record: dict) -> Predictor:
    def predict(rows: pd.DataFrame) -> np.ndarray:
        activations = (
            rows[list(FEATURES)].to_numpy(float) - record["feature_mean"]
        ) / record["feature_scale"]
        for layer in record["layers"]:
            pre_activations = (
                activations @ np.transpose(layer["weights"]) + layer["bias"]
            )
            activations = pre_activations.clip(min=0)
        return softmax(pre_activations)

    return predict


def log_loss(predict: Predictor, rows: pd.DataFrame) -> float:
    return -np.log(predict(rows)[np.arange(len(rows)), rows["match_outcome"]]).mean()


def accuracy(predict: Predictor, rows: pd.DataFrame) -> float:
    return (predict(rows).argmax(axis=1) == rows["match_outcome"]).mean()


def weighted_f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    weighted_sum = 0.0
    for label in np.unique(y_true):
        true_mask = y_true == label
        pred_mask = y_pred == label
        weighted_sum += (
            true_mask.sum()
            * 2
            * (true_mask & pred_mask).sum()
            / (true_mask.sum() + pred_mask.sum())
        )
    return weighted_sum / len(y_true)


def compute_reference_metrics(
    predict: Predictor, rows: pd.DataFrame
) -> tuple[float, float, float]:
    """Return accuracy, weighted F1 and mean one-vs-rest AUC. AUC is computed over all positive-negative pairs."""
    y_true = rows["match_outcome"].to_numpy()
    probs = predict(rows)
    aucs = []
    for label in range(3):
        score_diffs = np.subtract.outer(
            probs[y_true == label, label], probs[y_true != label, label]
        )
        if score_diffs.size:
            aucs.append((1 + np.sign(score_diffs.round(13)).mean()) / 2)
    return (
        accuracy(predict, rows),
        weighted_f1(y_true, probs.argmax(axis=1)),
        np.mean(aucs or [0.0]),
    )
