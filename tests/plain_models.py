"""NumPy reference implementations used to validate the Spark models and metrics."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def standardised(
    df: pd.DataFrame, train_df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    x_train = train_df[list(features)].astype(float)
    imputed = x_train.fillna(x_train.median())
    scaled = (
        df[list(features)].astype(float).fillna(x_train.median()) - imputed.mean()
    ) / imputed.std(ddof=0)
    return np.where(imputed.nunique() > 1, scaled, 0.0)


def optimal_weights(train_df: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return the intercept and coefficients minimising class-balanced, L2-penalised log loss (damped Newton method)."""
    x = np.column_stack(
        [np.ones(len(train_df)), standardised(train_df, train_df, features)]
    )
    y = train_df["success_label"].to_numpy()
    sample_weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.r_[0.0, np.ones(len(features))]

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ (np.logaddexp(0, x @ weights) - y * (x @ weights))
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ weights)
        hessian = (x.T * (sample_weights * p * (1 - p))) @ x + np.diag(penalty)
        step = np.linalg.solve(
            hessian, x.T @ (sample_weights * (p - y)) + penalty * weights
        )
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
    return weights


def optimal_scores(
    df: pd.DataFrame, train_df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    weights = optimal_weights(train_df, features)
    return sigmoid(weights[0] + standardised(df, train_df, features) @ weights[1:])


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair. Missing scores rank lowest."""
    labels = np.asarray(labels)
    scores = np.nan_to_num(np.asarray(scores, float), nan=-1e18)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) / 2 + 0.5)
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.nan_to_num(
        np.asarray(scores, float), nan=-1e18
    )
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
