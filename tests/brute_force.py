"""Brute-force reference implementations used to verify the distributed model computations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from dockline.operators.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """The share of all late and not-late pairs that the late line wins, ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def mode_baseline_auc(train_df: pd.DataFrame, test_df: pd.DataFrame) -> float:
    """Compute the AUC of a baseline that scores each test row by its shipping mode's late rate in training."""
    late_rates = train_df.groupby("shipping_mode_name").is_late.mean()
    return pairwise_auc(
        test_df.is_late,
        test_df.shipping_mode_name.map(late_rates).fillna(train_df.is_late.mean()),
    )


def isotonic_fit(scores: pd.Series, labels: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the max-min formula and return the distinct scores and their fitted values."""
    label_stats = labels.groupby(scores).agg(["sum", "count"])
    sums, counts = (
        np.append(0, label_stats[name].cumsum()) for name in ("sum", "count")
    )
    fitted = np.zeros(len(label_stats))
    for start in range(len(label_stats)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return label_stats.index.to_numpy(), fitted


class ExactLogistic:
    """Class-balanced, L2-regularized logistic regression, solved by Newton's method on a dense matrix."""

    def __init__(self, train_df: pd.DataFrame, features: Sequence[str] = FEATURES):
        self.training, self.features = train_df, features
        self.matrix = self.encode(train_df)
        self.labels = train_df.is_late.to_numpy()
        self.weights = len(train_df) / (2 * np.bincount(self.labels))[self.labels]
        x = self.matrix.to_numpy()
        penalty = np.diag((self.matrix.columns != "intercept").astype(float))
        beta = np.zeros(len(penalty))
        for _ in range(20):
            p_late = 1 / (1 + np.exp(-x @ beta))
            gradient = x.T @ (self.weights * (p_late - self.labels)) + penalty @ beta
            beta -= np.linalg.solve(
                (x.T * self.weights * p_late * (1 - p_late)) @ x + penalty, gradient
            )
        self.coefficients = pd.Series(beta, self.matrix.columns)

    def encode(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": pd.Series(1.0, df.index)}
        for name in set(NUMERIC_FEATURES) & set(self.features):
            train_values = self.training[name].astype(float)
            columns[name] = (df[name].astype(float) - train_values.mean()) / (
                train_values.std(ddof=0) or 1
            )
        for name in set(CATEGORICAL_FEATURES) & set(self.features):
            levels = self.training[name].unique()
            columns |= {
                f"{name}={level}": (df[name] == level).astype(float) for level in levels
            }
        return pd.DataFrame(columns)

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.encode(df) @ self.coefficients).to_numpy()))

    def objective(self, coefficients: pd.Series) -> float:
        log_odds = (self.matrix @ coefficients).to_numpy()
        losses = np.logaddexp(0, log_odds) - self.labels * log_odds
        return self.weights @ losses + (coefficients.drop("intercept") ** 2).sum() / 2
