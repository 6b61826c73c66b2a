"""Ridge logistic regression on a bounded set of examples, applied to tables as an expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def log_odds_of(self, features: Column) -> Column:
        """The same for a column of arrays."""
        weights = F.expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
        return F.aggregate(terms, F.lit(self.bias), lambda total, term: total + term)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LogisticModel:
    """Newton's method, with steps halved until they help. Targets may lie anywhere from 0 to 1."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), ridge / 100)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    while True:
        chances = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (chances - targets) + penalty * weights
        curvature = (design.T * (chances * (1 - chances))) @ design + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        before = loss(weights)
        while (after := loss(weights - step)) > before:
            step /= 2
        weights = weights - step
        if before - after < 1e-6:
            return LogisticModel(weights[:-1], float(weights[-1]))
