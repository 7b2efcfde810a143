"""Regularized logistic regression for fitting the classifiers on samples of bounded size."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    lasso: float | np.ndarray = 0.0,
    ridge: float = 0.0,
    prior: float = 0.5,
    n_iterations: int = 500,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize total log loss plus L1 and L2 penalties.

    Targets are probabilities. Uses accelerated proximal gradient descent (FISTA) with per-feature
    step sizes and backtracking line search. A pseudo-observation with all-zero features and target
    ``prior`` keeps the intercept finite when the input is empty or contains only one class.
    """
    transposed = features.transpose()
    dtype = getattr(features, "dtype", np.float64)
    l1_penalties = np.append(np.broadcast_to(lasso, features.shape[1]), 0.0)
    scales = 1.0 + np.append(_column_sum_of_squares(features), len(targets))

    def compute_loss_and_margins(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        margins = features @ weights.astype(dtype) + intercept
        penalty = (
            np.logaddexp(0, intercept)
            - prior * intercept
            + ridge * (weights @ weights) / 2
        )
        return (np.logaddexp(0, margins) - targets * margins).sum() + penalty, margins

    params = lookahead = np.zeros(features.shape[1] + 1)
    step_size = 1.0
    for iteration in range(n_iterations):
        loss, margins = compute_loss_and_margins(lookahead)
        residuals = sigmoid(margins) - targets
        gradient = np.append(
            transposed @ residuals.astype(dtype) + ridge * lookahead[:-1],
            residuals.sum() + sigmoid(lookahead[-1]) - prior,
        )
        step_size *= 1.1
        while True:
            candidate = lookahead - step_size * gradient / scales
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * l1_penalties / scales, 0
            )
            delta = candidate - lookahead
            loss_bound = (
                loss + gradient @ delta + (scales * delta) @ delta / (2 * step_size)
            )
            if compute_loss_and_margins(candidate)[0] <= loss_bound + 1e-6 * loss:
                break
            step_size /= 2
        params, lookahead = candidate, candidate + iteration / (iteration + 3) * (
            candidate - params
        )
    return params[:-1], float(params[-1])


def _column_sum_of_squares(features: np.ndarray | SparseMatrix) -> np.ndarray:
    if isinstance(features, SparseMatrix):
        return np.bincount(features.columns, features.values**2, features.shape[1])
    return np.einsum("ij,ij->j", features, features)
