"""Logistic regression on a bounded, sparse sample."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def only(self, selection: np.ndarray) -> SparseMatrix:
        """Return a matrix with all but the selected entries set to zero."""
        arrays = (self.rows, self.columns, self.values)
        return SparseMatrix(self.shape, *(array[selection] for array in arrays))

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a matrix with ``values`` appended as a new column."""
        n_rows, n_cols = self.shape
        return SparseMatrix(
            (n_rows, n_cols + 1),
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
        )


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(features.times(self.weights) + self.bias)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> LinearModel:
    """Fit the rows in ``train_mask`` using L-BFGS, with an L2 ``penalty`` centered on ``prior``.

    A pseudocount of 0.5 per class keeps the bias finite when a class has no examples.
    """

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.times(weights) + bias
        errors = train_mask * (_sigmoid(logits) - labels)
        loss = (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + np.logaddexp(0, bias)
            - bias / 2
        )
        deviation = weights - prior
        grad = features.column_sums(errors) + penalty * deviation
        bias_grad = errors.sum() + _sigmoid(bias) - 0.5
        return loss + penalty * deviation @ deviation / 2, np.append(grad, bias_grad)

    n_positive = np.count_nonzero(train_mask & labels)
    params = np.zeros(features.shape[1] + 1)
    params[:-1] = prior
    params[-1] = np.log(
        (n_positive + 0.5) / (np.count_nonzero(train_mask) - n_positive + 0.5)
    )
    loss, grad = compute_loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        if -step @ grad < 1e-5 * (1 + loss):
            break
        while (trial := compute_loss_and_grad(params + step))[
            0
        ] > loss + 1e-4 * step @ grad:
            step /= 2
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return LinearModel(params[:-1], float(params[-1]))


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        grad = grad * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - grad_diff @ grad / (step @ grad_diff)) * step
    return grad


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
