"""Multinomial logistic regression on a bounded sample of sparse binary rows, with calibrated probabilities."""

from collections.abc import Sequence
from itertools import product

import numpy as np

TEMPERATURES = np.geomspace(0.5, 4, 13)
OFFSETS = np.linspace(-3, 3, 13)


def log_probabilities(logits: np.ndarray) -> np.ndarray:
    """Compute the log-softmax of each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class SparseRows:
    """A sparse binary matrix built from the active feature indices of each row."""

    def __init__(self, rows: Sequence[Sequence[int]], n_features: int):
        self.shape = len(rows), n_features
        self._rows = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._features = np.array(
            [feature for row in rows for feature in row], np.int64
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``weights`` of shape (n_features, n_classes)."""
        return np.column_stack(
            [
                np.bincount(self._rows, column[self._features], self.shape[0])
                for column in weights.T
            ]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by ``values`` of shape (n_rows, n_classes)."""
        return np.column_stack(
            [
                np.bincount(self._features, column[self._rows], self.shape[1])
                for column in values.T
            ]
        )


def fit_softmax(
    rows: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    l1_penalty: float = 0.1,
    steps: int = 120,
    lr: float = 1.5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (n_features, n_classes) and biases with proximal AdaGrad. ``l1_penalty`` leaves most weights at 0."""
    one_hot = np.eye(n_classes)[labels]
    parameters = np.zeros((rows.shape[1] + 1, n_classes))
    squared_gradient_sum = np.ones_like(parameters)
    for _ in range(steps):
        errors = (
            np.exp(log_probabilities(rows.times(parameters[:-1]) + parameters[-1]))
            - one_hot
        )
        gradient = np.vstack([rows.transposed_times(errors), errors.sum(axis=0)])
        squared_gradient_sum += gradient**2
        step_size = lr / np.sqrt(squared_gradient_sum)
        parameters -= step_size * gradient
        parameters[:-1] -= np.clip(
            parameters[:-1], -l1_penalty * step_size[:-1], l1_penalty * step_size[:-1]
        )
    return parameters[:-1], parameters[-1]


def calibrate(
    logits: np.ndarray, labels: np.ndarray, fallback_class: int
) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and logit offsets on held-out rows. Only ``fallback_class`` is offset."""
    fallback_mask = np.eye(logits.shape[1])[fallback_class]

    def loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        nll = -log_probabilities(logits / temperature + offset * fallback_mask)[
            np.arange(len(labels)), labels
        ].sum()
        return nll + np.log(temperature) ** 2 + offset**2

    temperature, offset = min(product(TEMPERATURES, OFFSETS), key=loss)
    return temperature, offset * fallback_mask
