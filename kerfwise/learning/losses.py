"""Loss functions and validation metrics for gradient boosting. Margins (raw predictions) have one row per example."""

from typing import NamedTuple

import numpy as np

from kerfwise.learning.histograms import round_to_fixed_point
from kerfwise.learning.pool import Pool


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


class SquaredLoss(NamedTuple):
    """Squared error loss. The prediction is ``start + scale * margin``, where ``start`` is the mean target."""

    start: float
    scale: float

    classifies = False
    outputs = 1

    def descent(self, margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each example's residual and weight."""
        return np.stack(
            [(targets - self.start) / self.scale - margins[:, 0], np.ones(len(targets))]
        )

    def errors(self, margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the sum of absolute residuals and the example count."""
        return np.abs(round_to_fixed_point(self.descent(margins, targets))).sum(axis=1)

    def score(self, errors: np.ndarray) -> float:
        """Return the mean absolute error."""
        return float(self.scale * errors[0] / max(errors[1], 1))


class SoftmaxLoss(NamedTuple):
    """Multiclass cross-entropy loss. Each boosting round adds one tree whose leaves hold a value per class.

    The class ``weights`` balance the classes, so equal margins are the optimal initial prediction.
    """

    classes: tuple[int, ...]
    weights: tuple[float, ...]

    classifies = True
    start, scale = 0.0, 1.0

    @property
    def outputs(self) -> int:
        return len(self.classes)

    def descent(self, margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each example's negative gradient per class and its mean curvature (a scalar Hessian approximation)."""
        probs = softmax(margins).T
        one_hot = np.equal.outer(self.classes, targets)
        hessian = (probs * (1 - probs)).sum(axis=0) / max(self.outputs - 1, 1)
        return np.vstack([one_hot - probs, hessian]) * np.take(
            self.weights, np.searchsorted(self.classes, targets)
        )

    def errors(self, margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the confusion matrix."""
        flat_idx = np.searchsorted(
            self.classes, targets
        ) * self.outputs + margins.argmax(axis=1)
        return np.bincount(flat_idx, minlength=self.outputs**2).reshape(
            self.outputs, -1
        )

    def score(self, errors: np.ndarray) -> float:
        """Return the macro-F1 over the classes that appear in the labels or predictions."""
        totals = errors.sum(axis=0) + errors.sum(axis=1)
        return float(
            (2 * errors.diagonal() / np.maximum(totals, 1)).sum()
            / max(np.count_nonzero(totals), 1)
        )


Loss = SquaredLoss | SoftmaxLoss


def build_loss(pool: Pool, held_out_fold: int) -> Loss:
    """Build the loss for the pool's training rows, excluding ``held_out_fold``."""
    if classes := pool.goal.classes:
        return SoftmaxLoss(
            classes,
            tuple(
                pool.goal.class_weights[held_out_fold].get(label, 0.0)
                for label in classes
            ),
        )
    return SquaredLoss(pool.means[held_out_fold], pool.goal.span)
