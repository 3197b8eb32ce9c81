"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse features.

A document's score is computed from one weight per feature, shared by all grades. Ordered thresholds divide the score
range into grades: the probability of grade ``g`` or higher is ``sigmoid(score - threshold[g])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Second derivative of the loss for a confidently classified example. Only affects convergence speed.
_TYPICAL_CURVATURE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``. No row may be empty."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            width,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``grades`` lists the training grades in ascending order; all but the first have a lower threshold."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def feature_prior_scales(
    features: SparseRows, grades: np.ndarray, width: int
) -> np.ndarray:
    """Compute each feature's prior scale from its log-count ratio at the grade thresholds (after Wang and Manning, 2012).

    This lets a few rare, discriminative words determine a grade, while keeping noise from uninformative words small.
    """
    max_sq_log_ratio = np.zeros(width)
    for grade in np.unique(grades)[1:]:
        is_above = np.repeat(grades >= grade, np.diff(features.bounds))
        freq_above, freq_below = (
            np.bincount(features.columns[mask], minlength=width) / mask.mean() + 2
            for mask in (is_above, ~is_above)
        )
        max_sq_log_ratio = np.maximum(
            max_sq_log_ratio, np.log(freq_above / freq_below) ** 2
        )
    return 1 + 2 * max_sq_log_ratio


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    prior_scales: np.ndarray,
    max_iter: int = 50,
) -> OrdinalModel:
    """Fit the MAP estimate under zero-mean Gaussian priors on the weights, with standard deviations ``prior_scales``.

    Returns all-zero weights if there are fewer than two distinct grades.
    """
    levels, ranks = np.unique(grades, return_inverse=True)
    width = len(prior_scales)
    if len(levels) < 2:
        return OrdinalModel(np.zeros(width), tuple(levels.tolist()), ())
    # Diagonal preconditioning gives frequent and rare features similar curvature, so few iterations are needed.
    preconditioner = (
        prior_scales**-2
        + _TYPICAL_CURVATURE
        * np.bincount(features.columns, np.square(features.values), width)
    ) ** -0.5

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and the threshold increments: the first threshold, then the non-negative gaps."""
        return params[:width] * preconditioner, np.append(
            params[width], np.exp(params[width + 1 :].clip(-20, 20))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = features.times(weights)
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) is numerically stable in both tails.
        lower_margin = scores - thresholds[ranks]
        upper_margin = thresholds[ranks + 1] - scores
        gaps = np.diff(thresholds)[ranks]
        log_losses = np.logaddexp(0, -lower_margin), np.logaddexp(0, -upper_margin)
        prob_below, prob_above = (-np.expm1(-log_loss) for log_loss in log_losses)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        threshold_grad = (
            np.bincount(ranks, prob_below + gap_term)[1:]
            - np.bincount(ranks, prob_above + gap_term)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        weight_grad = (
            features.transposed_times(prob_above - prob_below, width)
            + weights / prior_scales**2
        ) * preconditioner
        loss = (
            np.sum(log_losses)
            - np.log(-np.expm1(-gaps)).sum()
            + np.square(weights / prior_scales).sum() / 2
        )
        return loss, np.concatenate([weight_grad, increment_grad])

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(width), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights, increments = unpack_params(
        _minimize_lbfgs(loss_and_gradient, initial_params, max_iter)
    )
    return OrdinalModel(
        weights, tuple(levels.tolist()), tuple(np.cumsum(increments).tolist())
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * loss:
            break
        if _dot(step, grad_diff) > 0:
            history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.sqrt(_dot(vector, vector)), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        vector = (
            vector
            + (alphas.pop() - _dot(grad_diff, vector) / _dot(step, grad_diff)) * step
        )
    return vector


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product. Unlike BLAS, the summation order is independent of core count, so fits are reproducible."""
    return np.einsum("i,i", a, b)
