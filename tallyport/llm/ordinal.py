"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A row's score is a linear combination of its features. Increasing thresholds divide the scores into
grades: the probability of a grade above ``k`` is ``sigmoid(score - thresholds[k])``. All grades
therefore share the same weights, and their cumulative probabilities never cross.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# A small L2 penalty makes the optimum unique: collinear features share their weight.
_RIDGE = 0.01
TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )
        return sums.astype(float, copy=False)

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) per score for all grades but the last. Rows sum to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def score_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the gradient of each row's log-likelihood with respect to its score."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return _sigmoid(cutpoints[grades] - scores) - _sigmoid(
        scores - cutpoints[grades + 1]
    )


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    grade_count: int,
    penalty: float,
    weights: np.ndarray | float = 0.0,
    thresholds: np.ndarray | None = None,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L1-penalised log-likelihood.

    Each weight's L1 coefficient is ``penalty * sqrt(1 + s)``, where ``s`` is the sum of its
    feature's squared values. A weight stays zero unless its gradient exceeds that, so common
    features are no more likely than rare ones to be selected by chance. The thresholds are
    parameterised as the first threshold plus log gaps to keep them ordered, and a featureless
    pseudo-observation of weight 0.5 per grade keeps them finite. Optimisation warm-starts from
    the given ``weights`` and ``thresholds`` and stops when no gradient component exceeds
    ``tolerance``.
    """
    n_samples, n_features = features.shape
    scales = np.sqrt(1 + np.bincount(features.columns, features.values**2, n_features))
    scaled = features._replace(values=features.values / scales[features.columns])
    scaled_t = scaled.transposed()
    threshold_scale = np.sqrt(n_samples + 1)
    squared_t = scaled_t._replace(values=scaled.values**2)
    grades = np.append(grades, np.arange(grade_count))
    sample_weights = np.append(np.ones(n_samples), np.full(grade_count, 0.5))
    counts = np.bincount(grades, sample_weights)

    def decode_increments(params: np.ndarray) -> np.ndarray:
        threshold_params = params[n_features:] / threshold_scale
        return np.append(
            threshold_params[0], np.exp(np.clip(threshold_params[1:], -30, 6))
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        coefs = params[:n_features]
        increments = decode_increments(params)
        scores = np.append(scaled.times(coefs), np.zeros(grade_count))
        cutpoints = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        # A grade's likelihood factorises into P(above its lower cutpoint), P(below its upper
        # cutpoint) and a term that depends only on the gap between the two.
        logits = np.stack([cutpoints[grades] - scores, scores - cutpoints[1:][grades]])
        p_below, p_above = probs = _sigmoid(logits)
        max_prob_product = np.maximum(probs, 1 - probs).prod(axis=0)
        value = _dot(
            sample_weights, np.maximum(logits, 0).sum(axis=0) - np.log(max_prob_product)
        )
        value -= counts[1:-1] @ np.log(-np.expm1(-increments[1:]))
        lower, upper = (
            np.bincount(grades, sample_weights * prob) for prob in (p_below, p_above)
        )
        increment_grad = np.cumsum((lower[1:] - upper[:-1])[::-1])[::-1]
        increment_grad[1:] -= counts[1:-1] / np.expm1(increments[1:])
        ridge = _RIDGE * penalty
        jacobian = np.append(1, increments[1:]) / threshold_scale
        coef_grad = scaled_t.times(p_above - p_below) + ridge * coefs
        variances = p_below * (1 - p_below) + p_above * (1 - p_above)
        increment_curvature = np.cumsum(np.bincount(grades, variances)[::-1])[:0:-1] + 1
        curvature = np.append(
            squared_t.times(variances) + ridge + 1e-6, increment_curvature * jacobian**2
        )
        return (
            value + ridge * (coefs**2).sum() / 2,
            np.append(coef_grad, increment_grad * jacobian),
            curvature,
        )

    if thresholds is None:
        cumulative_counts = np.cumsum(counts)
        thresholds = np.log(
            cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
        )
        weights = 0.0
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    penalties = np.append(np.full(n_features, penalty), np.zeros(len(threshold_params)))
    params = _minimise(
        loss,
        np.append(weights * scales, threshold_scale * threshold_params),
        penalties,
        tolerance,
    )
    return params[:n_features] / scales, np.cumsum(decode_increments(params))


def _minimise(
    loss: Callable, params: np.ndarray, penalties: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise a smooth ``loss`` plus per-coordinate L1 ``penalties`` using OWL-QN.

    ``loss`` returns its value, gradient and approximate Hessian diagonal. Quasi-Newton steps are
    projected so that no penalised coordinate crosses zero (Andrew and Gao, 2007). Iteration stops
    when no pseudo-gradient component exceeds ``tolerance``, or rounding error prevents progress.
    """
    (value, gradient, curvature), history = loss(params), deque(maxlen=10)
    while True:
        grad_at_zero = gradient - np.clip(gradient, -penalties, penalties)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, gradient + penalties * np.sign(params)
        )
        if np.abs(pseudo_grad).max() <= tolerance:
            return params
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        step = -_lbfgs_step(pseudo_grad, curvature, history)
        for _ in range(40):
            trial = np.where(
                (penalties > 0) & ((params + step) * orthant <= 0), 0, params + step
            )
            trial_result = loss(trial)
            param_delta = trial - params
            loss_delta = (
                trial_result[0]
                - value
                + _dot(penalties, np.abs(trial) - np.abs(params))
            )
            if loss_delta < 1e-4 * min(_dot(pseudo_grad, param_delta), 0):
                grad_delta = (trial_result[1] - gradient) * (param_delta != 0)
                if (delta_dot := _dot(param_delta, grad_delta)) > 0:
                    history.append((param_delta, grad_delta, delta_dot))
                params, (value, gradient, curvature) = trial, trial_result
                break
            step /= 2
        else:
            if not history:
                return params
            history.clear()


def _lbfgs_step(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, preconditioned by ``curvature``."""
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta, delta_dot in reversed(history):
        alphas.append(_dot(param_delta, step) / delta_dot)
        step -= alphas[-1] * grad_delta
    step /= curvature
    if history:
        _, grad_delta, delta_dot = history[-1]
        step *= delta_dot / _dot(grad_delta, grad_delta / curvature)
    for (param_delta, grad_delta, delta_dot), alpha in zip(history, reversed(alphas)):
        step += (alpha - _dot(grad_delta, step) / delta_dot) * param_delta
    return step


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; these vectors are too short to gain from threading."""
    return np.einsum("i,i->", left, right)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
