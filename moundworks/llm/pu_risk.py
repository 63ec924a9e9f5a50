"""Non-negative positive-unlabelled (PU) risk (Kiryo et al., 2017) for a linear model.

Given the positive class prior `prior` and the logistic loss l:

    risk = prior * E_positive[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_positive[l(-)])

The second term estimates the negative-class loss without negative labels. The estimate is unbiased, and
clamping it at zero prevents overfitting to an impossible negative loss. Each branch of the maximum gives
a convex risk, so Newton's method can minimise it using sums aggregated across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6
_BISECTIONS = 30


def compute_loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return additive batch statistics: row count and the summed loss l(-), features, gradient and Hessian."""
    features = features.astype(np.float64)
    margins = features @ weights
    losses = np.logaddexp(0, margins)
    probs = np.exp(margins - losses)
    hessian = features.T * (probs * (1 - probs)) @ features
    return np.concatenate(
        [
            [len(features), losses.sum()],
            features.sum(axis=0),
            probs @ features,
            hessian.ravel(),
        ]
    )


class _Quadratic(NamedTuple):
    """Second-order approximation of a function around the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2

    def plus(self, other: _Quadratic, scale: float) -> _Quadratic:
        return _Quadratic(*(left + scale * right for left, right in zip(self, other)))


class _Risk(NamedTuple):
    """The regularised positive-class risk and the estimated negative-class risk."""

    positive: _Quadratic
    negative: _Quadratic

    @property
    def value(self) -> float:
        return self.positive.value + max(0.0, self.negative.value)

    def newton_step(self) -> tuple[np.ndarray, float]:
        """Return the Newton step and its predicted risk reduction.

        Bisects on the weight of the negative-class term to keep that estimate non-negative.
        """
        low, high = 0.0, 1.0
        for _ in range(_BISECTIONS):
            objective = self.positive.plus(self.negative, mid := (low + high) / 2)
            step = -np.linalg.solve(objective.hessian, objective.gradient)
            low, high = (mid, high) if self.negative.after(step) > 0 else (low, mid)
        return step, self.value - objective.after(step)


def minimise_risk(
    loss_sums_fn: Callable[[np.ndarray], np.ndarray],
    prior: float,
    penalty: float,
    initial_weights: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Return the weights that minimise the risk plus the L2 term `penalty` / 2 * ||weights||^2.

    `loss_sums_fn` makes one pass over the data and returns `compute_loss_sums` for the positive and unlabelled rows.
    """

    def compute_risk(weights: np.ndarray) -> _Risk:
        (as_negative, as_positive), (unlabelled, _) = (
            _mean_losses(sums, weights) for sums in loss_sums_fn(weights)
        )
        ridge = _Quadratic(
            penalty * weights @ weights / 2,
            penalty * weights,
            penalty * np.eye(len(weights)),
        )
        return _Risk(
            ridge.plus(as_positive, prior), unlabelled.plus(as_negative, -prior)
        )

    weights, risk, step_size = initial_weights, compute_risk(initial_weights), 1.0
    for _ in range(max_passes - 1):
        step, predicted_reduction = risk.newton_step()
        if step_size * predicted_reduction < _TOLERANCE:
            break
        candidate_risk = compute_risk(weights + step_size * step)
        if candidate_risk.value < risk.value:
            weights, risk, step_size = (
                weights + step_size * step,
                candidate_risk,
                min(1.0, 2 * step_size),
            )
        else:
            step_size /= 4
    return weights


def _mean_losses(
    sums: np.ndarray, weights: np.ndarray
) -> tuple[_Quadratic, _Quadratic]:
    """Return the mean losses l(-) and l(+), which differ by the mean margin."""
    n_features = len(weights)
    (_, loss), mean, gradient, hessian = np.split(
        sums / sums[0], [2, 2 + n_features, 2 + 2 * n_features]
    )
    hessian = hessian.reshape(n_features, n_features)
    return _Quadratic(loss, gradient, hessian), _Quadratic(
        loss - mean @ weights, gradient - mean, hessian
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled rows from histograms of a score that ranks positives high.

    Above a threshold that only positives reach, the ratio of the two tail fractions equals the prior. The threshold
    with the lowest upper confidence bound is selected (best-bin estimation; Garg et al., 2021). The ratio is biased
    upwards, and an overestimated prior causes false positives, so it is reduced by its error bound.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    )
    has_positives = positive_tail > 0
    error = 0.5 / np.sqrt(positive_hist.sum())
    best_bin = np.argmin(
        (unlabelled_tail[has_positives] + 3 * error) / positive_tail[has_positives]
    )
    ratio = (
        unlabelled_tail[has_positives][best_bin]
        / positive_tail[has_positives][best_bin]
    )
    return float(ratio * (1 - error))
