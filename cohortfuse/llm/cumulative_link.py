"""Cumulative-link (proportional odds) model from McCullagh, "Regression models for ordinal data", 1980.

    P(level > j) = sigmoid(weights . x - thresholds[j]),  with strictly increasing thresholds

The penalised negative log-likelihood is convex and is minimised with the proximal Newton method.
"""

import numpy as np

_MAX_NEWTON_STEPS = 40
_MAX_SWEEPS = 30
_TOLERANCE = 1e-4
_ROWS_PER_BATCH = 2048


def fit_cumulative_link(
    design: np.ndarray,
    levels: np.ndarray,
    lasso: float,
    ridge: float,
    only_positive: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and thresholds. ``levels`` must cover 0 to at least 1 with no gaps.

    ``lasso`` and ``ridge`` are the L1 and L2 penalty strengths, relative to the loss summed over all samples.
    """
    n_features = design.shape[1]
    n_thresholds = levels.max()
    cum_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    params = np.concatenate([np.zeros(n_features), np.log(cum_probs / (1 - cum_probs))])
    is_weight = np.arange(n_features + n_thresholds) < n_features
    lower_bounds = np.where(is_weight & only_positive, 0, -np.inf)

    def objective(candidate: np.ndarray) -> float:
        weights = candidate[:n_features]
        thresholds = candidate[n_features:]
        if (np.diff(thresholds) <= 0).any():
            return np.inf
        upper_margin, lower_margin, gap = _margins(design, levels, weights, thresholds)
        sample_losses = (
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, lower_margin)
            - np.log(-np.expm1(-gap))
        )
        return (
            sample_losses.sum()
            + lasso * np.abs(weights).sum()
            + ridge / 2 * weights @ weights
        )

    loss = objective(params)
    for _ in range(_MAX_NEWTON_STEPS):
        grad, hessian = _gradient_and_hessian(
            design, levels, params[:n_features], params[n_features:]
        )
        grad += ridge * is_weight * params
        hessian[np.diag_indices(len(params))] += ridge * is_weight + 1e-6
        step = (
            _coordinate_descent(params, grad, hessian, lasso * is_weight, lower_bounds)
            - params
        )
        for _ in range(_MAX_NEWTON_STEPS):
            if (new_loss := objective(params + step)) <= loss:
                params = params + step
                break
            step /= 2
        if loss - new_loss <= _TOLERANCE * loss:
            break
        loss = new_loss
    return params[:n_features], params[n_features:]


def _margins(
    design: np.ndarray, levels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Return each sample's margins to its level's upper and lower thresholds, and the gap between the two."""
    scores = design @ weights.astype(design.dtype)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (
        cutpoints[levels + 1] - scores,
        cutpoints[levels] - scores,
        np.diff(cutpoints)[levels],
    )


def _gradient_and_hessian(
    design: np.ndarray, levels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Return the gradient and Hessian of the loss with respect to the weights and thresholds, in that order."""
    upper_margin, lower_margin, gap = _margins(design, levels, weights, thresholds)
    p_above = np.exp(-np.logaddexp(0, upper_margin))
    p_below = np.exp(-np.logaddexp(0, -lower_margin))
    gap_term = np.exp(-gap) / -np.expm1(-gap)
    hess_upper = p_above * (1 - p_above)
    hess_lower = p_below * (1 - p_below)
    upper_mask, lower_mask = (
        np.equal.outer(levels - shift, np.arange(len(thresholds))) * 1.0
        for shift in (0, 1)
    )
    gap_jacobian = upper_mask - lower_mask

    grad_thresholds = (
        p_below @ lower_mask - p_above @ upper_mask - gap_term @ gap_jacobian
    )
    grad = np.concatenate(
        [(p_above - p_below).astype(design.dtype) @ design, grad_thresholds]
    )
    hess_weights = np.zeros((len(weights), len(weights)))
    for start in range(0, len(design), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        scaled = design[rows] * np.sqrt(hess_upper[rows] + hess_lower[rows])[:, None]
        hess_weights += scaled.T @ scaled
    hess_cross = -design.T @ (
        hess_upper[:, None] * upper_mask + hess_lower[:, None] * lower_mask
    ).astype(design.dtype)
    hess_thresholds = (
        np.diag(hess_upper @ upper_mask + hess_lower @ lower_mask)
        + gap_jacobian.T * gap_term * (1 + gap_term) @ gap_jacobian
    )
    return grad, np.block([[hess_weights, hess_cross], [hess_cross.T, hess_thresholds]])


def _coordinate_descent(
    initial_params: np.ndarray,
    grad: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss plus the L1 penalty using coordinate descent."""
    params, grad = initial_params.copy(), grad.copy()
    for _ in range(_MAX_SWEEPS):
        for index in np.flatnonzero((params != 0) | (np.abs(grad) > lasso)).tolist():
            curvature = hessian[index, index]
            unpenalised = params[index] - grad[index] / curvature
            soft_threshold = lasso[index] / curvature
            updated = max(
                unpenalised - min(max(unpenalised, -soft_threshold), soft_threshold),
                lower_bounds[index],
            )
            grad += (updated - params[index]) * hessian[index]
            params[index] = updated
    return params
