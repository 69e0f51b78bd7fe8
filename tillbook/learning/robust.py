"""Robust, regularised log-linear regression for short series with multiplicative effects."""

import numpy as np

NUM_ITERATIONS = 40

# Huber loss threshold, in standard deviations. A residual's influence is capped beyond this point.
HUBER_DELTA = 2.0

# Median absolute deviation (MAD) of the standard normal distribution.
_STANDARD_NORMAL_MAD = 0.6745
_MIN_RESIDUAL_SCALE = 0.05


def fit_robust_log_linear(
    features: np.ndarray,
    amounts: np.ndarray,
    weights: np.ndarray,
    prior_stds: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit the expected amount as `level * exp(features @ effects)` and return `(level, effects)`.

    Uses Huber loss on relative residuals, so that an outlier such as a backlog booked on one day is not
    mistaken for seasonality. `prior_stds` are the prior standard deviations of the effects. The level is 0
    if no amount is positive.
    """
    if not (amounts > 0).any():
        return 0.0, np.zeros(len(prior_stds))
    design = np.column_stack([np.ones(len(amounts)), features])
    penalty = np.diag([0, *prior_stds**-2])
    coefficients = np.array(
        [np.log(np.median(amounts[amounts > 0])), *np.zeros(len(prior_stds))]
    )
    for _ in range(NUM_ITERATIONS):
        # Clipping only prevents overflow for dates that are centuries off and have negligible weight.
        residuals = amounts / np.exp(np.clip(design @ coefficients, -100, 100)) - 1
        mad = np.quantile(
            np.abs(residuals), 0.5, weights=weights, method="inverted_cdf"
        )
        scale = max(mad / _STANDARD_NORMAL_MAD, _MIN_RESIDUAL_SCALE)
        weighted_design_t = (
            design.T
            * weights
            / np.maximum(np.abs(residuals) / (HUBER_DELTA * scale), 1)
            / scale**2
        )
        coefficients += (
            np.linalg.solve(
                weighted_design_t @ design + penalty,
                weighted_design_t @ residuals - penalty @ coefficients,
            )
            / 2
        )
    return float(np.exp(coefficients[0])), coefficients[1:]
