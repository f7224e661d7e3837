"""Standardized residuals and parameter standard errors for fitted ARIMA models.

Both derive from the one-step errors and variances of the Kalman filter used for fitting. ``params`` holds the mean,
the AR and MA coefficients and the noise variance; an integrated model does not estimate the mean.
"""

from collections.abc import Sequence

import numpy as np

from barloom.models import kalman
from barloom.models.arima_estimation import Order, Sample, pad_samples

# Step size for complex-step differentiation (Squire and Trapp, 1998). There is no subtractive cancellation, so the
# step can be tiny, which finite differences would not allow near a unit root.
_COMPLEX_STEP = 1e-30
# Finite-difference step for the Hessian, as a fraction of the parameter's standard error with the others held fixed.
_RELATIVE_STEP = 1e-4
# Parameters are not identifiable if the information matrix, scaled to a unit diagonal, has an eigenvalue below this.
_SINGULAR_TOLERANCE = 1e-9


def get_param_names(order: Order) -> list[str]:
    """Return the names of the parameters estimated for this order."""
    lag_names = [
        f"{prefix}{lag + 1}"
        for prefix, n_lags in (("ar", order.p), ("ma", order.q))
        for lag in range(n_lags)
    ]
    return ["mean", *lag_names, "sigma2"][order.d :]


def standardized_errors(
    samples: Sequence[Sample], params: np.ndarray, order: Order
) -> list[np.ndarray]:
    """Return each sample's one-step errors divided by their standard deviations. Skip the first value if d is 1."""
    gaps, data = pad_samples(samples, order, params[:, 0])
    with np.errstate(all="ignore"):
        errors, variances = kalman.innovations(
            order.process(params[:, 1:-1].T[:, None]), gaps, data[None]
        )
        standardized = errors[0, 0] / np.sqrt(variances[0] * params[:, -1:])
    return [
        row_errors[is_observed]
        for row_errors, is_observed in zip(standardized, gaps > 0)
    ]


def standard_errors(
    samples: Sequence[Sample], params: np.ndarray, order: Order, observed: bool
) -> np.ndarray:
    """Return standard errors per sample and parameter, or NaN where the information matrix is singular.

    The information matrix is the sum of the outer products of the scores or, if ``observed``, the negative Hessian of
    the log-likelihood. The two agree for a correctly specified model, so a large difference suggests misspecification.
    """
    with np.errstate(all="ignore"):
        scores = _scores(samples, params, order)
        information = scores @ scores.mT
        if observed:
            steps = _RELATIVE_STEP / np.sqrt(np.diagonal(information, axis1=1, axis2=2))
            information = _observed_information(
                samples, params, order, np.where(np.isfinite(steps), steps, 0.0)
            )
        return np.array(list(map(_std_errors_from_information, information)))


def _scores(samples: Sequence[Sample], params: np.ndarray, order: Order) -> np.ndarray:
    """Return the gradient of each value's conditional log density, shaped (sample, parameter, time); 0 for padding."""
    gaps, data = pad_samples(samples, order, params[:, 0])
    perturbed = (
        params[:, 1:-1].T[:, None]
        + 1j * _COMPLEX_STEP * np.eye(order.p + order.q)[..., None]
    )
    # Errors are linear in the data, so filtering a column of ones gives their negative derivative w.r.t. the mean.
    columns = data[None] if order.d else np.stack([data, gaps > 0])
    errors, variances = kalman.innovations(order.process(perturbed), gaps, columns)
    sigma2 = params[:, -1:]
    error = errors[0, 0].real
    variance = variances[0].real * params[:, -1:]
    coefficient_scores = -(
        np.log(variances) + errors[0] ** 2 / (variances * sigma2)
    ).imag / (2 * _COMPLEX_STEP)
    mean_score = errors[1:, 0].real * error / variance
    sigma2_score = (error**2 / variance - 1) / (2 * sigma2)
    return np.where(
        gaps > 0,
        np.concatenate([mean_score, coefficient_scores, sigma2_score[None]]),
        0.0,
    ).swapaxes(0, 1)


def _observed_information(
    samples: Sequence[Sample], params: np.ndarray, order: Order, steps: np.ndarray
) -> np.ndarray:
    rows = []
    for param_idx, step in enumerate(steps.T[..., None]):
        offset = step * (np.arange(params.shape[1]) == param_idx + order.d)
        backward, forward = (
            _scores(samples, params + sign * offset, order).sum(axis=2)
            for sign in (-1, 1)
        )
        rows.append((backward - forward) / (2 * step))
    information = np.stack(rows, axis=1)
    return (information + information.mT) / 2


def _std_errors_from_information(information: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(information))
    scaled = information / np.outer(scale, scale)
    if (
        not np.isfinite(scaled).all()
        or np.linalg.eigvalsh(scaled)[0] < _SINGULAR_TOLERANCE
    ):
        return np.full(len(scale), np.nan)
    return np.sqrt(np.diag(np.linalg.inv(scaled))) / scale
