"""Naive reference implementations of the statistics and models, based on their textbook definitions."""

import math

import numpy as np


def autocorrelations(x: np.ndarray, lags: int) -> np.ndarray:
    centred = x - x.mean()
    return np.array([centred[lag:] @ centred[:-lag] for lag in range(1, lags + 1)]) / (
        centred @ centred
    )


def bartlett_bands(acf: np.ndarray, n: int) -> list[float]:
    return [
        1.96 * math.sqrt((1 + 2 * np.sum(acf[:lag] ** 2)) / n)
        for lag in range(len(acf))
    ]


def partial_autocorrelations(acf: np.ndarray) -> list[float]:
    """Compute the PACF by solving the Yule-Walker equations separately for each order."""
    indices = np.arange(len(acf))
    toeplitz = np.append(1, acf)[abs(indices[:, None] - indices)]
    return [
        np.linalg.solve(toeplitz[:order, :order], acf[:order])[-1]
        for order in range(1, len(acf) + 1)
    ]


def _integrate(density, upper: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(200)
    return upper / 2 * weights @ density((nodes + 1) * upper / 2)


def t_two_sided_p_value(t: float, dof: int) -> float:
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    angle = min(math.atan(abs(t) / math.sqrt(dof)), 12 / math.sqrt(dof))
    return 1 - 2 * scale * _integrate(lambda theta: np.cos(theta) ** (dof - 1), angle)


def chi_squared_p_value(statistic: float, dof: int) -> float:
    scale = 2 ** (1 - dof / 2) / math.gamma(dof / 2)
    return 1 - scale * _integrate(
        lambda root: root ** (dof - 1) * np.exp(-(root**2) / 2), min(statistic**0.5, 20)
    )


def variance_ratio_p_value(ratio: float, dof: int) -> float:
    """Return the two-sided F-test p-value. With equal degrees of freedom, F maps to Student's t (Cacoullos, 1965)."""
    return t_two_sided_p_value(math.sqrt(dof) / 2 * (ratio**0.5 - ratio**-0.5), dof)


def ols(design: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the OLS coefficients, their standard errors and the residual sum of squares."""
    inverse = np.linalg.pinv(design)
    sse = np.sum((y - design @ (inverse @ y)) ** 2)
    return (
        inverse @ y,
        np.sqrt(sse / (len(y) - design.shape[1]) * np.sum(inverse**2, axis=1)),
        sse,
    )


def ols_residuals(y: np.ndarray, x: np.ndarray) -> np.ndarray | None:
    """Return the residuals of regressing ``y`` on ``x``, or None if either is constant or the fit is perfect."""
    if not np.ptp(x) or not np.ptp(y):
        return None
    residuals = y - np.polyval(np.polyfit(x, y, 1), x)
    return residuals if residuals @ residuals > 1e-12 * len(y) * y.var() else None


def dickey_fuller(x: np.ndarray, constant: bool) -> tuple:
    """Fit each candidate lag order separately and return the best by AIC, its observation count and tau."""
    diffs = np.diff(x)
    max_lag = math.ceil(12 * (len(x) / 100) ** 0.25)

    def build_regression(lags: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(start, len(diffs))
        columns = [
            x[rows],
            *(diffs[rows - lag] for lag in range(1, lags + 1)),
            *[np.ones(len(rows))] * constant,
        ]
        return np.column_stack(columns), diffs[rows]

    full_matrix = np.column_stack(build_regression(max_lag, max_lag))
    if np.linalg.matrix_rank(full_matrix) < full_matrix.shape[1]:
        return None, None, None
    sse_by_lag = [
        np.linalg.lstsq(*build_regression(lags, max_lag))[1][0]
        for lags in range(max_lag + 1)
    ]
    lags = int(
        np.argmin(
            [
                len(full_matrix) * math.log(sse / len(full_matrix)) + 2 * lags
                for lags, sse in enumerate(sse_by_lag)
            ]
        )
    )
    coefficients, std_errors, _ = ols(*build_regression(lags, lags))
    return lags, len(diffs) - lags, coefficients[0] / std_errors[0]


def build_lag_examples(
    rows: np.ndarray, lags: int, n_current: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return features (the previous ``lags`` rows, then ``n_current`` columns after the label) and labels (column 0)."""
    rows = rows[:, None] if rows.ndim == 1 else rows
    features = [
        np.append(rows[t - lags : t], rows[t, 1 : 1 + n_current])
        for t in range(lags, len(rows))
    ]
    return np.array(features), rows[lags:, 0]


def fit_min_norm_ols(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit minimum-norm least squares on centred data and return the intercept and slopes."""
    centred = np.where(
        np.ptp(features, axis=0) > 0, features - features.mean(axis=0), 0
    )
    label_mean = labels.mean() if np.ptp(labels) else labels[0]
    slopes = np.linalg.lstsq(centred, labels - label_mean, rcond=1e-12)[0]
    return label_mean - features.mean(axis=0) @ slopes, slopes


def predict_ols(train: tuple, test_features: np.ndarray) -> np.ndarray:
    intercept, slopes = fit_min_norm_ols(*train)
    return intercept + test_features @ slopes


def regression_metrics(labels: np.ndarray, predictions: np.ndarray) -> list[float]:
    """Return MSE, MAE, MAPE and R²."""
    errors = abs(labels - predictions)
    mse = np.mean(errors**2)
    r2 = 1 - mse / labels.var() if np.ptp(labels) else float(mse == 0)
    return [mse, errors.mean(), np.mean(errors / np.maximum(abs(labels), 2.0**-52)), r2]


def walk_forward_folds(
    features: np.ndarray, labels: np.ndarray, min_train: int
) -> dict[int, tuple]:
    """Return the train/test splits of the 20 folds, skipping those with fewer than ``min_train`` training examples."""
    starts = {fold: len(labels) - (20 - fold) * 240 for fold in range(20)}
    return {
        fold: (
            (features[: start - 24], labels[: start - 24]),
            (features[start:][:240], labels[start:][:240]),
        )
        for fold, start in starts.items()
        if start - 24 >= min_train
    }


def kalman_filter(
    series: np.ndarray, params: np.ndarray, integrated: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions from ``kalman_steps`` and the log-likelihood."""
    predictions, variances = kalman_steps(series, params, integrated)
    return predictions, np.nansum(log_densities(series, predictions, variances), axis=1)


def log_densities(
    series: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    return -(np.log(2 * np.pi * variances) + (series - means) ** 2 / variances) / 2


def kalman_steps(
    series: np.ndarray, params: np.ndarray, integrated: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Filter a regular series with NaN gaps in Harvey's state-space form; return predictions and error variances.

    Each row of ``params`` holds a mean, equal numbers of AR and MA coefficients, and a noise variance.
    """
    params = np.atleast_2d(params)
    mean, variance, (ar, ma) = (
        params[:, 0],
        params[:, -1],
        np.split(params[:, 1:-1], 2, axis=1),
    )
    n_models, dim = len(params), ar.shape[1] + 1
    # The last state element holds the previous level, which stays 0 unless the model is integrated.
    transition = np.zeros((n_models, dim + 1, dim + 1))
    loading = np.zeros((n_models, dim + 1, 1))
    design = np.zeros(dim + 1)
    transition[:, :dim, :dim] = np.eye(dim, k=1)
    transition[:, : dim - 1, 0], transition[:, dim, [0, dim]], design[[0, dim]] = (
        ar,
        integrated,
        1,
    )
    loading[:, 0, 0], loading[:, 1:dim, 0] = 1, ma
    noise_cov = variance[:, None, None] * loading * loading.mT
    state = np.zeros((n_models, dim + 1))
    state_cov = np.zeros_like(noise_cov)
    for arma_transition, arma_noise_cov, arma_state_cov in zip(
        transition[:, :dim, :dim], noise_cov[:, :dim, :dim], state_cov[:, :dim, :dim]
    ):
        lyapunov = np.eye(dim**2) - np.kron(arma_transition, arma_transition)
        arma_state_cov[:] = np.linalg.solve(lyapunov, arma_noise_cov.ravel()).reshape(
            dim, dim
        )

    start = np.flatnonzero(~np.isnan(series))[0] + 1 if integrated else 0
    state[:, dim] = series[start - 1] if integrated else 0
    predictions, variances = np.full((2, n_models, len(series)), np.nan)
    for t in range(start, len(series)):
        predictions[:, t] = mean + state @ design
        if not np.isnan(series[t]):
            error = series[t] - predictions[:, t]
            cross_cov = state_cov @ design
            error_variance = variances[:, t] = cross_cov @ design
            state = state + cross_cov * (error / error_variance)[:, None]
            state_cov = (
                state_cov
                - cross_cov[:, :, None]
                * cross_cov[:, None]
                / error_variance[:, None, None]
            )
        state = (transition @ state[..., None])[..., 0]
        state_cov = transition @ state_cov @ transition.mT + noise_cov
    return predictions, variances


def is_admissible(params: np.ndarray) -> bool:
    """Return whether the model is stationary and invertible, with a positive noise variance."""
    ar, ma = np.split(params[1:-1], 2)
    return bool(
        max(abs(np.append(np.roots([1, *-ar]), np.roots([1, *ma])))) < 1
        and params[-1] > 0
    )


def perturb_params(params: np.ndarray, integrated: bool) -> np.ndarray:
    """Return ``params`` and its admissible perturbations: each coefficient shifted by 0.01, or the variance by 1%."""
    deltas = np.diag([0.01] * (len(params) - 1) + [params[-1] / 100])[int(integrated) :]
    return np.array(
        [params, *filter(is_admissible, params + np.vstack([deltas, -deltas]))]
    )
