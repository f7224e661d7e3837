"""Maximum-likelihood ARIMA estimation and prediction, vectorized over a task's batch of series."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barloom.models import kalman
from barloom.models.buffers import reuse_freed_memory

# The optimizer uses unconstrained parameters that tanh maps to partial autocorrelations, so every candidate is
# stationary and invertible (Jones, 1980). This bound keeps roots about 1e-5 away from the unit circle.
_PARAM_BOUND = 6.0
_START_POINTS = [
    (ar, ma) for ar in (0.0, -0.5, 0.5, 1.5, 3.0) for ma in (0.0, -0.4, 0.4, 1.2)
]
_FINITE_DIFF_STEP = 1e-3
_MIN_CURVATURE = 1e-4
_MAX_STEP_SIZE = 0.75
_STEP_LENGTHS = np.array([1.0, 2.0, 0.4, 0.08])
_MAX_ITERATIONS = 60
# A series has converged once a step improves its log-likelihood by less than this.
_TOLERANCE = 5e-4


@dataclass(frozen=True)
class Order:
    """ARIMA(p, d, q) order. The model has a mean if d is 0 and no constant if d is 1."""

    p: int
    d: int
    q: int

    def __post_init__(self) -> None:
        if (
            self.d not in (0, 1)
            or not {self.p, self.q} <= {0, 1, 2}
            or not self.p + self.q
        ):
            raise ValueError(
                f"Supported orders have d of 0 or 1, and p and q of 0 to 2, not both 0: {self}"
            )

    def process(self, coefficients: np.ndarray) -> kalman.ArimaProcess:
        """Build the process from ``coefficients`` (AR, then MA) of shape (p + q, candidates, series)."""
        ar, ma = np.zeros(
            (2, max(self.p, self.q), *coefficients.shape[1:]), coefficients.dtype
        )
        ar[: self.p], ma[: self.q] = coefficients[: self.p], coefficients[self.p :]
        return kalman.ArimaProcess(ar, ma, bool(self.d))

    def coefficients(self, point: np.ndarray) -> np.ndarray:
        """Transform unconstrained optimizer parameters into coefficients (AR, then MA)."""
        values = np.tanh(point)
        for offset, n_lags in ((0, self.p), (self.p, self.q)):
            if n_lags == 2:
                values[offset] *= 1 - values[offset + 1]
        values[self.p :] *= -1
        return values + 0.0


class Sample(NamedTuple):
    """The observed values of one series and their grid positions, in ascending position order."""

    positions: np.ndarray
    values: np.ndarray


def pad_samples(
    samples: Sequence[Sample], order: Order, means: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gap before each observation and its differenced or demeaned value, zero-padded to equal length."""
    shape = len(samples), max(len(sample.values) for sample in samples)
    gaps = np.zeros(shape, dtype=np.int64)
    data = np.zeros(shape)
    for row, ((positions, values), mean) in enumerate(zip(samples, means)):
        # An integrated model conditions on its first value, so that value is treated as padding.
        gaps[row, : len(values)] = np.diff(
            positions, prepend=positions[0] - 1 + order.d
        )
        data[row, : len(values)] = (
            np.diff(values, prepend=values[0]) if order.d else values - mean
        )
    return gaps, data


def _profile_log_likelihood(
    order: Order, points: np.ndarray, gaps: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the profile log-likelihood at each point, with the optimal mean shift and noise variance."""
    n_obs = np.count_nonzero(gaps, axis=1)
    with np.errstate(all="ignore"):
        process = order.process(order.coefficients(points))
        products, log_det = kalman.squared_errors(
            process, gaps, data[None], with_ones=not order.d
        )
        shift = np.zeros_like(log_det) if order.d else products[0, 1] / products[1, 1]
        variance = (products[0, 0] - shift * products[0, -1]) / n_obs
        log_likelihood = -(n_obs * (np.log(2 * np.pi * variance) + 1) + log_det) / 2
    return (
        np.where(np.isfinite(log_likelihood), log_likelihood, -np.inf),
        shift,
        variance,
    )


class _NewtonOptimizer:
    """Newton's method vectorized over series. A series stays ``active`` until its log-likelihood stops improving."""

    def __init__(self, order: Order, gaps: np.ndarray, data: np.ndarray):
        self._order = order
        self._gaps = gaps
        self._data = data
        self.points = np.zeros((order.p + order.q, len(gaps)))
        self.heights = np.full(len(gaps), -np.inf)
        self.active = np.arange(len(gaps))

    def run(self) -> None:
        """Maximize the log-likelihood from the best of a fixed set of starting points, including white noise."""
        starts = [
            [*(ar, 0.0)[: self._order.p], *(ma, 0.0)[: self._order.q]]
            for ar, ma in _START_POINTS
        ]
        self._take_best(np.transpose(starts)[..., None])
        for _ in range(_MAX_ITERATIONS):
            if not len(self.active):
                break
            self._take_best(self._newton_steps()[:, None] * _STEP_LENGTHS[:, None])

    def _heights_at(self, candidates: np.ndarray) -> np.ndarray:
        return _profile_log_likelihood(
            self._order, candidates, self._gaps[self.active], self._data[self.active]
        )[0]

    def _take_best(self, steps: np.ndarray) -> None:
        """Apply the best candidate step for each active series if it improves the log-likelihood."""
        active = self.active
        candidates = np.clip(
            self.points[:, None, active] + steps, -_PARAM_BOUND, _PARAM_BOUND
        )
        candidate_loglik = self._heights_at(candidates)
        current_loglik = self.heights[active]
        best_idx = candidate_loglik.argmax(axis=0)
        best_loglik = candidate_loglik.max(axis=0)
        improved = np.flatnonzero(best_loglik > current_loglik)
        self.points[:, active[improved]] = candidates[:, best_idx[improved], improved]
        self.heights[active[improved]] = best_loglik[improved]
        self.active = active[best_loglik > current_loglik + _TOLERANCE]

    def _newton_steps(self) -> np.ndarray:
        """Compute an ascent step for each active series using finite differences around its current point."""
        n_params = len(self.points)
        identity, (i, j) = np.eye(n_params), np.triu_indices(n_params, 1)
        offsets = _FINITE_DIFF_STEP * np.hstack(
            [identity, -identity, identity[:, i] + identity[:, j]]
        )
        deltas = (
            self._heights_at(self.points[:, None, self.active] + offsets[..., None])
            - self.heights[self.active]
        )
        forward, backward, mixed = np.split(
            np.where(np.isfinite(deltas), deltas, 0.0), [n_params, 2 * n_params]
        )

        gradient = (forward - backward).T / (2 * _FINITE_DIFF_STEP)
        hessian = np.zeros((len(self.active), n_params, n_params))
        hessian[:, range(n_params), range(n_params)] = (
            forward + backward
        ).T / _FINITE_DIFF_STEP**2
        hessian[:, j, i] = (mixed - forward[i] - forward[j]).T / _FINITE_DIFF_STEP**2
        # Hold a parameter fixed if it is at the bound and its gradient points outward; optimize only the others.
        is_free = (
            self.points[:, self.active].T * np.sign(gradient) < _PARAM_BOUND - 0.05
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian * is_free[:, :, None] * is_free[:, None]
        )
        eigen_gradient = (eigenvectors * (gradient * is_free)[:, :, None]).sum(axis=1)
        # Use absolute eigenvalues so the step is an ascent direction even near a saddle point.
        eigen_steps = np.clip(
            eigen_gradient / np.maximum(abs(eigenvalues), _MIN_CURVATURE),
            -_MAX_STEP_SIZE,
            _MAX_STEP_SIZE,
        )
        return (eigenvectors * eigen_steps[:, None]).sum(axis=2).T


def estimate(samples: Sequence[Sample], order: Order) -> list[dict]:
    """Fit each sample: return ``n_obs``, ``params`` (mean, AR, MA, noise variance), ``log_likelihood``, ``converged``.

    A sample with no finite likelihood, such as a constant series, gets zero coefficients and is marked not converged.
    """
    reuse_freed_memory()
    means = np.array([0.0 if order.d else sample.values.mean() for sample in samples])
    gaps, data = pad_samples(samples, order, means)
    optimizer = _NewtonOptimizer(order, gaps, data)
    optimizer.run()
    _, shift, variance = (
        np.nan_to_num(result[0])
        for result in _profile_log_likelihood(
            order, optimizer.points[:, None], gaps, data
        )
    )
    params = np.vstack(
        [means + shift, order.coefficients(optimizer.points), variance]
    ).T
    return [
        {
            "n_obs": len(sample.values),
            "params": params[row].tolist(),
            "log_likelihood": log_likelihood if math.isfinite(log_likelihood) else None,
            "converged": math.isfinite(log_likelihood) and row not in optimizer.active,
        }
        for row, (sample, log_likelihood) in enumerate(
            zip(samples, optimizer.heights.tolist())
        )
    ]


def predict(
    samples: Sequence[Sample],
    params: np.ndarray,
    targets: Sequence[np.ndarray],
    order: Order,
) -> list[np.ndarray]:
    """Return each sample's conditional mean at each target position, given the observations before it."""
    means = params[:, 0]
    process = order.process(params[:, 1:-1].T[:, None])
    states = kalman.filtered_states(process, *pad_samples(samples, order, means))[:, 0]
    transitions = kalman.transition(process)[0][:, :, 0]
    predictions = []
    for row, ((positions, values), target_positions) in enumerate(
        zip(samples, targets)
    ):
        prev_idx = np.searchsorted(positions, target_positions) - 1
        horizons = np.where(prev_idx < 0, 0, target_positions - positions[prev_idx])
        # Row k of `projection` maps a state to its k-step-ahead expected value; each iteration doubles the row count.
        projection = np.eye(len(transitions))[-1:]
        power = transitions[:, :, row]
        while len(projection) <= horizons.max(initial=0):
            projection = np.vstack([projection, projection @ power])
            power = power @ power
        expected = (projection[horizons, :-1] * states[:, row, prev_idx].T).sum(axis=1)
        level = (
            np.where(prev_idx < 0, np.nan, values[prev_idx]) if order.d else means[row]
        )
        predictions.append(level + expected)
    return predictions
