"""Exact Gaussian likelihood and conditional means of ARIMA models on series with gaps.

A Kalman filter that loops over time would be far too slow in Python. Instead, short segments of a series are
filtered in parallel and then merged pairwise (Särkkä and García-Fernández, 2021). A series of any length takes a
logarithmic number of array operations, vectorised over all series and candidate parameters in a batch.

Matrices store their rows and columns in the first two axes; the remaining axes index candidates, series and time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barloom.models.buffers import short_buffers

_SEGMENT_LENGTH = 32
# Near a unit root the prior variance exceeds this threshold. Filter steps then lose precision, while merges do not.
_DIFFUSE_PRIOR_VARIANCE = 1e3


class ArimaProcess(NamedTuple):
    """AR and MA coefficients of shape (order, candidates, series), and whether the process is integrated."""

    ar: np.ndarray
    ma: np.ndarray
    integrated: bool


class _Stretch(NamedTuple):
    """Filter summary of a segment of observations, given u = (initial state, weight of each data column).

    The state after the segment has mean ``move @ u`` and covariance ``spread``. Minus twice the log density of the
    observations is ``u' @ cost @ u + log_det``, assuming unit noise variance and up to a constant.
    """

    move: np.ndarray
    spread: np.ndarray
    cost: np.ndarray
    log_det: np.ndarray

    def at(self, time_slice: slice) -> "_Stretch":
        return _Stretch(*(part[..., time_slice] for part in self))


def _allocate_segment(process: ArimaProcess, width: int, n_times: int) -> _Stretch:
    state_dim = len(process.ar)
    batch_shape = (*process.ar.shape[1:], n_times)
    dtype = process.ar.dtype
    return _Stretch(
        *(
            np.zeros(shape + batch_shape, dtype)
            for shape in [
                (state_dim, width),
                (state_dim, state_dim),
                (width, width),
                (),
            ]
        )
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, 0, None] * right[0]
    for k in range(1, len(right)):
        product += left[:, k, None] * right[k]
    return product


def _transpose(matrix: np.ndarray) -> np.ndarray:
    return matrix.swapaxes(0, 1)


def _update_covariance(
    spread: np.ndarray, information: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1x1 or 2x2 covariance ``spread`` updated with an information matrix, and the determinant ratio."""
    product = _dot(spread, information)
    if len(spread) == 1:
        return spread / (1 + product), 1 + product[0, 0]
    (a, b), (c, d) = product
    determinant = (1 + a) * (1 + d) - b * c
    return _dot(np.array([[1 + d, -b], [-c, 1 + a]]), spread) / determinant, determinant


def _join(first: _Stretch, second: _Stretch) -> _Stretch:
    state_dim = len(first.spread)
    cov, determinant = _update_covariance(
        first.spread, second.cost[:state_dim, :state_dim]
    )
    cross_terms = _dot(second.cost[:, :state_dim], first.move)
    cross_terms[:, state_dim:] += second.cost[:, state_dim:]
    smoothed_coefs = first.move - _dot(cov, cross_terms[:state_dim])
    cost = first.cost + _dot(_transpose(smoothed_coefs), cross_terms[:state_dim])
    cost[state_dim:] += cross_terms[state_dim:]
    state_transition = second.move[:, :state_dim]
    mean_coefs = _dot(state_transition, smoothed_coefs)
    mean_coefs[:, state_dim:] += second.move[:, state_dim:]
    cov = (
        _dot(_dot(state_transition, cov), _transpose(state_transition)) + second.spread
    )
    return _Stretch(
        mean_coefs, cov, cost, first.log_det + second.log_det + np.log(determinant)
    )


def _merge_pairs(segments: _Stretch) -> _Stretch:
    return _join(segments.at(slice(0, -1, 2)), segments.at(slice(1, None, 2)))


def _merge_all(segments: _Stretch) -> _Stretch:
    """Merge all segments. An unpaired last segment is deferred to the next pass, so padding cannot change the result."""
    while (count := segments.log_det.shape[-1]) > 1:
        last, segments = segments.at(slice(-1, None)), _merge_pairs(segments)
        if count % 2:
            segments = _Stretch(
                *(np.concatenate(parts, axis=-1) for parts in zip(segments, last))
            )
    return segments


def _prefix_scan(segments: _Stretch) -> _Stretch:
    """Return the inclusive prefix scan of the segments, using ``_join`` as the operator."""
    count = segments.log_det.shape[-1]
    if count == 1:
        return segments
    odd = _prefix_scan(_merge_pairs(segments))
    even = _join(odd.at(slice((count - 1) // 2)), segments.at(slice(2, None, 2)))
    prefixes = _Stretch(*(part.copy() for part in segments))
    for part, odd_part, even_part in zip(prefixes, odd, even):
        part[..., 1::2], part[..., 2::2] = odd_part, even_part
    return prefixes


def transition(process: ArimaProcess) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition matrix and noise covariance of (state, observed value) for one grid step."""
    state_dim = len(process.ar)
    step = np.zeros(
        (state_dim + 1, state_dim + 1, *process.ar.shape[1:]), process.ar.dtype
    )
    step[:state_dim, 0], step[state_dim, 0], step[state_dim, state_dim] = (
        process.ar,
        1,
        process.integrated,
    )
    step[range(state_dim - 1), range(1, state_dim)] = 1
    loading = np.concatenate([process.ar + process.ma, np.ones_like(process.ar[:1])])
    return step, loading[:, None] * loading


def _stationary_prior(process: ArimaProcess, width: int) -> _Stretch:
    """Return the segment preceding the first observation, with the state in its stationary distribution."""
    state_dim = len(process.ar)
    step, noise = (
        np.moveaxis(matrix[:state_dim, :state_dim], (0, 1), (-2, -1))
        for matrix in transition(process)
    )
    batch_shape = step.shape[:-2]
    lyapunov = np.eye(state_dim * state_dim) - np.einsum(
        "...ik,...jl->...ijkl", step, step
    ).reshape(*batch_shape, state_dim * state_dim, -1)
    cov = np.linalg.solve(lyapunov, noise.reshape(*batch_shape, -1, 1)).reshape(
        *batch_shape, 1, state_dim, state_dim
    )
    return _allocate_segment(process, width, 1)._replace(
        spread=np.moveaxis(cov, (-2, -1), (0, 1))
    )


def _get_transition(
    cache: dict[int, tuple[np.ndarray, np.ndarray]], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``transition`` over ``count`` grid steps, composed from shorter ones and memoised in ``cache``."""
    if count not in cache:
        split = 1 << (count - 1).bit_length() - 1
        (first, first_noise), (second, second_noise) = _get_transition(
            cache, split
        ), _get_transition(cache, count - split)
        cache[count] = (
            _dot(second, first),
            _dot(_dot(second, first_noise), _transpose(second)) + second_noise,
        )
    return cache[count]


def _build_transitions(process: ArimaProcess, lengths: np.ndarray) -> list[np.ndarray]:
    """Build the ``transition`` for each number of grid steps in ``lengths``. A length of zero is a no-op."""
    state_dim = len(process.ar)
    one_step = transition(process)
    zero_step = np.zeros_like(one_step)
    zero_step[0, range(state_dim), range(state_dim)] = zero_step[
        1, state_dim, state_dim
    ] = 1
    cache = {0: zero_step, 1: one_step}
    step, noise = (
        np.stack(parts, axis=-1)
        for parts in zip(*(_get_transition(cache, count) for count in lengths.tolist()))
    )
    return [part.reshape(*part.shape[:3], -1) for part in (step[:, :state_dim], noise)]


def _split_into_segments(
    process: ArimaProcess, gaps: np.ndarray, data: np.ndarray, length: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the transitions, plus each observation's transition index and data by (series, segment, time).

    ``gaps`` (series, time) counts the grid steps since the previous observation; 0 marks padding.
    """
    padding = [(0, 0), (0, -gaps.shape[1] % length)]
    gaps = np.pad(gaps, padding).reshape(len(gaps), -1, length)
    data = np.pad(data, [(0, 0), *padding]).reshape(len(data), 1, *gaps.shape)
    lengths = np.union1d(gaps[gaps != 1], [1])
    transition_idx = (
        lengths.searchsorted(gaps) + len(lengths) * np.arange(len(gaps))[:, None, None]
    )
    return _build_transitions(process, lengths), transition_idx, data


def _observe(
    step: np.ndarray, noise: np.ndarray, spread: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the innovation variance, Kalman gain and posterior state covariance for the next observation."""
    state_dim = len(spread)
    joint_cov = _dot(_dot(step, spread), _transpose(step))
    joint_cov += noise
    variance = joint_cov[state_dim, state_dim]
    gain = joint_cov[:state_dim, state_dim, None] / variance
    return (
        variance,
        gain,
        joint_cov[:state_dim, :state_dim] - gain * joint_cov[state_dim, :state_dim],
    )


def _group_by_gap_prefix(transition_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted segments by common transition prefix. Return group-start flags and group IDs by (time, segment)."""
    is_group_start = np.ones(transition_idx.shape, dtype=bool)
    is_group_start[:, 1:] = np.logical_or.accumulate(
        transition_idx[:, 1:] != transition_idx[:, :-1]
    )
    return is_group_start, is_group_start.cumsum(axis=1) - 1


def _expand_groups(
    parts: Sequence[np.ndarray], group_ids: np.ndarray
) -> Sequence[np.ndarray]:
    """Repeat each group's values to match the sorted ``group_ids``. Every group appears, so equal lengths are a no-op."""
    return (
        parts
        if len(group_ids) == parts[0].shape[-2]
        else [part.take(group_ids, axis=-2) for part in parts]
    )


def _filter_segments(
    process: ArimaProcess,
    gaps: np.ndarray,
    data: np.ndarray,
    length: int,
    with_ones: bool = False,
) -> _Stretch:
    """Split the series into segments of ``length`` observations and run a vectorised Kalman filter over them."""
    transitions, transition_idx, data = _split_into_segments(
        process, gaps, data, length
    )
    transition_idx = transition_idx.reshape(-1, length).T
    data = data.reshape(len(data), -1, length).transpose(2, 0, 1)
    ones = (
        np.pad(gaps > 0, [(0, 0), (0, -gaps.shape[1] % length)]).reshape(-1, length).T
    )
    order = np.lexsort(transition_idx[::-1])
    transitions = [np.ascontiguousarray(part.swapaxes(-1, -2)) for part in transitions]
    ones = ones[:, None, order, None][:, : int(with_ones)].astype(float)
    with short_buffers():
        filtered = _filter_sorted_segments(
            transitions, transition_idx[:, order], data[..., order, None], ones
        )
    inverse_order = np.argsort(order).reshape(len(gaps), -1)
    return _Stretch(
        *(part.swapaxes(-1, -2).take(inverse_order, axis=-1) for part in filtered)
    )


def _filter_sorted_segments(
    transitions: list[np.ndarray],
    transition_idx: np.ndarray,
    data: np.ndarray,
    ones: np.ndarray,
) -> _Stretch:
    """Filter segments sorted by their transition indices. Here time is the first axis and candidates are the last.

    Most of the filter depends only on the gaps, which repeat because markets close at the same hours every week. That
    part is computed once per group from ``_group_by_gap_prefix``; only the ``data`` columns are filtered per segment.
    """
    (_, state_dim, _, n_candidates), (is_group_start, group_ids) = transitions[
        0
    ].shape, _group_by_gap_prefix(transition_idx)
    n_data = data.shape[1]
    n_shared = state_dim + ones.shape[1]

    def allocate_zeros(count: int, *shapes: tuple[int, ...]) -> list[np.ndarray]:
        return [
            np.zeros((*shape, count, n_candidates), transitions[0].dtype)
            for shape in shapes
        ]

    mean_coefs, cov, cost, log_det = allocate_zeros(
        is_group_start[0].sum(),
        (state_dim, n_shared),
        (state_dim, state_dim),
        (n_shared, n_shared),
        (),
    )
    data_coefs, data_cost, upper_cross, lower_cross = allocate_zeros(
        transition_idx.shape[1],
        (state_dim, n_data),
        (n_data, n_data),
        (n_shared, n_data),
        (n_data, n_shared),
    )
    mean_coefs[range(state_dim), range(state_dim)] = 1
    for t, current_groups in enumerate(group_ids):
        (group_starts,) = is_group_start[t].nonzero()
        mean_coefs, cov, cost, log_det = _expand_groups(
            [mean_coefs, cov, cost, log_det], group_ids[max(t - 1, 0), group_starts]
        )
        step, noise = (
            part.take(transition_idx[t, group_starts], axis=-2) for part in transitions
        )
        mean, (variance, gain, cov) = _dot(step, mean_coefs), _observe(step, noise, cov)
        error = -mean[state_dim]
        error[state_dim:] += ones[t].take(group_starts, axis=1)
        mean_coefs = gain * error
        mean_coefs += mean[:state_dim]
        weighted_error = error / variance
        cost += error[:, None] * weighted_error
        log_det += np.log(variance)

        step, gain, variance, error, weighted_error = _expand_groups(
            [step, gain, variance, error, weighted_error], current_groups
        )
        mean = _dot(step, data_coefs)
        data_error = data[t].repeat(n_candidates, axis=-1) - mean[state_dim]
        data_coefs = gain * data_error
        data_coefs += mean[:state_dim]
        weighted_data_error = data_error / variance
        data_cost += data_error[:, None] * weighted_data_error
        upper_cross += error[:, None] * weighted_data_error
        lower_cross += data_error[:, None] * weighted_error

    mean_coefs, cov, cost, log_det = _expand_groups(
        [mean_coefs, cov, cost, log_det], group_ids[-1]
    )
    column_order = np.r_[:state_dim, n_shared : n_shared + n_data, state_dim:n_shared]
    cost = np.vstack(
        [np.hstack([cost, upper_cross]), np.hstack([lower_cross, data_cost])]
    )
    return _Stretch(
        np.hstack([mean_coefs, data_coefs])[:, column_order],
        cov,
        cost[np.ix_(column_order, column_order)],
        log_det,
    )


def squared_errors(
    process: ArimaProcess, gaps: np.ndarray, data: np.ndarray, with_ones: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-product matrix of the ``data`` columns' standardised innovations, and the summed log variances.

    ``with_ones`` appends a column that is 1 at every observation, which captures the effect of a mean term.
    """
    state_dim = len(process.ar)
    merged = _merge_all(
        _filter_segments(process, gaps, data, _SEGMENT_LENGTH, with_ones)
    )
    posterior = _join(_stationary_prior(process, len(merged.cost)), merged)
    return posterior.cost[state_dim:, state_dim:, ..., 0], posterior.log_det[..., 0]


def filtered_states(
    process: ArimaProcess, gaps: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the state mean after each observation, conditional on that observation and all earlier ones."""
    state_dim = len(process.ar)
    prefixes = _prefix_scan(_filter_segments(process, gaps, values[None], length=1))
    return _join(_stationary_prior(process, state_dim + 1), prefixes).move[:, state_dim]


def innovations(
    process: ArimaProcess, gaps: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step prediction errors of each ``data`` column and their variances, assuming unit noise variance."""
    results = _segmented_innovations(process, gaps, data, _SEGMENT_LENGTH)
    first_segment = slice(_SEGMENT_LENGTH)
    is_diffuse = (
        abs(_stationary_prior(process, 1).spread[0, 0]) > _DIFFUSE_PRIOR_VARIANCE
    )
    if is_diffuse.any():
        for part, recomputed in zip(
            results,
            _segmented_innovations(
                process, gaps[:, first_segment], data[..., first_segment], length=1
            ),
        ):
            np.copyto(part[..., first_segment], recomputed, where=is_diffuse)
    return results


def _segmented_innovations(
    process: ArimaProcess, gaps: np.ndarray, data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute innovations per segment. Merges cost several filter steps each, so they only supply the initial states."""
    state_dim = len(process.ar)
    prior = _stationary_prior(process, state_dim + len(data))
    posterior = _join(
        prior, _prefix_scan(_filter_segments(process, gaps, data, length))
    )
    mean_coefs, cov = (
        np.concatenate([first, rest[..., :-1]], axis=-1)
        for first, rest in zip(prior[:2], posterior[:2])
    )
    transitions, transition_idx, data = _split_into_segments(
        process, gaps, data, length
    )
    state = mean_coefs[:, state_dim:]
    errors = []
    variances = []
    for t in range(length):
        step, noise = (
            part.take(transition_idx[..., t], axis=-1) for part in transitions
        )
        mean, (variance, gain, cov) = _dot(step, state), _observe(step, noise, cov)
        errors.append(data[..., t] - mean[state_dim])
        variances.append(variance.copy())
        state = mean[:state_dim] + gain * errors[-1]
    by_time = (
        np.stack(parts, axis=-1).reshape(*parts[0].shape[:-1], -1)
        for parts in (errors, variances)
    )
    return tuple(part[..., : gaps.shape[1]] for part in by_time)
