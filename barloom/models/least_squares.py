"""Least squares for a single series, supporting design matrices with exactly collinear columns."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barloom.operators.lags import Examples

# Singular values of the standardised features below this fraction of the largest indicate collinearity.
_RANK_TOLERANCE = 3e-9
# A feature that varies by less than this fraction of its magnitude is treated as constant.
_CONSTANT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model."""

    intercept: float
    slopes: np.ndarray
    n_trees = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + features @ self.slopes


def fit_lines(examples: Examples, train_sizes: Sequence[int]) -> Iterator[LinearFit]:
    """Fit a linear model with an intercept on the first n examples, for each n in the ascending ``train_sizes``.

    Rank-deficient fits use the minimum-norm slopes. Examples are accumulated in one small triangular QR factor, so
    each is read once however many folds train on it. If their squares overflow, the coefficients are NaN.
    """
    # Subtracting the first example makes a constant column exactly zero.
    origin = np.append(*examples.between(0, 1))
    factor = np.zeros((1, len(origin) + 1))
    for prev_size, train_size in pairwise([0, *train_sizes]):
        factor = update_qr_factor(
            factor, examples.in_chunks(prev_size, train_size), origin
        )
        yield solve_qr_factor(factor, origin, train_size)


def stack_factors(*parts: np.ndarray) -> np.ndarray:
    """Combine blocks of rows or existing factors into one triangular QR factor. Their order does not matter."""
    return np.linalg.qr(np.vstack(parts), mode="r")


def update_qr_factor(
    factor: np.ndarray,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    origin: np.ndarray,
) -> np.ndarray:
    """Return ``factor`` updated with (constant, features, label) rows, with features and label relative to ``origin``."""
    for chunk in chunks:
        factor = stack_factors(
            factor, np.insert(np.column_stack(chunk) - origin, 0, 1.0, axis=1)
        )
    return factor


def solve_qr_factor(
    factor: np.ndarray, origin: np.ndarray, n_examples: int
) -> LinearFit:
    """Return the least-squares fit of the examples that ``update_qr_factor`` accumulated in ``factor``."""
    if not np.isfinite(np.square(factor).sum()):
        return LinearFit(np.nan, np.full(len(origin) - 1, np.nan))
    # The first row of the factor holds the means, and the others the centred columns.
    means = origin + factor[0, 1:] / factor[0, 0]
    slopes = _solve_min_norm(
        factor[1:, 1:-1],
        factor[1:, -1],
        _CONSTANT_TOLERANCE * abs(means[:-1]) * np.sqrt(n_examples),
    )
    return LinearFit(means[-1] - means[:-1] @ slopes, slopes)


def _svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    try:
        return np.linalg.svd(matrix)
    except np.linalg.LinAlgError:
        # LAPACK may fail to converge with hundreds of zero singular values; the transpose takes a different path.
        v, singular_values, ut = np.linalg.svd(matrix.T)
        return ut.T, singular_values, v.T


def _solve_min_norm(
    design: np.ndarray, target: np.ndarray, noise_floor: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution in the original units. Rank uses standardised columns, so it is scale-invariant."""
    norms = np.linalg.norm(design, axis=0)
    is_varying = norms > noise_floor
    slopes = np.zeros(len(norms))
    if is_varying.any():
        norms = norms[is_varying]
        u, singular_values, vt = _svd(design[:, is_varying] / norms)
        rank = np.count_nonzero(singular_values > _RANK_TOLERANCE * singular_values[0])
        solution = (target @ u[:, :rank] / singular_values[:rank]) @ vt[:rank] / norms
        null_basis = np.linalg.qr((vt[rank:] / norms).T).Q
        slopes[is_varying] = solution - null_basis @ (solution @ null_basis)
    return slopes
