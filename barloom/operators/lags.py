"""Lag features for supervised learning: each row of a series is predicted from the preceding rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, concat, flatten, lit

from barloom.columns import KEYS, ColumnNames
from barloom.functions.windows import ordered_window
from barloom.operators.grouped import Series
from barloom.operators.ordering import tail_per_series


@dataclass(frozen=True)
class LagDesign:
    """The feature layout of an example whose label is ``target``.

    The features are ``target`` and ``others`` from the previous ``lags`` rows, oldest first, followed by the
    unlagged ``current`` columns, which must be a subset of ``others``.
    """

    target: str
    lags: int
    others: tuple[str, ...] = ()
    current: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.lags < 1 or not set(self.current) <= set(self.others):
            raise ValueError(
                f"A design needs at least one lag, and its current columns among the others: {self}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns, with the target first."""
        return self.target, *self.others

    @property
    def feature_sources(self) -> tuple[str, ...]:
        """The source column of each feature."""
        return self.columns * self.lags + self.current

    @property
    def min_examples(self) -> int:
        """The minimum number of training examples: two per value in an example's window of rows."""
        return 2 * (self.lags + 1) * len(self.columns)

    def matrix(self, series: Series) -> np.ndarray:
        """Stack the series' ``columns`` into a float matrix."""
        return np.column_stack([series[col] for col in self.columns]).astype(float)

    def features(self, matrix: np.ndarray) -> np.ndarray:
        """Build the features for every row of ``matrix`` with at least ``lags`` preceding rows.

        Models expand lags here, inside the task: shuffling them would move each value ``lags + 1`` times.
        """
        n_examples = len(matrix) - self.lags
        current_features = matrix[
            self.lags :, [self.columns.index(col) for col in self.current]
        ]
        return np.concatenate(
            [
                *(matrix[lag : lag + n_examples] for lag in range(self.lags)),
                current_features,
            ],
            axis=1,
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        """The flat, row-major index of each feature within an example's window of rows."""
        n_lagged = self.lags * len(self.columns)
        return np.array(
            [
                *range(n_lagged),
                *(n_lagged + self.columns.index(col) for col in self.current),
            ]
        )

    def features_of(self, matrix: np.ndarray, row_idx: int) -> np.ndarray:
        """Return the feature vector for one row of ``matrix``."""
        return matrix[row_idx - self.lags : row_idx + 1].take(self._cells)

    def feature(self, matrix: np.ndarray, feature_idx: int) -> np.ndarray:
        """Return one column of ``features`` without building the others."""
        lag, source_idx = divmod(feature_idx, len(self.columns))
        if lag >= self.lags:
            source_idx = self.columns.index(self.feature_sources[feature_idx])
        return matrix[lag : lag + len(matrix) - self.lags, source_idx]

    def origins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's source row and column index within its example; -1 marks a derived feature."""
        return np.divmod(self._cells, len(self.columns))

    def labels(self, matrix: np.ndarray) -> np.ndarray:
        """Return the labels aligned with ``features``."""
        return matrix[self.lags :, 0]


@dataclass(frozen=True)
class FeatureColumns(Sequence):
    """A lazy sequence of a design's feature columns."""

    design: LagDesign
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.design.feature_sources)

    def __getitem__(self, feature_idx: int) -> np.ndarray:
        return self.design.feature(self.matrix, feature_idx)


@dataclass(frozen=True)
class Examples:
    """The examples of one series, indexed from 0. Only the requested range is materialized."""

    design: LagDesign
    matrix: np.ndarray

    def __len__(self) -> int:
        return max(len(self.matrix) - self.design.lags, 0)

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and labels of the examples in ``[start, stop)``."""
        rows = self.matrix[start : stop + self.design.lags]
        return self.design.features(rows), self.design.labels(rows)

    def by_column(
        self, start: int, stop: int
    ) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Like ``between``, but return lazy feature columns that use no more memory than the input rows."""
        rows = np.asfortranarray(self.matrix[start : stop + self.design.lags])
        return FeatureColumns(self.design, rows), self.design.labels(rows)

    def in_chunks(
        self, start: int, stop: int, size: int = 4096
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``between``, but yield chunks to avoid holding the full feature matrix in memory."""
        return (
            self.between(offset, min(offset + size, stop))
            for offset in range(start, stop, size)
        )


def lag_matrix_multi(
    df: DataFrame, design: LagDesign, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Return rows with a full lag window, adding ``label`` and ``features``. The last feature is a constant 1."""
    lag_window = ordered_window(keys, ts).rowsBetween(-design.lags, -1)
    features = concat(flatten("_earlier"), array(*design.current, lit(1.0)))
    return (
        df.withColumn("_earlier", collect_list(array(*design.columns)).over(lag_window))
        .filter(F.size("_earlier") == design.lags)
        .withColumns({"label": F.col(design.target), "features": features})
        .drop("_earlier")
    )


def lag_matrix(
    df: DataFrame, col: str, lags: int, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Build autoregression examples by applying ``lag_matrix_multi`` to a single column."""
    return lag_matrix_multi(df, LagDesign(col, lags), keys, ts)


def forecast_frame(
    history: DataFrame,
    next_rows: DataFrame,
    design: LagDesign,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add ``features`` to ``next_rows`` (one future row per series) using the latest rows of ``history``."""
    recent = tail_per_series(
        history.select(*keys, ts, *design.columns), design.lags, keys, ts
    )
    combined = recent.unionByName(
        next_rows.withColumn("_is_next", lit(True)), allowMissingColumns=True
    )
    return (
        lag_matrix_multi(combined, design, keys, ts)
        .filter("_is_next")
        .select(*next_rows.columns, "features")
    )
