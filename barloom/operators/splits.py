"""Chronological train/test splits and cross-validation folds. Training rows always precede test rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lag,
    lead,
    posexplode,
    row_number,
    when,
)

from barloom.columns import KEYS, ColumnNames
from barloom.functions.numeric import floor_fraction
from barloom.functions.times import DateTimeLike, timestamp
from barloom.functions.windows import ordered_window, unbounded_window
from barloom.operators.ordering import add_row_numbers


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def split_by_date(
    df: DataFrame, cutoff: DateTimeLike, name: str = "role", ts: str = "ts"
) -> DataFrame:
    """Add a column labelling rows before ``cutoff`` as "train" and the rest as "test"."""
    return df.withColumn(name, _split_label(col(ts) < timestamp(cutoff)))


def split_by_fraction(
    df: DataFrame,
    fraction: float = 0.8,
    name: str = "role",
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add a column labelling the first ``floor(n * fraction)`` rows of each series as "train" and the rest as "test"."""
    n_train = floor_fraction(F.count("*").over(unbounded_window(keys, ts)), fraction)
    return df.withColumn(
        name, _split_label(row_number().over(ordered_window(keys, ts)) <= n_train)
    )


def year_start_dates(first_year: int, count: int) -> list[date]:
    """Return 1 January for ``count`` consecutive years, starting with ``first_year``."""
    return [date(first_year + offset, 1, 1) for offset in range(count)]


def cutoff_folds(
    df: DataFrame,
    cutoffs: Sequence[DateTimeLike],
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per series and cutoff, indexed by ``fold_no``.

    Rows before the cutoff form the training set and the rest form the validation set.
    """
    ts_col = col(ts)
    is_train = ts_col < col("cutoff")
    return (
        df.select(
            *keys,
            ts,
            posexplode(array(*map(timestamp, cutoffs))).alias("fold_no", "cutoff"),
        )
        .groupBy(*keys, "fold_no", "cutoff")
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(~is_train).alias("n_valid"),
            F.max(when(is_train, ts_col)).alias("train_end"),
            F.min(when(~is_train, ts_col)).alias("valid_start"),
            F.max(when(~is_train, ts_col)).alias("valid_end"),
        )
    )


def expanding_year_folds(
    df: DataFrame,
    first_year: int = 2010,
    count: int = 10,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Build ``cutoff_folds`` with a cutoff at the start of each of ``count`` consecutive years."""
    return cutoff_folds(df, year_start_dates(first_year, count), keys, ts).withColumn(
        "cutoff", expr("date(cutoff)")
    )


def time_series_folds(
    df: DataFrame,
    n_splits: int = 20,
    test_size: int = 240,
    gap: int = 24,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per series and walk-forward fold, with ``n_train`` and the train and test time bounds.

    The last ``n_splits`` blocks of ``test_size`` rows are the test sets. Each fold trains on all earlier rows except
    the last ``gap``. A series too short for all folds gets only the later ones.
    """
    window = ordered_window(keys, ts)
    # Compute the fold columns as if every row started a test set, then keep only the rows that do.
    fold_cols = {
        "fold_no": expr(f"int({n_splits} - (n_rows - row_no) DIV {test_size})"),
        "n_train": col("row_no") - gap,
        "train_start": F.min(ts).over(unbounded_window(keys, ts)),
        "train_end": lag(ts, gap + 1).over(window),
        "test_start": col(ts),
        "test_end": lead(ts, test_size - 1).over(window),
    }
    return (
        add_row_numbers(df, keys, ts)
        .withColumns(fold_cols)
        .filter(
            f"(n_rows - row_no) % {test_size} = 0 AND fold_no >= 0 AND n_train >= 1"
        )
        .select(*keys, *fold_cols)
    )
