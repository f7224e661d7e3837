"""Feature tables: calendar encodings, volume model inputs and close model history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    cos,
    expr,
    hour,
    lit,
    nullifzero,
    sin,
    when,
    year,
)

from barloom.columns import BAR_KEYS, INDICATORS
from barloom.functions import times
from barloom.functions.numeric import EPSILON, all_not_null
from barloom.functions.windows import ordered_window, unbounded_window
from barloom.operators.changes import difference
from barloom.operators.ordering import last_observation
from barloom.operators.outliers import repair_outliers
from barloom.operators.scaling import minmax_scale, minmax_stats

WEEKDAY_ONE_HOT_COLUMNS = tuple(f"dow_{day}" for day in range(7))
SEASON_ONE_HOT_COLUMNS = tuple(f"season_{season}" for season in range(1, 5))
# Calendar features of the volume model, in input order. All are known in advance.
VOLUME_CALENDAR_FEATURES = (
    "year_scaled",
    "month_sin",
    "month_cos",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    *WEEKDAY_ONE_HOT_COLUMNS,
    *SEASON_ONE_HOT_COLUMNS,
)
# Bar features of the close model, in input order, excluding the close and the indicators.
BAR_INPUTS = ("high_price", "low_price", "open_price", "volume")
# Bar features and indicators normalized to be comparable across instruments, as (numerator, denominator) pairs.
SCALE_FREE_INPUTS = {
    "rise": ("high_price - open_price", "typical_change"),
    "fall": ("open_price - low_price", "typical_change"),
    "activity": ("volume", "typical_volume"),
}
SCALE_FREE_INDICATORS = {
    "stretch": ("close_price - ema20", "typical_change"),
    "strength": ("rsi14", "100"),
    "unrest": ("atr14", "typical_change"),
    "trend": ("macd", "typical_change"),
    "momentum": ("macd_hist", "typical_change"),
}

_SCALED_COLUMNS = {"year_scaled": "year_no"} | {
    col: col for col in ("month_sin", "month_cos", "hour_sin", "hour_cos")
}


def cyclical_encode(df: DataFrame, col: str, period: int, prefix: str) -> DataFrame:
    """Encode ``col`` as ``<prefix>_sin`` and ``<prefix>_cos``, so the end of a cycle is adjacent to its start."""
    angle = times.cycle_angle(df[col], period)
    return df.withColumns({f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)})


def one_hot(df: DataFrame, col: str, domain: Iterable, prefix: str) -> DataFrame:
    """Add a 0/1 column ``<prefix>_<category>`` for every category in ``domain``, even if absent from the data."""
    value = df[col]
    return df.withColumns(
        {f"{prefix}_{category}": (value == category).cast("int") for category in domain}
    )


def add_calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the date parts of ``ts`` (Monday is weekday 0), day and month names, and cyclical and one-hot encodings."""
    weekday, month = F.weekday(ts), F.month(ts)
    date_parts = {
        "year_no": year(ts),
        "month_no": month,
        "hour_no": hour(ts),
        "weekday_no": weekday,
        "day_name": times.calendar_name(weekday, times.DAY_NAMES, first=0),
        "month_name": times.calendar_name(month, times.MONTH_NAMES),
        "is_weekend": (weekday >= 5).cast("int"),
        "season_no": times.season(ts),
    }
    return (
        df.withColumns(date_parts)
        .transform(cyclical_encode, "month_no", 12, "month")
        .transform(cyclical_encode, "hour_no", 24, "hour")
        .transform(one_hot, "weekday_no", range(7), "dow")
        .transform(one_hot, "season_no", range(1, 5), "season")
    )


def add_scaled_calendar_features(
    df: DataFrame, history: DataFrame | None = None, learn_on: Column | None = None
) -> DataFrame:
    """Add the ``VOLUME_CALENDAR_FEATURES`` columns, with min-max scaling fitted on each series' ``history``.

    Without ``history``, scaling is fitted on the rows of ``df`` matching ``learn_on`` (all rows by default). Future
    hours must be scaled using the history, so that features are consistent between training and inference.
    """
    stats = (
        None
        if history is None
        else minmax_stats(
            add_calendar_features(history), list(_SCALED_COLUMNS.values())
        )
    )
    scaled = minmax_scale(
        add_calendar_features(df), _SCALED_COLUMNS, learn_on, stats, min_range=EPSILON
    )
    return scaled.select(*df.columns, *VOLUME_CALENDAR_FEATURES)


def repair_volumes(bars: DataFrame, backfill: bool = False) -> DataFrame:
    """Return the ``volume`` of each bar, with outliers and missing values interpolated."""
    return repair_outliers(bars, "volume", backfill=backfill).selectExpr(
        *BAR_KEYS, "repaired_volume AS volume"
    )


def build_volume_features(bars: DataFrame) -> DataFrame:
    """Build the volume model's 18 features: the repaired volume and the scaled calendar features."""
    return add_scaled_calendar_features(repair_volumes(bars))


def is_usable() -> Column:
    """Return a predicate for bars usable in training: no null inputs or indicators, which excludes the 33 warm-up bars."""
    return all_not_null([*BAR_INPUTS, *INDICATORS])


def filter_usable_bars(enriched: DataFrame) -> DataFrame:
    """Return the bars that satisfy ``is_usable``."""
    return enriched.filter(is_usable())


def build_close_history(enriched: DataFrame) -> DataFrame:
    """Return the usable bars with their ``close_change`` from the previous bar, even if that bar is not usable."""
    return filter_usable_bars(
        difference(enriched, {"close_change": "close_price"})
    ).dropna(subset=["close_change"])


def add_scale_free_features(history: DataFrame, learn_on: Column) -> DataFrame:
    """Add ``change`` and the ``SCALE_FREE_*`` columns to ``build_close_history`` output, for cross-series models.

    Price features are divided by ``typical_change``, the series' mean absolute close change over rows matching
    ``learn_on``. If those rows are missing or flat, it falls back to the mean over each row's preceding rows. In that
    case the scale and the scaled values are 0 until the price first changes.
    """
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)

    def estimate_scale(magnitude: Column) -> Column:
        train_mean = nullifzero(avg(when(learn_on, magnitude)).over(unbounded_window()))
        return coalesce(train_mean, avg(magnitude).over(preceding_window), lit(0.0))

    scales = {
        "typical_change": estimate_scale(F.abs("close_change")),
        "typical_volume": estimate_scale(F.col("volume")),
    }
    formulas = {
        "change": ("close_change", "typical_change"),
        **SCALE_FREE_INPUTS,
        **SCALE_FREE_INDICATORS,
    }
    ratios = {
        name: expr(f"coalesce(try_divide({value}, {scale}), 0)")
        for name, (value, scale) in formulas.items()
    }
    return history.withColumns(scales).withColumns(ratios)


def seed_next_bar(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Build the initial model inputs for the hour after each series' last bar.

    The open is that bar's close; the other inputs are carried forward from the last row of ``history``.
    """
    next_open = last_observation(bars.select(*BAR_KEYS, "close_price")).select(
        "series_id",
        times.add_hours(F.col("ts"), 1).alias("ts"),
        F.col("close_price").alias("open_price"),
    )
    latest_features = last_observation(
        history.select(*BAR_KEYS, *BAR_INPUTS, *INDICATORS)
    ).drop("ts", "open_price")
    return next_open.join(latest_features, "series_id")
