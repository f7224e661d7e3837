"""Summary statistics for price charts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, when

from barloom.columns import BAR_KEYS, alias_columns
from barloom.functions.numeric import percent_change
from barloom.functions.times import add_hours
from barloom.functions.windows import expanding_window, unbounded_window
from barloom.operators.reshape import melt

# Lookback of each chart period, in days; None means the full history.
CHART_PERIODS = {"day": 1, "week": 7, "month": 30, "year": 365, "all": None}


def chart_summary(
    bars: DataFrame, periods: Mapping[str, int | None] = CHART_PERIODS
) -> DataFrame:
    """Return the first and last close, price range and percent change per series and ``chart_period``.

    An n-day period ends at the series' last bar and starts strictly after n days before it. ``max_drawdown`` is the
    largest peak-to-trough decline in the close, in price units. All periods share one time-ordered pass per series.
    """
    running_peaks = {}
    for name, days in periods.items():
        in_period = (
            lit(True)
            if days is None
            else col("ts") > add_hours(col("last_ts"), -24 * days)
        )
        running_peaks[f"_peak_{name}"] = F.max(
            when(in_period, col("close_price"))
        ).over(expanding_window())
    with_peaks = bars.withColumn(
        "last_ts", F.max("ts").over(unbounded_window())
    ).withColumns(running_peaks)
    id_cols = [*BAR_KEYS, "close_price", "high_price", "low_price"]
    period_bars = melt(
        with_peaks, id_cols, dict(zip(periods, running_peaks)), "chart_period", "peak"
    ).filter("peak IS NOT NULL")
    first_close = min_by("close_price", "ts")
    last_close = max_by("close_price", "ts")
    metrics = {
        "n_bars": count("*"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "first_close": first_close,
        "last_close": last_close,
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "move_pct": percent_change(last_close, first_close),
        "max_drawdown": F.max(col("peak") - col("close_price")),
    }
    return period_bars.groupBy("series_id", "chart_period").agg(*alias_columns(metrics))
