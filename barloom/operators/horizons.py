"""Forecast horizons: hourly timestamps after each series' last bar, for a fixed duration or a table of requests.

A horizon has the columns ``series_id``, ``step_no`` and ``ts``. Durations include both endpoints, so 24 hours yields
steps 1 to 25. Weekends are not skipped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from barloom.columns import BAR_KEYS
from barloom.functions.parsing import normalize_label
from barloom.functions.times import add_hours
from barloom.operators.grouped import spread
from barloom.operators.reshape import salted_join

# Hours per supported unit. "m" is rejected because it could mean minutes or months.
UNIT_HOURS = {"h": 1, "d": 24}
# Cap the horizon at 730 days, the length of the downloaded history.
MAX_HOURS = 730 * 24

_SALT_BUCKETS = 64


def duration_hours(value: int, unit: str) -> int:
    """Convert a duration to hours. Raise ValueError if the unit is unsupported or the duration is out of range."""
    hours_per_unit = UNIT_HOURS.get(unit.strip(" ").lower())
    if hours_per_unit is None:
        raise ValueError(f"The unit must be 'h' (hours) or 'd' (days), not {unit!r}")
    if not 0 <= value * hours_per_unit <= MAX_HOURS:
        raise ValueError(
            f"The duration must be 0 to {MAX_HOURS} hours, not {value * hours_per_unit}"
        )
    return value * hours_per_unit


def _get_last_timestamps(bars: DataFrame) -> DataFrame:
    return bars.groupBy("series_id").agg(F.max("ts").alias("last_ts"))


def _explode_steps(df: DataFrame, hours: Column) -> DataFrame:
    exploded = df.withColumn(
        "step_no", explode(sequence(lit(1), hours.cast("int") + 1))
    )
    return exploded.withColumn("ts", add_hours(F.col("last_ts"), F.col("step_no")))


def forecast_horizon(bars: DataFrame, value: int = 24, unit: str = "h") -> DataFrame:
    """Build a horizon of the same duration for every series."""
    return _explode_steps(
        _get_last_timestamps(bars), lit(duration_hours(value, unit))
    ).select("series_id", "step_no", "ts")


def validate_requests(
    requests: DataFrame, bars: DataFrame, modelled_series: DataFrame | None = None
) -> DataFrame:
    """Deduplicate requests and add ``hours``, the series' ``last_ts`` and a ``refusal`` reason (null if valid).

    If ``modelled_series`` is given, also reject requests for series that are missing from it or whose
    ``has_history`` is false.
    """
    if modelled_series is None:
        series_info = _get_last_timestamps(bars).withColumn("has_history", lit(True))
    else:
        series_info = _get_last_timestamps(bars).join(
            modelled_series.select("series_id", "has_history"), "series_id", "left"
        )
    unit_entries = ", ".join(f"'{unit}', {hours}" for unit, hours in UNIT_HOURS.items())
    refusal_sql = f"""
        CASE WHEN unit_hours IS NULL THEN 'unknown_unit'
             WHEN hours IS NULL OR hours NOT BETWEEN 0 AND {MAX_HOURS} THEN 'bad_duration'
             WHEN last_ts IS NULL THEN 'unknown_series'
             WHEN has_history IS NULL THEN 'no_model'
             WHEN NOT has_history THEN 'short_history' END"""
    return (
        salted_join(
            requests.distinct(),
            series_info,
            ["series_id"],
            salt_by="request_id",
            how="left",
        )
        .withColumn(
            "unit_hours",
            expr(f"map({unit_entries})")[normalize_label(F.col("horizon_unit"))],
        )
        .withColumn("hours", expr("bigint(horizon_value) * unit_hours"))
        .withColumn("refusal", expr(refusal_sql))
        .drop("unit_hours", "has_history")
    )


def build_request_horizons(validated: DataFrame) -> DataFrame:
    """Build the horizon for each valid request, identified by ``request_id``."""
    # A request can explode into thousands of rows, so repartition by request first to avoid skew by series.
    valid_requests = validated.filter("refusal IS NULL").repartition("request_id")
    return _explode_steps(valid_requests, F.col("hours")).select(
        "request_id", "step_no", "series_id", "ts"
    )


def build_longest_horizons(validated: DataFrame) -> DataFrame:
    """Build one horizon per series covering all its valid requests, so each series is forecast only once."""
    longest = (
        validated.filter("refusal IS NULL")
        .groupBy("series_id", "last_ts")
        .agg(F.max("hours").alias("hours"))
    )
    return _explode_steps(longest, F.col("hours")).select("series_id", "step_no", "ts")


def join_request_forecasts(validated: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each valid request to its series' ``forecasts``, truncated to the requested number of steps.

    Each forecast is joined as a single array of at most ``MAX_HOURS + 1`` steps and exploded afterwards, so the much
    larger output is never shuffled. The join key is salted to distribute hot series across tasks. An array is
    replicated only to salt buckets with requests for that series, sliced to the longest request in each bucket.
    """
    step = struct("step_no", *forecasts.drop("series_id", "step_no").columns)
    forecast_arrays = forecasts.groupBy("series_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    join_keys = ["series_id", "salt"]
    salted_requests = validated.filter("refusal IS NULL").withColumn(
        "salt", pmod(F.hash("request_id"), lit(_SALT_BUCKETS))
    )
    bucket_forecasts = (
        salted_requests.groupBy(*join_keys)
        .agg(F.max("hours").alias("hours"))
        .join(forecast_arrays, "series_id")
    )
    sliced_forecasts = bucket_forecasts.selectExpr(
        *join_keys, "slice(steps, 1, int(hours) + 1) AS steps"
    )
    joined = spread(salted_requests, join_keys).join(sliced_forecasts, join_keys)
    return joined.selectExpr(
        "request_id", "series_id", "inline(slice(steps, 1, int(hours) + 1))"
    )


def align_forecasts(
    horizon: DataFrame, forecasts: DataFrame, targets: Mapping[str, str]
) -> DataFrame:
    """Pivot forecasts by target and left-join them to a horizon. ``targets`` maps each target to its output column."""
    columns = [
        F.max(when(F.col("target") == name, F.col("forecast"))).alias(col)
        for name, col in targets.items()
    ]
    return horizon.join(
        forecasts.groupBy(*BAR_KEYS).agg(*columns), list(BAR_KEYS), "left"
    )
