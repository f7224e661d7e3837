"""Descriptive summaries of series: catalogues, column profiles, calendar profiles and data quality audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    inline,
    lag,
    max_by,
    min_by,
    month,
    percentile_approx,
    struct,
    weekday,
    when,
    xxhash64,
    year,
)

from barloom.columns import BAR_KEYS, BAR_VALUES, KEYS, PRICES, ColumnNames
from barloom.functions import times
from barloom.functions.numeric import all_not_null
from barloom.functions.parsing import normalize_label
from barloom.functions.windows import unbounded_window
from barloom.operators.cleaning import coerce_numeric, dedupe_keep_first
from barloom.operators.reshape import melt

CALENDAR_PARTS = {
    "year": year,
    "season": times.season,
    "month": month,
    "weekday": weekday,
    "hour": hour,
}
ALL_MONTHS = range(1, 13)
ALL_WEEKDAYS = range(7)


def list_series(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """List the instruments that have bars, with their normalized ``metal``, coverage and latest close."""
    coverage = bars.groupBy("series_id").agg(
        count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        max_by("close_price", "ts").alias("last_close"),
    )
    metals = instruments.select(
        "series_id", normalize_label(F.col("metal")).alias("metal")
    )
    return metals.join(coverage, "series_id", "right")


def list_metals(catalog: DataFrame) -> DataFrame:
    """Aggregate ``list_series`` output by metal, using the instrument with the most bars as the lead series."""
    lead_series = min_by(
        struct("series_id", "last_ts", "last_close"),
        struct(-F.col("n_bars"), "series_id"),
    )
    return (
        catalog.filter("metal IS NOT NULL")
        .groupBy("metal")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_bars").alias("n_bars"),
            lead_series.alias("lead"),
        )
        .select("metal", "n_series", "n_bars", "lead.*")
        .withColumnRenamed("series_id", "lead_series_id")
    )


def profile_table(
    df: DataFrame, cols: ColumnNames, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Compute the row count, time range, non-null count, mean, min and max per series and numeric column."""
    column_stats = [
        expr(
            f"struct('{col}' AS column_name, count(*) AS n_rows, min(`{ts}`) AS first_ts, max(`{ts}`) AS last_ts,"
            f" count(`{col}`) AS n_filled, avg(`{col}`) AS mean_value,"
            f" double(min(`{col}`)) AS min_value, double(max(`{col}`)) AS max_value)"
        )
        for col in cols
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*column_stats).alias("columns"))
        .select(*keys, inline("columns"))
    )


def _bucket_name() -> Column:
    part = F.col("calendar_part")
    bucket_no = F.col("bucket_no")
    return (
        when(part == "season", times.calendar_name(bucket_no, times.SEASON_NAMES))
        .when(part == "month", times.calendar_name(bucket_no, times.MONTH_NAMES))
        .when(
            part == "weekday", times.calendar_name(bucket_no, times.DAY_NAMES, first=0)
        )
        .alias("bucket_name")
    )


def calendar_profile(
    df: DataFrame,
    col: str,
    parts: ColumnNames,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Compute ``n_values`` and ``mean_value`` per series, ``calendar_part`` and observed ``bucket_no``."""
    buckets = {part: CALENDAR_PARTS[part](ts) for part in parts}
    return (
        melt(df, [*keys, col], buckets, "calendar_part", "bucket_no")
        .groupBy(*keys, "calendar_part", "bucket_no")
        .agg(count(col).alias("n_values"), avg(col).alias("mean_value"))
        .select(
            *keys,
            "calendar_part",
            "bucket_no",
            _bucket_name(),
            "n_values",
            "mean_value",
        )
    )


def dense_calendar_profile(
    df: DataFrame,
    col: str,
    domains: Mapping[str, Sequence[int]],
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Compute ``calendar_profile`` for the parts in ``domains``, including listed buckets even when they are empty."""
    domain_entries = ", ".join(
        f"'{part}', array({', '.join(map(str, domain))})"
        for part, domain in domains.items()
    )
    buckets = expr(
        f"explode(array_union(map_keys(seen), map({domain_entries})[calendar_part]))"
    )
    return (
        calendar_profile(df, col, list(domains), keys, ts)
        .groupBy(*keys, "calendar_part")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(bucket_no, struct(n_values, mean_value)))) AS seen"
            )
        )
        .withColumn("bucket_no", buckets)
        .select(
            *keys,
            "calendar_part",
            "bucket_no",
            _bucket_name(),
            expr("coalesce(seen[bucket_no].n_values, 0) AS n_values"),
            expr("seen[bucket_no].mean_value AS mean_value"),
        )
    )


def season_profile(
    df: DataFrame, col: str, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Compute ``n_values`` and ``mean_value`` per series and ``season`` name."""
    profile = calendar_profile(df, col, ["season"], keys, ts)
    return profile.select(
        *keys, F.col("bucket_name").alias("season"), "n_values", "mean_value"
    )


def volume_vs_move(
    df: DataFrame, bins: int = 20, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Compute the mean and mean absolute ``move_pct`` in equal-width bins of each series' rounded ``volume``."""
    series_window = unbounded_window(keys, ts)
    bin_no = expr(
        f"int(least({bins}, 1 + coalesce(floor(try_divide({bins} * (units - low), high - low)), 0)))"
    )
    return (
        df.dropna(subset=["volume", "move_pct"])
        .withColumn("units", expr("double(floor(volume + 0.5D))"))
        .withColumns(
            {
                "low": F.min("units").over(series_window),
                "high": F.max("units").over(series_window),
            }
        )
        .groupBy(*keys, bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n_days"),
            avg("volume").alias("mean_volume"),
            avg("move_pct").alias("mean_move"),
            avg(F.abs("move_pct")).alias("mean_abs_move"),
        )
    )


def approx_daily_profile(ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Profile trade prices per instrument and day, using mergeable sketches for the median and distinct count."""
    return ticks.groupBy("series_id", F.col("ts").cast("date").alias("trade_date")).agg(
        count("*").alias("n_ticks"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("mean_price"),
        percentile_approx("price", 0.5, int(1 / rank_error)).alias("median_price"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("price"))).alias("distinct_prices"),
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report duplicate, revised, late, incomplete and inconsistent bars, and the longest gap, per instrument."""
    # Coercion removes infinities, so infinity is a safe null sentinel when comparing versions.
    null_safe_values = [f"coalesce({col}, double('inf'))" for col in BAR_VALUES]
    is_revised = expr(
        " OR ".join(f"min({value}) < max({value})" for value in null_safe_values)
    )
    versions = coerce_numeric(downloads.select(*BAR_KEYS, "bar_id", *BAR_VALUES))
    deduplicated = dedupe_keep_first(
        versions, "bar_id", n_versions=count("*"), is_revised=is_revised
    )

    newest_first = Window.partitionBy("series_id").orderBy(desc("ts"))
    current_and_later = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    checks = {
        "is_late": F.col("bar_id") > F.min("bar_id").over(current_and_later),
        "is_complete": all_not_null(PRICES),
        "gap_micros": times.micros_between(F.col("ts"), lag("ts").over(newest_first)),
    }
    out_of_range = "high_price < greatest(open_price, close_price) OR low_price > least(open_price, close_price)"
    metrics = (
        deduplicated.withColumns(checks)
        .groupBy("series_id")
        .agg(
            F.sum("n_versions").alias("n_rows"),
            count("*").alias("n_times"),
            count_if("is_revised").alias("n_revised"),
            count_if("is_late").alias("n_late"),
            count_if(~F.col("is_complete")).alias("n_incomplete"),
            count_if(F.col("is_complete") & expr(out_of_range)).alias("n_inconsistent"),
            (F.max("gap_micros") / times.MICROS_PER_HOUR).alias("longest_gap_hours"),
        )
    )
    download_counts = downloads.groupBy("series_id").agg(
        count_distinct("download_id").alias("n_downloads")
    )
    return metrics.join(download_counts, "series_id").select(
        "series_id", "n_rows", "n_downloads", *metrics.columns[2:]
    )
