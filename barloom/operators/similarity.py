"""Similarity metrics for two price series: one instrument in two currencies, or an instrument and its proxy market."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, stddev, try_divide, when

from barloom.columns import KEYS, ColumnNames
from barloom.functions.numeric import EPSILON, correlation, is_non_constant
from barloom.functions.windows import ordered_window
from barloom.operators.changes import difference


def currency_similarity(
    wide_df: DataFrame,
    currencies: ColumnNames,
    min_dates: int = 3,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Correlate price levels and changes for each pair of currency columns, on dates where both have a price.

    The input has one column per currency, so no self-join is needed.
    """
    pairs_sql = ", ".join(
        f"struct('{a}' AS currency_a, '{b}' AS currency_b, `{a}` AS price_a, `{b}` AS price_b)"
        for a, b in combinations(sorted(currencies), 2)
    )
    pair_keys = [*keys, "currency_a", "currency_b"]
    # Repartition before exploding into pairs so that each price is shuffled only once.
    pairs_df = wide_df.repartition(*keys).select(
        *keys, ts, expr(f"inline(array({pairs_sql}))")
    )
    non_null_df = pairs_df.dropna(subset=["price_a", "price_b"])
    return (
        difference(
            non_null_df, {"change_a": "price_a", "change_b": "price_b"}, pair_keys, ts
        )
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("n_dates"),
            correlation("price_a", "price_b", EPSILON).alias("level_corr"),
            correlation("change_a", "change_b", EPSILON).alias("change_corr"),
        )
        .filter(F.col("n_dates") >= min_dates)
    )


def _join_proxy_returns(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute simple returns of each instrument and its proxy between timestamps where both have a positive close."""
    closes_df = bars.filter("close_price > 0").select("series_id", "ts", "close_price")
    # Nearly all instruments share a few proxies; including the timestamp in the join key avoids skew.
    joined_df = closes_df.join(
        instruments.select("series_id", "proxy_id"), "series_id"
    ).join(closes_df.toDF("proxy_id", "ts", "proxy_close"), ["proxy_id", "ts"])
    return_cols = {"move": "close_price", "proxy_move": "proxy_close"}
    return joined_df.select(
        "series_id",
        "proxy_id",
        *(
            (F.col(col) / lag(col).over(ordered_window()) - 1).alias(name)
            for name, col in return_cols.items()
        ),
    ).filter("move IS NOT NULL")


def proxy_similarity(
    bars: DataFrame, instruments: DataFrame, min_returns: int = 2
) -> DataFrame:
    """Compare instrument and proxy returns by correlation, standard deviation ratio and Kolmogorov-Smirnov distance."""
    stack_samples_sql = "inline(array(struct(move AS value, 1 AS side), struct(proxy_move AS value, -1 AS side)))"
    pooled_df = _join_proxy_returns(bars, instruments).selectExpr(
        "*", stack_samples_sql
    )
    # Over the pooled, sorted returns, the running sum of side is the unnormalized difference of the empirical CDFs.
    cumulative_window = (
        Window.partitionBy("series_id")
        .orderBy("value")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    deduplicated_returns = {
        col: expr(f"IF(side = 1, {col}, NULL)") for col in ("move", "proxy_move")
    }
    return (
        pooled_df.withColumns(
            {"excess": F.sum("side").over(cumulative_window), **deduplicated_returns}
        )
        .groupBy("series_id", "proxy_id")
        .agg(
            count("move").alias("n_moves"),
            correlation("move", "proxy_move").alias("move_corr"),
            when(
                is_non_constant("proxy_move"),
                try_divide(stddev("move"), stddev("proxy_move")),
            ).alias("sd_ratio"),
            expr("max(abs(excess)) / count(move) AS ks_distance"),
        )
        .filter(F.col("n_moves") >= min_returns)
    )
