"""Preprocessing of the monthly panel, in which each instrument is priced in several currencies."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.exploration import load_panel_export
from barloom.operators import similarity
from barloom.operators.changes import moving_average
from barloom.operators.grids import MONTH_ENDS, resample_to_grid
from barloom.operators.scaling import standardize
from barloom.plans import inputs
from barloom.plans.inputs import MONTHLY
from barloom.session import new_work_folder
from barloom.sources.exports import CURRENCIES, parse_monthly_prices
from barloom.sources.tables import read_table


def load_currency_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide, locale-formatted monthly export as one typed series per instrument and currency."""
    return load_panel_export(
        read_table(spark, data_dir, "monthly_prices"), new_work_folder(spark, "panel")
    )


def month_end_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar month ends, with the price on that exact date and the month's latest price."""
    grid = resample_to_grid(
        inputs.load_panel(spark, data_dir), ["price"], MONTH_ENDS, snap=True, **MONTHLY
    )
    return grid.withColumnRenamed("price_date", "month_end").drop("is_gap")


def standardize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices to z-scores so they can be compared across currencies."""
    return standardize(
        inputs.load_panel(spark, data_dir), {"z_score": "price"}, **MONTHLY
    )


def volatility_normalized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide monthly changes by their year's standard deviation to weight low- and high-volatility years equally."""
    return (
        inputs.load_panel_changes(spark, data_dir)
        .filter("price_change IS NOT NULL")
        .drop("price")
    )


def panel_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trend of each series with an 11-row moving average."""
    return moving_average(inputs.load_panel(spark, data_dir), "price", **MONTHLY)


def currency_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity of each instrument's prices and price changes between pairs of currencies."""
    wide_prices = parse_monthly_prices(read_table(spark, data_dir, "monthly_prices"))
    return similarity.currency_similarity(wide_prices, CURRENCIES, ts="price_date")
