"""Stateless transformers that preprocess bars."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from barloom.ml.params import Setting, Stage
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import add_indicators
from barloom.operators.running_averages import STANDARD_WINDOWS, IndicatorWindows
from barloom.session import new_work_folder
from barloom.sources.folders import write_table


class BarCleaner(Stage, Transformer):
    """Deduplicates overlapping downloads to one complete bar per series and timestamp, using ``clean_bars``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_bars(dataset).drop("bar_id")


class IndicatorAdder(Stage, Transformer):
    """Adds the six technical indicators to cleaned bars. The close-price models require the default windows."""

    emaWindow = Setting(STANDARD_WINDOWS.ema, "rows of the exponential moving average")
    rsiWindow = Setting(STANDARD_WINDOWS.rsi, "rows of the relative strength index")
    atrWindow = Setting(STANDARD_WINDOWS.atr, "rows of the average true range")
    fastWindow = Setting(STANDARD_WINDOWS.fast, "rows of MACD's fast average")
    slowWindow = Setting(STANDARD_WINDOWS.slow, "rows of MACD's slow average")
    signalWindow = Setting(STANDARD_WINDOWS.signal, "rows of MACD's signal line")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        windows = self.values(
            "emaWindow",
            "rsiWindow",
            "atrWindow",
            "fastWindow",
            "slowWindow",
            "signalWindow",
        )
        return add_indicators(dataset, IndicatorWindows(*windows))


class Materializer(Stage, Transformer):
    """Writes its input to the shared work folder. Place it before forecasters, which scan their input several times."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return write_table(dataset, new_work_folder(dataset.sparkSession, "stage"))
