"""Estimator wrappers for forecasters. ``fit`` returns a ``ForecastModel``, whose ``transform`` forecasts from bars."""

from abc import abstractmethod
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from barloom.forecasters.autoregression import AutoregressionForecaster
from barloom.forecasters.base import Forecaster, create_forecast
from barloom.forecasters.close import CloseForecaster
from barloom.forecasters.fallback import close_with_fallbacks
from barloom.forecasters.shared_close import SharedCloseForecaster
from barloom.forecasters.volume import HOURLY_LAGS, VolumeForecaster
from barloom.ml.params import Configurable, Setting, Stage
from barloom.models.boosting import BoostingConfig
from barloom.operators.horizons import duration_hours
from barloom.session import truncate_lineage

_HORIZON_PARAMS = ("horizonValue", "horizonUnit")


class _HasHorizon(Configurable):
    horizonValue = Setting(
        24, "how many units to forecast beyond each series' last bar"
    )
    horizonUnit = Setting("h", "'h' for hours or 'd' for days")


class ForecastEstimator(_HasHorizon, Stage, Estimator):
    """Base class for forecast estimators. Subclasses declare ``Setting`` params and build a forecaster from them."""

    @abstractmethod
    def forecaster(self) -> Forecaster:
        """Build a forecaster from the current param values."""

    def _fit(self, dataset: DataFrame) -> "ForecastModel":
        horizon = self.values(*_HORIZON_PARAMS)
        # Validate the horizon before the expensive fit.
        duration_hours(*horizon)
        fitted = self.forecaster().fit(dataset)
        # A DataFrame of models is lazy, so truncate its lineage to avoid refitting on every forecast.
        fitted = truncate_lineage(fitted) if isinstance(fitted, DataFrame) else fitted
        return ForecastModel(self.copy(), fitted, **dict(zip(_HORIZON_PARAMS, horizon)))


class ForecastModel(_HasHorizon, Model, MLReadable, MLWritable):
    """A model holding the ``fitted`` state from its ``parent`` estimator. Only the horizon can change after fitting.

    Per-series models remain a distributed table, both in memory and on disk, and are never collected to the driver.
    """

    def __init__(self, parent: ForecastEstimator, fitted: Any, **kwargs: Any):
        super().__init__(**kwargs)
        self.parent, self.fitted = parent, fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return create_forecast(
            self.parent.forecaster(),
            self.fitted,
            dataset,
            *self.values(*_HORIZON_PARAMS),
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ForecastModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        self._model.parent.write().session(self.sparkSession).save(f"{path}/parent")
        self._model.parent.forecaster().save(self._model.fitted, f"{path}/fitted")


class _ModelReader(MLReader):
    def load(self, path: str) -> ForecastModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        parent = DefaultParamsReader.loadParamsInstance(
            f"{path}/parent", self.sparkSession
        )
        model = ForecastModel(
            parent, parent.forecaster().load(self.sparkSession, f"{path}/fitted")
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


class Autoregression(ForecastEstimator):
    """Per-series linear autoregression on the levels of one column."""

    inputCol = Setting("close_price", "the column to forecast")
    lags = Setting(9, "how many earlier values a prediction uses")

    def forecaster(self) -> Forecaster:
        return AutoregressionForecaster(*self.values("inputCol", "lags"))


class _BoostedTrees(ForecastEstimator):
    lags = Setting(HOURLY_LAGS, "how many earlier bars a prediction uses")
    maxDepth = Setting(BoostingConfig.max_depth, "levels of splits in a tree")
    stepSize = Setting(
        BoostingConfig.learning_rate,
        "the share of each tree's prediction that is added",
    )
    maxIter = Setting(BoostingConfig.max_trees, "the most trees")
    patience = Setting(
        BoostingConfig.patience,
        "stop after so many trees in a row without a gain in validation",
    )

    def _layout(self) -> tuple[int, BoostingConfig]:
        return self.getOrDefault("lags"), BoostingConfig(
            *self.values("maxDepth", "stepSize", "maxIter", "patience")
        )


class VolumeTrees(_BoostedTrees):
    """Per-series boosted trees trained on repaired volume and calendar features."""

    def forecaster(self) -> Forecaster:
        return VolumeForecaster(*self._layout())


class CloseTrees(_BoostedTrees):
    """Four models per series that together forecast complete bars. Requires enriched bars."""

    def forecaster(self) -> Forecaster:
        return CloseForecaster(*self._layout())


class SharedCloseTrees(_BoostedTrees):
    """One boosted close-price model for all series, including those unseen in training. Requires enriched bars."""

    lags = Setting(
        SharedCloseForecaster.lags, "how many earlier bars a prediction uses"
    )

    def forecaster(self) -> Forecaster:
        return SharedCloseForecaster(*self._layout())


class CloseWithFallbacks(_BoostedTrees):
    """Uses ``CloseTrees`` for long series, ``SharedCloseTrees`` for short ones, and the last close for the shortest."""

    sharedLags = Setting(
        SharedCloseForecaster.lags,
        "how many earlier bars a prediction of the shared model uses",
    )

    def forecaster(self) -> Forecaster:
        lags, boosting_config = self._layout()
        shared_forecaster = SharedCloseForecaster(
            self.getOrDefault("sharedLags"), boosting_config
        )
        return close_with_fallbacks(
            CloseForecaster(lags, boosting_config), shared_forecaster
        )
