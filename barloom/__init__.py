"""Price time-series analysis and forecasting on Spark, for any number of instruments at once."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
