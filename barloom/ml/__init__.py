"""``pyspark.ml`` stages that wrap the library's preprocessing steps and forecasters.

A ``Pipeline`` of these stages turns raw downloads into a forecast, and its ``PipelineModel`` saves and loads as a unit.
Parameters follow MLlib naming conventions and can be overridden with param maps in ``fit`` and ``transform``.
"""
