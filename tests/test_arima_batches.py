"""Tests for the number of series per batch in ARIMA coefficient estimation."""

from pyspark.sql.functions import lit, sequence

from barloom.models import arima


def test_two_year_hourly_series_are_estimated_in_batches(spark):
    hours = sequence(lit(0).cast("long"), lit(11_999))
    columns = {"positions": hours, "values": hours.cast("array<double>")}
    bounds = {"known_from": lit(0), "known_until": lit(12_000)}
    packed = spark.range(5, numPartitions=1).withColumns(columns | bounds)
    batch_sizes = arima._map_packed_rows(
        packed, ["id"], "n int", lambda _, samples: [{"n": len(samples)}] * len(samples)
    )
    assert [row.n for row in batch_sizes.collect()] == [4, 4, 4, 4, 1]
