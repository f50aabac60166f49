"""Prediction logs appended by the streaming forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORECAST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("zone_lon", T.DoubleType()),
        T.StructField("zone_lat", T.DoubleType()),
        T.StructField("trip_count", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def read_forecast_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the appended prediction log with its fixed schema."""
    return spark.read.schema(FORECAST_LOG_SCHEMA).parquet(path)
