"""Where a job finds its input tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabcast.sources.forecasts import read_forecast_log
from cabcast.sources.messages import read_messages
from cabcast.sources.params import read_tuned_params
from cabcast.sources.trips import load_trip_records, read_raw_trips

TRIP_RECORDS = "trip_records"
TRIP_MESSAGES = "trip_messages"
FORECAST_LOG = "forecast_log"
TUNED_PARAMS = "tuned_params"


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` when it exists, else ``<data_dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, table_path(data_dir, TRIP_RECORDS))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trip_records(spark, table_path(data_dir, TRIP_RECORDS))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, TRIP_MESSAGES))


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_forecast_log(spark, table_path(data_dir, FORECAST_LOG))


def tuned_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tuned_params(spark, table_path(data_dir, TUNED_PARAMS))
