"""Saved hyperparameter entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TUNED_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def read_tuned_params(spark: SparkSession, path: str) -> DataFrame:
    """Read saved tuning entries (family, params JSON text, saved_at)."""
    return spark.read.schema(TUNED_PARAMS_SCHEMA).parquet(path)
