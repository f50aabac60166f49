"""The written clean-events table that replays and backfills start from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
    ]
)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read clean pickup events, dropping incomplete rows; a missing table is an error.

    ``path`` holds event files, or a table that is replaced as a whole; of that
    the current version is read.
    """
    try:
        version = spark.read.parquet(f"{path}/versions").agg(F.max_by("version", F.struct("at", "version"))).first()[0]
        path = f"{path}/{version}"
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.read.schema(EVENT_SCHEMA).parquet(path).dropna(subset=[f.name for f in EVENT_SCHEMA.fields])


def publish_version(spark: SparkSession, table: str, version: str) -> None:
    """Make the folder ``version`` of a table the one that readers see."""
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{table}/versions")
