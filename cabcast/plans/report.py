"""Exploration report and playback export.

The report profiles raw trips end to end (quality, time patterns,
distributions, payments, geography) and writes every table under one
folder; the raster's pixel colours are the report's image, stored as
rows rather than encoded on one machine.  The export writes final
predictions as one JSON line per window, in window order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.operators import forecasts, geo, profiling, reports
from cabcast.sources.trips import normalize_trips


def report_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """All report tables of a raw trip table, as lazy DataFrames."""
    trips = normalize_trips(raw)
    pixels = geo.raster_counts(trips)
    return {
        "table_overview": profiling.table_overview(raw),
        "null_profile": profiling.null_profile(raw),
        "duplicate_stats": profiling.duplicate_stats(raw),
        "column_profile": profiling.column_profile(raw),
        "trip_quantiles": profiling.trip_quantiles(trips),
        "trips_by_hour": reports.trips_by_hour(trips),
        "trips_by_weekday": reports.trips_by_weekday(trips),
        "trips_by_month": reports.trips_by_month(trips),
        "trips_by_year": reports.trips_by_year(trips),
        "passenger_counts": reports.passenger_counts(trips),
        "payment_counts": reports.payment_counts(trips),
        "tip_pct_by_hour": reports.tip_pct_by_hour(trips),
        "distance_histogram": reports.distance_histogram(trips),
        "duration_histogram": reports.duration_histogram(trips),
        "fare_histogram": reports.fare_histogram(trips),
        "speed_histogram": reports.speed_histogram(trips),
        "pickup_density": geo.point_density(trips, "pickup"),
        "dropoff_density": geo.point_density(trips, "dropoff"),
        "raster_summary": geo.raster_summary(pixels),
        "raster_pixel_colors": geo.raster_pixel_colors(pixels),
    }


def explore_trips_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write every report table under ``out_dir`` and return an index of them.

    Each section reads the few columns it needs; keeping the whole raw table
    for all of them would fill the executors' disks.
    """
    index = []
    for name, table in report_tables(raw).items():
        path = f"{out_dir}/{name}"
        table.write.mode("errorifexists").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, row_count long, path string")


FRAME_SCHEMA = T.StructType([
    T.StructField("window", T.StringType()),
    T.StructField("points", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
        T.StructField("real", T.DoubleType()), T.StructField("pred", T.DoubleType()),
    ]))),
    T.StructField("mae", T.DoubleType()),
])


def export_forecast_frames(spark: SparkSession, log: DataFrame, out_path: str) -> DataFrame:
    """Write per-window frames with their MAE as JSON lines, windows ascending.

    The global sort range-partitions windows, so part files are contiguous
    and ordered by name; no single task has to hold the whole export.
    """
    frames = forecasts.window_frames(forecasts.latest_forecasts(log), with_mae=True)
    frames.orderBy("window").write.mode("errorifexists").json(out_path)
    return spark.read.schema(FRAME_SCHEMA).json(out_path)


def frames_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with each line's file and position, for order checks."""
    return spark.read.schema(FRAME_SCHEMA).json(path).withColumn("file", F.input_file_name())
