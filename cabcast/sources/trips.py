"""Raw trip exports: explicit schema and one-time name normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.time import parse_ts

# Raw export column -> (normalised name, type), in normalised column order.
# The distance column is spelled Trip_Distance or Trip_distance depending
# on the export.
RAW_TRIP_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("vendor_name", "vendor_name", T.StringType()),
    ("Trip_Pickup_DateTime", "pickup_datetime", T.StringType()),
    ("Trip_Dropoff_DateTime", "dropoff_datetime", T.StringType()),
    ("Passenger_Count", "passenger_count", T.LongType()),
    ("Trip_Distance", "trip_distance", T.DoubleType()),
    ("Start_Lon", "start_lon", T.DoubleType()),
    ("Start_Lat", "start_lat", T.DoubleType()),
    ("End_Lon", "end_lon", T.DoubleType()),
    ("End_Lat", "end_lat", T.DoubleType()),
    ("Rate_Code", "rate_code", T.DoubleType()),
    ("store_and_forward", "store_and_forward", T.DoubleType()),
    ("Payment_Type", "payment_type", T.StringType()),
    ("Fare_Amt", "fare_amt", T.DoubleType()),
    ("surcharge", "surcharge", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("Tip_Amt", "tip_amt", T.DoubleType()),
    ("Tolls_Amt", "tolls_amt", T.DoubleType()),
    ("Total_Amt", "total_amt", T.DoubleType()),
]

DISTANCE_SPELLINGS = ("Trip_Distance", "Trip_distance")

RAW_TRIP_SCHEMA = T.StructType([T.StructField(raw, typ) for raw, _, typ in RAW_TRIP_COLUMNS])

TRIP_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name.endswith("_datetime") else typ)
        for _, name, typ in RAW_TRIP_COLUMNS
    ]
)


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw trip export (Parquet file, folder or glob) as stored."""
    return spark.read.parquet(path)


def _resolve(raw: DataFrame, name: str) -> str | None:
    exact = {c: c for c in raw.columns}
    if name in exact:
        return name
    if name in DISTANCE_SPELLINGS:
        for alt in DISTANCE_SPELLINGS:
            if alt in exact:
                return alt
    return None


def raw_column(raw: DataFrame, name: str) -> Column:
    """A raw column by its name, in either spelling of the distance; a missing one is an error."""
    actual = _resolve(raw, name)
    if actual is None:
        raise MissingColumnError(f"trip table lacks required columns: {name}")
    return F.col(f"`{actual}`")


def normalize_trips(raw: DataFrame) -> DataFrame:
    """Rename the 18 raw columns to lower case and cast them once.

    Times parse only as ``yyyy-MM-dd HH:mm:ss`` (UTC wall clock); other
    text gives null.  Text keeps case, spaces and accents; NaN stays NaN.
    Either distance spelling is accepted.  A missing column is an error.
    """
    plain = []
    times = []
    missing = []
    for raw_name, name, typ in RAW_TRIP_COLUMNS:
        actual = _resolve(raw, raw_name)
        if actual is None:
            missing.append(raw_name)
            continue
        c = F.col(f"`{actual}`")
        if name.endswith("_datetime"):
            times.append(parse_ts(c.cast("string")).alias(name))
        else:
            plain.append(c.cast(typ).alias(name))
    if missing:
        raise MissingColumnError(f"trip table lacks required columns: {', '.join(missing)}")
    # Times are parsed once per row inside a generator.  As plain projected
    # columns, the optimizer would copy the parse into every filter that
    # reads a time; filters on the other columns still reach the scan.
    parsed = raw.select(*plain, F.inline(F.array(F.struct(*times))))
    return parsed.select(*[name for _, name, _ in RAW_TRIP_COLUMNS])


def raw_period(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw rows whose pickup text can be a time in ``[start, end)``.

    Valid times sort as text in time order, so the scan skips row groups by
    this filter before any time is parsed.  Text that is no time may pass.
    """
    if dict(raw.dtypes).get("Trip_Pickup_DateTime") != "string":
        return raw
    first, last = (t.isoformat(sep=" ", timespec="seconds") for t in (start, end))
    return raw.filter(F.col("Trip_Pickup_DateTime").between(first, last))


def load_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trips and normalise them: the entry point of every trip job."""
    return normalize_trips(read_raw_trips(spark, path))


def require_columns(df: DataFrame, columns, what: str = "table") -> None:
    """Fail early when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required columns: {', '.join(missing)}")


def sql_not_nan(expr: str) -> str:
    """SQL test that a double is not NaN, written on its text form.

    DuckDB folds ``isnan`` to false from Parquet column statistics, which
    leave NaN out, so NaN rows would slip through an ``isnan`` filter.
    """
    return f"NOT ({expr}::VARCHAR ILIKE '%nan%')"


# DuckDB SQL over the raw table ``trip_records`` giving the normalised
# trips; the other trip SQL builds on it as a CTE named ``trips``.
LOADED_TRIPS_SQL = r"""
SELECT
  vendor_name,
  CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
  CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
  Passenger_Count::BIGINT AS passenger_count,
  Trip_Distance::DOUBLE AS trip_distance,
  Start_Lon::DOUBLE AS start_lon, Start_Lat::DOUBLE AS start_lat,
  End_Lon::DOUBLE AS end_lon, End_Lat::DOUBLE AS end_lat,
  Rate_Code::DOUBLE AS rate_code, store_and_forward::DOUBLE AS store_and_forward,
  Payment_Type AS payment_type,
  Fare_Amt::DOUBLE AS fare_amt, surcharge::DOUBLE AS surcharge, mta_tax::DOUBLE AS mta_tax,
  Tip_Amt::DOUBLE AS tip_amt, Tolls_Amt::DOUBLE AS tolls_amt, Total_Amt::DOUBLE AS total_amt
FROM trip_records
"""

WITH_TRIPS = f"WITH trips AS ({LOADED_TRIPS_SQL})"

# Normalised raw trips, in the output column order.
LOADED_COLUMNS_SQL = """
SELECT vendor_name, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       start_lon, start_lat, end_lon, end_lat, rate_code, store_and_forward, payment_type,
       fare_amt, surcharge, mta_tax, tip_amt, tolls_amt, total_amt
FROM trips
"""
LOAD_TRIP_RECORDS_SQL = f"{WITH_TRIPS}{LOADED_COLUMNS_SQL}"
