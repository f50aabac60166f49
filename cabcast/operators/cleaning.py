"""Row filters and samples over normalised trips."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.geo import CLEANING_BOX, EXPLORATION_BOX, in_box
from cabcast.functions.time import duration_seconds, parse_ts
from cabcast.functions.util import col, is_number
from cabcast.operators.profiling import distinct_rows
from cabcast.sources.trips import LOADED_COLUMNS_SQL, LOADED_TRIPS_SQL, WITH_TRIPS, normalize_trips, raw_column, sql_not_nan

# The replay week streamed to the forecaster: [start, end).
REPLAY_START = dt.datetime(2009, 1, 27)
REPLAY_END = dt.datetime(2009, 2, 1)

EVENT_COLUMNS = ("pickup_datetime", "start_lon", "start_lat")

POINT_COLUMNS = {
    "pickup": ("start_lon", "start_lat"),
    "dropoff": ("end_lon", "end_lat"),
}


def is_plausible(min_miles: float = 0.1, max_minutes: float = 180, box=CLEANING_BOX) -> Column:
    """Whether a trip can be true: both times present, distance above ``min_miles``
    (NaN passes, since NaN sorts above every number; null fails), dropoff after
    pickup, whole-second duration at most ``max_minutes`` and pickup inside the
    closed ``box``.
    """
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("trip_distance") > F.lit(float(min_miles)))
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & (seconds <= F.lit(float(max_minutes) * 60.0))
        & in_box("start_lon", "start_lat", box)
    )


def clean_trips(trips: DataFrame, min_miles: float = 0.1, max_minutes: float = 180,
                box=CLEANING_BOX) -> DataFrame:
    """Keep plausible trips (``is_plausible``) and project them to pickup events.  Repeated rows stay repeated."""
    return trips.filter(is_plausible(min_miles, max_minutes, box)).select(*EVENT_COLUMNS)


def rejected_trips(raw: DataFrame, min_miles: float = 0.1, max_minutes: float = 180, box=CLEANING_BOX) -> DataFrame:
    """Raw trips that ``clean_trips`` does not keep, unchanged, with all the ``reasons``.

    In this order: ``pickup_time`` and ``dropoff_time`` (unreadable), ``distance``
    (missing or too short), ``duration`` (not positive or too long; needs both
    times) and ``location`` (pickup missing or outside ``box``).  Together with the
    kept trips these are all rows, repeated ones included.
    """
    times = [parse_ts(raw_column(raw, f"Trip_{end}_DateTime").cast("string")).alias(f"__{end}") for end in ("Pickup", "Dropoff")]
    # Times are parsed once a row, inside a generator; plain columns would be parsed again for every reason.
    timed = raw.select("*", F.inline(F.array(F.struct(*times))))
    miles = raw_column(raw, "Trip_Distance")
    seconds = duration_seconds("__Pickup", "__Dropoff")
    faults = {
        "pickup_time": F.col("__Pickup").isNull(),
        "dropoff_time": F.col("__Dropoff").isNull(),
        "distance": miles.isNull() | (miles <= F.lit(float(min_miles))),
        "duration": (seconds <= 0) | (seconds > F.lit(float(max_minutes) * 60.0)),
        "location": ~in_box(raw_column(raw, "Start_Lon"), raw_column(raw, "Start_Lat"), box),
    }
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return timed.withColumn("reasons", reasons).where(F.size("reasons") > 0).drop("__Pickup", "__Dropoff")


# One label for each way to pay; every other text is "Other".
PAYMENT_LABELS = {"cash": "Cash", "credit": "Credit", "nocharge": "No Charge", "dispute": "Dispute"}


def payment_label(label) -> Column:
    """Unified payment label, whatever case, accents and white space it was typed with; null stays null."""
    text = F.collate(F.regexp_replace(col(label), r"(?U)\s+", ""), "UNICODE_CI_AI")
    known = F.coalesce(*[F.when(text == F.lit(typed), F.lit(name)) for typed, name in PAYMENT_LABELS.items()], F.lit("Other"))
    return F.when(col(label).isNotNull(), known)


def curated_trips(raw: DataFrame) -> DataFrame:
    """One typed row per distinct raw trip, with unified payment labels.

    Copies are judged on the raw values; nothing else is dropped.
    """
    return normalize_trips(distinct_rows(raw)).withColumn("payment_type", payment_label("payment_type"))


def write_by_month(trips: DataFrame, path: str) -> None:
    """Write trips divided by pickup year and month; those without a pickup time share a part of their own.

    Months are rebalanced before writing, so a busy one is spread over several
    files and a quiet one is not split.
    """
    dated = trips.withColumns({"pickup_year": F.year("pickup_datetime"), "pickup_month": F.month("pickup_datetime")})
    dated.hint("rebalance", "pickup_year", "pickup_month").write.partitionBy("pickup_year", "pickup_month").parquet(path)


def time_slice(df: DataFrame, column: str = "pickup_datetime", start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Rows with ``start <= column < end``; null times are dropped."""
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def trips_in_period(trips: DataFrame, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Trips whose pickup time falls in the half-open period ``[start, end)``."""
    return time_slice(trips, "pickup_datetime", start, end)


def trips_in_box(trips: DataFrame, points: str = "pickup", box=CLEANING_BOX) -> DataFrame:
    """Trips whose pickup, dropoff or both points lie inside the closed box."""
    if points == "both":
        keep = in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box)
    elif points in POINT_COLUMNS:
        keep = in_box(*POINT_COLUMNS[points], box)
    else:
        raise ValueError(f"points must be pickup, dropoff or both, not {points!r}")
    return trips.filter(keep)


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.dropna(subset=list(columns))


def row_draw(df: DataFrame, seed: int) -> Column:
    """A random number from 0 to 1 for each row of ``df``, copies included.

    Rows read from files draw by their file's name and their place in it, so
    the number does not depend on how the scan is split.  Other rows draw by
    partition.
    """
    try:
        place = df.select("_metadata.file_name", "_metadata.row_index").columns
    except AnalysisException:
        return F.rand(seed)
    drawn = F.xxhash64(F.lit(seed), *[F.col(f"_metadata.{c}") for c in place])
    return F.shiftrightunsigned(drawn, 11) / F.lit(2.0**53)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row, copies included, kept
    independently with probability ``fraction``; repeatable for a fixed seed
    and the same files."""
    return df.filter(row_draw(df, seed) < F.lit(float(fraction)))


MAP_SAMPLE_CAPS = {"pickup": 50000, "dropoff": 50000, "pair": 10000}


def map_points_sample(trips: DataFrame, points: str = "pickup", fraction: float = 0.01,
                      cap: int | None = None, seed: int = 42, box=EXPLORATION_BOX) -> DataFrame:
    """Sample complete points inside the exploration box for map layers.

    The cap is part of the feature: a map layer shows at most ``cap`` points.
    Where the sample would exceed it, the fraction is lowered to what the cap
    allows, so the points still come from the whole table.
    """
    if points == "pair":
        cols = ("start_lon", "start_lat", "end_lon", "end_lat")
        keep = in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box)
    elif points in POINT_COLUMNS:
        cols = POINT_COLUMNS[points]
        keep = in_box(*cols, box)
    else:
        raise ValueError(f"points must be pickup, dropoff or pair, not {points!r}")
    for c in cols:
        keep = keep & is_number(c)
    cap = MAP_SAMPLE_CAPS[points] if cap is None else cap
    eligible = trips.filter(keep)
    # A little above the cap, so that chance does not leave the layer short; the rest is trimmed by draw.
    enough = cap + 6 * math.sqrt(cap)
    allowed = eligible.agg((F.lit(enough) / F.greatest(F.count("*"), F.lit(1))).alias("share")).scalar()
    sampled = eligible.withColumn("draw", row_draw(eligible, seed)).filter(
        F.col("draw") < F.least(F.lit(float(fraction)), allowed)
    )
    ends = [F.col(c) for c in cols[2:]] or [F.lit(None).cast("double")] * 2
    shown = zip([F.col(c) for c in cols[:2]] + ends, ("lon", "lat", "end_lon", "end_lat"), strict=True)
    return sampled.orderBy("draw").limit(cap).select(*[c.alias(name) for c, name in shown])


# DuckDB SQL over ``trip_records`` for the filters above.
CLEAN_EVENTS_SQL = """
SELECT pickup_datetime, start_lon, start_lat FROM trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance > 0.1::DOUBLE
  AND dropoff_datetime > pickup_datetime
  AND epoch(dropoff_datetime) - epoch(pickup_datetime) <= 10800
  AND start_lon BETWEEN -74.3::DOUBLE AND -73.7::DOUBLE
  AND start_lat BETWEEN 40.5::DOUBLE AND 40.9::DOUBLE
"""

# Raw rows with every reason against them; DuckDB, too, sorts NaN above all numbers.
REJECTED_TRIPS_SQL = r"""
SELECT * FROM (
  SELECT * EXCLUDE (p, d), list_filter([
      CASE WHEN p IS NULL THEN 'pickup_time' END, CASE WHEN d IS NULL THEN 'dropoff_time' END,
      CASE WHEN Trip_Distance IS NULL OR Trip_Distance <= 0.1::DOUBLE THEN 'distance' END,
      CASE WHEN epoch(d) - epoch(p) NOT BETWEEN 1 AND 10800 THEN 'duration' END,
      CASE WHEN coalesce(Start_Lon BETWEEN -74.3::DOUBLE AND -73.7::DOUBLE AND Start_Lat BETWEEN 40.5::DOUBLE AND 40.9::DOUBLE, false)
           THEN NULL ELSE 'location' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *,
      CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') END AS p,
      CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') END AS d
    FROM trip_records))
WHERE len(reasons) > 0
"""

# DuckDB's \s covers ASCII only, so the other white space is listed.
CURATED_TRIPS_SQL = rf"""
WITH trip_records AS (SELECT DISTINCT * FROM trip_records), trips AS ({LOADED_TRIPS_SQL})
SELECT * REPLACE (CASE WHEN payment_type IS NOT NULL THEN
  CASE lower(strip_accents(regexp_replace(payment_type,
         '[\s\x0b\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+', '', 'g')))
    WHEN 'cash' THEN 'Cash' WHEN 'credit' THEN 'Credit' WHEN 'nocharge' THEN 'No Charge' WHEN 'dispute' THEN 'Dispute' ELSE 'Other' END
  END AS payment_type)
FROM ({LOADED_COLUMNS_SQL})
"""

CLEAN_TRIPS_SQL = f"{WITH_TRIPS}\n{CLEAN_EVENTS_SQL}"

TRIPS_IN_PERIOD_SQL = f"""{WITH_TRIPS}
SELECT * FROM trips
WHERE pickup_datetime >= TIMESTAMP '2009-01-27 00:00:00' AND pickup_datetime < TIMESTAMP '2009-02-01 00:00:00'
"""

TRIPS_IN_BOX_SQL = f"""{WITH_TRIPS}
SELECT * FROM trips
WHERE start_lon BETWEEN -74.3::DOUBLE AND -73.7::DOUBLE AND start_lat BETWEEN 40.5::DOUBLE AND 40.9::DOUBLE
  AND {sql_not_nan('start_lon')} AND {sql_not_nan('start_lat')}
"""
