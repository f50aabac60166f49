"""Zone demand, exact lags and the model feature table.

Demand is the number of clean pickups per 0.01-degree zone and
15-minute window.  Grouping runs on integer cell indices and epoch
seconds, with map-side partial aggregation, so a hot zone is spread over
its windows and pre-aggregated before the shuffle.  Lags are found with
one more shuffle: each count is sent to the windows that need it as a
lag, then regrouped, which needs no sort and no self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.geo import GRID_SIZE, grid_cell, zone_corner
from cabcast.functions.time import WINDOW_MINUTES, calendar_columns, window_seconds
from cabcast.sources.trips import require_columns

# Model features, in the order the assembler stacks them.
FEATURE_COLS = [
    "zone_lon", "zone_lat", "hour", "dayofweek",
    "is_weekend", "is_rush_hour", "is_late_night", "lag_1", "lag_2",
]
LABEL_COL = "label"
MODEL_FRAME_COLS = FEATURE_COLS + ["trip_count", "window_start"]

# Chronological hold-out: train before VALIDATION_FROM, validate until
# TEST_FROM, test from then on.
VALIDATION_FROM = dt.datetime(2009, 1, 22)
TEST_FROM = dt.datetime(2009, 1, 27)
SPLITS = ("train", "validation", "test")

DEMAND_COLS = [
    "window_start", "window_end", "zone_lon", "zone_lat", "trip_count",
    "hour", "dayofweek", "is_weekend", "is_rush_hour", "is_late_night",
]


def zone_window_counts(events: DataFrame, grid: float = GRID_SIZE,
                       window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Lean demand: ``cell_x, cell_y, wsec`` (epoch seconds) and ``trip_count``."""
    return (
        events.select(
            grid_cell("start_lon", grid).alias("cell_x"),
            grid_cell("start_lat", grid).alias("cell_y"),
            window_seconds("pickup_datetime", window_minutes).alias("wsec"),
        )
        .groupBy("cell_x", "cell_y", "wsec")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def decorate_demand(counts: DataFrame, grid: float = GRID_SIZE,
                    window_minutes: int = WINDOW_MINUTES, extra=()) -> DataFrame:
    """Turn lean counts into zone corners, window bounds and calendar features."""
    ws = F.timestamp_seconds(F.col("wsec"))
    return counts.select(
        ws.alias("window_start"),
        F.timestamp_seconds(F.col("wsec") + F.lit(window_minutes * 60)).alias("window_end"),
        zone_corner("cell_x", grid).alias("zone_lon"),
        zone_corner("cell_y", grid).alias("zone_lat"),
        F.col("trip_count"),
        *calendar_columns(ws),
        *[F.col(c) for c in extra],
    )


def zone_demand(events: DataFrame, grid: float = GRID_SIZE, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Clean pickups per zone and tumbling window, with calendar features.

    One row per zone and window with at least one trip; empty windows
    have no row.
    """
    return decorate_demand(zone_window_counts(events, grid, window_minutes), grid, window_minutes)


def lean_lags(counts: DataFrame, steps=(1, 2), window_minutes: int = WINDOW_MINUTES,
              keys=("cell_x", "cell_y")) -> DataFrame:
    """Exact lags on lean counts (``keys``, ``wsec``, ``trip_count``).

    ``lag_k`` is the count of the same zone in the window starting exactly
    ``k`` windows earlier, or null when that window has no row.  Each count
    is emitted once for its own window and once for every window that uses
    it as a lag; one aggregation then lines them up.  Keys are unique, so
    no group holds more than ``1 + len(steps)`` rows whatever the skew.
    """
    width = window_minutes * 60
    offsets = [0, *steps]
    shifted = counts.select(
        *[F.col(k) for k in keys],
        F.col("trip_count"),
        F.explode(
            F.array(*[
                F.struct((F.col("wsec") + F.lit(k * width)).alias("target"), F.lit(k).alias("k"))
                for k in offsets
            ])
        ).alias("s"),
    )
    aggs = [F.max(F.when(F.col("s.k") == 0, F.col("trip_count"))).alias("trip_count")]
    aggs += [
        F.max(F.when(F.col("s.k") == k, F.col("trip_count"))).cast("double").alias(f"lag_{k}")
        for k in steps
    ]
    return (
        shifted.groupBy(*[F.col(k) for k in keys], F.col("s.target").alias("wsec"))
        .agg(*aggs)
        .filter(F.col("trip_count").isNotNull())
    )


def exact_lags(demand: DataFrame, steps=(1, 2), window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Attach to each zone-window count the same zone's counts ``k`` windows earlier.

    Works on decorated demand rows (``zone_demand`` output); the previous
    row of a zone is never used across an empty window and nothing is
    zero-filled.
    """
    lean = demand.select(
        "zone_lon", "zone_lat",
        F.unix_timestamp("window_start").alias("wsec"),
        "trip_count",
    )
    lagged = lean_lags(lean, steps, window_minutes, keys=("zone_lon", "zone_lat"))
    ws = F.timestamp_seconds(F.col("wsec"))
    return lagged.select(
        ws.alias("window_start"),
        F.timestamp_seconds(F.col("wsec") + F.lit(window_minutes * 60)).alias("window_end"),
        "zone_lon", "zone_lat", "trip_count",
        *calendar_columns(ws),
        *[f"lag_{k}" for k in steps],
    )


def demand_lags(events: DataFrame, steps=(1, 2), grid: float = GRID_SIZE,
                window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Zone demand with exact lags straight from pickup events (two shuffles)."""
    lagged = lean_lags(zone_window_counts(events, grid, window_minutes), steps, window_minutes)
    return decorate_demand(lagged, grid, window_minutes, extra=[f"lag_{k}" for k in steps])


def next_windows(lagged: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Feature rows of the window after each counted one, whether or not that window has trips.

    A row's own count and first lag are the two lags of the next window, so no
    row needs another and nothing is shuffled.
    """
    following = F.col("window_start") + F.make_interval(mins=F.lit(window_minutes))
    known = lagged.where(F.col("lag_1").isNotNull()).select(
        following.alias("window_start"), "zone_lon", "zone_lat", F.col("trip_count").cast("double").alias("lag_1"), F.col("lag_1").alias("lag_2")
    )
    ends = (F.col("window_start") + F.make_interval(mins=F.lit(window_minutes))).alias("window_end")
    return known.select("window_start", ends, "zone_lon", "zone_lat", *calendar_columns("window_start"), "lag_1", "lag_2")


def fleet_balance(trips: DataFrame, grid: float = GRID_SIZE, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Where cabs pile up or run short: dropoffs less pickups per zone and window, and their sum since midnight.

    Each trip counts at both of its ends in one pass.  The running sum looks at
    one zone's windows of one day at a time, a hundred rows at most.
    """
    def end(lon: str, lat: str, at: str, pickups: int) -> Column:
        cell = grid_cell(lon, grid).alias("cell_x"), grid_cell(lat, grid).alias("cell_y")
        return F.struct(*cell, window_seconds(at, window_minutes).alias("wsec"), F.lit(pickups).alias("pickups"), F.lit(1 - pickups).alias("dropoffs"))

    ends = F.array(end("start_lon", "start_lat", "pickup_datetime", 1), end("end_lon", "end_lat", "dropoff_datetime", 0))
    counted = trips.select(F.inline(ends)).groupBy("cell_x", "cell_y", "wsec").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    day = Window.partitionBy("cell_x", "cell_y", F.floor(F.col("wsec") / 86400)).orderBy("wsec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("dropoffs") - F.col("pickups")
    return counted.withColumn("day_balance", F.sum(balance).over(day)).select(
        F.timestamp_seconds("wsec").alias("window_start"), zone_corner("cell_x", grid).alias("zone_lon"), zone_corner("cell_y", grid).alias("zone_lat"),
        "pickups", "dropoffs", balance.alias("balance"), "day_balance",
    )


def reconcile_counts(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Compare two demand tables, either of which may lack a zone and window.

    Both are stacked and lined up by one aggregation.  ``status`` is
    ``batch_only``, ``stream_only``, ``equal`` or ``different``; a missing row
    counts 0 trips.
    """
    keys = ["window_start", "zone_lon", "zone_lat"]
    none = F.lit(None).cast("bigint")
    both = batch.select(*keys, F.col("trip_count").alias("b"), none.alias("s")).unionByName(stream.select(*keys, none.alias("b"), F.col("trip_count").alias("s")))
    lined = both.groupBy(*keys).agg(F.sum("b").alias("b"), F.sum("s").alias("s"))
    status = (
        F.when(F.col("s").isNull(), "batch_only").when(F.col("b").isNull(), "stream_only")
        .when(F.col("s") == F.col("b"), "equal").otherwise("different")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(name) for c, name in (("b", "batch_count"), ("s", "stream_count"))]
    return lined.select(*keys, *counts, status.alias("status")).select(*keys, "batch_count", "stream_count", (F.col("stream_count") - F.col("batch_count")).alias("difference"), "status")


def demand_features(lagged: DataFrame) -> DataFrame:
    """Feature rows: demand rows that have both exact lags."""
    return lagged.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull())


def model_frame(features: DataFrame) -> DataFrame:
    """The nine features, the count, the window start and ``label = double(trip_count)``."""
    require_columns(features, MODEL_FRAME_COLS, "feature table")
    return (
        features.select(*MODEL_FRAME_COLS)
        .dropna(subset=MODEL_FRAME_COLS)
        .withColumn(LABEL_COL, F.col("trip_count").cast("double"))
    )


def split_label(window_start_col="window_start", validation_from=VALIDATION_FROM, test_from=TEST_FROM):
    ws = F.col(window_start_col) if isinstance(window_start_col, str) else window_start_col
    return (
        F.when(ws < F.lit(validation_from), F.lit("train"))
        .when(ws < F.lit(test_from), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def time_split(frame: DataFrame, validation_from=VALIDATION_FROM, test_from=TEST_FROM) -> DataFrame:
    """Label rows train, validation or test by window start (test has no upper bound)."""
    return frame.withColumn("split", split_label("window_start", validation_from, test_from))


def split_counts(split_df: DataFrame) -> DataFrame:
    """Rows per split plus ``train_validation``; always four rows, in one pass."""
    s = F.col("split")
    totals = split_df.agg(
        F.count_if(s == "train").alias("train"),
        F.count_if(s == "validation").alias("validation"),
        F.count_if(s == "test").alias("test"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("row_count")),
                F.struct(F.lit("validation").alias("split"), F.col("validation").alias("row_count")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("row_count")),
                F.struct(F.lit("train_validation").alias("split"),
                         (F.col("train") + F.col("validation")).alias("row_count")),
            )
        )
    )


def demand_dispersion(demand: DataFrame) -> DataFrame:
    """Mean, sample spread and variance-to-mean ratio of zone-window demand."""
    n = F.col("trip_count").cast("double")
    stats = demand.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(n).alias("mean_demand"),
        F.stddev_samp(n).alias("stddev_demand"),
        F.var_samp(n).alias("variance_demand"),
    )
    return stats.withColumn(
        "variance_to_mean", F.try_divide(F.col("variance_demand"), F.col("mean_demand"))
    )


def feature_vectors(frame: DataFrame, feature_cols=FEATURE_COLS) -> DataFrame:
    """The nine features as one unscaled double array per row, in model order."""
    return frame.select(
        "window_start", "zone_lon", "zone_lat", LABEL_COL,
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
    )


# DuckDB SQL over ``trip_records``: clean events, then zone-window demand.
def demand_ctes(events_sql: str | None = None, prefix: str | None = None) -> str:
    """CTEs ``ev``, ``lean``, ``demand``, ``lagged``, ``frame`` and ``split`` over pickup events.

    By default the events are the clean trips of ``trip_records``.
    """
    from cabcast.operators.cleaning import CLEAN_EVENTS_SQL
    from cabcast.sources.trips import WITH_TRIPS

    events_sql = CLEAN_EVENTS_SQL if events_sql is None else events_sql
    prefix = WITH_TRIPS if prefix is None else prefix
    return f"""{prefix},
ev AS ({events_sql}),
lean AS (
  SELECT floor(start_lon / 0.01::DOUBLE)::BIGINT AS cx, floor(start_lat / 0.01::DOUBLE)::BIGINT AS cy,
         (floor(epoch(pickup_datetime) / 900)::BIGINT * 900) AS wsec, count(*)::BIGINT AS trip_count
  FROM ev GROUP BY ALL
),
demand AS (
  SELECT make_timestamp(wsec * 1000000) AS window_start, make_timestamp((wsec + 900) * 1000000) AS window_end,
         round(cx * 0.01::DOUBLE, 4) AS zone_lon, round(cy * 0.01::DOUBLE, 4) AS zone_lat, trip_count,
         hour(make_timestamp(wsec * 1000000))::INTEGER AS hour,
         (dayofweek(make_timestamp(wsec * 1000000)) + 1)::INTEGER AS dayofweek,
         CASE WHEN dayofweek(make_timestamp(wsec * 1000000)) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN hour(make_timestamp(wsec * 1000000)) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
         CASE WHEN hour(make_timestamp(wsec * 1000000)) IN (22, 23, 0, 1, 2, 3) THEN 1 ELSE 0 END AS is_late_night,
         cx, cy, wsec
  FROM lean
),
lagged AS (
  SELECT d.*, l1.trip_count::DOUBLE AS lag_1, l2.trip_count::DOUBLE AS lag_2
  FROM demand d
  LEFT JOIN lean l1 ON l1.cx = d.cx AND l1.cy = d.cy AND l1.wsec = d.wsec - 900
  LEFT JOIN lean l2 ON l2.cx = d.cx AND l2.cy = d.cy AND l2.wsec = d.wsec - 1800
),
frame AS (
  SELECT zone_lon, zone_lat, hour, dayofweek, is_weekend, is_rush_hour, is_late_night, lag_1, lag_2,
         trip_count, window_start, trip_count::DOUBLE AS label
  FROM lagged WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN window_start < TIMESTAMP '2009-01-22 00:00:00' THEN 'train'
                 WHEN window_start < TIMESTAMP '2009-01-27 00:00:00' THEN 'validation'
                 ELSE 'test' END AS split
  FROM frame
)"""


DEMAND_COLS_SQL = ("window_start, window_end, zone_lon, zone_lat, trip_count, hour, dayofweek, "
                   "is_weekend, is_rush_hour, is_late_night")

ZONE_DEMAND_SQL = f"{demand_ctes()}\nSELECT {DEMAND_COLS_SQL} FROM demand"
EXACT_LAGS_SQL = f"{demand_ctes()}\nSELECT {DEMAND_COLS_SQL}, lag_1, lag_2 FROM lagged"
DEMAND_FEATURES_SQL = (f"{demand_ctes()}\nSELECT {DEMAND_COLS_SQL}, lag_1, lag_2 FROM lagged "
                       "WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL")
MODEL_FRAME_SQL = f"{demand_ctes()}\nSELECT * FROM frame"
TIME_SPLIT_SQL = f"{demand_ctes()}\nSELECT * FROM split"
SPLIT_COUNTS_SQL = f"""{demand_ctes()}
SELECT s.split, (SELECT count(*) FROM split x WHERE x.split = s.split)::BIGINT AS row_count
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
UNION ALL
SELECT 'train_validation', (SELECT count(*) FROM split WHERE split IN ('train', 'validation'))::BIGINT
"""
FEATURE_VECTORS_SQL = f"""{demand_ctes()}
SELECT window_start, zone_lon, zone_lat, label,
       [zone_lon, zone_lat, hour::DOUBLE, dayofweek::DOUBLE, is_weekend::DOUBLE, is_rush_hour::DOUBLE,
        is_late_night::DOUBLE, lag_1, lag_2] AS features
FROM frame
"""
DEMAND_DISPERSION_SQL = f"""{demand_ctes()}
SELECT count(*)::BIGINT AS row_count, avg(trip_count::DOUBLE) AS mean_demand,
       stddev_samp(trip_count::DOUBLE) AS stddev_demand, var_samp(trip_count::DOUBLE) AS variance_demand,
       var_samp(trip_count::DOUBLE) / avg(trip_count::DOUBLE) AS variance_to_mean
FROM demand
"""

def _fleet_balance_sql() -> str:
    from cabcast.operators.cleaning import CLEAN_EVENTS_SQL
    from cabcast.sources.trips import WITH_TRIPS, sql_not_nan

    both = CLEAN_EVENTS_SQL.replace("SELECT pickup_datetime, start_lon, start_lat", "SELECT *")
    return f"""{WITH_TRIPS},
t AS ({both} AND end_lon BETWEEN -74.3::DOUBLE AND -73.7::DOUBLE AND end_lat BETWEEN 40.5::DOUBLE AND 40.9::DOUBLE
      AND {sql_not_nan('end_lon')} AND {sql_not_nan('end_lat')}),
e AS (SELECT start_lon AS lon, start_lat AS lat, pickup_datetime AS moment, 1 AS p, 0 AS d FROM t
      UNION ALL SELECT end_lon, end_lat, dropoff_datetime, 0, 1 FROM t),
c AS (SELECT time_bucket(INTERVAL 15 MINUTE, moment) AS window_start, round(floor(lon / 0.01::DOUBLE) * 0.01::DOUBLE, 4) AS zone_lon,
             round(floor(lat / 0.01::DOUBLE) * 0.01::DOUBLE, 4) AS zone_lat, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs
      FROM e GROUP BY ALL)
SELECT *, dropoffs - pickups AS balance,
       (sum(dropoffs - pickups) OVER (PARTITION BY zone_lon, zone_lat, window_start::DATE ORDER BY window_start))::BIGINT AS day_balance
FROM c
"""


FLEET_BALANCE_SQL = _fleet_balance_sql()
