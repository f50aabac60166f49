"""Prediction-log analytics: latest versions, errors, frames and rankings.

The streaming forecaster appends one row per emitted version of a zone
and window; readers first reduce the log to one final row per key with a
single partially-aggregated ``groupBy`` and then work on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.geo import CORNER_DIGITS, GRID_SIZE
from cabcast.functions.stats import exact_quantile, quantile_bucket
from cabcast.functions.time import format_ts


def latest_forecasts(log: DataFrame, digits: int = CORNER_DIGITS) -> DataFrame:
    """One final row per window and zone (corners rounded to ``digits``).

    The kept version has the largest running count, then the largest
    prediction; ``versions`` counts every log row of the key.  Exact copies
    cannot change the choice.

    Repeated and replayed rows are merged before anything is shuffled: first
    the best prediction per key and count, then the row with the largest
    count per key.
    """
    keyed = log.select(
        "window_start", "window_end",
        # Adding 0.0 turns a -0.0 corner into 0.0 before it is hashed.
        (F.round("zone_lon", digits) + F.lit(0.0)).alias("zone_lon"),
        (F.round("zone_lat", digits) + F.lit(0.0)).alias("zone_lat"),
        "trip_count", "prediction",
    )
    per_count = keyed.groupBy("window_start", "zone_lon", "zone_lat", "trip_count").agg(
        F.max("prediction").alias("prediction"),
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("n"),
    )
    reduced = per_count.groupBy("window_start", "zone_lon", "zone_lat").agg(
        F.max_by("window_end", "trip_count").alias("window_end"),
        F.max("trip_count").alias("trip_count"),
        F.max_by("prediction", "trip_count").alias("prediction"),
        F.sum("n").alias("versions"),
    )
    return reduced.select("window_start", "window_end", "zone_lon", "zone_lat", "trip_count", "prediction", "versions")


def residuals(scored: DataFrame, actual: str = "trip_count", prediction: str = "prediction") -> DataFrame:
    """Add ``error = prediction - actual`` and ``abs_error``."""
    err = F.col(prediction) - F.col(actual)
    return scored.withColumn("error", err).withColumn("abs_error", F.abs(F.col("error")))


def forecast_residuals(log: DataFrame) -> DataFrame:
    """Every log row as given, plus signed and absolute error."""
    return residuals(log.select("window_start", "window_end", "zone_lon", "zone_lat", "trip_count", "prediction"))


def regression_metrics(scored: DataFrame, actual: str = "label", prediction: str = "prediction",
                       by=()) -> DataFrame:
    """Row count, RMSE, MAE and R-squared in one aggregation.

    ``r2 = 1 - mean(e^2) / var_pop(actual)``, null when the variance is 0;
    this equals MLlib's ``RegressionEvaluator``.
    """
    e = F.col(prediction) - F.col(actual)
    grouped = scored.groupBy(*by) if by else scored
    out = grouped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(F.col(actual).cast("double")))).alias("r2"),
    )
    return out.select(*by, "row_count", "rmse", "mae", "r2") if by else out


def forecast_metrics(latest: DataFrame, by=()) -> DataFrame:
    """RMSE, MAE and R-squared of final predictions against actual counts."""
    return regression_metrics(latest, "trip_count", "prediction", by)


def error_by_quantile(scored: DataFrame, actual: str = "trip_count", prediction: str = "prediction",
                      n_buckets: int = 4) -> DataFrame:
    """Error per quantile bucket of the actual value.

    Cuts are exact quantiles ``1/n .. (n-1)/n`` of ``actual`` (scalar
    subqueries); a value equal to a cut stays in that cut's bucket.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cut_struct = scored.agg(
        F.struct(*[exact_quantile(actual, p).cast("double").alias(f"c{i}") for i, p in enumerate(probs)]).alias("c")
    ).scalar()
    cuts = [cut_struct[f"c{i}"] for i in range(len(probs))]
    bucketed = scored.select(
        quantile_bucket(F.col(actual).cast("double"), cuts).alias("bucket"),
        F.col(actual).cast("double").alias("a"), F.col(prediction).alias("p"),
    )
    return (
        bucketed.groupBy("bucket")
        .agg(
            F.avg(F.abs(F.col("p") - F.col("a"))).alias("mae"),
            F.avg("a").alias("mean_demand"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .orderBy("bucket")
    )


def export_points(latest: DataFrame) -> DataFrame:
    """Playback values: zone to 2 decimals, actual and predicted to 1 (half-even)."""
    return latest.select(
        "window_start",
        F.struct(
            F.bround("zone_lon", 2).alias("lon"),
            F.bround("zone_lat", 2).alias("lat"),
            F.bround("trip_count", 1).alias("real"),
            F.bround("prediction", 1).alias("pred"),
        ).alias("pt"),
    )


def window_frames(latest: DataFrame, with_mae: bool = False) -> DataFrame:
    """Per window, the list of zones with actual and predicted demand, by lon then lat.

    A window's list holds one entry per active zone, so its size is
    bounded by the number of grid cells, not by the data volume.
    """
    pts = export_points(latest)
    aggs = [F.array_sort(F.collect_list("pt")).alias("points")]
    if with_mae:
        aggs.append(F.bround(F.avg(F.abs(F.col("pt.real") - F.col("pt.pred"))), 2).alias("mae"))
    grouped = pts.groupBy("window_start").agg(*aggs)
    cols = [format_ts("window_start").alias("window"), "points"] + (["mae"] if with_mae else [])
    return grouped.orderBy("window_start").select(*cols)


def window_mae(latest: DataFrame) -> DataFrame:
    """Per window, MAE of the rounded values shown (2 decimals) and the active zone count."""
    pts = export_points(latest)
    grouped = pts.groupBy("window_start").agg(
        F.bround(F.avg(F.abs(F.col("pt.real") - F.col("pt.pred"))), 2).alias("mae"),
        F.count(F.lit(1)).alias("active_zones"),
    )
    return grouped.orderBy("window_start").select(format_ts("window_start").alias("window"), "mae", "active_zones")


def heat_weights(latest: DataFrame, grid: float = GRID_SIZE) -> DataFrame:
    """Cell-centre points weighted by one global maximum over actual and predicted.

    The maximum starts at 0 and is a scalar subquery; with a maximum of 0
    both weights are null.
    """
    top = latest.agg(
        F.greatest(F.lit(0.0), F.coalesce(F.max("trip_count"), F.lit(0.0)),
                   F.coalesce(F.max("prediction"), F.lit(0.0))).alias("m")
    ).scalar()
    half = F.lit(grid / 2.0)
    return latest.select(
        "window_start",
        (F.col("zone_lon") + half).alias("center_lon"),
        (F.col("zone_lat") + half).alias("center_lat"),
        F.try_divide(F.col("trip_count"), top).alias("real_weight"),
        F.try_divide(F.col("prediction"), top).alias("pred_weight"),
    )


def zone_error_profile(latest: DataFrame) -> DataFrame:
    """Per zone: windows, mean demand, mean absolute error and bias (positive where too much is predicted)."""
    error = F.col("prediction") - F.col("trip_count")
    return latest.groupBy("zone_lon", "zone_lat").agg(
        F.count("*").alias("window_count"), F.avg("trip_count").alias("mean_demand"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias")
    )


def window_coverage(log: DataFrame) -> DataFrame:
    """Rows, distinct windows, first and last window of a prediction log."""
    return log.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("window_start").alias("distinct_windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def _ranked(latest: DataFrame, order, k: int) -> DataFrame:
    # The limit is the feature (a top-k report); numbering runs over k rows.
    top = latest.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "window_start", "zone_lon", "zone_lat", "trip_count", "prediction")


def top_forecasts(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest predicted zone-windows overall."""
    order = [F.desc("prediction"), F.asc("window_start"), F.asc("zone_lon"), F.asc("zone_lat")]
    return _ranked(latest, order, k)


def ranked_forecasts(latest: DataFrame, k: int = 20) -> DataFrame:
    """The earliest windows, each listed by prediction from highest; first ``k`` rows."""
    order = [F.asc("window_start"), F.desc("prediction"), F.asc("zone_lon"), F.asc("zone_lat")]
    return _ranked(latest, order, k)


# DuckDB SQL over ``forecast_log`` (times converted to UTC wall clock).
FORECAST_LOG_SQL = """
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       zone_lon, zone_lat, trip_count, prediction
FROM forecast_log
"""

LATEST_FORECASTS_SQL = f"""
SELECT window_start, window_end, zone_lon, zone_lat, trip_count, prediction, versions FROM (
  SELECT window_start, window_end, round(zone_lon, 4) AS zone_lon, round(zone_lat, 4) AS zone_lat,
         trip_count, prediction,
         row_number() OVER (PARTITION BY window_start, round(zone_lon, 4), round(zone_lat, 4)
                            ORDER BY trip_count DESC, prediction DESC, window_end DESC) AS rn,
         count(*) OVER (PARTITION BY window_start, round(zone_lon, 4), round(zone_lat, 4))::BIGINT AS versions
  FROM ({FORECAST_LOG_SQL}))
WHERE rn = 1
"""

FORECAST_RESIDUALS_SQL = f"""
SELECT *, prediction - trip_count AS error, abs(prediction - trip_count) AS abs_error FROM ({FORECAST_LOG_SQL})
"""

WINDOW_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS row_count, count(DISTINCT window_start)::BIGINT AS distinct_windows,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM ({FORECAST_LOG_SQL})
"""

HEAT_WEIGHTS_SQL = f"""
WITH l AS ({LATEST_FORECASTS_SQL}),
m AS (SELECT greatest(0.0::DOUBLE, coalesce(max(trip_count), 0.0), coalesce(max(prediction), 0.0)) AS m FROM l)
SELECT window_start, zone_lon + 0.005::DOUBLE AS center_lon, zone_lat + 0.005::DOUBLE AS center_lat,
       trip_count / nullif(m, 0) AS real_weight, prediction / nullif(m, 0) AS pred_weight
FROM l, m
"""

TOP_FORECASTS_SQL = f"""
SELECT rank, window_start, zone_lon, zone_lat, trip_count, prediction FROM (
  SELECT row_number() OVER (ORDER BY prediction DESC, window_start, zone_lon, zone_lat)::INTEGER AS rank, *
  FROM ({LATEST_FORECASTS_SQL}))
WHERE rank <= 20 ORDER BY rank
"""

RANKED_FORECASTS_SQL = f"""
SELECT rank, window_start, zone_lon, zone_lat, trip_count, prediction FROM (
  SELECT row_number() OVER (ORDER BY window_start, prediction DESC, zone_lon, zone_lat)::INTEGER AS rank, *
  FROM ({LATEST_FORECASTS_SQL}))
WHERE rank <= 20 ORDER BY rank
"""

ZONE_ERROR_PROFILE_SQL = f"""
SELECT zone_lon, zone_lat, count(*)::BIGINT AS window_count, avg(trip_count) AS mean_demand,
       avg(abs(prediction - trip_count)) AS mae, avg(prediction - trip_count) AS bias
FROM ({LATEST_FORECASTS_SQL}) GROUP BY zone_lon, zone_lat
"""

FORECAST_METRICS_SQL = f"""
SELECT count(*)::BIGINT AS row_count, sqrt(avg((prediction - trip_count) ^ 2)) AS rmse,
       avg(abs(prediction - trip_count)) AS mae,
       1 - avg((prediction - trip_count) ^ 2) / nullif(var_pop(trip_count), 0) AS r2
FROM ({LATEST_FORECASTS_SQL})
"""

ERROR_BY_QUANTILE_SQL = f"""
WITH l AS (SELECT trip_count AS x, prediction FROM ({LATEST_FORECASTS_SQL})),
cd AS (SELECT x, cume_dist() OVER (ORDER BY x) AS cd FROM l),
q AS (SELECT (SELECT min(x) FROM cd WHERE cd >= 0.25::DOUBLE) AS c1, (SELECT min(x) FROM cd WHERE cd >= 0.5::DOUBLE) AS c2,
             (SELECT min(x) FROM cd WHERE cd >= 0.75::DOUBLE) AS c3)
SELECT ((c1 < x)::INTEGER + (c2 < x)::INTEGER + (c3 < x)::INTEGER)::INTEGER AS bucket,
       avg(abs(prediction - x)) AS mae, avg(x) AS mean_demand, count(*)::BIGINT AS row_count
FROM l, q GROUP BY 1 ORDER BY 1
"""

WINDOW_MAE_SQL = f"""
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window,
       round_even(avg(abs(round_even(trip_count, 1) - round_even(prediction, 1))), 2) AS mae,
       count(*)::BIGINT AS active_zones
FROM ({LATEST_FORECASTS_SQL}) GROUP BY window_start ORDER BY window_start
"""
