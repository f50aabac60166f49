"""Every query with a SQL statement of its result matches DuckDB on the small and odd tables."""

import pytest

from cabcast.operators import cleaning, demand, forecasts, geo, profiling, reports
from cabcast.plans import jobs, replay
from cabcast.sources import messages, trips
from cabcast.streaming import lateness
from tests.compare import assert_same, duck

CASES = {
    "load_trip_records": (jobs.load_trip_records, trips.LOAD_TRIP_RECORDS_SQL),
    "clean_trips": (jobs.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "trips_in_period": (jobs.trips_in_period, cleaning.TRIPS_IN_PERIOD_SQL),
    "trips_in_box": (jobs.trips_in_box, cleaning.TRIPS_IN_BOX_SQL),
    "decode_trip_messages": (jobs.decode_trip_messages, messages.DECODE_TRIP_MESSAGES_SQL),
    "zone_demand": (jobs.zone_demand, demand.ZONE_DEMAND_SQL),
    "exact_lags": (jobs.exact_lags, demand.EXACT_LAGS_SQL),
    "demand_features": (jobs.demand_features, demand.DEMAND_FEATURES_SQL),
    "model_frame": (jobs.model_frame, demand.MODEL_FRAME_SQL),
    "time_split": (jobs.time_split, demand.TIME_SPLIT_SQL),
    "split_counts": (jobs.split_counts, demand.SPLIT_COUNTS_SQL),
    "feature_vectors": (jobs.feature_vectors, demand.FEATURE_VECTORS_SQL),
    "demand_dispersion": (jobs.demand_dispersion, demand.DEMAND_DISPERSION_SQL),
    "null_profile": (jobs.null_profile, profiling.NULL_PROFILE_SQL),
    "duplicate_stats": (jobs.duplicate_stats, profiling.DUPLICATE_STATS_SQL),
    "trips_by_hour": (jobs.trips_by_hour, reports.TRIPS_BY_HOUR_SQL),
    "trips_by_weekday": (jobs.trips_by_weekday, reports.TRIPS_BY_WEEKDAY_SQL),
    "trips_by_month": (jobs.trips_by_month, reports.TRIPS_BY_MONTH_SQL),
    "trips_by_year": (jobs.trips_by_year, reports.TRIPS_BY_YEAR_SQL),
    "passenger_counts": (jobs.passenger_counts, reports.PASSENGER_COUNTS_SQL),
    "payment_counts": (jobs.payment_counts, reports.PAYMENT_COUNTS_SQL),
    "tip_pct_by_hour": (jobs.tip_pct_by_hour, reports.TIP_PCT_BY_HOUR_SQL),
    "distance_histogram": (jobs.distance_histogram, reports.DISTANCE_HISTOGRAM_SQL),
    "fare_histogram": (jobs.fare_histogram, reports.FARE_HISTOGRAM_SQL),
    "duration_histogram": (jobs.duration_histogram, reports.DURATION_HISTOGRAM_SQL),
    "speed_histogram": (jobs.speed_histogram, reports.SPEED_HISTOGRAM_SQL),
    "point_density": (jobs.point_density, geo.POINT_DENSITY_SQL),
    "raster_counts": (jobs.raster_counts, geo.RASTER_COUNTS_SQL),
    "raster_summary": (jobs.raster_summary, geo.RASTER_SUMMARY_SQL),
    "latest_forecasts": (jobs.latest_forecasts, forecasts.LATEST_FORECASTS_SQL),
    "forecast_residuals": (jobs.forecast_residuals, forecasts.FORECAST_RESIDUALS_SQL),
    "window_coverage": (jobs.window_coverage, forecasts.WINDOW_COVERAGE_SQL),
    "heat_weights": (jobs.heat_weights, forecasts.HEAT_WEIGHTS_SQL),
    "top_forecasts": (jobs.top_forecasts, forecasts.TOP_FORECASTS_SQL),
    "ranked_forecasts": (jobs.ranked_forecasts, forecasts.RANKED_FORECASTS_SQL),
    "forecast_metrics": (jobs.forecast_metrics, forecasts.FORECAST_METRICS_SQL),
    "error_by_quantile": (jobs.error_by_quantile, forecasts.ERROR_BY_QUANTILE_SQL),
    "window_mae": (jobs.window_mae, forecasts.WINDOW_MAE_SQL),
    "prepare_stream_events": (jobs.prepare_stream_events, replay.PREPARE_STREAM_EVENTS_SQL),
    "first_events": (jobs.first_events, replay.FIRST_EVENTS_SQL),
    "stream_zone_counts": (jobs.stream_zone_counts, lateness.STREAM_ZONE_COUNTS_SQL),
    "stream_lag_features": (jobs.stream_lag_features, lateness.STREAM_LAG_FEATURES_SQL),
    "warmup_status": (jobs.warmup_status, lateness.WARMUP_STATUS_SQL),
    "replayed_demand_lags": (jobs.replayed_demand_lags, replay.REPLAYED_LAGS_SQL),
    "stream_late_events": (jobs.stream_late_events, lateness.STREAM_LATE_EVENTS_SQL),
    "archive_stream_events": (jobs.archive_stream_events, lateness.ARCHIVE_STREAM_EVENTS_SQL),
    "map_clusters": (jobs.map_clusters, geo.MAP_CLUSTERS_SQL),
    "quarantine_trips": (jobs.quarantine_trips, cleaning.REJECTED_TRIPS_SQL),
    "reconcile_stream_counts": (jobs.reconcile_stream_counts, lateness.RECONCILE_COUNTS_SQL),
    "curate_trips": (jobs.curate_trips, cleaning.CURATED_TRIPS_SQL),
    "fleet_balance": (jobs.fleet_balance, demand.FLEET_BALANCE_SQL),
    "zone_error_profile": (jobs.zone_error_profile, forecasts.ZONE_ERROR_PROFILE_SQL),
}


# Half-even rounding of a value that is an exact decimal tie may differ
# in the last digit between engines; that difference is accepted.
LAST_DIGIT = {"window_mae": 0.01 + 1e-9}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql, abs_=LAST_DIGIT.get(name, 1e-9))
