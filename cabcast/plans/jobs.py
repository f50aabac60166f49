"""Ready-to-run jobs: each takes a session and a data folder and returns a lazy DataFrame.

A data folder holds the tables ``trip_records``, ``trip_messages``,
``forecast_log`` and ``tuned_params`` (Parquet).  These functions only
wire sources to operators; all logic lives in ``cabcast.operators``,
``cabcast.plans`` and ``cabcast.streaming``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.operators import cleaning, demand, forecasts, geo, profiling, reports
from cabcast.plans import models, replay, report, tables, training
from cabcast.session import ensure_utc, new_work_path, stable_work_path
from cabcast.sources.messages import decode_messages, message_stream
from cabcast.sources.trips import normalize_trips, raw_period
from cabcast.streaming import archive, lateness
from cabcast.streaming.forecaster import ZoneForecastStream

replay_log = logging.getLogger("cabcast.replay")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.trips(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.raw_trips(spark, data_dir)


def _replay_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the files' parts that can hold the replay week."""
    return normalize_trips(raw_period(_raw(spark, data_dir), cleaning.REPLAY_START, cleaning.REPLAY_END))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return forecasts.latest_forecasts(tables.forecast_log(spark, data_dir))


# ---- ingestion and cleaning -------------------------------------------------

def load_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with normalised names and parsed times."""
    return _trips(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips projected to pickup events."""
    return cleaning.clean_trips(_trips(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that cleaning rejects, with all reasons, written as a table."""
    path = new_work_path(spark, "rejected_trips")
    cleaning.rejected_trips(_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per distinct trip, written by pickup month."""
    path = new_work_path(spark, "curated_trips")
    trips = cleaning.curated_trips(_raw(spark, data_dir))
    cleaning.write_by_month(trips, path)
    return spark.read.parquet(path).select(trips.columns)


def trips_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up in the replay week."""
    return cleaning.trips_in_period(_replay_trips(spark, data_dir))


def trips_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up inside the cleaning box."""
    return cleaning.trips_in_box(_trips(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of raw trips."""
    return cleaning.sample_rows(_raw(spark, data_dir), 0.1, 42)


def map_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup points for a map layer: 1% sample, at most 50,000."""
    return cleaning.map_points_sample(_trips(spark, data_dir))


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed topic records decoded into pickup events."""
    ensure_utc(spark)
    return decode_messages(tables.messages(spark, data_dir))


# ---- demand and features ----------------------------------------------------

def _clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_trips(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per zone and 15-minute window with calendar features."""
    return demand.zone_demand(_clean_events(spark, data_dir))


def exact_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone demand with exact one- and two-window lags."""
    return demand.demand_lags(_clean_events(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_features(exact_lags(spark, data_dir))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand rows with both lags: the model's feature rows."""
    return demand.demand_features(exact_lags(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine features, count, window start and double label."""
    return demand.model_frame(_features(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows labelled train, validation or test."""
    return demand.time_split(model_frame(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split plus train and validation together."""
    return demand.split_counts(time_split(spark, data_dir))


def fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs pile up or run short, by zone and window, over each day."""
    plausible = _trips(spark, data_dir).filter(cleaning.is_plausible())
    return demand.fleet_balance(cleaning.trips_in_box(plausible, "dropoff"))


def demand_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and variance-to-mean of zone-window demand."""
    return demand.demand_dispersion(demand.zone_demand(_clean_events(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features as one double array per model row."""
    return demand.feature_vectors(model_frame(spark, data_dir))


# ---- profiling and reports --------------------------------------------------

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row count of the raw trip table."""
    return profiling.table_overview(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per raw trip column, largest first."""
    return profiling.null_profile(_raw(spark, data_dir))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in the raw trip table."""
    return profiling.duplicate_stats(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass statistics of every raw trip column."""
    return profiling.column_profile(_raw(spark, data_dir))


def trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p99 of trip measures."""
    return profiling.trip_quantiles(_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour, all 24 hours present, for the daily demand curve."""
    return reports.trips_by_hour(_trips(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday, Monday to Sunday, all seven present."""
    return reports.trips_by_weekday(_trips(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month, exposing stragglers outside the export month."""
    return reports.trips_by_month(_trips(spark, data_dir))


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per year, exposing wrong-year records."""
    return reports.trips_by_year(_trips(spark, data_dir))


def passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of reported passenger counts from one to six."""
    return reports.passenger_counts(_trips(spark, data_dir))


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of payment labels exactly as recorded, largest first."""
    return reports.payment_counts(_trips(spark, data_dir))


def tip_pct_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-trip tip percentage by pickup hour, for trips with a positive fare."""
    return reports.tip_pct_by_hour(_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip distances in 50 bins up to the exact 99th percentile, with the median."""
    return reports.distance_histogram(_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip durations in 3-minute bins over (0, 180] minutes, with the median."""
    return reports.duration_histogram(_trips(spark, data_dir))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares in 50 bins up to the exact 99th percentile, with the median."""
    return reports.fare_histogram(_trips(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speeds in 2 mph bins over (0, 100] mph, with the median."""
    return reports.speed_histogram(_trips(spark, data_dir))


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """80 x 80 pickup density grid over the pickups' own extent."""
    return geo.point_density(_trips(spark, data_dir))


def map_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all pickups and dropoffs for six zoom levels of a web map."""
    return geo.map_clusters(_trips(spark, data_dir))


def raster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pixel of a 2200 x 1600 raster over the exploration box."""
    return geo.raster_counts(_trips(spark, data_dir))


def raster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points, busiest pixel and occupied pixels of the pickup raster."""
    return geo.raster_summary(geo.raster_counts(_trips(spark, data_dir)))


def raster_pixel_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled colour of each occupied raster pixel."""
    return geo.raster_pixel_colors(geo.raster_counts(_trips(spark, data_dir)))


# ---- prediction log ---------------------------------------------------------

def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final row per zone and window from the appended prediction log."""
    return _latest(spark, data_dir)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with signed and absolute error."""
    ensure_utc(spark)
    return forecasts.forecast_residuals(tables.forecast_log(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of final predictions."""
    return forecasts.forecast_metrics(_latest(spark, data_dir))


def error_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction error per quartile bucket of actual demand."""
    return forecasts.error_by_quantile(_latest(spark, data_dir))


def window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, zones with actual and predicted demand, for playback."""
    return forecasts.window_frames(_latest(spark, data_dir))


def window_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, MAE of the rounded values shown and the active zone count."""
    return forecasts.window_mae(_latest(spark, data_dir))


def zone_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, error and bias of the final predictions, to find zones that are served badly."""
    return forecasts.zone_error_profile(_latest(spark, data_dir))


def heat_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-centre points weighted by one global maximum, for heat maps."""
    return forecasts.heat_weights(_latest(spark, data_dir))


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct windows, first and last window of the prediction log."""
    ensure_utc(spark)
    return forecasts.window_coverage(tables.forecast_log(spark, data_dir))


def top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest predicted zone-windows."""
    return forecasts.top_forecasts(_latest(spark, data_dir))


def ranked_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest windows, each ranked by prediction, first 20 rows."""
    return forecasts.ranked_forecasts(_latest(spark, data_dir))


# ---- models -----------------------------------------------------------------

def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table from raw trips, written once and read back."""
    return training.training_table_job(spark, data_dir)


def resolve_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperparameters per family: latest valid tuned entry, else the defaults."""
    ensure_utc(spark)
    tuned = tables.tuned_params(spark, data_dir)
    return models.resolve_model_params(spark, tuned)


def fit_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression fitted on the training weeks; validation predictions."""
    return training.fit_and_predict_validation(spark, data_dir, "linear")


def fit_poisson_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression (log link) fitted on the training weeks; validation predictions."""
    return training.fit_and_predict_validation(spark, data_dir, "poisson")


def fit_tree_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree fitted on the training weeks; validation predictions."""
    return training.fit_and_predict_validation(spark, data_dir, "decision_tree")


def fit_forest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on the training weeks; validation predictions."""
    return training.fit_and_predict_validation(spark, data_dir, "random_forest")


def fit_gbt_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on the training weeks; validation predictions."""
    return training.fit_and_predict_validation(spark, data_dir, "gbt")


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five families fitted and timed; metrics on train and validation; best marked."""
    return training.compare_demand_models(spark, data_dir)


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best family refit on train plus validation; test predictions."""
    return training.refit_best_model(spark, data_dir)


def train_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, refit, test once and save the forecasting model with its metadata."""
    return training.train_demand_models(spark, data_dir)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by how much permuting each worsens validation RMSE."""
    return training.permutation_importance_job(spark, data_dir)


def validation_error_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the GBT family per quartile bucket of demand."""
    return training.validation_error_by_quantile(spark, data_dir)


def surge_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the models beat repeating the last count, on demand surges and elsewhere."""
    return training.surge_errors_job(spark, data_dir)


def top_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest predictions of the refitted model in the test weeks."""
    return training.top_test_forecasts(spark, data_dir)


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row scored with the saved forecasting model."""
    return training.score_demand(spark, data_dir)


def backfill_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch forecast of the replay week from raw trips, written as a table."""
    return training.backfill_zone_forecast(spark, data_dir)


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated hyperparameters per family, stored as tuning entries."""
    return training.tune_demand_model(spark, data_dir)


def permute_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with lag_1 replaced by a seeded permutation of itself."""
    from cabcast.operators.permutation import permute_column

    return permute_column(model_frame(spark, data_dir), "lag_1", 42)


# ---- streaming ----------------------------------------------------------------

def _replay_stream(spark: SparkSession, data_dir: str, with_model: bool, **settings):
    """Replay the landed messages through the streaming forecaster to completion."""
    ensure_utc(spark)
    if with_model:
        training.ensure_trained(spark, data_dir)
    model = training.saved_model(spark, data_dir) if with_model else None
    landed = tables.table_path(data_dir, tables.TRIP_MESSAGES)
    partitions = spark.read.parquet(landed).select("topic", "partition").distinct().count()
    forecaster = ZoneForecastStream(new_work_path(spark, "zone_forecast_stream"), model, partitions=partitions, **{"provisional": False, **settings})
    forecaster.run_available(message_stream(spark, landed))
    forecaster.finish(spark)
    return forecaster


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-zone, per-window counts of the streamed pickups."""
    return _replay_stream(spark, data_dir, False).final_counts(spark)


def stream_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional running totals, one version per micro-batch that changed them."""
    return _replay_stream(spark, data_dir, False, provisional=True).updates(spark)


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed counts with exact lags, from the stream alone."""
    return _replay_stream(spark, data_dir, False).lag_features(spark)


def warmup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed zone-window classified before start, missing a lag, or ready."""
    return _replay_stream(spark, data_dir, False).status(spark)


def stream_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored final rows of the streaming forecaster."""
    return _replay_stream(spark, data_dir, True).predictions(spark)


def micro_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored, MAE and skip counts per micro-batch of the forecaster."""
    return _replay_stream(spark, data_dir, True).metrics(spark)


def next_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of each active zone in the coming 15 minutes, also where no trip follows."""
    return _replay_stream(spark, data_dir, True, ahead=True, provisional=True).next_forecasts(spark)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    landed = message_stream(spark, tables.table_path(data_dir, tables.TRIP_MESSAGES))
    return archive.archive_events(landed, new_work_path(spark, "event_archive"))


def archive_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed pickup event once, late ones included, with its first publication."""
    return archive.distinct_events(_archive(spark, data_dir))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events that come too late to be counted, and the latest pickup each was measured against."""
    late = lateness.late_events(_archive(spark, data_dir))
    return late.select("topic", "partition", "offset", F.col("timestamp").alias("published_at"), *cleaning.EVENT_COLUMNS, "window_end", "max_pickup")


def reconcile_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed demand against demand counted in batch, for every zone and window of either."""
    batch = cleaning.time_slice(demand.zone_demand(cleaning.clean_trips(_replay_trips(spark, data_dir))), "window_start")
    return demand.reconcile_counts(batch, stream_zone_counts(spark, data_dir))


def replayed_demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay week published to a topic and counted, with lags, in Spark's state store."""
    return replay.replayed_lags(replay.replay_events(_replay_trips(spark, data_dir)))


# ---- replay, report and export ------------------------------------------------

def live_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last forecast of each zone and window made while it was still filling."""
    return _replay_stream(spark, data_dir, True, provisional=True).live(spark)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day between pickup and dropoff zones, for a flow map."""
    ensure_utc(spark)
    return geo.pair_density(_trips(spark, data_dir))


def prepare_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of the replay week's clean events, in time order, and return it."""
    table, count = replay.prepare_stream_events(spark, _replay_trips(spark, data_dir), stable_work_path(spark, "clean_events", data_dir))
    replay_log.info("wrote %d clean replay events", count)
    return table


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50,000 replay events in time order, numbered."""
    return replay.first_events(replay.replay_events(_replay_trips(spark, data_dir)))


def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first replay events to a new topic in time order; return the keyed JSON messages."""
    return replay.publish_to_files(replay.replay_events(_replay_trips(spark, data_dir)), new_work_path(spark, "topic"))


def explore_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploration table of the raw trips, written under one folder; returns the index."""
    return report.explore_trips_report(spark, _raw(spark, data_dir), new_work_path(spark, "trip_report"))


def export_forecast_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window playback frames with MAE, written as JSON lines and read back."""
    ensure_utc(spark)
    return report.export_forecast_frames(spark, tables.forecast_log(spark, data_dir), new_work_path(spark, "frames"))


def rejected_tuned_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning entries that cannot be used, with the reason (unknown family, unreadable params)."""
    ensure_utc(spark)
    return models.rejected_params(tables.tuned_params(spark, data_dir))


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the replayed stream: decoded events, late events, running maximum pickup."""
    fc = _replay_stream(spark, data_dir, False)
    progress = fc.read(spark, "progress")
    if progress is None:
        return spark.createDataFrame(
            [], "epoch_id int, events long, late_events long, max_pickup_datetime timestamp"
        )
    return progress.select(
        F.col("epoch").alias("epoch_id"), "events", "late_events",
        F.timestamp_seconds("max_pickup_s").alias("max_pickup_datetime"),
    ).orderBy("epoch_id")
