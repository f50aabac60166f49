"""Whole jobs on small tables: training, everything that uses the saved model, the report and the raster."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from cabcast.operators.demand import FEATURE_COLS
from cabcast.plans import jobs, training
from tests.conftest import data_root

KEYS = ["window_start", "zone_lon", "zone_lat"]


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def metadata(spark, small):
    return jobs.train_demand_models(spark, small).first()


def keyed(df, *columns):
    return {tuple(r[k] for k in KEYS): tuple(r[c] for c in columns) for r in df.collect()}


def test_trained_model_scores_all_rows(spark, small, metadata):
    scored = jobs.score_demand(spark, small).cache()
    assert scored.count() == training.split_rows(spark, small).count() and metadata["feature_cols"] == FEATURE_COLS
    mae = scored.where("split = 'test'").agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert mae == pytest.approx(metadata["test_mae"])
    params = training.resolved_params(spark, small)[metadata["best_model_name"]]
    assert json.loads(metadata["best_params"]) == params


def test_live_and_coming_forecasts_agree_with_final_ones(spark, small, metadata):
    final = keyed(jobs.stream_zone_forecast(spark, small), "lag_1", "lag_2", "prediction", "trip_count")
    assert final and keyed(jobs.live_zone_forecast(spark, small), "lag_1", "lag_2", "prediction", "trip_count") == final
    coming = keyed(jobs.next_window_forecast(spark, small), "lag_1", "lag_2", "prediction")
    assert len(coming) > len(final) and all(coming[k] == v[:3] for k, v in final.items())


def test_progress_counts_every_event_once(spark, smallest):
    rows = jobs.stream_progress(spark, smallest).collect()
    decoded = jobs.decode_trip_messages(spark, smallest)
    n, last = decoded.agg(F.count("*"), F.max("pickup_datetime")).first()
    assert sum(r["events"] for r in rows) == n and rows[-1]["max_pickup_datetime"] == last
    assert sum(r["late_events"] for r in rows) == jobs.stream_late_events(spark, smallest).count()


def test_pixel_colours_follow_counts(spark, smallest):
    rows = jobs.raster_pixel_colors(spark, smallest).collect()
    counts = {(r["x"], r["y"]): r["trip_count"] for r in jobs.raster_counts(spark, smallest).collect()}
    most = max(counts.values())
    assert {(r["x"], r["y"]): r["trip_count"] for r in rows} == counts
    for r in rows:
        i = math.log1p(r["trip_count"]) / math.log1p(most)
        assert r["intensity"] == pytest.approx(i)
        assert (r["red"], r["green"], r["blue"], r["alpha"]) == (255, math.floor(210 - 120 * r["intensity"]), 20, math.floor(35 + 220 * r["intensity"]))


def test_report_holds_what_each_job_returns(spark, smallest):
    index = {r["section"]: r for r in jobs.explore_trips_report(spark, smallest).collect()}
    assert len(index) == 20
    for name in ("null_profile", "trips_by_hour", "payment_counts", "duplicate_stats", "raster_summary"):
        written = spark.read.parquet(index[name]["path"])
        assert set(written.collect()) == set(getattr(jobs, name)(spark, smallest).collect())
        assert index[name]["row_count"] == written.count() > 0
