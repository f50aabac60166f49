"""Forecasts further ahead, ranges, daily retraining, and training with tuned parameters."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabcast.operators.cleaning import clean_trips, payment_label
from cabcast.operators.demand import FEATURE_COLS, demand_lags
from cabcast.plans import models, outlook, tables, training
from tests.conftest import data_root

STEP = dt.timedelta(minutes=15)


@pytest.fixture(scope="module")
def trips(spark):
    return tables.trips(spark, os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def rows(trips):
    return training.training_frame(trips).cache()


@pytest.fixture(scope="module")
def linear(rows):
    return models.fit_family(rows.where("split = 'train'"), "linear").model


def test_payment_labels(spark):
    """Made-up spellings with accents, odd white space and other case."""
    labels = {" CÁSH ": "Cash", "cre dit": "Credit", "No\tCharge": "No Charge", "DISPUTÉ ": "Dispute", "": "Other", "cashier": "Other", None: None}
    got = spark.createDataFrame([(x,) for x in labels], "t string").select("t", payment_label("t")).collect()
    assert {r[0]: r[1] for r in got} == labels


def test_two_hours_ahead_follow_from_counts_before_the_issue(trips, linear):
    lagged = demand_lags(clean_trips(trips)).cache()
    got = {}
    for r in outlook.forecasts_ahead(lagged, linear).collect():
        got.setdefault((r["issued_at"], r["zone_lon"], r["zone_lat"]), {})[r["step"]] = r
    actual = {(r["window_start"], r["zone_lon"], r["zone_lat"]): r["trip_count"] for r in lagged.collect()}
    expected = {(t + STEP, lon, lat) for t, lon, lat in actual if (t - STEP, lon, lat) in actual}
    assert set(got) == {k for k in expected if dt.datetime(2009, 1, 27, 0, 45) <= k[0] < dt.datetime(2009, 2, 1)} and got
    for (issued, lon, lat), steps in got.items():
        assert sorted(steps) == list(range(1, 9))
        before = [actual[issued - 2 * STEP, lon, lat], actual[issued - STEP, lon, lat]]
        for n in range(1, 9):
            row = steps[n]
            assert row["window_start"] == issued + (n - 1) * STEP and [row["lag_2"], row["lag_1"]] == before
            assert row["trip_count"] == actual.get((row["window_start"], lon, lat))
            before = [before[1], row["prediction"]]
    backfill = {(r["window_start"], r["zone_lon"], r["zone_lat"]): r["prediction"] for r in training.backfill_forecast(trips, linear).collect()}
    assert backfill == pytest.approx({k: s[1]["prediction"] for k, s in got.items() if s[1]["trip_count"] is not None})


def test_ranges_hold_for_the_share_of_judged_rows(rows, linear):
    judged = models.predictions(linear, rows.where("split = 'validation'"))
    for coverage in (0.5, 0.9):
        ranged = outlook.with_ranges(judged, judged, coverage)
        inside, n, widths = ranged.agg(F.count_if("inside"), F.count("*"), F.count_distinct(F.round((F.col("upper") - F.col("prediction")) / F.sqrt(F.greatest("prediction", F.lit(1.0))), 9))).first()
        assert coverage <= inside / n and widths == 1
        one_less = ranged.where(F.abs(F.col("prediction") - F.col("label")) < (F.col("upper") - F.col("prediction")) * (1 - 1e-12)).count()
        assert one_less < coverage * n
    assert outlook.with_ranges(judged.limit(0), judged).where("lower IS NOT NULL OR inside IS NOT NULL").count() == 0


def test_daily_refits(rows):
    params = {"maxDepth": 3}
    got = outlook.daily_refits(rows, "decision_tree", params).orderBy("day").collect()
    assert got[0]["refitted_mae"] == got[0]["frozen_mae"] and got[0]["fit_rows"] == rows.where("split = 'train'").count()
    assert all(b["fit_rows"] == a["fit_rows"] + a["row_count"] for a, b in zip(got, got[1:]))
    frozen = models.fit_family(rows.where("split = 'train'"), "decision_tree", params).model
    expected = frozen.transform(rows.where("split = 'validation'")).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    before = [r for r in got if r["day"] < dt.date(2009, 1, 27)]
    assert sum(r["frozen_mae"] * r["row_count"] for r in before) / sum(r["row_count"] for r in before) == pytest.approx(expected)


def test_boosted_trees_are_tuned_without_fitting_their_beginnings(rows, monkeypatch):
    train, fitted = rows.where("split = 'train'"), []

    def build(family, params, build=models.build_estimator):
        fitted.append(params)
        return build(family, params)

    monkeypatch.setattr(models, "build_estimator", build)
    alone = [training.tune_families(train, {"gbt": {"maxIter": [n], "maxDepth": [2]}}, folds=2, metric="mae")["gbt"] for n in (1, 4)]
    fitted.clear()
    found = training.tune_families(train, {"gbt": {"maxIter": [1, 4], "maxDepth": [2]}}, folds=2, metric="mae")["gbt"]
    best = min(alone, key=lambda x: x[1])
    assert found[0] == best[0] and found[1] == pytest.approx(best[1])
    assert [p["maxIter"] for p in fitted] == [4, 4]


def test_tuned_training_stores_what_it_trains_with(spark, rows, tmp_path):
    grids = {"linear": {"regParam": [0.01, 1.0], "elasticNetParam": [0.0]}, "decision_tree": {"maxDepth": [2, 5]}}
    got = {r["family"]: r for r in training.tune_and_train(spark, rows, str(tmp_path / "tuned"), str(tmp_path / "model"), grids).collect()}
    assert {f: r["candidates"] for f, r in got.items()} == {"linear": 2, "decision_tree": 2}
    stored = {r["family"]: r for r in models.resolve_model_params(spark, spark.read.parquet(str(tmp_path / "tuned"))).collect()}
    for family, r in got.items():
        assert (stored[family]["source"], stored[family]["params"]) == ("tuned", r["params"])
        fit = models.fit_family(rows.where("split = 'train'"), family, r["params"]).model
        again = models.predictions(fit, rows.where("split = 'validation'")).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
        assert again == pytest.approx(r["validation_mae"])
    best = min(got.values(), key=lambda r: r["validation_mae"])["family"]
    assert [f for f, r in got.items() if r["selected"]] == [best]
    model, metadata = models.load_model(str(tmp_path / "model"))
    assert metadata["best_model_name"] == best and metadata["feature_cols"] == FEATURE_COLS and metadata["test_mae"] > 0
