"""Model families on planted signal, parameter resolution, comparison and persistence."""

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from cabcast.operators.demand import FEATURE_COLS, LABEL_COL, time_split
from cabcast.operators.forecasts import regression_metrics
from cabcast.plans import models, training


@pytest.fixture(scope="module")
def planted(spark):
    """3,000 model rows with independent hash-derived features and label = 3 + 2 * lag_1."""
    ids = spark.range(3000)

    def h(salt, mod):
        return F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(mod))

    ws = F.timestamp_seconds(F.lit(int(dt.datetime(2009, 1, 1, tzinfo=dt.timezone.utc).timestamp()))
                             + (F.col("id") % (31 * 96)) * 900)
    frame = ids.select(
        (F.lit(-74.0) + h(1, 60) / 100.0).alias("zone_lon"),
        (F.lit(40.5) + h(2, 40) / 100.0).alias("zone_lat"),
        h(3, 24).cast("int").alias("hour"),
        (h(4, 7) + 1).cast("int").alias("dayofweek"),
        h(5, 2).cast("int").alias("is_weekend"),
        h(6, 2).cast("int").alias("is_rush_hour"),
        F.lit(0).cast("int").alias("is_late_night"),
        (h(7, 100) + 1).cast("double").alias("lag_1"),
        (h(8, 100) + 1).cast("double").alias("lag_2"),
        ws.alias("window_start"),
    )
    frame = frame.withColumn("trip_count", (F.lit(3) + 2 * F.col("lag_1")).cast("long"))
    frame = frame.withColumn(LABEL_COL, F.col("trip_count").cast("double"))
    return time_split(frame).cache()


def r2_on_validation(model, planted):
    scored = model.transform(planted.filter("split = 'validation'"))
    return regression_metrics(scored, LABEL_COL, "prediction").first()["r2"]


@pytest.mark.parametrize("family", ["linear", "decision_tree", "random_forest", "gbt"])
def test_planted_signal_is_recovered(planted, family):
    fit = models.fit_family(planted.filter("split = 'train'"), family)
    assert r2_on_validation(fit.model, planted) > 0.95


def test_poisson_predictions_positive_and_finite(planted):
    fit = models.fit_family(planted.filter("split = 'train'"), "poisson")
    preds = [r["prediction"] for r in fit.model.transform(planted.filter("split = 'validation'")).collect()]
    assert preds and all(p > 0 and p < float("inf") for p in preds)


def test_save_and_load_give_same_predictions(planted, tmp_path):
    fit = models.fit_family(planted.filter("split = 'train'"), "decision_tree")
    path = str(tmp_path / "m")
    models.save_model(fit.model, path, {"family": "decision_tree"})
    loaded, meta = models.load_model(path)
    rows = planted.filter("split = 'validation'")
    a = sorted((r["window_start"], r["zone_lon"], r["prediction"]) for r in models.predictions(fit.model, rows).collect())
    b = sorted((r["window_start"], r["zone_lon"], r["prediction"]) for r in models.predictions(loaded, rows).collect())
    assert a == b and meta["family"] == "decision_tree"
    with pytest.raises(FileNotFoundError):
        models.load_model(str(tmp_path / "missing"))


def test_permutation_importance_ranks_planted_feature(planted):
    fit = models.fit_family(planted.filter("split = 'train'"), "linear")
    imp = training.permutation_importance(fit.model, planted.filter("split = 'validation'"))
    rows = imp.collect()
    assert [r["feature"] for r in rows][0] == "lag_1"
    assert len(rows) == len(FEATURE_COLS)
    assert {r["feature"]: r["importance"] for r in rows}["is_late_night"] == 0.0
    assert len({r["baseline_rmse"] for r in rows}) == 1


def test_compare_selects_lowest_validation_mae(spark, planted):
    families = ("linear", "poisson", "decision_tree")
    comparison, fits = models.compare_models(spark, planted, {}, families=families)
    rows = comparison.collect()
    assert len(rows) == 2 * len(families)
    selected = {r["family"] for r in rows if r["selected"]}
    assert len(selected) == 1
    val = {r["family"]: r["mae"] for r in rows if r["split"] == "validation"}
    assert val[selected.pop()] == min(val.values())
    for r in rows:
        assert r["training_time_seconds"] == fits[r["family"]].seconds


@pytest.mark.parametrize("label, best", [("3 + 2 * lag_1", "linear"), ("if(lag_1 > 50, 9, 1) * if(lag_2 > 50, 9, 1)", "gbt")])
def test_boosted_trees_are_refitted_while_families_are_compared(spark, planted, tmp_path, monkeypatch, label, best):
    rows = planted.withColumn(LABEL_COL, F.expr(label).cast("double"))
    params = {"linear": {"regParam": 0.1}, "gbt": {"maxIter": 3, "maxDepth": 3}}
    _, alone = models.refit_best(rows, best, params[best])
    expected = regression_metrics(alone, LABEL_COL, "prediction").first()["mae"]
    refit, compare, started = models.refit_best, models.compare_models, threading.Event()

    def noted_refit(split_df, family, values=None):
        started.set()
        return refit(split_df, family, values)

    def compare_after_start(*args, **kwargs):
        assert started.wait(30), "no refit began before the comparison had ended"
        return compare(*args, **kwargs)

    monkeypatch.setattr(models, "refit_best", noted_refit)
    monkeypatch.setattr(models, "compare_models", compare_after_start)
    _, metadata = training.train_and_save(spark, rows, params, str(tmp_path / "model"))
    assert metadata["best_model_name"] == best
    assert metadata["test_mae"] == pytest.approx(expected)


def test_unknown_family_is_rejected():
    with pytest.raises(models.UnknownFamilyError):
        models.build_estimator("xgboost", {})


def test_resolve_params_latest_valid_entry_wins(spark):
    # Tuning entries below are made up for the test, including invalid ones.
    t0 = dt.datetime(2009, 1, 27, 9)
    rows = [
        ("linear", '{"regParam": 0.05, "elasticNetParam": 0.0}', t0),
        ("gbt", '{"maxIter": 80, "maxDepth": 5, "stepSize": 0.1}', t0),
        ("gbt", '{"maxIter": 100, "maxDepth": 6, "stepSize": 0.05}', t0 + dt.timedelta(hours=5)),
        ("Random_Forest ", '{"numTrees": 40}', t0),
        ("xgboost", '{"eta": 0.3}', t0),
        ("poisson", '{regParam: 0.2', t0 + dt.timedelta(hours=9)),
        ("decision_tree", '{"maxDepth": "deep"}', t0),
    ]
    tuned = spark.createDataFrame(rows, "family string, params string, saved_at timestamp")
    got = {r["family"]: (r["source"], dict(r["params"])) for r in models.resolve_model_params(spark, tuned).collect()}
    assert got["linear"] == ("tuned", {"regParam": 0.05, "elasticNetParam": 0.0})
    assert got["gbt"] == ("tuned", {"maxIter": 100.0, "maxDepth": 6.0, "stepSize": 0.05})
    assert got["poisson"] == ("default", {"regParam": 0.1})
    assert got["random_forest"] == ("default", {"numTrees": 80.0, "maxDepth": 12.0, "minInstancesPerNode": 1.0})
    assert got["decision_tree"][0] == "default"
    reasons = {(r["family"], r["reason"]) for r in models.rejected_params(tuned).collect()}
    assert ("xgboost", "unknown family") in reasons and ("poisson", "unreadable params") in reasons
    assert ("Random_Forest ", "unknown family") in reasons


def test_forest_does_not_depend_on_row_layout(spark):
    from pyspark.sql import functions as F

    from cabcast.operators.demand import FEATURE_COLS, LABEL_COL
    from cabcast.plans.models import fit_family

    cells = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(9)).cast("double").alias(c) for c in FEATURE_COLS]
    rows = spark.range(600).select("id", *cells).withColumn(LABEL_COL, F.col(FEATURE_COLS[0]) * 2 + F.col(FEATURE_COLS[1]))
    results = []
    for parts in (3, 7):
        model = fit_family(rows.repartition(parts), "random_forest", {"numTrees": 5, "maxDepth": 4}).model
        results.append([r["prediction"] for r in model.transform(rows).orderBy("id").collect()])
    assert results[0] == results[1]


def test_training_reads_what_tuning_has_stored(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = training.tune_demand_model(spark, folder, ["linear"], str(tmp_path / "tuned")).first()
    params = training.resolved_params(spark, folder, str(tmp_path / "tuned"))
    assert params["linear"] == json.loads(found["params"])
    assert params["gbt"] == training.resolved_params(spark, folder)["gbt"]


def test_training_rows_keep_several_cores_busy():
    assert [models.partition_count(n) for n in (1, 25_000, 260_000, 2_600_000, 40_000_000)] == [1, 1, 11, 16, 160]
