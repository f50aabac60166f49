"""Training plan: feature table, model comparison, refit, diagnostics and scoring.

Raw trips -> clean events -> zone demand with exact lags -> model frame
-> chronological split -> five fitted families -> the best one refit on
train plus validation -> saved model with metadata.  The saved model is
what the backfill and the streaming forecaster load.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.operators import cleaning, demand
from cabcast.operators.demand import FEATURE_COLS, LABEL_COL, TEST_FROM, VALIDATION_FROM
from cabcast.operators.forecasts import error_by_quantile, regression_metrics, residuals, top_forecasts
from cabcast.operators.permutation import permuted_copies
from cabcast.plans import models, tables
from cabcast.session import ensure_utc, new_work_path, shared_dir, stable_work_path
from cabcast.sources.params import read_tuned_params

# Scoring starts one window after two lags are available in the replay week.
PREDICT_FROM = dt.datetime(2009, 1, 27, 0, 45)
PREDICT_UNTIL = dt.datetime(2009, 2, 1)

TRAINING_COLS = FEATURE_COLS + ["trip_count", "window_start", LABEL_COL, "split"]
TUNED_COLS = ["family", "params", "saved_at"]


# ---- feature table ------------------------------------------------------------

def training_frame(trips: DataFrame, validation_from=VALIDATION_FROM, test_from=TEST_FROM) -> DataFrame:
    """Lazy model table from normalised trips: clean, count, lag, label, split."""
    events = cleaning.clean_trips(trips)
    features = demand.demand_features(demand.demand_lags(events))
    frame = demand.model_frame(features)
    return demand.time_split(frame, validation_from, test_from).select(*TRAINING_COLS)


def build_training_table(spark: SparkSession, trips: DataFrame, out_path: str) -> DataFrame:
    """Write the model table (Parquet) and return it read back.

    An existing table at ``out_path`` is never replaced; the write fails.

    Writing cuts the lineage, so every later fit starts from the stored
    table rather than recomputing cleaning and lags.
    """
    return build_table(training_frame(trips), out_path)


def build_table(frame: DataFrame, out_path: str) -> DataFrame:
    """Write model rows and return them read back."""
    frame.write.mode("errorifexists").parquet(out_path)
    return frame.sparkSession.read.parquet(out_path)


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table from a data folder into the shared work folder."""
    ensure_utc(spark)
    return build_training_table(spark, tables.trips(spark, data_dir), new_work_path(spark, "training_table"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy time-split model rows of a data folder."""
    ensure_utc(spark)
    return training_frame(tables.trips(spark, data_dir))


def resolved_params(spark: SparkSession, data_dir: str, tuned_path: str | None = None) -> dict[str, dict[str, float]]:
    """Parameters by family from the latest tuning entries of the data folder and of ``tuned_path``.

    The folder may have no entries; a ``tuned_path`` without any is an error.
    """
    found = [read_tuned_params(spark, tuned_path).select(*TUNED_COLS)] if tuned_path else []
    try:
        found.append(tables.tuned_params(spark, data_dir).select(*TUNED_COLS))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return models.params_by_family(spark, reduce(DataFrame.unionByName, found) if found else None)


# ---- single-family fits ---------------------------------------------------------

def fit_on_train(spark: SparkSession, data_dir: str, family: str, split_df: DataFrame | None = None):
    """``family`` fitted on the training weeks with its resolved parameters."""
    split_df = split_df if split_df is not None else split_rows(spark, data_dir)
    params = resolved_params(spark, data_dir)[family]
    return models.fit_family(split_df.filter(F.col("split") == "train"), family, params)


def fit_and_predict_validation(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Fit ``family`` on the training weeks and predict the validation rows."""
    split_df = split_rows(spark, data_dir)
    fit = fit_on_train(spark, data_dir, family, split_df)
    return models.predictions(fit.model, split_df.filter(F.col("split") == "validation"))


# ---- comparison, refit and the saved model -------------------------------------

def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = split_rows(spark, data_dir)
    comparison, _ = models.compare_models(
        spark, split_df, resolved_params(spark, data_dir)
    )
    return comparison


def refit_best_model(spark: SparkSession, data_dir: str, family: str | None = None, model_path: str | None = None) -> DataFrame:
    """Refit the chosen family (default: the comparison's pick), save the model and predict the test weeks.

    A given ``model_path`` must not exist yet.
    """
    table = build_table(split_rows(spark, data_dir), new_work_path(spark, "training_table"))
    params = resolved_params(spark, data_dir)
    if family is None:
        _, fit, test_pred = models.compare_and_refit(spark, table, params)
    else:
        fit, test_pred = models.refit_best(table, family, params[family])
    save_refit(fit, test_pred, model_path or models.new_attempt(stable_work_path(spark, "refits", *_dataset_fingerprint(spark, data_dir))))
    return test_pred


def save_refit(fit: models.FitResult, test_pred: DataFrame, path: str) -> dict:
    """Measure a refit model on its test predictions, save it with its metadata, and return those."""
    test = regression_metrics(test_pred, LABEL_COL, "prediction").first()
    metadata = {
        "best_model_name": fit.family,
        "best_params": json.dumps(fit.params, sort_keys=True),
        "feature_cols": list(FEATURE_COLS),
        "label_col": LABEL_COL,
        "train_until": VALIDATION_FROM.date().isoformat(),
        "validation_from": VALIDATION_FROM.date().isoformat(),
        "validation_until": TEST_FROM.date().isoformat(),
        "test_from": TEST_FROM.date().isoformat(),
        "test_rmse": test["rmse"],
        "test_mae": test["mae"],
        "test_r2": test["r2"],
    }
    models.save_model(fit.model, path, metadata)
    return metadata


def _dataset_fingerprint(spark: SparkSession, data_dir: str) -> list[str]:
    """The folder, and the name, size and time of each file of the tables that models are trained on."""
    parts = [data_dir]
    for name in (tables.TRIP_RECORDS, tables.TUNED_PARAMS):
        try:
            files = spark.read.parquet(tables.table_path(data_dir, name)).select(
                "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
            ).distinct()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            parts.append(f"{name}:absent")
            continue
        parts.append(f"{name}:{files.agg(F.sum(F.xxhash64(*files.columns).cast('decimal(38,0)'))).first()[0]}")
    return parts


def train_demand_models(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        tuned_path: str | None = None) -> DataFrame:
    """Fit, compare, refit the best family, test once, save model and metadata.

    Returns one row of metadata.  ``model_path`` defaults to a fresh folder
    under a place in the shared work folder keyed by the input tables, where
    ``saved_model`` finds it again; a given ``model_path`` must not exist yet.
    ``tuned_path`` names entries that ``tune_demand_model`` has written.
    """
    ensure_utc(spark)
    if model_path is None:
        model_path = models.new_attempt(stable_work_path(spark, "models", *_dataset_fingerprint(spark, data_dir)))
    table = build_training_table(spark, tables.trips(spark, data_dir), f"{model_path}/training_table")
    _, metadata = train_and_save(spark, table, resolved_params(spark, data_dir, tuned_path), model_path)
    return spark.createDataFrame(
        [metadata],
        "best_model_name string, best_params string, feature_cols array<string>, label_col string, "
        "train_until string, validation_from string, validation_until string, test_from string, "
        "test_rmse double, test_mae double, test_r2 double",
    )


def train_and_save(spark: SparkSession, table: DataFrame, params: dict[str, dict[str, float]], model_path: str) -> tuple[DataFrame, dict]:
    """Compare all families, refit the best one, test it once and save it; return the comparison and the metadata."""
    table = models.persisted(table)
    try:
        comparison, fit, test_pred = models.compare_and_refit(spark, table, params)
        return comparison, save_refit(fit, test_pred, model_path)
    finally:
        table.unpersist()


def saved_model(spark: SparkSession, data_dir: str):
    """The latest model trained on a data folder's tables; a missing one is an error."""
    base = stable_work_path(spark, "models", *_dataset_fingerprint(spark, data_dir))
    found = models.find_saved(base)
    if found is None:
        raise FileNotFoundError(f"no saved model under {base}: run train_demand_models first")
    return models.load_model(found)[0]


def ensure_trained(spark: SparkSession, data_dir: str) -> None:
    """Train and save a model where the data folder's tables have none yet."""
    if models.find_saved(stable_work_path(spark, "models", *_dataset_fingerprint(spark, data_dir))) is None:
        train_demand_models(spark, data_dir)


# ---- diagnostics --------------------------------------------------------------------

def order_free_rmse(scored: DataFrame, by=()) -> DataFrame:
    """RMSE whose sum of squares is exact (decimal), so row order cannot change it.

    Permuting a constant feature leaves every prediction unchanged; with an
    exact sum its RMSE equals the baseline bit for bit, so its importance
    is exactly 0.
    """
    e = F.col("prediction") - F.col(LABEL_COL)
    sq = (e * e).cast("decimal(38,12)")
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(F.sqrt((F.sum(sq) / F.count(F.lit(1))).cast("double")).alias("rmse"))


def permutation_importance(model, validation: DataFrame, feature_cols=FEATURE_COLS, n_repeats: int = 3,
                           seed: int = 42) -> DataFrame:
    """Increase of validation RMSE when each feature alone is permuted.

    All ``len(feature_cols) * n_repeats`` permuted copies are scored in one
    pass and reduced with one grouped aggregation.
    """
    shared_dir(validation.sparkSession)
    validation = validation.checkpoint(eager=True)
    baseline = order_free_rmse(model.transform(validation)).first()["rmse"]
    rows = validation.count()
    copies = permuted_copies(validation, list(feature_cols), n_repeats, seed, rows)
    per_repeat = order_free_rmse(model.transform(copies), by=["__feature", "__repeat"])
    names = F.array(*[F.lit(c) for c in feature_cols])
    return (
        per_repeat.groupBy("__feature")
        .agg(F.avg("rmse").alias("permuted_rmse_mean"))
        .select(
            names[F.col("__feature")].alias("feature"),
            F.lit(baseline).cast("double").alias("baseline_rmse"),
            "permuted_rmse_mean",
            (F.col("permuted_rmse_mean") - F.lit(baseline)).alias("importance"),
        )
        .orderBy(F.desc("importance"), F.asc("feature"))
    )


def permutation_importance_job(spark: SparkSession, data_dir: str, family: str = "gbt",
                               n_repeats: int = 3, seed: int = 42) -> DataFrame:
    split_df = split_rows(spark, data_dir)
    fit = fit_on_train(spark, data_dir, family, split_df)
    validation = split_df.filter(F.col("split") == "validation")
    return permutation_importance(fit.model, validation, FEATURE_COLS, n_repeats, seed)


def surge_errors(rows: DataFrame, fitted: dict, surge: float = 3.0) -> DataFrame:
    """Error of each fitted model and of repeating the last count, on demand surges and elsewhere.

    A row is a surge when its label is at least ``surge`` times its first lag.
    All models score a row in one pass, and one aggregation follows.
    """
    names, scored = list(rows.columns), rows
    for name, model in fitted.items():
        scored = model.transform(scored).select(*names, F.col("prediction").alias(f"by_{name}"))
        names.append(f"by_{name}")
    guesses = [F.struct(F.lit(name).alias("forecaster"), F.col(f"by_{name}").alias("guess")) for name in fitted]
    guesses.append(F.struct(F.lit("last_count").alias("forecaster"), F.col("lag_1").alias("guess")))
    each = scored.select(LABEL_COL, (F.col(LABEL_COL) >= surge * F.col("lag_1")).alias("surge"), F.inline(F.array(*guesses)))
    error = F.col("guess") - F.col(LABEL_COL)
    return each.groupBy("forecaster", "surge").agg(F.count("*").alias("row_count"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))


def surge_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All families fitted on the training weeks and judged on the validation rows."""
    table = build_table(split_rows(spark, data_dir), new_work_path(spark, "training_table"))
    fits = models.fit_families(table.filter(F.col("split") == "train"), resolved_params(spark, data_dir))
    return surge_errors(table.filter(F.col("split") == "validation"), {family: fit.model for family, fit in fits.items()})


def top_test_forecasts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` zones and windows of the test period with the highest predicted demand, ranked."""
    return top_forecasts(refit_best_model(spark, data_dir).withColumnRenamed(LABEL_COL, "trip_count"), k)


def validation_error_by_quantile(spark: SparkSession, data_dir: str, family: str = "gbt") -> DataFrame:
    """Validation error of a fitted family per quartile bucket of actual demand."""
    scored = fit_and_predict_validation(spark, data_dir, family)
    return error_by_quantile(scored, actual=LABEL_COL, prediction="prediction")


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model row, all splits, with the saved forecasting model."""
    ensure_trained(spark, data_dir)
    model = saved_model(spark, data_dir)
    rows = split_rows(spark, data_dir)
    return models.predictions(model, rows, keep=("window_start", "zone_lon", "zone_lat", LABEL_COL, "split")) \
        .select("window_start", "zone_lon", "zone_lat", LABEL_COL, "prediction", "split")


BACKFILL_COLS = ["window_start", "window_end", "zone_lon", "zone_lat", "trip_count",
                 "lag_1", "lag_2", "prediction", "error", "abs_error"]


def backfill_forecast(trips: DataFrame, model, predict_from=PREDICT_FROM, predict_until=PREDICT_UNTIL) -> DataFrame:
    """Batch forecast of a period from raw trips, equal to the stream for in-order input.

    Lags are computed over the whole history, so the first windows of the
    period can use counts from before it.
    """
    lagged = demand.demand_lags(cleaning.clean_trips(trips))
    ready = lagged.filter(
        (F.col("window_start") >= F.lit(predict_from)) & (F.col("window_start") < F.lit(predict_until))
        & F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
    )
    scored = model.transform(ready).withColumn("trip_count", F.col("trip_count").cast("double"))
    return residuals(scored).select(*BACKFILL_COLS)


def backfill_zone_forecast(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the backfill, write the scored rows as a table and return it."""
    ensure_trained(spark, data_dir)
    model = saved_model(spark, data_dir)
    out_path = out_path or new_work_path(spark, "backfill_predictions")
    backfill_forecast(tables.trips(spark, data_dir), model).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


# ---- tuning ---------------------------------------------------------------------------

# Candidate values per family and parameter.
TUNING_GRIDS: dict[str, dict[str, list[float]]] = {
    "linear": {"regParam": [0.01, 0.1, 1.0], "elasticNetParam": [0.0, 0.5]},
    "poisson": {"regParam": [0.01, 0.1, 1.0]},
    "decision_tree": {"maxDepth": [6, 12], "minInstancesPerNode": [1, 5]},
    "random_forest": {"numTrees": [20, 60], "maxDepth": [8, 12]},
    "gbt": {"maxIter": [20, 50], "maxDepth": [4, 6]},
}


def candidates(grid: dict[str, list[float]]) -> list[dict[str, float]]:
    """Every combination of a grid's values."""
    return [dict(zip(grid, map(float, values), strict=True)) for values in itertools.product(*grid.values())]


def _held_out_errors(learned: DataFrame, judged: DataFrame, family: str, tried: list[dict[str, float]], metric: str) -> list[float]:
    """Errors on ``judged`` rows of fits on ``learned`` rows, one for each of ``tried``.

    Boosted trees that differ only in ``maxIter`` are one fit: the shorter are its beginnings.
    """
    longest = max(tried, key=lambda params: params.get("maxIter", 0))
    model = models.build_estimator(family, longest).fit(learned)
    if len(tried) == 1:
        return [regression_metrics(model.transform(judged), LABEL_COL, "prediction").first()[metric]]
    errors = model.stages[-1].evaluateEachIteration(models.assemble_features(judged), {"mae": "absolute", "rmse": "squared"}[metric])
    errors = [errors[int(params["maxIter"]) - 1] for params in tried]
    return [math.sqrt(e) for e in errors] if metric == "rmse" else errors


def tune_families(train: DataFrame, grids: dict[str, dict[str, list[float]]], folds: int = 3,
                  at_once: int = 8, metric: str = "rmse") -> dict[str, tuple[dict[str, float], float]]:
    """Cross-validate a grid per family inside the training period with time-block folds.

    Rows are assigned to ``folds`` consecutive blocks of window start (by
    hour of the training period), so a fold never mixes times with its
    neighbours.  Returns each family's best parameters and their mean error by
    ``metric``, ``rmse`` or ``mae``.  All families learn from the same stored
    folds; fits are independent, so ``at_once`` of them share the cluster.
    """
    at, train = F.unix_timestamp("window_start"), models.stored(train.select(*FEATURE_COLS, LABEL_COL, "window_start"))
    lo, hi = train.agg(F.min(at), F.max(at)).first()
    if lo is None:
        raise models.EmptyTrainingSetError("no rows to tune on: the training period holds no feature rows")
    fold = F.least(F.floor((at - lo) * F.lit(folds) / F.lit(hi - lo + 1)), F.lit(folds - 1))
    rows = train.select(*FEATURE_COLS, LABEL_COL, fold.cast("int").alias("fold"))
    learned = [models.persisted(models.arranged(rows.where(F.col("fold") != i).drop("fold"))) for i in range(folds)]
    judged = [models.persisted(rows.where(F.col("fold") == i).drop("fold")) for i in range(folds)]
    fits = []
    for family in reversed(list(grids)):  # the families that take longest come last in a grid
        shared: dict[tuple, list[dict[str, float]]] = {}
        for params in candidates(grids[family]):
            shared.setdefault(tuple(v for k, v in params.items() if family != "gbt" or k != "maxIter"), []).append(params)
        fits += [(i, family, tried) for tried in shared.values() for i in range(folds)]
    try:
        for i, part in enumerate(judged):
            if part.count() == 0:
                raise ValueError(f"no rows to judge by in block {i} of the training period")
        with ThreadPoolExecutor(at_once) as pool:
            errors = list(pool.map(lambda fit: _held_out_errors(learned[fit[0]], judged[fit[0]], *fit[1:], metric), fits))
    finally:
        for part in learned + judged:
            part.unpersist()
    found = {}
    for family, grid in grids.items():
        means = [
            sum(e for (_, name, tried), each in zip(fits, errors, strict=True) if name == family for p, e in zip(tried, each, strict=True) if p == params) / folds
            for params in candidates(grid)
        ]
        best = min(range(len(means)), key=means.__getitem__)
        found[family] = candidates(grid)[best], means[best]
    return found


def tune_demand_model(spark: SparkSession, data_dir: str, families=None,
                      out_path: str | None = None) -> DataFrame:
    """Tune each family inside the training weeks and store the winners as tuned entries."""
    families = families or list(models.FAMILIES)
    split_df = split_rows(spark, data_dir)
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    tuned = tune_families(split_df.filter(F.col("split") == "train"), {family: TUNING_GRIDS[family] for family in families})
    rows = [(family, json.dumps(params, sort_keys=True), saved_at, rmse) for family, (params, rmse) in tuned.items()]
    out = spark.createDataFrame(rows, "family string, params string, saved_at timestamp, cv_rmse double")
    out_path = out_path or new_work_path(spark, "tuned_params")
    out.select(*TUNED_COLS).write.mode("append").parquet(out_path)
    return out


TUNED_TRAINING_SCHEMA = "family string, params map<string,double>, candidates int, cv_mae double, validation_mae double, selected boolean"


def tune_and_train(spark: SparkSession, table: DataFrame, tuned_path: str, model_path: str, grids: dict[str, dict[str, list[float]]] | None = None) -> DataFrame:
    """Tune every family of ``grids`` on the training rows, then train, choose and save a model with the winners.

    The winners are appended to ``tuned_path`` as entries that later training
    reads.  One row a family; test rows are used once, for the metadata.
    """
    grids = TUNING_GRIDS if grids is None else grids
    tuned = tune_families(table.filter(F.col("split") == "train"), grids, metric="mae")
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    entries = [(family, json.dumps(params, sort_keys=True), saved_at) for family, (params, _) in tuned.items()]
    spark.createDataFrame(entries, "family string, params string, saved_at timestamp").write.mode("append").parquet(tuned_path)
    params = {family: found for family, (found, _) in tuned.items()}
    comparison, _ = train_and_save(spark, table, params, model_path)
    judged = {r["family"]: r for r in comparison.filter("split = 'validation'").collect()}
    rows = [
        (family, params[family], math.prod(map(len, grids[family].values())), error, judged[family]["mae"], judged[family]["selected"])
        for family, (_, error) in tuned.items()
    ]
    return spark.createDataFrame(rows, TUNED_TRAINING_SCHEMA)


def tune_and_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and train on a data folder; entries and model go to new folders of the shared one."""
    path = new_work_path(spark, "tuned_model")
    table = build_training_table(spark, tables.trips(spark, data_dir), f"{path}/training_table")
    return tune_and_train(spark, table, f"{path}/tuned_params", f"{path}/model")
