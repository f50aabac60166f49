"""Demand regressors: parameter resolution, estimators, fitting and evaluation.

Five MLlib families are offered.  Hyperparameters come from the latest
valid tuned entry of a family, else from the built-in defaults below.
Fitting is the only eager step; everything around it stays lazy.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.codec import finite, strict_object
from cabcast.operators.demand import FEATURE_COLS, LABEL_COL
from cabcast.operators.forecasts import regression_metrics
from cabcast.session import new_work_path

log = logging.getLogger(__name__)

# Families in tie-break order.
FAMILIES = ("linear", "poisson", "decision_tree", "random_forest", "gbt")

# Built-in hyperparameters per family, used when no tuned entry exists.
DEFAULT_PARAMS: dict[str, dict[str, float]] = {
    "linear": {"regParam": 0.1, "elasticNetParam": 0.0},
    "poisson": {"regParam": 0.1},
    "decision_tree": {"maxDepth": 12, "minInstancesPerNode": 1},
    "random_forest": {"numTrees": 80, "maxDepth": 12, "minInstancesPerNode": 1},
    "gbt": {"maxIter": 120, "maxDepth": 6, "stepSize": 0.1},
}

# Settings that are part of a family's definition rather than tuned.  Forests and
# single trees, which grow deep, also cache each row's node id between levels
# (``cacheNodeIds``), which saves shipping the growing trees to every task and
# leaves the fitted model unchanged.  For the many shallow trees of boosting,
# storing the ids takes longer than finding them again.  With a checkpoint folder
# set, learners cut lineage every ``checkpointInterval`` iterations.
FIXED_SETTINGS: dict[str, dict] = {
    "linear": {"maxIter": 50},
    "poisson": {"family": "poisson", "link": "log", "maxIter": 50},
    "decision_tree": {"seed": 42, "cacheNodeIds": True},
    "random_forest": {"seed": 42, "cacheNodeIds": True},
    "gbt": {"seed": 42},
}

INTEGER_PARAMS = {"maxDepth", "minInstancesPerNode", "numTrees", "maxIter", "maxBins", "checkpointInterval"}

PARAMS_MAP = T.MapType(T.StringType(), T.DoubleType())


class UnknownFamilyError(ValueError):
    """A model family outside ``FAMILIES``."""


class EmptyTrainingSetError(ValueError):
    """There are no rows to fit a model on."""


def _regressor(family: str):
    return {
        "linear": LinearRegression,
        "poisson": GeneralizedLinearRegression,
        "decision_tree": DecisionTreeRegressor,
        "random_forest": RandomForestRegressor,
        "gbt": GBTRegressor,
    }[family]


def build_estimator(family: str, params: dict[str, float] | None = None,
                    feature_cols=FEATURE_COLS, label_col: str = LABEL_COL) -> Pipeline:
    """Assembler plus regressor of one family; unknown families are rejected."""
    if family not in FAMILIES:
        raise UnknownFamilyError(f"unknown model family {family!r}; expected one of {FAMILIES}")
    params = DEFAULT_PARAMS[family] if params is None else params
    settings = dict(FIXED_SETTINGS[family])
    for name, value in params.items():
        settings[name] = int(value) if name in INTEGER_PARAMS else float(value)
    reg = _regressor(family)(featuresCol="features", labelCol=label_col, predictionCol="prediction")
    unknown = [k for k in settings if not reg.hasParam(k)]
    if unknown:
        raise ValueError(f"{family} does not take parameters {unknown}")
    reg.setParams(**settings)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, reg])


def assemble_features(df: DataFrame, feature_cols=FEATURE_COLS, output: str = "features") -> DataFrame:
    """The nine features, unscaled and in model order, as one ML vector column."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output, handleInvalid="error").transform(df)


# ---- tuned parameters -----------------------------------------------------------

def _parsed(tuned: DataFrame) -> DataFrame:
    parsed = strict_object("params", PARAMS_MAP)
    usable_map = F.when(F.forall(F.map_values(parsed), lambda v: finite(v).isNotNull()), parsed)
    return tuned.select(
        "family", "params", "saved_at", usable_map.alias("m"),
        F.col("family").isin(*FAMILIES).alias("known"),
    )


def rejected_params(tuned: DataFrame) -> DataFrame:
    """Entries that cannot be used, with the reason: unknown family or unreadable params."""
    p = _parsed(tuned)
    reason = (
        F.when(~F.coalesce(F.col("known"), F.lit(False)), F.lit("unknown family"))
        .when(F.col("m").isNull(), F.lit("unreadable params"))
    )
    return p.select("family", "params", "saved_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def resolve_model_params(spark: SparkSession, tuned: DataFrame | None) -> DataFrame:
    """Parameters per family: the latest usable tuned entry, else the defaults.

    A usable entry names a family exactly (case and spaces count) and holds
    a JSON object of numbers.  Ties on ``saved_at`` go to the larger params
    text.  Entries are not merged with defaults.
    """
    defaults = spark.createDataFrame(
        [(f, {k: float(v) for k, v in DEFAULT_PARAMS[f].items()}) for f in FAMILIES],
        T.StructType([T.StructField("family", T.StringType()), T.StructField("default_params", PARAMS_MAP)]),
    )
    if tuned is None:
        return defaults.select("family", F.lit("default").alias("source"), F.col("default_params").alias("params"))
    usable = _parsed(tuned).filter(F.col("known") & F.col("m").isNotNull())
    latest = usable.groupBy("family").agg(F.max_by("m", F.struct("saved_at", "params")).alias("tuned_params"))
    joined = defaults.join(F.broadcast(latest), "family", "left")
    return joined.select(
        "family",
        F.when(F.col("tuned_params").isNotNull(), F.lit("tuned")).otherwise(F.lit("default")).alias("source"),
        F.coalesce(F.col("tuned_params"), F.col("default_params")).alias("params"),
    )


def params_by_family(spark: SparkSession, tuned: DataFrame | None) -> dict[str, dict[str, float]]:
    """Resolved parameters as a dict (five small rows), logging rejected entries."""
    if tuned is not None:
        for row in rejected_params(tuned).collect():
            log.warning("ignoring tuned entry %r (%s): %s", row["family"], row["reason"], row["params"])
    rows = resolve_model_params(spark, tuned).collect()
    return {r["family"]: dict(r["params"]) for r in rows}


# ---- fitting and evaluation -----------------------------------------------------

@dataclass
class FitResult:
    family: str
    params: dict[str, float]
    model: PipelineModel
    seconds: float


# Learners draw samples by partition, so how rows are dealt must depend on nothing but the rows.  Small
# partitions keep more cores busy; beyond ``SMALL_PARTITIONS`` of them, starting tasks would take over.
ROWS_PER_PARTITION = 250_000
ROWS_PER_SMALL_PARTITION = 25_000
SMALL_PARTITIONS = 16


def partition_count(rows: int) -> int:
    """How many partitions ``rows`` training rows are dealt into."""
    return max(math.ceil(rows / ROWS_PER_PARTITION), min(SMALL_PARTITIONS, math.ceil(rows / ROWS_PER_SMALL_PARTITION)))


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    Tree learners run hundreds of short jobs, and each of them goes through all
    that its input was made from, even where that is cached.
    """
    rows.write.parquet(path := new_work_path(rows.sparkSession, "learned_rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def arranged(train: DataFrame) -> DataFrame:
    """Deal and sort rows by their values alone, so that equal rows give equal models on any cluster."""
    rows = train.count()
    if rows == 0:
        raise EmptyTrainingSetError("no rows to fit: the training period holds no feature rows")
    return train.repartition(partition_count(rows), *train.columns).sortWithinPartitions(*train.columns)


def fit_families(train: DataFrame, params: dict[str, dict[str, float]], feature_cols=FEATURE_COLS, label_col: str = LABEL_COL,
                 at_once: int = 1) -> dict[str, FitResult]:
    """Fit several families, each with its parameters, on rows that are stored and arranged once; time each fit (wall clock).

    With ``at_once`` above 1, so many fits share the cluster, and their times include waiting for each other.
    """
    estimators = {family: build_estimator(family, values, feature_cols, label_col) for family, values in params.items()}
    data = persisted(arranged(stored(train)))

    def timed(family: str) -> FitResult:
        started = time.perf_counter()
        model = estimators[family].fit(data)
        return FitResult(family, dict(params[family]), model, time.perf_counter() - started)

    try:
        data.count()
        with ThreadPoolExecutor(at_once) as pool:
            return dict(zip(estimators, pool.map(timed, estimators), strict=True))
    finally:
        data.unpersist()


def fit_family(train: DataFrame, family: str, params: dict[str, float] | None = None,
               feature_cols=FEATURE_COLS, label_col: str = LABEL_COL) -> FitResult:
    """Fit one family and time the fit (wall clock)."""
    return fit_families(train, {family: DEFAULT_PARAMS[family] if params is None else params}, feature_cols, label_col)[family]


def predictions(model: PipelineModel, rows: DataFrame, keep=("window_start", "zone_lon", "zone_lat", LABEL_COL)) -> DataFrame:
    """Score rows and keep the key, label and an unclipped, unrounded prediction."""
    return model.transform(rows).select(*keep, "prediction")


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


COMPARISON_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("training_time_seconds", T.DoubleType()),
    T.StructField("params", PARAMS_MAP),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("selected", T.BooleanType()),
])


def compare_models(spark: SparkSession, split_df: DataFrame, params: dict[str, dict[str, float]],
                   families=None, at_once: int = 1) -> tuple[DataFrame, dict[str, FitResult]]:
    """Fit each family (by default those with parameters) on train; metrics on train and validation; pick the lowest validation MAE.

    Returns the ten-row comparison and the fitted models.  Metrics of both
    splits come from one grouped aggregation per family.  ``at_once`` is as for ``fit_families``.
    """
    families = families or tuple(f for f in FAMILIES if not params or f in params)
    scored_rows = persisted(split_df.filter(F.col("split").isin("train", "validation")))
    metrics: dict[tuple[str, str], dict] = {}
    try:
        fits = fit_families(scored_rows.filter(F.col("split") == "train"), {f: params.get(f) or DEFAULT_PARAMS[f] for f in families}, at_once=at_once)
        for family, fit in fits.items():
            rows = regression_metrics(fit.model.transform(scored_rows), LABEL_COL, "prediction", by=["split"]).collect()
            for r in rows:
                metrics[(family, r["split"])] = r.asDict()
    finally:
        scored_rows.unpersist()
    order = {f: i for i, f in enumerate(FAMILIES)}

    def val_mae(f):
        m = metrics.get((f, "validation"), {}).get("mae")
        return (float("inf") if m is None else m, order[f])

    best = min(families, key=val_mae)
    out = []
    for family in families:
        for split in ("train", "validation"):
            m = metrics.get((family, split), {})
            out.append((family, split, float(fits[family].seconds),
                        {k: float(v) for k, v in fits[family].params.items()},
                        m.get("rmse"), m.get("mae"), m.get("r2"), family == best))
    return spark.createDataFrame(out, COMPARISON_SCHEMA), fits


def selected_family(comparison: DataFrame) -> str:
    return comparison.filter("selected").select("family").first()["family"]


def refit_best(split_df: DataFrame, family: str, params: dict[str, float] | None = None) -> tuple[FitResult, DataFrame]:
    """Refit on train and validation rows together and predict the test rows once."""
    fit = fit_family(split_df.filter(F.col("split").isin("train", "validation")), family, params)
    test = split_df.filter(F.col("split") == "test")
    return fit, predictions(fit.model, test)


def compare_and_refit(spark: SparkSession, split_df: DataFrame, params: dict[str, dict[str, float]]) -> tuple[DataFrame, FitResult, DataFrame]:
    """Compare all families and refit the best one; return the comparison, the refit and its test predictions.

    Boosting runs hundreds of short jobs one after another, which leave most of a
    cluster idle.  So the families learn side by side, and boosted trees are refitted
    in the meantime; that refit is dropped where another family is chosen.
    """
    with ThreadPoolExecutor(1) as pool:
        boosted = pool.submit(refit_best, split_df, "gbt", params["gbt"]) if "gbt" in params else None
        comparison, _ = compare_models(spark, split_df, params, at_once=len(FAMILIES))
        best = selected_family(comparison)
        fit, test_pred = boosted.result() if best == "gbt" else refit_best(split_df, best, params[best])
    return comparison, fit, test_pred


def save_model(model: PipelineModel, path: str, metadata: dict) -> None:
    """Save the pipeline and a JSON metadata sidecar next to it.

    The metadata is written last, so its presence marks a complete save.  An
    existing model at ``path`` is never replaced; the save fails.
    """
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metadata, default=str),)], "metadata string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/metadata")


def load_model(path: str) -> tuple[PipelineModel, dict]:
    """Load a saved pipeline and its metadata; a missing model is an error."""
    spark = SparkSession.getActiveSession()
    text = _first_text(spark, f"{path}/metadata", "value")
    if text is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(f"{path}/model"), json.loads(text)


def _first_text(spark: SparkSession, path: str, wanted: str) -> str | None:
    """From the newest text file at ``path`` the wanted column, or None where nothing is.  Other read errors are not hidden."""
    try:
        rows = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("at"))
        row = rows.orderBy(F.desc("at"), "file").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else row[wanted]


def new_attempt(base: str) -> str:
    """A fresh folder under ``base`` for one save; nothing is ever overwritten."""
    return f"{base.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def find_saved(base: str) -> str | None:
    """The latest completely saved model in one of the attempt folders under ``base``, if any."""
    found = _first_text(SparkSession.getActiveSession(), f"{base.rstrip('/')}/*/metadata", "file")
    return None if found is None else found.rsplit("/metadata/", 1)[0]
