"""Forecasts further ahead, how far to trust them, and whether retraining pays."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.stats import exact_quantiles
from cabcast.functions.time import WINDOW_MINUTES, calendar_columns
from cabcast.operators.cleaning import clean_trips
from cabcast.operators.demand import FEATURE_COLS, LABEL_COL, VALIDATION_FROM, demand_lags, next_windows
from cabcast.plans import models, tables, training
from cabcast.session import new_work_path

KEYS = ["window_start", "zone_lon", "zone_lat"]


# ---- the coming two hours -------------------------------------------------------

def forecasts_ahead(lagged: DataFrame, model, issue_from=training.PREDICT_FROM, issue_until=training.PREDICT_UNTIL,
                    steps: int = 8, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Demand of each active zone for the next ``steps`` windows, issued anew at every window start.

    ``lagged`` are demand rows with lags.  A step's lags are actual counts before
    the time of issue and predictions after it, so all steps of a forecast follow
    from one row and only the actual counts are joined.
    """
    issued = next_windows(lagged, minutes).where((F.col("window_start") >= F.lit(issue_from)) & (F.col("window_start") < F.lit(issue_until)))
    now = issued.select(F.col("window_start").alias("issued_at"), "zone_lon", "zone_lat", "lag_1", "lag_2")
    done = []
    for step in range(1, steps + 1):
        at = (F.col("issued_at") + F.make_interval(mins=F.lit(minutes * (step - 1)))).alias("window_start")
        featured = now.select("issued_at", "zone_lon", "zone_lat", "lag_1", "lag_2", *done, at).select("*", *calendar_columns("window_start"))
        row = F.struct(F.lit(step).alias("step"), "window_start", "lag_1", "lag_2", "prediction").alias(f"step_{step}")
        now = model.transform(featured).select("issued_at", "zone_lon", "zone_lat", F.col("prediction").alias("lag_1"), F.col("lag_1").alias("lag_2"), *done, row)
        done.append(f"step_{step}")
    each = now.select("issued_at", "zone_lon", "zone_lat", F.inline(F.array(*done)))
    counts = lagged.select(*KEYS, F.col("trip_count").cast("double").alias("trip_count"))
    return each.join(counts, KEYS, "left").select("issued_at", "step", "window_start", "zone_lon", "zone_lat", "lag_1", "lag_2", "prediction", "trip_count")


def forecast_two_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hour forecasts of the replay week by the saved model."""
    training.ensure_trained(spark, data_dir)
    model, path = training.saved_model(spark, data_dir), new_work_path(spark, "demand")
    demand_lags(clean_trips(tables.trips(spark, data_dir))).write.parquet(path)
    return forecasts_ahead(spark.read.parquet(path), model)


# ---- ranges -----------------------------------------------------------------------

def with_ranges(judged: DataFrame, predicted: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Add ``lower``, ``upper`` and ``inside`` to predictions.

    A range is as wide, in units that grow with the root of demand, as errors on
    the ``judged`` rows were in the share ``coverage`` of cases; without such rows
    it is unknown.
    """
    unit = F.sqrt(F.greatest("prediction", F.lit(1.0)))
    errors = judged.select((F.abs(F.col("prediction") - F.col(LABEL_COL)) / unit).alias("error"))
    margin = F.lit(exact_quantiles(errors, "error", [coverage])[coverage]).cast("double")
    ranged = predicted.withColumns({"lower": F.col("prediction") - margin * unit, "upper": F.col("prediction") + margin * unit})
    return ranged.withColumn("inside", F.col(LABEL_COL).between(F.col("lower"), F.col("upper")))


def forecast_intervals(spark: SparkSession, data_dir: str, family: str = "gbt", coverage: float = 0.9) -> DataFrame:
    """Test-week forecasts with ranges that hold in ``coverage`` of cases, judged by the validation rows."""
    table = training.build_table(training.split_rows(spark, data_dir), new_work_path(spark, "training_table"))
    model = training.fit_on_train(spark, data_dir, family, table).model
    judged, predicted = (models.predictions(model, table.where(F.col("split") == split)) for split in ("validation", "test"))
    return with_ranges(judged, predicted, coverage).select(*KEYS, F.col(LABEL_COL).alias("trip_count"), "prediction", "lower", "upper", "inside")


# ---- daily retraining -----------------------------------------------------------------

def daily_refits(rows: DataFrame, family: str, params: dict[str, float], first: dt.datetime = VALIDATION_FROM, days: int = 10, at_once: int = 5) -> DataFrame:
    """For each day, the error of a model fitted on all rows before it and of one fitted before ``first``.

    One row a day that has rows.  Fits are independent, so ``at_once`` of them
    share the cluster.
    """
    spark = rows.sparkSession
    kept = models.persisted(models.stored(rows.select(*FEATURE_COLS, "window_start", LABEL_COL)))
    per_day = {r["day"]: r["n"] for r in kept.groupBy(F.to_date("window_start").alias("day")).agg(F.count("*").alias("n")).collect()}
    starts = [first + dt.timedelta(days=i) for i in range(days)]
    starts = [s for s in starts if s.date() in per_day]
    until = sorted({first, *starts})

    def fitted(end: dt.datetime):
        return models.fit_family(kept.where(F.col("window_start") < F.lit(end)), family, params).model

    try:
        with ThreadPoolExecutor(at_once) as pool:
            fits = dict(zip(until, pool.map(fitted, until), strict=True))

        def error(model, start: dt.datetime) -> float:
            day = kept.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(start + dt.timedelta(days=1))))
            return model.transform(day).agg(F.avg(F.abs(F.col("prediction") - F.col(LABEL_COL)))).first()[0]

        out = [(s.date(), sum(n for d, n in per_day.items() if d < s.date()), per_day[s.date()], error(fits[s], s), error(fits[first], s)) for s in starts]
    finally:
        kept.unpersist()
    return spark.createDataFrame(out, "day date, fit_rows bigint, row_count bigint, refitted_mae double, frozen_mae double")


def backtest_daily_refits(spark: SparkSession, data_dir: str, family: str = "gbt") -> DataFrame:
    """Whether a model refitted every midnight beats the one that is kept."""
    return daily_refits(training.split_rows(spark, data_dir), family, training.resolved_params(spark, data_dir)[family])
