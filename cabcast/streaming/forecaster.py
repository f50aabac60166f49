"""Structured Streaming zone-demand forecaster.

Landed trip records (Kafka or files) are decoded and counted per zone and
window.  An event is late, by the rule of ``streaming.lateness``, when an
event published before it was picked up two hours or more after its window
ended.  Topic partitions arrive interleaved, so that judgement is final only
once every partition has passed the publish position in question; until then
an event keeps its position in the state.  Results therefore depend on
neither batch sizes nor trigger timing.

Each micro-batch reads the snapshot that the one before it wrote and writes
its own: counts of open windows (``open``), the earliest publish position per
time slot (``slots``), the last position of each partition (``heads``) and
``progress``.  Snapshots cover open windows only, so their size does not grow
with the stream.  The batch also writes, under ``epoch=E``: ``updates``
(running totals it changed), ``live`` (forecasts from running counts), and for
windows that closed ``final_counts``, ``predictions`` and ``metrics``.  With
``ahead``, ``issued`` has forecasts of coming windows from the counts so far, and
``next`` those from final counts.

All of an epoch's tables are replaced together, so a retried batch, or one
that follows ``finish``, leaves one row per zone and window.  ``finish``
closes the remaining windows of a bounded replay.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.geo import GRID_SIZE, grid_cell
from cabcast.functions.time import WINDOW_MINUTES, window_seconds
from cabcast.operators.demand import DEMAND_COLS, decorate_demand, lean_lags, next_windows
from cabcast.operators.forecasts import residuals
from cabcast.sources.messages import decode_messages
from cabcast.streaming.lateness import LATENESS_SECONDS, ORDER_COLS, first_positions, slot_seconds

log = logging.getLogger(__name__)

# First window scored: two lags must exist inside the replay week.
PREDICT_FROM = dt.datetime(2009, 1, 27, 0, 45)

PREDICTION_COLS = ["window_start", "window_end", "zone_lon", "zone_lat", "trip_count",
                   "lag_1", "lag_2", "prediction", "error", "abs_error"]
NEXT_COLS = ["window_start", "window_end", "zone_lon", "zone_lat", "lag_1", "lag_2", "prediction"]
STATUS_COLS = ["window_start", "zone_lon", "zone_lat", "trip_count", "lag_1", "lag_2", "status"]


def warmup_status(lagged: DataFrame, predict_from=PREDICT_FROM) -> DataFrame:
    """Classify rows: ``before_start``, else ``missing_lag``, else ``ready``."""
    status = (
        F.when(F.col("window_start") < F.lit(predict_from), F.lit("before_start"))
        .when(F.col("lag_1").isNull() | F.col("lag_2").isNull(), F.lit("missing_lag"))
        .otherwise(F.lit("ready"))
    )
    return lagged.withColumn("status", status)


def score_ready(status_rows: DataFrame, model) -> DataFrame:
    """Score ``ready`` rows with a fitted pipeline and add residuals."""
    ready = status_rows.filter(F.col("status") == "ready")
    scored = model.transform(ready).withColumn("trip_count", F.col("trip_count").cast("double"))
    return residuals(scored).select(*PREDICTION_COLS)


class ZoneForecastStream:
    """Stateful forecaster driven by ``foreachBatch``; all state lives under ``root``.

    ``partitions`` is how many topic partitions the stream has.  Nothing is
    final before each of them has delivered a record, since an unseen one may
    still bring events that were published earlier.  Without ``provisional``
    only closed windows are reported, which spares a busy stream the tables of
    running totals.
    """

    def __init__(self, root: str, model=None, lateness_seconds: int = LATENESS_SECONDS,
                 window_minutes: int = WINDOW_MINUTES, grid: float = GRID_SIZE,
                 predict_from=PREDICT_FROM, steps=(1, 2), partitions: int = 1, ahead: bool = False, provisional: bool = True):
        self.root = root.rstrip("/")
        self.model = model
        self.lateness = int(lateness_seconds)
        self.window_minutes = window_minutes
        self.width = window_minutes * 60
        self.grid = grid
        self.predict_from = predict_from
        self.steps = tuple(steps)
        self.partitions = partitions
        self.ahead = ahead and model is not None
        self.provisional = provisional

    # ---- storage ------------------------------------------------------------
    def path(self, table: str, epoch: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if epoch is None else f"{base}/epoch={epoch}"

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """All epochs of a table, or None before the first batch.  Other read errors are not hidden."""
        try:
            return spark.read.parquet(self.path(table))
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _write(self, df: DataFrame, table: str, epoch: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(table, epoch))
        return df.sparkSession.read.parquet(self.path(table, epoch))

    def _snapshot(self, spark: SparkSession, epoch: int, table: str, schema: str) -> DataFrame:
        """What the batch before ``epoch`` left; nothing before the first."""
        return spark.createDataFrame([], schema) if epoch == 0 else spark.read.schema(schema).parquet(self.path(table, epoch - 1))

    # ---- the micro-batch --------------------------------------------------------
    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        spark, keys = batch.sparkSession, ["cell_x", "cell_y", "wsec"]
        position = F.struct(F.unix_micros("timestamp").alias("at"), F.col("partition").cast("int").alias("partition"),
                            F.col("offset").cast("long").alias("offset"), F.col("topic").alias("topic"))
        before = self._snapshot(spark, epoch, "progress", PROGRESS_SCHEMA).first()
        closed = None if before is None else before["closed_s"]

        # Every record moves its partition on, decodable or not.
        heads = batch.select("topic", "partition", position.alias("pos")).unionByName(self._snapshot(spark, epoch, "heads", HEADS_SCHEMA))
        heads = self._write(heads.groupBy("topic", "partition").agg(F.max("pos").alias("pos")), "heads", epoch)
        seen = heads.agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("n")).first()
        passed = seen["pos"] if seen["n"] >= self.partitions else None
        settled = F.lit(None).cast(POSITION) if passed is None else F.struct(*[F.lit(v).alias(n) for n, v in passed.asDict().items()]).cast(POSITION)

        events = decode_messages(batch, keep=ORDER_COLS).select(
            grid_cell("start_lon", self.grid).alias("cell_x"), grid_cell("start_lat", self.grid).alias("cell_y"),
            window_seconds("pickup_datetime", self.window_minutes).alias("wsec"),
            F.unix_timestamp("pickup_datetime").alias("secs"), position.alias("pos"),
        ).persist()
        try:
            stats = events.agg(F.count(F.lit(1)).alias("n"), F.max("secs").alias("m")).first()
            slots = events.select(slot_seconds(F.col("secs"), self.lateness, self.width).cast("long").alias("t"), F.col("pos").alias("p"))
            slots = slots.unionByName(self._snapshot(spark, epoch, "slots", SLOTS_SCHEMA)).groupBy("t").agg(F.min("p").alias("p"))
            if closed is not None:
                slots = slots.filter(F.col("t") >= closed)
            slots = self._write(slots, "slots", epoch)
            # Whatever comes next was published after `settled`: windows that a pickup before it closed stay closed.
            until = slots.filter(F.col("p") <= settled).agg(F.max("t").alias("t")).first()["t"]

            counted = events.select(*keys, "pos", F.lit(1).cast("long").alias("trip_count"))
            counted = counted.unionByName(self._snapshot(spark, epoch, "open", OPEN_SCHEMA))
            counted = counted.withColumn("t", F.col("wsec") + F.lit(self.width + self.lateness))
            judged = counted.join(first_positions(slots, counted.select("t")), "t", "left")
            late = F.coalesce(F.col("pos") > F.col("first_pos"), F.lit(False))
            pending = F.when(settled.isNull() | (F.col("pos") > settled), F.col("pos"))
            judged = judged.groupBy(*keys, "t", late.alias("late"), pending.alias("pos")).agg(F.sum("trip_count").alias("trip_count")).persist()
            late_events = judged.filter("late").agg(F.sum("trip_count")).first()[0] or 0
            kept = judged.filter("NOT late")
            if closed is not None:  # windows closed before are needed only as lags of those that close now
                kept = kept.filter(F.col("t") > F.lit(closed - self.width * max(self.steps)))
            kept = self._write(kept.select(*keys, "pos", "trip_count"), "open", epoch)
            judged.unpersist()

            lagged = lean_lags(kept.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count")), self.steps, self.window_minutes)
            end = F.col("wsec") + F.lit(self.width + self.lateness)
            still = F.lit(True) if closed is None else end > F.lit(closed)
            if self.provisional:
                self._write_running(lagged.filter(still), events.select(*keys).distinct(), epoch)
            closing = lagged.filter(still & (end <= F.lit(until))) if until is not None else lagged.limit(0)
            self._finalize(closing, epoch, stats["n"] > 0)
            largest = max((t for t in (before and before["max_pickup_s"], stats["m"]) if t is not None), default=None)
            self._write(spark.createDataFrame([(largest, stats["n"], int(late_events), closed if until is None else until)], PROGRESS_SCHEMA), "progress", epoch)
        finally:
            events.unpersist()

    def _lag_cols(self) -> list[str]:
        return [f"lag_{k}" for k in self.steps]

    def _write_running(self, lagged: DataFrame, touched: DataFrame, epoch: int) -> None:
        """Running totals that this batch changed, and forecasts wherever a total or a lag changed."""
        keys = ["cell_x", "cell_y", "wsec"]
        totals = decorate_demand(lagged.join(touched, keys, "left_semi"), self.grid, self.window_minutes)
        self._write(totals.withColumn("epoch_id", F.lit(epoch)), "updates", epoch)
        if self.model is None:
            return
        later = F.array(*[F.lit(k * self.width) for k in (0, *self.steps)])
        moved = touched.select("cell_x", "cell_y", "wsec", F.explode(later).alias("by")).select("cell_x", "cell_y", (F.col("wsec") + F.col("by")).alias("wsec"))
        rows = decorate_demand(lagged.join(moved, keys, "left_semi"), self.grid, self.window_minutes, extra=self._lag_cols())
        live = self._write(score_ready(warmup_status(rows, self.predict_from), self.model).withColumn("epoch_id", F.lit(epoch)), "live", epoch)
        for row in live.orderBy(F.desc("prediction"), "window_start", "zone_lon", "zone_lat").limit(10).collect():
            log.info("batch %s: zone %s, %s at %s: %s trips expected", epoch, row["zone_lon"], row["zone_lat"], row["window_start"], row["prediction"])
        if self.ahead:
            self._write(self._coming(rows).withColumn("epoch_id", F.lit(epoch)), "issued", epoch)

    def _coming(self, counted: DataFrame) -> DataFrame:
        """Forecasts of the windows after counted ones, made before their trips arrive."""
        coming = next_windows(counted, self.window_minutes).where(F.col("window_start") >= F.lit(self.predict_from))
        return self.model.transform(coming).select(*NEXT_COLS)

    def _finalize(self, closing: DataFrame, epoch: int, report: bool) -> None:
        """Replace the epoch's final tables by the windows that close now, perhaps none."""
        spark = closing.sparkSession
        final = self._write(decorate_demand(closing, self.grid, self.window_minutes, extra=self._lag_cols()), "final_counts", epoch)
        if self.ahead:
            self._write(self._coming(final), "next", epoch)
        skipped = {r["status"]: r["count"] for r in warmup_status(final, self.predict_from).groupBy("status").count().collect()}
        scored, mae = 0, None
        if self.model is not None:
            predictions = self._write(score_ready(warmup_status(final, self.predict_from), self.model), "predictions", epoch)
            scored, mae = predictions.agg(F.count(F.lit(1)), F.avg("abs_error")).first()
        row = (epoch, scored, mae, skipped.get("before_start", 0), skipped.get("missing_lag", 0))
        self._write(spark.createDataFrame([row] if report else [], METRICS_SCHEMA), "metrics", epoch)
        log.info("batch %s: scored %s rows, MAE %s, skipped %s before start and %s missing a lag", *row)

    # ---- running --------------------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
        """Start the streaming query; ``trigger`` as for ``DataStreamWriter.trigger``."""
        writer = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint or self.path("checkpoint"))
        )
        writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
        return writer.start()

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Process everything available now, then stop (bounded replays, backfills, tests)."""
        query = self.start(stream, checkpoint, {"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def finish(self, spark: SparkSession) -> None:
        """Close every window still open: the input is complete."""
        progress = self.read(spark, "progress")
        last = None if progress is None else progress.orderBy(F.desc("epoch")).first()
        if last is None:
            return
        epoch = int(last["epoch"])
        totals = spark.read.parquet(self.path("open", epoch)).groupBy("cell_x", "cell_y", "wsec").agg(F.sum("trip_count").alias("trip_count"))
        lagged = lean_lags(totals, self.steps, self.window_minutes)
        if last["closed_s"] is not None:
            lagged = lagged.filter(F.col("wsec") + F.lit(self.width + self.lateness) > F.lit(last["closed_s"]))
        self._finalize(lagged, epoch + 1, True)

    # ---- results ---------------------------------------------------------------------
    def final_counts(self, spark: SparkSession) -> DataFrame:
        """One final row per zone and window (the stream's demand table)."""
        df = self.read(spark, "final_counts")
        return df.select(*DEMAND_COLS) if df is not None else _empty_demand(spark)

    def lag_features(self, spark: SparkSession) -> DataFrame:
        df = self.read(spark, "final_counts")
        if df is None:
            return _empty_demand(spark, lags=True)
        lags = [f"lag_{k}" for k in self.steps]
        return df.select(*DEMAND_COLS, *lags).dropna(subset=lags)

    def status(self, spark: SparkSession) -> DataFrame:
        """Every final zone-window with its lags and warm-up status."""
        df = self.read(spark, "final_counts")
        return warmup_status(df, self.predict_from).select(*STATUS_COLS) if df is not None else spark.createDataFrame([], STATUS_SCHEMA)

    def predictions(self, spark: SparkSession) -> DataFrame:
        """Scored final rows, one per zone and window."""
        df = self.read(spark, "predictions")
        return df.select(*PREDICTION_COLS) if df is not None else spark.createDataFrame([], PREDICTION_SCHEMA)

    def live(self, spark: SparkSession) -> DataFrame:
        """The last forecast of each zone and window made from running counts."""
        df = self.read(spark, "live")
        if df is None:
            return spark.createDataFrame([], PREDICTION_SCHEMA)
        last = df.groupBy("window_start", "zone_lon", "zone_lat").agg(F.max_by(F.struct(*PREDICTION_COLS), "epoch_id").alias("last"))
        return last.select("last.*")

    def next_forecasts(self, spark: SparkSession) -> DataFrame:
        """With ``ahead``: one forecast of every window that follows two counted ones, trips or not."""
        df = self.read(spark, "next")
        return df.select(*NEXT_COLS) if df is not None else spark.createDataFrame([], NEXT_SCHEMA)

    def updates(self, spark: SparkSession) -> DataFrame:
        """Provisional rows: a zone-window's running total after each batch that changed it."""
        df = self.read(spark, "updates")
        if df is None:
            return _empty_demand(spark).withColumn("epoch_id", F.lit(None).cast("int"))
        return df.drop("epoch")

    def metrics(self, spark: SparkSession) -> DataFrame:
        """One row per batch that closed windows: rows scored, MAE and skip counts."""
        df = self.read(spark, "metrics")
        return df.drop("epoch").orderBy("epoch_id") if df is not None else spark.createDataFrame([], METRICS_SCHEMA)


POSITION = "struct<at:bigint,partition:int,offset:bigint,topic:string>"
HEADS_SCHEMA = f"topic string, partition int, pos {POSITION}"
SLOTS_SCHEMA = f"t bigint, p {POSITION}"
OPEN_SCHEMA = f"cell_x bigint, cell_y bigint, wsec bigint, pos {POSITION}, trip_count bigint"
PROGRESS_SCHEMA = "max_pickup_s bigint, events bigint, late_events bigint, closed_s bigint"
STATUS_SCHEMA = ("window_start timestamp, zone_lon double, zone_lat double, trip_count bigint, "
                 "lag_1 double, lag_2 double, status string")
PREDICTION_SCHEMA = ("window_start timestamp, window_end timestamp, zone_lon double, zone_lat double, "
                     "trip_count double, lag_1 double, lag_2 double, prediction double, error double, abs_error double")
NEXT_SCHEMA = "window_start timestamp, window_end timestamp, zone_lon double, zone_lat double, lag_1 double, lag_2 double, prediction double"
METRICS_SCHEMA = ("epoch_id long, rows_scored long, mae double, skipped_before_start long, "
                  "skipped_missing_lag long")


def write_predictions(scored: DataFrame, path: str) -> None:
    """Append scored rows to a Parquet predictions table (batch backfills).

    The streaming forecaster keeps its own per-epoch folders instead, so a
    retried micro-batch replaces its rows rather than appending them twice.
    """
    scored.select(*PREDICTION_COLS).write.mode("append").parquet(path)


def _empty_demand(spark: SparkSession, lags: bool = False) -> DataFrame:
    schema = ("window_start timestamp, window_end timestamp, zone_lon double, zone_lat double, trip_count bigint, "
              "hour int, dayofweek int, is_weekend int, is_rush_hour int, is_late_night int")
    if lags:
        schema += ", lag_1 double, lag_2 double"
    return spark.createDataFrame([], schema)
