"""Zone demand and its lags held in Spark's own state store.

Two windowed aggregations under one watermark: the first counts pickups per
zone and window, the second lines each count up with those of the windows
before.  Spark keeps, snapshots and restores the state, and drops what the
watermark has passed.  Lateness is judged once per micro-batch, so counts can
depend on batch sizes where events come late; ``ZoneForecastStream`` judges
every record on its own instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.codec import encode_event
from cabcast.functions.geo import GRID_SIZE, grid_cell
from cabcast.functions.time import WINDOW_MINUTES
from cabcast.operators.demand import decorate_demand

DELAY = "2 hours"


def watermarked_counts(events: DataFrame, delay: str = DELAY, minutes: int = WINDOW_MINUTES, grid: float = GRID_SIZE) -> DataFrame:
    """Pickups per zone and window of a stream: ``cell_x``, ``cell_y``, ``at`` (event time) and ``trip_count``."""
    counted = events.withWatermark("pickup_datetime", delay).groupBy(
        F.window("pickup_datetime", f"{minutes} minutes").alias("w"),
        grid_cell("start_lon", grid).alias("cell_x"), grid_cell("start_lat", grid).alias("cell_y"),
    ).agg(F.count("*").alias("trip_count"))
    return counted.select("cell_x", "cell_y", F.window_time("w").alias("at"), "trip_count")


def watermarked_lags(events: DataFrame, delay: str = DELAY, minutes: int = WINDOW_MINUTES, grid: float = GRID_SIZE, steps=(1, 2)) -> DataFrame:
    """Demand rows of a stream with ``lag_k``, the same zone's count k windows earlier, or null.

    For append mode: a row comes once, when the watermark has passed its
    window.  A sliding window over the counts ends with the row's own one, so a
    zone's group holds ``1 + max(steps)`` counts at most.  Windows without trips
    that follow counted ones are included, with a null ``trip_count``.
    """
    width, reach = minutes * 60, max(steps)
    place = F.floor(F.unix_timestamp("at") / width)
    near = watermarked_counts(events, delay, minutes, grid).groupBy(
        F.window("at", f"{(reach + 1) * minutes} minutes", f"{minutes} minutes").alias("w"), "cell_x", "cell_y"
    ).agg(F.map_from_entries(F.collect_list(F.struct(place, "trip_count"))).alias("counts"))
    own = F.floor(F.unix_timestamp("w.end") / width) - 1
    lean = near.select(
        "cell_x", "cell_y", (own * width).alias("wsec"), F.col("counts")[own].alias("trip_count"),
        *[F.col("counts")[own - k].cast("double").alias(f"lag_{k}") for k in steps],
    )
    return decorate_demand(lean, grid, minutes, extra=[f"lag_{k}" for k in steps])


def closing_message(spark: SparkSession, seq: int, last_pickup: dt.datetime, hours: int = 24) -> DataFrame:
    """A message that ends a bounded replay: its pickup, at 0, 0, lies so far ahead that all windows before it close.

    Its own window stays open and is never reported.
    """
    row = spark.createDataFrame([(seq, last_pickup + dt.timedelta(hours=hours))], "seq bigint, at timestamp")
    return row.select("seq", F.lit("0.0:0.0").alias("key"), encode_event("at", F.lit(0.0), F.lit(0.0)).alias("value"))


def run_to_table(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Process what is available, append finished rows to the table at ``path`` exactly once, and return it."""
    query = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
