"""Exact per-record lateness for streamed pickup events.

An event is late, and never counted, when its window ended at least the
lateness bound before the largest pickup time among events published
earlier.  Spark's watermark applies that test once per micro-batch, so
its result depends on batch sizes; this operator applies it per record,
so counts do not depend on trigger timing.

"Some earlier event has pickup >= window_end + lateness" is checked
without ordering all events: events are reduced to the earliest publish
position per time slot, a suffix minimum over the slots gives the earliest
position at or after every threshold, and each event compares its own
position with that of its threshold.  The slot table has one row per
occupied slot, so it grows with the time span covered, not with the
number of events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.time import WINDOW_MINUTES, window_seconds
from cabcast.session import new_work_path

# Publish order of landed records: time, then partition, then offset.
ORDER_COLS = ("timestamp", "partition", "offset", "topic")

LATENESS_SECONDS = 2 * 3600


def slot_seconds(secs, lateness_seconds: int, width: int):
    """Start of the time slot of a pickup; window ends plus the lateness bound fall on slot starts."""
    grain = math.gcd(width, int(lateness_seconds))
    return F.floor(secs / F.lit(grain)) * F.lit(grain)


def first_positions(slots: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each threshold ``t``, the earliest position ``first_pos`` of a pickup at or after it.

    ``slots`` has the earliest publish position ``p`` per time slot ``t``.
    Both tables are bounded by the time span covered, not by the events.
    """
    marks = slots.select("t", "p", F.lit(0).alias("k")).unionByName(
        thresholds.select("t", F.lit(None).cast(slots.schema["p"].dataType).alias("p"), F.lit(1).alias("k")).distinct()
    )
    # Descending time with slots before thresholds at equal time: the
    # running minimum at a threshold row covers every slot at or after it.
    suffix = Window.orderBy(F.desc("t"), F.asc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.withColumn("first_pos", F.min("p").over(suffix)).filter(F.col("k") == 1).select("t", "first_pos")


def mark_late(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
              window_minutes: int = WINDOW_MINUTES, order_cols=ORDER_COLS) -> DataFrame:
    """Add ``late`` (boolean) to decoded events of a complete table."""
    width = window_minutes * 60
    secs = F.unix_timestamp("pickup_datetime")
    staged = events.withColumn("__pos", F.struct(*[F.col(c) for c in order_cols])).withColumn(
        "__thr", F.floor(secs / F.lit(width)) * F.lit(width) + F.lit(width + int(lateness_seconds))
    )
    slots = staged.groupBy(slot_seconds(secs, lateness_seconds, width).alias("t")).agg(F.min("__pos").alias("p"))
    firsts = first_positions(slots, staged.select(F.col("__thr").alias("t"))).withColumnRenamed("t", "__thr")
    late = F.coalesce(F.col("first_pos") < F.col("__pos"), F.lit(False))
    return staged.join(firsts, "__thr", "left").withColumn("late", late).drop("__pos", "__thr", "first_pos")


def with_running_max(df: DataFrame, column: str, order_cols, name: str) -> DataFrame:
    """Add the largest ``column`` of all rows before each row in the order of ``order_cols``; null for the first.

    Rows are dealt into ranges of that order and stored.  A window finds the
    maximum within each range; the maxima of earlier ranges, one row a range,
    are then carried over.  No task sees more than its range.
    """
    spark, path = df.sparkSession, new_work_path(df.sparkSession, "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(ranges, *order_cols).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("__range").agg(F.max(column).alias("__top")).select("__range", F.max("__top").over(before).alias("__carried"))
    within = Window.partitionBy("__range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("__within", F.max(column).over(within)).join(F.broadcast(carried), "__range")
    return found.withColumn(name, F.greatest("__within", "__carried")).drop("__range", "__within", "__carried")


def late_events(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS, window_minutes: int = WINDOW_MINUTES, order_cols=ORDER_COLS) -> DataFrame:
    """Decoded events that the lateness rule drops, with ``max_pickup``, the running maximum each was judged against.

    Events without a pickup time are judged by none and never late.
    """
    judged = with_running_max(events, "pickup_datetime", order_cols, "max_pickup")
    end = F.timestamp_seconds(window_seconds("pickup_datetime", window_minutes) + window_minutes * 60)
    judged = judged.withColumn("window_end", end)
    return judged.where(F.unix_timestamp("window_end") <= F.unix_timestamp("max_pickup") - lateness_seconds)


# DuckDB SQL over ``trip_messages``: decoded events in publish order, an
# event dropped when its window ended at least two hours before the
# largest earlier pickup, then zone-window counts and exact lags.
def _stream_ctes() -> str:
    from cabcast.operators.demand import demand_ctes
    from cabcast.sources.messages import DECODED_MESSAGES_SQL

    kept = f"""
SELECT pickup_datetime, start_lon, start_lat FROM (
  SELECT *, max(epoch(pickup_datetime)) OVER (ORDER BY "timestamp", "partition", "offset", topic
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wprev
  FROM ({DECODED_MESSAGES_SQL}))
WHERE wprev IS NULL OR floor(epoch(pickup_datetime) / 900) * 900 + 900 > wprev - 7200
"""
    return demand_ctes(kept, prefix="WITH unused AS (SELECT 1)")


_DEMAND_COLS = ("window_start, window_end, zone_lon, zone_lat, trip_count, hour, dayofweek, "
                "is_weekend, is_rush_hour, is_late_night")


def _decoded_sql() -> str:
    from cabcast.sources.messages import DECODED_MESSAGES_SQL

    return DECODED_MESSAGES_SQL


STREAM_ZONE_COUNTS_SQL = f"{_stream_ctes()}\nSELECT {_DEMAND_COLS} FROM demand"
STREAM_LAG_FEATURES_SQL = (f"{_stream_ctes()}\nSELECT {_DEMAND_COLS}, lag_1, lag_2 FROM lagged "
                           "WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL")
WARMUP_STATUS_SQL = f"""{_stream_ctes()}
SELECT window_start, zone_lon, zone_lat, trip_count, lag_1, lag_2,
       CASE WHEN window_start < TIMESTAMP '2009-01-27 00:45:00' THEN 'before_start'
            WHEN lag_1 IS NULL OR lag_2 IS NULL THEN 'missing_lag' ELSE 'ready' END AS status
FROM lagged
"""

STREAM_LATE_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS published_at, pickup_datetime, start_lon, start_lat,
         make_timestamp((floor(epoch(pickup_datetime) / 900)::BIGINT * 900 + 900) * 1000000) AS window_end,
         max(pickup_datetime) OVER (ORDER BY "timestamp", "partition", "offset", topic
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_pickup
  FROM ({_decoded_sql()}))
WHERE window_end <= max_pickup - INTERVAL 2 HOUR
"""

ARCHIVE_STREAM_EVENTS_SQL = f"""
SELECT pickup_datetime, start_lon, start_lat, timezone('UTC', min("timestamp")) AS published_at
FROM ({_decoded_sql()}) GROUP BY ALL
"""


def _reconcile_sql() -> str:
    from cabcast.operators.demand import ZONE_DEMAND_SQL

    return f"""
WITH b AS (SELECT * FROM ({ZONE_DEMAND_SQL})
           WHERE window_start >= TIMESTAMP '2009-01-27 00:00:00' AND window_start < TIMESTAMP '2009-02-01 00:00:00'),
s AS ({STREAM_ZONE_COUNTS_SQL})
SELECT window_start, zone_lon, zone_lat, coalesce(b.trip_count, 0)::BIGINT AS batch_count, coalesce(s.trip_count, 0)::BIGINT AS stream_count,
       (coalesce(s.trip_count, 0) - coalesce(b.trip_count, 0))::BIGINT AS difference,
       CASE WHEN s.trip_count IS NULL THEN 'batch_only' WHEN b.trip_count IS NULL THEN 'stream_only'
            WHEN b.trip_count = s.trip_count THEN 'equal' ELSE 'different' END AS status
FROM b FULL JOIN s USING (window_start, zone_lon, zone_lat)
"""


RECONCILE_COUNTS_SQL = _reconcile_sql()
