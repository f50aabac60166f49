"""Replay preparation: clean events table, ordered first events and topic messages.

The replay week of clean pickup events is written once as a
time-ordered table (range-partitioned on pickup time, sorted inside each
partition), numbered in that order without a single-partition sort, and
turned into keyed JSON messages for the topic the forecaster consumes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.codec import encode_event, message_key
from cabcast.operators.cleaning import EVENT_COLUMNS, REPLAY_END, REPLAY_START, clean_trips, time_slice
from cabcast.session import new_work_path, shared_dir
from cabcast.sources import topic
from cabcast.sources.events import publish_version, read_events
from cabcast.sources.messages import EVENT_COLUMNS as DECODED_COLUMNS
from cabcast.sources.messages import decode_messages, message_stream
from cabcast.streaming.watermarked import closing_message, run_to_table, watermarked_lags

REPLAY_LIMIT = 50000
ORDER = list(EVENT_COLUMNS)  # pickup_datetime, start_lon, start_lat


class EmptyReplayError(RuntimeError):
    """There is no event to replay or publish."""


def replay_events(trips: DataFrame, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Clean trips of the replay period, projected to pickup events (lazy)."""
    return time_slice(clean_trips(trips), "pickup_datetime", start, end)


def write_events(events: DataFrame, path: str, partitions: int | None = None) -> int:
    """Write events to ``path`` in pickup-time order; return the row count.

    An existing table at ``path`` is never replaced; the write fails.

    Range partitioning keeps each file a contiguous slice of time and the
    sort inside each partition orders the slice, so readers that list the
    files in name order see global time order.  The count is observed
    during the write, without a second pass.
    """
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    observed = Observation("written_events")
    ordered = (
        events.repartitionByRange(n, *ORDER)
        .sortWithinPartitions(*ORDER)
        .observe(observed, F.count(F.lit(1)).alias("rows"))
    )
    ordered.write.mode("errorifexists").parquet(path)
    return int(observed.get["rows"])


def prepare_stream_events(spark: SparkSession, trips: DataFrame, table: str,
                          start=REPLAY_START, end=REPLAY_END) -> tuple[DataFrame, int]:
    """Replace the clean-events table by the replay week's events and return (table, written row count).

    Every run writes a version of its own and then makes it the current one, so
    readers never see half a table and no earlier file is removed.
    """
    version = f"data-{uuid.uuid4().hex[:12]}"
    count = write_events(replay_events(trips, start, end), f"{table}/{version}")
    publish_version(spark, table, version)
    return read_events(spark, table), count


def with_sequence(df: DataFrame, order_cols) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without a single-partition sort.

    Rows are range-partitioned and sorted, tagged with their partition and
    position, and checkpointed so the numbering is fixed; per-partition
    counts (one row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn("seq", F.col("__off") + local + F.lit(1))
        .drop("__pid", "__mid", "__off")
    )


def first_events(events: DataFrame, limit: int = REPLAY_LIMIT) -> DataFrame:
    """The first ``limit`` events by time, then lon, then lat, with 1-based ``seq``.

    ``limit = 0`` numbers every event.  An empty result is an error.
    """
    complete = events.dropna(subset=ORDER).select(*ORDER)
    order = [F.col(c) for c in ORDER]
    if limit and limit > 0:
        # The limit is the feature: a replay of the first N events.  The N
        # rows are checkpointed, so the emptiness check and the caller share
        # one computation.
        shared_dir(events.sparkSession)
        top = complete.orderBy(*order).limit(limit)
        out = top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("seq"), *ORDER)
        out = out.checkpoint(eager=True)
    else:
        out = with_sequence(complete, ORDER).select("seq", *ORDER)
    if out.isEmpty():
        raise EmptyReplayError("no clean events to replay")
    return out


def event_messages(first: DataFrame) -> DataFrame:
    """Keyed JSON messages of numbered events: ``seq``, ``key``, ``value``."""
    return first.select(
        "seq",
        message_key("start_lon", "start_lat").alias("key"),
        encode_event("pickup_datetime", "start_lon", "start_lat").alias("value"),
    )


def publish_events(messages: DataFrame, servers: str, topic: str, **kafka_options: str) -> None:
    """Publish keyed messages to a Kafka topic (needs the spark-sql-kafka package).

    Messages are routed by key, so a zone's events share a topic partition,
    and each writing task sends its keys in ``seq`` order.
    """
    spark = messages.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        messages.repartition(n, "key")
        .sortWithinPartitions("seq")
        .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
    )
    for k, v in kafka_options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_to_files(events: DataFrame, path: str, limit: int = REPLAY_LIMIT, partitions: int = 4) -> DataFrame:
    """Publish the first ``limit`` events (0: all) to a topic kept as files; return the messages sent."""
    messages = event_messages(first_events(events, limit))
    topic.publish(messages, path, partitions=partitions)
    return messages


def replayed_lags(events: DataFrame, per_trigger: int | None = None) -> DataFrame:
    """Zone demand and lags of a whole replay, counted from a topic in Spark's state store.

    All events are published in order, then a message that closes their
    windows.  One row per zone and window that has trips and both lags.
    """
    spark, path = events.sparkSession, new_work_path(events.sparkSession, "replay")
    numbered = event_messages(first_events(events, 0))
    sent = topic.publish(numbered, f"{path}/topic")
    last = events.agg(F.max("pickup_datetime")).first()[0]
    topic.publish(closing_message(spark, sent + 1, last), f"{path}/topic")
    stream = decode_messages(message_stream(spark, f"{path}/topic", per_trigger)).select(*DECODED_COLUMNS)
    rows = run_to_table(watermarked_lags(stream), f"{path}/demand", f"{path}/progress")
    return rows.dropna(subset=["trip_count", "lag_1", "lag_2"])


# DuckDB SQL over ``trip_records``: the replay week's clean events, and the
# first 50,000 of them in order.
def _replay_sql() -> str:
    from cabcast.operators.cleaning import CLEAN_EVENTS_SQL
    from cabcast.sources.trips import WITH_TRIPS

    return f"""{WITH_TRIPS},
ev AS ({CLEAN_EVENTS_SQL})
SELECT * FROM ev
WHERE pickup_datetime >= TIMESTAMP '2009-01-27 00:00:00' AND pickup_datetime < TIMESTAMP '2009-02-01 00:00:00'
"""


PREPARE_STREAM_EVENTS_SQL = _replay_sql()


def _replayed_lags_sql() -> str:
    from cabcast.operators.demand import DEMAND_COLS_SQL, demand_ctes

    ctes = demand_ctes(PREPARE_STREAM_EVENTS_SQL, prefix="WITH unused AS (SELECT 1)")
    return f"{ctes}\nSELECT {DEMAND_COLS_SQL}, lag_1, lag_2 FROM lagged WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL"


REPLAYED_LAGS_SQL = _replayed_lags_sql()

FIRST_EVENTS_SQL = f"""
SELECT seq, pickup_datetime, start_lon, start_lat FROM (
  SELECT row_number() OVER (ORDER BY pickup_datetime, start_lon, start_lat)::BIGINT AS seq, *
  FROM ({PREPARE_STREAM_EVENTS_SQL}))
WHERE seq <= 50000 ORDER BY seq
"""
