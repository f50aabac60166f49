"""A message topic kept as files of landed records.

Where no broker is at hand, trip events are published to a folder that
``message_stream`` reads as it would read records landed from a broker: each
key has one partition, offsets have no gaps, and no record is older than one
published before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.session import new_work_path
from cabcast.sources.messages import MESSAGE_SCHEMA, read_messages

# Records appended at once.  Later appends hold later records, so a reader that
# takes files in order of age sees the topic in order of time.
SLICE = 1_000_000


def topic_heads(spark: SparkSession, path: str) -> tuple[dict[int, int], dt.datetime | None]:
    """The next offset of each partition, and when the last record was published; a topic starts empty."""
    try:
        records = read_messages(spark, path)
        rows = records.groupBy("partition").agg(F.max("offset").alias("offset"), F.max("timestamp").alias("at")).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}, None
    return {r["partition"]: r["offset"] + 1 for r in rows}, max((r["at"] for r in rows), default=None)


def publish(messages: DataFrame, path: str, topic: str = "trips", partitions: int = 4, size: int = SLICE) -> int:
    """Append keyed messages (``seq``, ``key``, ``value``) to the topic in ``seq`` order; return how many.

    Equal keys share a partition; messages without a key go to the first.
    ``seq`` must be unique.  Messages are stored in order first, so each slice
    reads its own part of them only.  If publishing stops half way, the topic
    holds the slices written until then.
    """
    spark = messages.sparkSession
    ordered = new_work_path(spark, "outbox")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    messages.select("seq", "key", "value").repartitionByRange(n, "seq").sortWithinPartitions("seq").write.parquet(ordered)
    outbox = spark.read.parquet(ordered)
    first, last, total = outbox.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    if not total:
        return 0
    offsets, published = topic_heads(spark, path)
    began = F.current_timestamp() if published is None else F.greatest(F.current_timestamp(), F.lit(published) + F.expr("INTERVAL 1 MICROSECOND"))
    began = spark.range(1).select(F.unix_micros(began)).first()[0]
    partition = F.coalesce(F.pmod(F.xxhash64("key"), F.lit(partitions)), F.lit(0)).cast("int")
    for start in range(first, last + 1, size):
        part = outbox.where(F.col("seq").between(start, start + size - 1)).withColumn("partition", partition)
        base = F.coalesce(*[F.when(F.col("partition") == p, F.lit(offset)) for p, offset in offsets.items()], F.lit(0))
        place = F.row_number().over(Window.partitionBy("partition").orderBy("seq"))
        part.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"), "partition",
            (base + place - 1).cast("bigint").alias("offset"),
            F.timestamp_micros(F.lit(began) + F.col("seq") - first).alias("timestamp"), F.lit(0).alias("timestampType"),
        ).select(MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(path)
        for row in part.groupBy("partition").count().collect():
            offsets[row["partition"]] = offsets.get(row["partition"], 0) + row["count"]
    return total
