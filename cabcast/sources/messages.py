"""Landed topic records: batch and streaming readers and the event decoder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.codec import decode_event, finite
from cabcast.functions.time import parse_ts

# Layout of records landed from a message topic (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

EVENT_COLUMNS = ("pickup_datetime", "start_lon", "start_lat")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed record files as a stream (file source, publish order by file).

    ``path`` is a folder of Parquet files, or a single file, which is then
    streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def kafka_events(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 **options: str) -> DataFrame:
    """Subscribe to one Kafka topic; needs the spark-sql-kafka package on the classpath.

    A checkpoint, when the query has one, overrides ``starting_offsets``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode record payloads into pickup events and drop undecodable ones.

    A record survives when its value is a JSON object with a parseable
    ``pickup_datetime`` text and numeric ``start_lon`` / ``start_lat``.
    No coordinate filter is applied; re-published copies all stay.
    Works on batch and streaming frames alike.
    """
    # The payload is parsed once, inside a generator: a plain projection of
    # the parsed fields would let the optimizer copy the parse into the
    # null filter below, parsing each record several times.
    parsed = records.select(*[F.col(k) for k in keep], F.inline(F.array(decode_event("value"))))
    decoded = parsed.select(
        *[F.col(k) for k in keep],
        parse_ts("pickup_datetime").alias("pickup_datetime"),
        finite("start_lon").alias("start_lon"),
        finite("start_lat").alias("start_lat"),
    )
    return decoded.dropna(subset=list(EVENT_COLUMNS))


# DuckDB SQL decoding ``trip_messages`` payloads: a JSON object with a
# parseable pickup time text and numeric coordinates, or no row.
DECODED_MESSAGES_SQL = r"""
SELECT topic, "partition", "offset", "timestamp", pickup_datetime, start_lon, start_lat
FROM (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(o, '$.pickup_datetime') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(o, '$.pickup_datetime'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(o, '$.pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN json_type(o, '$.start_lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(o, '$.start_lon')::DOUBLE END AS start_lon,
    CASE WHEN json_type(o, '$.start_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN json_extract(o, '$.start_lat')::DOUBLE END AS start_lat
  FROM (
    SELECT topic, "partition", "offset", "timestamp",
      CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
    FROM (SELECT topic, "partition", "offset", "timestamp", decode(value) AS s FROM trip_messages)
  )
)
WHERE pickup_datetime IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
"""

# Decoded pickup events keyed by record.
DECODE_TRIP_MESSAGES_SQL = f"""
SELECT "partition", "offset", pickup_datetime, start_lon, start_lat FROM ({DECODED_MESSAGES_SQL})
"""
