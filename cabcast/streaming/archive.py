"""History of streamed pickup events, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.sources.messages import EVENT_COLUMNS, decode_messages
from cabcast.streaming.lateness import ORDER_COLS
from cabcast.streaming.watermarked import run_to_table


def archive_events(messages: DataFrame, path: str) -> DataFrame:
    """Append every decoded event of a message stream to the table at ``path`` exactly once; return the table.

    Progress is kept beside the table, so a later run goes on where this one stopped.
    """
    return run_to_table(decode_messages(messages, keep=ORDER_COLS), f"{path}/events", f"{path}/progress")


def distinct_events(archive: DataFrame) -> DataFrame:
    """Each archived event once, with the time it was first published.

    Events with equal time and place are one event that was published again.
    """
    return archive.groupBy(*EVENT_COLUMNS).agg(F.min("timestamp").alias("published_at"))
