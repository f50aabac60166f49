"""Exact duplicates of any group size, without sending one group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.expressions import ascii_lower

#: A group's rows are first merged in so many parts.
SALTS = 16


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents with equal texts, ignoring the case of A-Z, and name the one that stays.

    Each task first merges its own copies, then salted parts of a group meet,
    then the winners of the parts; full texts are compared every time.  One
    row a document: ``key``; ``keep_id``, the largest key of the group;
    ``group_size``; ``kept``, whether this row's key is that one; and
    ``text_sha256`` of the compared text in UTF-8.

    Null counts as empty.  Repeated rows are copies of each other and share
    ``kept``.  A null key is smaller than any other; a group of null keys
    keeps all its rows.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("k"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("t"))
    rows = rows.withColumn("digest", F.sha2("t", 256))
    parts = rows.groupBy("digest", "t", F.pmod(F.xxhash64("k"), F.lit(SALTS)).alias("salt")).agg(F.max("k").alias("k"), F.count("*").alias("n"))
    groups = parts.groupBy("digest", "t").agg(F.max("k").alias("keep_id"), F.sum("n").alias("group_size")).select("digest", "keep_id", "group_size")
    return rows.select("k", "digest").join(groups, "digest").select(
        F.col("k").alias(key),
        "keep_id",
        "group_size",
        F.col("k").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
