"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.session import new_work_path


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node of ``(a, b)`` edges; the root is its component's smallest node.

    Each step hangs a node's larger neighbours, then its smaller ones, under
    the smallest node around it, until every edge points at a root.  Steps
    are written to shared storage, so lineage stays short.  Edges with a null
    end and loops are ignored.
    """
    spark, path = edges.sparkSession, new_work_path(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{path}/{name}")
        df = spark.read.parquet(f"{path}/{name}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    step = 0
    while state[0]:
        step += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        small = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
        edges, new = stored(small, str(step))
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
