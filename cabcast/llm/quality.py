"""Quality by Bradley-Terry ranking.

Documents have a hidden quality that is linear in their features; a preference
pair says which of two is better, and the chance of that is a logistic
function of the difference.  Scores are then placed so that the share of poor
documents seen in training falls below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.stats import exact_quantiles
from cabcast.llm.features import held_out, known_labels, style
from cabcast.llm.words import list_column, slices
from cabcast.session import new_work_path

#: Preference pairs for each document of the larger class.
PAIRS = 5
#: Documents are numbered in groups of about so many.
BUCKET_ROWS = 100_000
#: Documents from this score on are good.
THRESHOLD = 0.3
#: Rates grow to this power, which spreads small ones.
POWER = 0.5


def _rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Style features, and their square roots for small rates."""
    look, words = style(data, offsets)
    short = 1 / (1 + np.diff(words.first))
    return np.column_stack([look, look**POWER, short])


def preference_pairs(seen: DataFrame) -> DataFrame:
    """``(features, label)``: how the features of a good and a poor text differ.

    ``seen`` has ``k``, ``x`` and ``good``, and texts of both kinds.  Each text of
    the larger class meets ``PAIRS`` of the other in turn, so that all texts take
    part.  Every second pair is turned round, with label 0.
    """
    totals = {r["good"]: r["count"] for r in seen.groupBy("good").count().collect()}
    buckets = math.ceil(sum(totals.values()) / BUCKET_ROWS)
    dealt = seen.select("good", "x", F.xxhash64("k", "x").alias("order")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = F.sum("count").over(Window.partitionBy("good").orderBy("bucket")) - F.col("count")
    before = dealt.groupBy("good", "bucket").count().select("good", "bucket", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("good", "bucket").orderBy("order")) - 1
    numbered = dealt.withColumn("place", place).join(F.broadcast(before), ["good", "bucket"]).select("good", "x", (F.col("before") + F.col("place")).alias("at"))
    larger = totals[True] >= totals[False]
    pair = F.explode(F.sequence(F.col("at") * PAIRS, F.col("at") * PAIRS + PAIRS - 1)).alias("pair")
    many = numbered.where(F.col("good") == larger).select("x", pair).withColumn("at", F.col("pair") % totals[not larger])
    few = numbered.where(F.col("good") != larger).select("at", F.col("x").alias("other"))
    turned = F.col("pair") % 2 == 1
    apart = F.zip_with("x", "other", lambda x, y: F.when(turned, y - x).otherwise(x - y))
    return many.join(few, "at").select(array_to_vector(apart).alias("features"), (turned != F.lit(larger)).cast("double").alias("label"))


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Score every whole text for quality.

    One row a document: ``key``; ``held_out``, whether its label may not be
    learned from; ``score`` from 0 to 1; and ``predicted``, 1 from
    ``THRESHOLD`` on.  The ranking and its threshold learn from all labelled
    texts that are not held out.

    Null texts count as empty; equal texts get equal scores.  Without labelled
    texts of both classes every score is the share of good ones, 0 if none is
    labelled.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                rows = _rows(data, offsets)
                yield pa.record_batch({"k": part.column(0), "x": list_column(rows.ravel(), np.full(len(rows), rows.shape[1]), pa.float64())})

    # Features are stored, so that learning and scoring read each text once.
    docs.mapInArrow(scan, f"k {docs.schema['k'].dataType.simpleString()}, x array<double>").write.parquet(path := new_work_path(spark, "quality"))
    rows = spark.read.parquet(path)
    seen = rows.join(known_labels(labels, label, key), "k").select("k", "x", (F.col("label") > 0).alias("good")).persist()
    try:
        n, good = seen.agg(F.count("*"), F.count_if("good")).first()
        if not 0 < good < n:
            score = F.lit(good / n if n else 0.0)
        else:
            spread = seen.select(F.posexplode("x")).groupBy("pos").agg(F.stddev_pop("col").alias("spread")).orderBy("pos").collect()
            spread = [r["spread"] + 1e-6 for r in spread]
            even = seen.withColumn("x", F.zip_with("x", F.array(*map(F.lit, spread)), lambda x, s: x / s))
            ranking = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3).fit(preference_pairs(even))
            weights = F.array(*[F.lit(float(w) / s) for w, s in zip(ranking.coefficients, spread, strict=True)])
            value = F.aggregate(F.zip_with("x", weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
            score = 1 / (1 + F.exp(F.lit(_cut(seen.select(value.alias("value")), n - good, n) - math.log(THRESHOLD / (1 - THRESHOLD))) - value))
    finally:
        seen.unpersist()
    return rows.withColumn("score", score).select(
        F.col("k").alias(key),
        held_out(F.col("k")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _cut(values: DataFrame, poor: int, n: int) -> float:
    """The middle of the gap that leaves as many of ``n`` values below it as there are poor documents."""
    return sum(exact_quantiles(values, "value", [(poor - 0.5) / n, (poor + 0.5) / n]).values()) / 2
