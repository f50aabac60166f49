"""Toxicity: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from labelled documents: words and word beginnings that
stand almost only in toxic ones.  Beginnings catch inflected forms.  Further
features are how close such words come to second-person words, capitals,
punctuation and signs inside words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.features import STYLE, held_out, known_labels, style
from cabcast.llm.near_duplicates import shingles
from cabcast.llm.words import ALPHANUMERIC, LOWER, Words, distinct, list_column, running_sums, slices, span_hashes, split_words
from cabcast.session import new_work_path

#: Lexicon entries are so unlikely to be chance, in nats.
SURPRISE = 16.0
#: Word beginnings of so many bytes are entries too; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
#: Second-person words of the languages covered.
YOU = ("you", "your", "yours", "yourself", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "usted", "ustedes", "ti", "tus")
#: Texts are handled in slices of about so many bytes, whose numbers fit into processor caches.
SLICE_BYTES = 500_000
#: Words at most this far from a second-person word count as aimed at it.
NEAR = 6


def _terms(data: np.ndarray, words: Words) -> Iterator[np.ndarray]:
    """A name for each word, then for each of its beginnings."""
    total = running_sums(data)
    for size in BEGINNINGS:
        end = np.minimum(words.start + size, words.end) if size else words.end
        yield span_hashes(data, words.start, end, total) + np.uint64(size)


def _whole_names(words: tuple[str, ...]) -> np.ndarray:
    """The names that ``_terms`` gives to whole words."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return next(_terms(data, split_words(data, np.array([0, len(data)]), ALPHANUMERIC)))


_YOU = _whole_names(YOU)


def _families(texts: DataFrame) -> DataFrame:
    """``(k, digest, family)`` of ``(k, text)`` rows: texts with the same smallest shingle are one family."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, size=SLICE_BYTES):
                row, name = shingles(data, offsets, 5)
                first = np.full(len(part), np.iinfo(np.uint64).max)
                np.minimum.at(first, row, name)
                yield pa.record_batch({"k": part.column(0), "digest": part.column(1), "family": pa.array(first.view(np.int64))})

    kind = texts.schema["k"].dataType.simpleString()
    return texts.select("k", F.xxhash64("text").alias("digest"), "text").mapInArrow(scan, f"k {kind}, digest bigint, family bigint")


def learn_lexicon(texts: DataFrame, seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Names and weights (log odds) of terms that mark toxic documents.

    ``seen`` has ``(k, digest, family, label)`` of the ``(k, text)`` rows to
    learn from.  Copies and near copies would make all their words look
    telling, so one text counts of each family and label.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, size=SLICE_BYTES):
                words = split_words(data := LOWER[data], offsets, ALPHANUMERIC)
                label = part.column(1).to_numpy()[words.row]
                for term in _terms(data, words):
                    one = distinct(words.row, term, len(part))
                    yield pa.record_batch({"term": pa.array(term[one].view(np.int64)), "label": pa.array(label[one], pa.int32())})

    chosen = seen.groupBy("family", "label").agg(F.min(F.struct("k", "digest")).alias("one")).select("one.*", "label")
    counts = chosen.groupBy("label").count().collect()
    toxic, clean = (sum(r["count"] for r in counts if (r["label"] > 0) == y) for y in (True, False))
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    # This is the only step that moves texts, each once: the join deals them out by key, and rows that come twice then meet in place.
    keys = ["k", "digest"]
    texts = texts.withColumn("digest", F.xxhash64("text")).join(chosen.hint("shuffle_hash"), keys).dropDuplicates([*keys, "label"])
    terms = texts.select("text", "label").mapInArrow(scan, "term bigint, label int").groupBy("term").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    rate = (F.col("t") + 0.5) / (F.col("n") + 1)
    terms = terms.where((F.col("t") > 1) & (rate > 0.5)).select("term", F.log(rate / (1 - rate)).alias("weight"), (F.col("t") * F.log(rate * (toxic + clean) / toxic)).alias("surprise"))
    least = min(SURPRISE, math.log(1 + toxic) * 4)
    best = terms.where(F.col("surprise") >= least).toPandas()
    best = best.sort_values("term", key=lambda x: x.to_numpy().astype(np.int64).view(np.uint64))
    return best["term"].to_numpy(np.int64).view(np.uint64), best["weight"].to_numpy(float)


def _features(data: np.ndarray, offsets: np.ndarray, names: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Lexicon hits, their density, weight, spread and closeness to second-person words, then style."""
    look, _ = style(data, offsets)
    data, n = LOWER[data], len(offsets) - 1
    words = split_words(data, offsets, ALPHANUMERIC)
    weight, second = np.zeros(len(words.start)), np.zeros(0, int)
    if len(names):
        # Most words share their last bits with no entry and need no search.
        likely = np.zeros(1 << 16, bool)
        likely[names & np.uint64(0xFFFF)] = True
        for size, term in zip(BEGINNINGS, _terms(data, words), strict=True):
            if not size:
                second = np.flatnonzero(np.isin(term, _YOU))
            some = np.flatnonzero(likely[term & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(names, term[some]), len(names) - 1)
            weight[some] = np.maximum(weight[some], np.where(names[at] == term[some], weights[at], 0))
    row, hit = words.row, weight > 0
    count = np.bincount(row[hit], minlength=n).astype(float)
    close = np.zeros(n)
    if len(second) and hit.any():
        hits = np.flatnonzero(hit)
        after = np.searchsorted(second, hits)
        for other in (second[np.minimum(after, len(second) - 1)], second[np.maximum(after - 1, 0)]):
            aimed = (np.abs(other - hits) <= NEAR) & (row[other] == row[hits])
            close += np.bincount(row[hits[aimed]], minlength=n)
    best = np.zeros(n)
    np.maximum.at(best, row[hit], weight[hit])
    total = np.bincount(row, weight, n)
    size = np.maximum(np.diff(words.first), 1)
    return np.column_stack([count, count / size, total, best, close / np.maximum(count, 1), look])


N_FEATURES = 5 + len(STYLE)


def _featured(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(k, features)`` of ``(k, text)`` rows."""
    names, weights = lexicon

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, size=SLICE_BYTES):
                rows = _features(data, offsets, names, weights)
                yield pa.record_batch({"k": part.column(0), "x": list_column(rows.ravel(), np.full(len(rows), N_FEATURES), pa.float64())})

    kind = docs.schema["k"].dataType.simpleString()
    rows = docs.select("k", "text").mapInArrow(scan, f"k {kind}, x array<double>")
    return rows.withColumn("features", array_to_vector("x")).drop("x")


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", row: str | None = None) -> DataFrame:
    """Score every whole text for toxicity.

    One row a document: ``key``; ``held_out``, whether its label may not be
    learned from; ``score`` from 0 to 1; and ``predicted``, 1 from 0.5 on.
    Models learn from all labelled texts that are not held out; a fifth of
    them is kept from the lexicon and the trees and calibrates the scores.  Where either part
    lacks a class, trees and calibration both learn from all of them.

    Null texts count as empty; equal texts get equal scores.  Without labelled
    texts of both classes every score is the share of toxic ones, 0 if none
    is labelled.  ``row`` names a column that tells rows with equal keys apart
    and is returned too.  Other columns are ignored.
    """
    spark, known = docs.sparkSession, known_labels(labels, label, key)
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).where(F.col("k").isNotNull() & ~held_out(F.col("k")))
    # Labels meet the names of texts, not the texts.
    _families(texts).join(known, "k").write.parquet(path := new_work_path(spark, "toxicity"))
    seen = spark.read.parquet(path)
    names = {"key": key} | ({"row": row} if row else {})
    docs = docs.select(F.struct(*[F.col(c).alias(name) for name, c in names.items()]).alias("k"), F.col(text).alias("text"))
    aside = F.pmod(F.xxhash64("k", F.lit("calibrate")), F.lit(5)) == 0
    apart = seen.select(aside, "label").distinct().count() == 4
    lexicon = learn_lexicon(*(df.where(~aside) if apart else df for df in (texts, seen)))
    share = seen.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        scored = docs.select("k", F.lit(float(share)).alias("score"))
    else:
        # Features are stored, so that learning and scoring find them once.
        _featured(docs, lexicon).write.parquet(f"{path}-features")
        featured = spark.read.parquet(f"{path}-features")
        rows = featured.select(F.col("k.key").alias("k"), "features").join(known, "k").withColumn("label", F.col("label").cast("double"))
        learned, calibrating = (rows.where(~aside), rows.where(aside)) if apart else (rows, rows)
        learned = learned.cache()
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(learned)
        learned.unpersist()
        raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
        steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(calibrating).select("raw", "label"))
        scored = steps.transform(raw(featured).select("k", "raw"))
    return scored.select(
        *[F.col(f"k.{name}").alias(c) for name, c in names.items()],
        held_out(F.col("k.key")).alias("held_out"),
        F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"),
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
