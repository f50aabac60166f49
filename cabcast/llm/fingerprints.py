"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where chunks end, so an
insertion moves only the boundaries near it.  Chunking is normalised: a
boundary is hard to find before the usual size and easy after it, which keeps
sizes close together.  A fingerprint is the set of chunk digests with the
chunks' lengths; the shared length of two sets measures how much of one text
another contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.words import mix, slices, span_hashes

SMALLEST, USUAL, LARGEST = 16, 32, 128
#: Zero bits that end a chunk before and after its usual size.
HARD, EASY = 6, 3

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _next(hits: np.ndarray) -> np.ndarray:
    """For each position the first hit there or later."""
    far = np.iinfo(np.int64).max // 2
    return np.minimum.accumulate(np.where(hits, np.arange(len(hits)), far)[::-1])[::-1]


def chunk_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct chunks of each text: text number, and digest (40 bits) with length (8 bits), sorted."""
    gear = np.zeros(len(data) + LARGEST + 1, np.uint16)
    gear[: len(data)] = _GEAR[data]
    for step in (1, 2, 4, 8):  # each turn doubles the bytes that a hash covers
        gear[step:] += gear[:-step] << np.uint16(step)
    hard, easy = _next(gear >> np.uint16(16 - HARD) == 0), _next(gear >> np.uint16(16 - EASY) == 0)
    row = np.flatnonzero(np.diff(offsets))
    at, stop = offsets[row], offsets[row + 1]
    rows, starts, ends = [], [], []
    while len(row):
        early, late = hard[at + SMALLEST - 1] + 1, easy[at + USUAL - 1] + 1
        end = np.minimum(np.minimum(np.where(early < at + USUAL, early, late), at + LARGEST), stop)
        rows.append(row)
        starts.append(at)
        ends.append(end)
        left = end < stop
        row, at, stop = row[left], end[left], stop[left]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, starts, ends = map(np.concatenate, (rows, starts, ends))
    chunk = (span_hashes(data, starts, ends) >> np.uint64(24) << np.uint64(8)) | (ends - starts).astype(np.uint64)
    order = np.lexsort((chunk, rows))
    rows, chunk = rows[order], chunk[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (chunk[1:] != chunk[:-1])
    return rows[new], chunk[new]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared chunk length over the larger total, text by text: how much each contains of the other.  Two empty texts are alike."""
    place = lambda x: x[1] | (x[0].astype(np.uint64) << np.uint64(48))
    weight = lambda x, take: np.bincount(x[0][take], (x[1][take] & np.uint64(255)).astype(float), n)
    full = np.maximum(weight(a, slice(None)), weight(b, slice(None)))
    shared = weight(a, np.isin(place(a), place(b), assume_unique=True))
    return np.where(full > 0, shared / np.maximum(full, 1), 1.0)


def _text(chunks: tuple[np.ndarray, np.ndarray], n: int) -> pa.Array:
    """Fingerprints as text: 12 hexadecimal digits a chunk."""
    raw = chunks[1].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
    at = np.searchsorted(chunks[0], np.arange(n + 1)) * 6
    return pa.array([raw[a:b].hex() for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's key and fingerprint.  Null counts as empty; an empty text has an empty fingerprint."""
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield pa.record_batch({"k": part.column(0), "fingerprint": _text(chunk_sets(data, offsets), len(part))})

    kind = docs.schema["k"].dataType.simpleString()
    return docs.mapInArrow(scan, f"k {kind}, fingerprint string").withColumnRenamed("k", key)


#: Neighbouring documents are handled together in groups of at least so many; more only where Spark's usual number of shuffle partitions is reached.
GROUP_ROWS = 5000
#: Larger tables than that get more groups, of so many documents.  Texts stream through, so a group need not fit in memory.
FULL_GROUP_ROWS = 100_000


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``(k, text)`` rows so that each stands before the next one by descending key.

    Groups are key ranges, sorted by Spark; each ends with a copy of the next
    group's first row, marked ``extra``.  The last group ends with the row of
    the largest key.  Null keys count as smallest.
    """
    rank = F.coalesce(F.col("k").cast("bigint"), F.lit(-(2**63)))
    n = docs.count()
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(n // GROUP_ROWS, usual), n // FULL_GROUP_ROWS)
    bounds = sorted(set(docs.where("k IS NOT NULL").approxQuantile("k", [i / groups for i in range(1, groups)], 0.2 / groups))) if groups > 1 else []
    edges = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def group_of(ranks: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ranks.to_numpy(), side="right").astype(np.int32))

    docs = docs.select("k", "text", rank.alias("rank"), group_of(rank).alias("group"))
    tops = sorted((r["group"], r["top"]) for r in docs.groupBy("group").agg(F.max("rank").alias("top")).collect())
    follows = [(tops[i - 1][1], g) for i, (g, _) in enumerate(tops)]
    extra = docs.drop("group").join(F.broadcast(docs.sparkSession.createDataFrame(follows, "rank bigint, group int")), "rank")
    both = docs.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return both.repartitionById(len(bounds) + 1, "group").sortWithinPartitions("group", "extra", F.desc("rank"), "text").select("k", "text", "extra")


def edit_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How fingerprints see an edit and an unrelated text.

    Each text's second half is replaced by as much of the next document's
    start, by descending key (the first follows the last).  One row a
    document: ``key``, ``n_chars``, ``edited_sha256``, both fingerprints, and
    the likeness of the text to its edited form and to the next text.

    Null texts are empty.  Repeated rows follow each other in any order.
    Keys are whole numbers; null keys come last.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            for part, _, _ in slices(batch):
                both = part if rest is None else pa.Table.from_batches([rest, part]).combine_chunks().to_batches()[0]
                rest, n = both.slice(len(both) - 1), len(both) - 1
                keep = np.flatnonzero(~both.column(2).to_numpy(zero_copy_only=False)[:n])
                if not len(keep):
                    continue
                texts = [x or "" for x in both.column(1).to_pylist()]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in keep]
                own, changed, after = (_chunks(x) for x in ([texts[i] for i in keep], edited, [texts[i + 1] for i in keep]))
                yield pa.record_batch({
                    "k": both.column(0).take(pa.array(keep)),
                    "n_chars": pa.array([len(texts[i]) for i in keep], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                    "fingerprint": _text(own, len(keep)),
                    "edited_fingerprint": _text(changed, len(keep)),
                    "near_edited": pa.array(likeness(own, changed, len(keep))),
                    "near_next": pa.array(likeness(own, after, len(keep))),
                })

    kind = docs.schema["k"].dataType.simpleString()
    return with_next(docs).mapInArrow(compare, f"k {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("k", key)


def _chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [x.encode() for x in texts]
    return chunk_sets(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw], dtype=np.int64)]))
