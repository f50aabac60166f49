"""Long passages that repeat across documents, found by recompression.

A text is rewritten in rounds: the first names short runs of one word, the
next ones name pairs of neighbouring symbols.  Whether two symbols join
depends on their names alone, and names are hashes of content, so equal
passages in any two documents get equal symbols except near their ends.  Each
window of 50 words is represented by the longest symbol of its middle; the
phrase around that symbol is shared wherever the window is.  Spark groups the
phrases, and only windows around shared phrases are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.words import SPACED, Words, list_column, mix, slices, span_hashes, split_words, window_names
from cabcast.session import new_work_path

#: Runs of up to so many equal words get one name; longer ones keep a name a word.
RUN = 3
PAIR_ROUNDS = 2
#: No symbol covers more words than this.
SYMBOL = 8
#: Symbols this far from a passage's ends do not depend on what stands outside: a cut run, then one more symbol a round.
MARGIN = RUN + sum(min(RUN << r, SYMBOL) for r in range(PAIR_ROUNDS))

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def symbols(names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rewrite words into symbols: the first word, the length in words and the name of each."""
    n = len(names)
    new = np.ones(n, bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    long = np.repeat(np.diff(np.append(at, n)), np.diff(np.append(at, n)))
    at = np.flatnonzero(new | (long > RUN))
    size = np.diff(np.append(at, n))
    name = np.where(size > 1, mix(names[at] + size.astype(np.uint64)), names[at])
    for level in range(PAIR_ROUNDS):
        left = (mix(name + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joins = left[:-1] & ~left[1:] & (row[at][:-1] == row[at][1:]) & (size[:-1] + size[1:] <= SYMBOL)
        first = np.flatnonzero(joins)
        name, size = name.copy(), size.copy()
        name[first] = mix(name[first] * np.uint64(3) + mix(name[first + 1]))
        size[first] += size[first + 1]
        keep = np.ones(len(at), bool)
        keep[first + 1] = False
        at, size, name = at[keep], size[keep], name[keep]
    return at, size, name


def window_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the name of the phrase that stands for it.

    The phrase surrounds the longest symbol (of equal ones that with the
    smallest name, then the leftmost) that starts in the window's middle.
    """
    reach = window - 2 * MARGIN - SYMBOL + 1
    if reach < SYMBOL:
        raise ValueError(f"windows need at least {2 * MARGIN + 2 * SYMBOL - 1} words")
    n, row = len(words.name), words.row
    starts = np.flatnonzero(np.arange(n) + window <= words.first[1:][row]) if n else np.zeros(0, np.int64)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    at, size, name = symbols(words.name, row)
    rank = np.full(n + window, np.iinfo(np.uint64).max)
    rank[at] = ((SYMBOL - size).astype(np.uint64) << np.uint64(60)) | (name >> np.uint64(4))
    where, covered = np.arange(len(rank)), 1
    while covered < reach:  # smallest rank among the next `covered` words, doubled until it spans the middle
        step = min(covered, reach - covered)
        other = rank[step:] < rank[:-step]
        where = np.where(other, where[step:], where[:-step])
        rank = np.where(other, rank[step:], rank[:-step])
        covered += step
    anchor = where[starts + MARGIN]
    return starts, span_hashes(words.name, anchor - MARGIN, anchor + MARGIN + SYMBOL)


def _joined(data: np.ndarray, words: Words, keep: np.ndarray | None = None) -> Iterator[bytes]:
    """Each text's words, or those kept, joined by one space."""
    text = np.full(len(data) + 1, 0x20, np.uint8)
    text[:-1] = data
    take = np.ones(len(words.start), bool) if keep is None else keep
    start, size = words.start[take], (words.end - words.start)[take] + 1
    total = np.concatenate([[0], np.cumsum(size)])
    out = text[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
    out[total[1:] - 1] = 0x20
    first = np.concatenate([[0], np.cumsum(take)])[words.first]
    for a, b in zip(total[first[:-1]], total[first[1:]], strict=True):
        yield out[a : max(a, b - 1)].tobytes()


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 50) -> DataFrame:
    """Remove words of passages that a document with a smaller key already has.

    Every window of ``window`` consecutive words (between ASCII white space)
    that also starts in a document with a smaller key is removed; overlapping
    windows count on the input.  One row a document: ``key``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the words left, joined by one space).

    A null text has no words.  Rows with a null key stay whole and remove
    nothing elsewhere.  Rows with equal keys do not remove each other, whatever
    their texts are.  Other columns are ignored.  Shared storage holds the
    intermediate tables; those that rows are looked up in are written first, so
    that adaptive joins can split a passage that stands in every document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("k"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["k"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words = split_words(data, offsets, SPACED)
                starts, phrase = window_phrases(words, window)
                row = words.row[starts]
                new = np.ones(len(row), bool)  # neighbouring windows mostly share a phrase
                new[1:] = (row[1:] != row[:-1]) | (phrase[1:] != phrase[:-1])
                yield pa.record_batch({
                    "k": part.column(0),
                    "id": part.column(1),
                    "n": pa.array(np.diff(words.first), pa.int64()),
                    "sha": pa.array([hashlib.sha256(x).hexdigest() for x in _joined(data, words)]),
                    "phrases": list_column(phrase[new].view(np.int64), np.bincount(row[new], minlength=len(part)), pa.int64()),
                })

    path = new_work_path(spark, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    scanned = written(docs.mapInArrow(scan, f"k {kind}, id string, n bigint, sha string, phrases array<bigint>"), "scan")

    # Of documents with the same words, the first stands for all: its copies repeat it from end to end.
    first = written(scanned.where("k IS NOT NULL").groupBy("sha").agg(F.min("k").alias("first_key"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "first")
    single = scanned.where("k IS NOT NULL").join(first, "sha", "left").where("first_key IS NULL OR k = first_key")
    phrases = single.select("k", "id", "sha", F.explode("phrases").alias("phrase"))
    shared = written(phrases.groupBy("phrase").agg(F.min("sha").alias("a"), F.max("sha").alias("b")).where("a < b").select("phrase"), "shared")
    wanted = written(phrases.join(shared, "phrase").groupBy("k", "id").agg(F.collect_set("phrase").alias("phrases")), "wanted")
    texts = written(docs.join(wanted, ["k", "id"]), "texts")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words = split_words(data, offsets, SPACED)
                starts, phrase = window_phrases(words, window)
                row = words.row[starts]
                column = part.column(part.schema.get_field_index("phrases"))
                known = mix(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) + np.repeat(np.arange(len(part)), column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.uint64)
                take = np.isin(mix(phrase) + row.astype(np.uint64), known)
                starts, row = starts[take], row[take]
                yield pa.record_batch({
                    "k": part.column(part.schema.get_field_index("k")).take(pa.array(row)),
                    "id": part.column(part.schema.get_field_index("id")).take(pa.array(row)),
                    "name": pa.array(window_names(words.name, window)[starts].view(np.int64)),
                    "check": pa.array(span_hashes(mix(words.name), starts, starts + window).view(np.int64)),
                    "start": pa.array((starts - words.first[row]).astype(np.int32)),
                })

    found = texts.mapInArrow(windows, f"k {kind}, id string, name bigint, check bigint, start int")
    earliest = found.groupBy("name", "check").agg(F.min("k").alias("a"), F.max("k").alias("b")).where("a < b").select("name", "check", "a")
    earliest = written(earliest, "earliest")
    covered = found.join(earliest, ["name", "check"]).where("k > a").groupBy("k", "id").agg(F.collect_set("start").alias("starts"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words = split_words(data, offsets, SPACED)
                column = part.column(part.schema.get_field_index("starts"))
                row = np.repeat(np.arange(len(part)), column.value_lengths().to_numpy(zero_copy_only=False))
                at = column.flatten().to_numpy(zero_copy_only=False) + words.first[row]
                depth = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + window, -1)
                gone = np.cumsum(depth)[:-1] > 0
                yield pa.record_batch({
                    "k": part.column(part.schema.get_field_index("k")),
                    "id": part.column(part.schema.get_field_index("id")),
                    "removed": pa.array(np.bincount(words.row[gone], minlength=len(part)), pa.int64()),
                    "kept": pa.array([hashlib.sha256(x).hexdigest() for x in _joined(data, words, ~gone)]),
                })

    stripped = texts.select("k", "id", "text").join(covered, ["k", "id"]).mapInArrow(strip, f"k {kind}, id string, removed bigint, kept string").dropDuplicates(["k", "id"])
    copy = (F.col("k") > F.col("first_key")) & (F.col("n") >= window)
    return (
        scanned.select("k", "id", "n", "sha")
        .join(first, "sha", "left")
        .join(stripped, ["k", "id"], "left")
        .select(
            F.col("k").alias(key),
            F.col("n").alias("n_words"),
            F.when(copy, F.col("n")).otherwise(F.coalesce("removed", F.lit(0))).cast("bigint").alias("n_removed"),
            F.when(copy, F.lit(EMPTY_SHA256)).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256"),
        )
    )
