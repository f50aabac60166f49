"""Rare spellings grouped under the frequent word that is one letter away.

Near words are found in sorted lists.  A range of a list whose words share a
beginning shares the rows of the edit matrix for it, so each row is computed
once a range, and a range is skipped as soon as its beginning is more than one
edit away.  Rows are banded: three cells around the diagonal decide.

The vocabulary has no bound, so no task sees all of it.  One edit leaves all
but a short stretch of a word as it is: words are listed with those that agree
everywhere else, once for each stretch, and only the stretches are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.expressions import ascii_lower
from cabcast.session import new_work_path

#: Java pattern of what stands between words of Latin letters.
BETWEEN_LATIN = r"[^A-Za-zÀ-ÿ]+"
#: Length of a stretch; longer words have longer ones, eight at most.
STRETCH, STRETCHES = 4, 8


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, between: str = BETWEEN_LATIN) -> DataFrame:
    """``(word, n)`` of words of at least ``shortest`` letters that occur ``least`` times; only A-Z are lower-cased."""
    words = docs.select(F.explode(F.split(ascii_lower(F.col(text)), between)).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def listed(words: DataFrame, shortest: int) -> DataFrame:
    """Each word once for every stretch that an edit may fall in.

    Near words have m and m or m + 1 letters.  Under ``m`` a word of m letters
    is ``short``, one of m + 1 has a stretch that is one letter longer; ``rest`` is
    what must agree, and ``inner`` tells that another stretch follows.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda m: m >= shortest)
    cut = words.withColumn("m", F.explode(sizes)).withColumn("step", F.greatest(F.lit(STRETCH), F.ceil(F.col("m") / STRETCHES)).cast("int"))
    cut = cut.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("m"), F.col("step"))))
    width = F.least("step", F.col("m") - F.col("at")) + length - F.col("m")
    rest = F.concat(F.substring("word", F.lit(1), F.col("at")), F.col("m").cast("string"), F.substring("word", F.col("at") + width + 1, length))
    return cut.select(
        rest.alias("rest"), F.substring("word", F.col("at") + 1, width).alias("stretch"), "word", "n",
        (length == F.col("m")).alias("short"), (F.col("at") + F.col("step") <= F.col("m")).alias("inner"),
    )


def near_in_lists(chars: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking entry, entry of its group) that are exactly one edit apart.

    Entries are sorted by group, then text; entry i's text is ``chars[start[i]:][:size[i]]``.
    """
    n = len(size)
    shared = np.where(np.append(False, group[1:] == group[:-1]), 0, -1)  # length of the beginning shared with the entry before
    live, depth = np.flatnonzero(shared == 0), 0
    while len(live):
        live = live[(size[live] > depth) & (size[live - 1] > depth)]
        live = live[chars[start[live] + depth] == chars[start[live - 1] + depth]]
        depth += 1
        shared[live] = depth

    def letter(entry: np.ndarray, place: int) -> np.ndarray:
        inside = (place >= 0) & (size[entry] > place)
        return np.where(inside, chars[np.where(inside, start[entry] + place, 0)], 0)

    first = np.append(np.flatnonzero(shared < 0), n)
    query = np.flatnonzero(asks & (np.diff(first)[group] > 1))
    low, high = first[group[query]], first[group[query] + 1]
    band = np.tile(np.array([2, 0, 1], np.int8), (len(query), 1))  # cells left of, on and right of the diagonal
    pairs, depth = [], 0
    while len(query):
        ends = size[low] == depth
        cell = size[query] - depth + 1
        hit = ends & (cell >= 0) & (cell <= 2)
        hit[hit] = band[hit, cell[hit]] == 1
        pairs.append((query[hit], low[hit]))
        splits = np.append(np.flatnonzero(shared <= depth), n)
        a, b = np.searchsorted(splits, low + ends), np.searchsorted(splits, high)
        source = np.repeat(np.arange(len(query)), b - a)
        at = a[source] + np.arange(len(source)) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
        low, high, query, old = splits[at], splits[at + 1], query[source], band[source]
        new = letter(low, depth)
        left = np.minimum(old[:, 0] + (letter(query, depth - 1) != new), old[:, 1] + 1)
        middle = np.minimum(np.minimum(old[:, 1] + (letter(query, depth) != new), old[:, 2] + 1), left + 1)
        right = np.minimum(old[:, 2] + (letter(query, depth + 1) != new), middle + 1)
        band = np.minimum(np.stack([left, middle, right], axis=1), 2).astype(np.int8)
        near = band.min(axis=1) < 2
        query, low, high, band = query[near], low[near], high[near], band[near]
        depth += 1
    asked, found = (np.concatenate(x) if pairs else np.zeros(0, np.int64) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
    return asked, found


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """Of every word with near words in whole groups of ``listed`` rows: how many, and the most frequent one."""
    stretch, rest, word = (pc.cast(rows.column(c).combine_chunks(), pa.large_string()) for c in ("stretch", "rest", "word"))
    chars = np.frombuffer("".join(stretch.to_pylist()).encode("utf-32-le"), np.uint32)
    chars = np.append(chars, 0)
    size = pc.utf8_length(stretch).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    group = pc.dictionary_encode(rest).indices.to_numpy(zero_copy_only=False)
    short, inner, n = (rows.column(c).to_numpy() for c in ("short", "inner", "n"))
    asked, found = near_in_lists(chars, start, size, group, short)
    # A letter added at a stretch's end also counts as added before the next stretch, and is taken there.
    longer = ~short[found]
    added = longer & inner[asked]
    added[added] = [b.startswith(a) for a, b in zip(stretch.take(pa.array(asked[added])).to_pylist(), stretch.take(pa.array(found[added])).to_pylist(), strict=True)]
    asked, found, longer = asked[~added], found[~added], longer[~added]
    asked, found = np.concatenate([asked, found[longer]]), np.concatenate([found, asked[longer]])
    order = np.empty(len(word), np.int64)
    order[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
    best = np.lexsort((order[found], -n[found], asked))
    asked, found = asked[best], found[best]
    new = np.flatnonzero(np.append(True, asked[1:] != asked[:-1])) if len(asked) else np.zeros(0, np.int64)
    return pa.record_batch({
        "word": word.take(pa.array(asked[new])).cast(pa.string()),
        "n_near": pa.array(np.diff(np.append(new, len(asked))), pa.int64()),
        "form_n": pa.array(n[found[new]]),
        "form": word.take(pa.array(found[new])).cast(pa.string()),
    })


def scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``near_words`` of batches sorted by ``rest``; a group that a batch cuts waits for its other rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        last = batch.column(0)[-1] if len(batch) else None
        whole = pc.index(batch.column(0), last).as_py() if len(batch) else 0
        if whole == 0:
            waiting.append(batch)
            if len(waiting) > 1 and len(batch) and waiting[-2].column(0)[-1].as_py() != last.as_py():
                yield near_words(pa.Table.from_batches(waiting[:-1]))
                waiting = [batch]
            continue
        yield near_words(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
        waiting = [batch.slice(whole)]
    if sum(map(len, waiting)):
        yield near_words(pa.Table.from_batches(waiting))


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the last form of each chain.

    Each step doubles how far a word looks; it is written to shared storage.
    """
    spark, path = forms.sparkSession, new_work_path(forms.sparkSession, "roots")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{path}/0")
    roots, step = spark.read.parquet(f"{path}/0"), 0
    while not roots.where("moved").isEmpty():
        step += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots.write.parquet(f"{path}/{step}")
        roots = spark.read.parquet(f"{path}/{step}")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group rare spellings: one row a word of ``word_counts``.

    Near words differ by one inserted, deleted or replaced letter.  ``form`` is
    the most frequent near word (of equal ones the first in code-point order) if
    it is at least ``ratio`` times as frequent as ``word``, else null; ``root`` is
    where following forms ends.  Also ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words; repeated rows count again; other columns
    are ignored.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "spelling")
    word_counts(docs, text, shortest, least).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = listed(words, shortest).repartition(parts, "rest").sortWithinPartitions("rest", "stretch")
    near = lists.mapInArrow(scan_lists, "word string, n_near bigint, form_n bigint, form string")
    known = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("struct<less:bigint,form:string>").alias("best"))
    near = near.select("word", F.lit(None).cast("bigint").alias("n"), "n_near", F.struct((-F.col("form_n")).alias("less"), "form").alias("best"))
    grouped = known.unionByName(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    enough = -F.col("best.less") >= F.col("n") * ratio
    grouped = grouped.select("word", F.when(enough, F.col("best.form")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.less")).alias("form_n"))
    grouped.write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = followed(forms.where("form IS NOT NULL").select("word", "form"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
