"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every document is a set of shingles.  In each run it is put into a few
buckets, one for every shingle that a shared random function chooses, so
similar sets meet and the number of runs follows from the recall wanted.
Small buckets are compared by brute force.  A large bucket whose members are
alike is compared in blocks; one that merely shares a common passage is split
again on further shingles.  Every pair is judged on its whole sets, in the
first bucket that holds both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import components
from cabcast.llm.words import ALPHANUMERIC, LOWER, list_column, mix, slices, span_hashes, split_words
from cabcast.session import new_work_path

#: Buckets above this size are split or compared in blocks of this size.
BLOCK = 512
#: Splitting stops after so many levels; what is left is compared in blocks.
LEVELS = 4
#: How alike a large bucket is follows from about so many of its members.
SAMPLE = 256
#: Large buckets with at least this mean similarity are compared, not split.
ALIKE = 0.4


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at ``threshold`` has met in a bucket that is compared, with a chance of ``recall``.

    At each step a path chooses 1 / ``threshold`` shingles of a set, so such a
    pair shares one choice on average.  Where the members of a bucket are too
    different to be compared, what they all share is at most ``common`` of
    their shingles; so often a choice leads to another split, which may lose
    the pair.
    """
    common, lost = 2 * ALIKE / (1 + ALIKE), 0.0
    for _ in range(100):
        lost = math.exp(common * lost - 1)
    return math.ceil(-math.log(1 - recall) / (1 - common * lost))


def shingles(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of each text: text number and name.  A shorter text is one shingle, also one of signs alone."""
    words = split_words(LOWER[data], offsets, ALPHANUMERIC)
    row, n = words.row, np.diff(words.first)
    first = np.arange(len(row))
    first = first[(first + shingle <= words.first[1:][row]) | ((first == words.first[:-1][row]) & (n[row] < shingle))]
    row = row[first]
    name = span_hashes(words.name, first, np.minimum(first + shingle, words.first[1:][row]))
    signs = np.flatnonzero((n == 0) & (np.diff(offsets) > 0))
    if len(signs):
        row, name = np.concatenate([row, signs]), np.concatenate([name, span_hashes(data, offsets[signs], offsets[signs + 1])])
    return row, name


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number and name, sorted."""
    row, name = shingles(data, offsets, shingle)
    order = np.lexsort((name, row))
    name, row = name[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
    return row[new], name[new]


def chosen(name: np.ndarray, size: np.ndarray, path: np.ndarray | int, children: float) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles a path chooses, about ``children`` of each set, and the buckets they lead to."""
    draw = mix(name ^ mix(np.atleast_1d(path).astype(np.uint64) + np.uint64(0x1234567)))
    limit = np.minimum(children / size * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
    return draw <= limit, draw


def common(member: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many values each pair of ``n`` members shares; each member holds a value once."""
    out = np.zeros((n, n), np.float32)
    order = np.argsort(value, kind="stable")
    member, value = member[order], value[order]
    at = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, np.int64)
    held = np.diff(np.append(at, len(value)))
    few = 8
    for d in range(2, few + 1):
        rows = member[at[held == d][:, None] + np.arange(d)]
        for i in range(d):
            for j in range(i + 1, d):
                out += np.bincount(rows[:, i] * n + rows[:, j], minlength=n * n).reshape(n, n) if len(rows) * 8 > n * n else _added(rows[:, i], rows[:, j], n)
    out += out.T
    many = np.flatnonzero(held > few)
    for a in range(0, len(many), 4096):
        part = many[a : a + 4096]
        size = held[part]
        table = np.zeros((n, len(part)), np.float32)
        where = np.repeat(at[part] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        table[member[where], np.repeat(np.arange(len(part)), size)] = 1
        out += table @ table.T
    return out


def _added(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray | int:
    if not len(x):
        return 0
    out = np.zeros((n, n), np.float32)
    np.add.at(out, (x, y), 1)
    return out


def _links(bucket: int, side: np.ndarray, size: np.ndarray, sets: list[np.ndarray], buckets: list[np.ndarray], across: bool, threshold: float) -> np.ndarray:
    """Which pairs of a bucket are similar and have not met in a bucket with a smaller name."""
    n = len(size)
    index = np.arange(n)
    shared = common(np.repeat(index, [len(x) for x in sets]), np.concatenate(sets), n)
    total = size[:, None] + size[None, :]
    links = shared >= threshold * (total - shared) - 1e-6
    before = [x[x < bucket] for x in buckets]
    links &= common(np.repeat(index, [len(x) for x in before]), np.concatenate(before), n) == 0
    links[index, index] = False
    if across:
        links &= side[:, None] != side[None, :]
    return links


def _lowest(links: np.ndarray) -> np.ndarray:
    """The first member reachable from each member."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label[None, :], len(links)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8, shingle: int = 5, recall: float = 0.9999) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are runs of letters and digits, without case.  ``recall`` is the
    chance that a pair just at the threshold is found; closer pairs are found
    more surely.  One row a document: ``key``; ``class_id``, the smallest key
    of all documents linked with it directly or through others; ``copy_of``,
    the smallest key with the same shingles; and ``n_links``, how many
    different shingle sets are similar to its own.

    A text of fewer than ``shingle`` words is a single shingle; one without
    any word equals only texts with the same characters.  Null and empty texts
    equal each other and nothing else.  Repeated rows are copies.
    Rows with a null key are returned with no class and no links.  Other
    columns are ignored.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "near")
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
    kind = docs.schema["k"].dataType.simpleString()
    runs, children = runs_needed(threshold, recall), 1 / threshold

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                row, name = shingle_sets(data, offsets, shingle)
                size = np.bincount(row, minlength=len(part))
                marks = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(name + np.uint64(salt)))])
                    marks.append(total[np.searchsorted(row, np.arange(1, len(part) + 1))] - total[np.searchsorted(row, np.arange(len(part)))])
                rows, names = [], []
                for run in range(runs):
                    take, bucket = chosen(name, size[row], run, children)
                    rows.append(row[take])
                    names.append(bucket[take])
                rows, names = np.concatenate(rows), np.concatenate(names)
                order = np.argsort(rows, kind="stable")
                yield pa.record_batch({
                    "k": part.column(0), "size": pa.array(size, pa.int64()),
                    "a": pa.array(marks[0].view(np.int64)), "b": pa.array(marks[1].view(np.int64)),
                    "buckets": list_column(names[order].view(np.int64), np.bincount(rows, minlength=len(part)), pa.int64()),
                    "shingles": list_column((name >> np.uint64(32)).astype(np.uint32).view(np.int32), size, pa.int32()),
                })

    scanned = stored(docs.mapInArrow(scan, f"k {kind}, size bigint, a bigint, b bigint, buckets array<bigint>, shingles array<int>"), "scan")
    same = ["size", "a", "b"]
    classes = stored(scanned.where("k IS NOT NULL").groupBy(*same).agg(F.min(F.struct("k", "buckets")).alias("x")).select(*same, "x.k", "x.buckets"), "classes")

    def counted(members: DataFrame) -> DataFrame:
        """Buckets with company, each with its size; of buckets with the same members one stays."""
        full = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("k", "a")).alias("mark")).where("n > 1")
        return members.join(full.groupBy("n", "mark").agg(F.min("bucket").alias("bucket")).drop("mark"), "bucket")

    level = stored(counted(classes.select("k", "a", F.explode("buckets").alias("bucket"))), "level0")

    def unlike(level: DataFrame, name: str) -> DataFrame:
        """Large buckets whose members are too different to be compared.

        The buckets of a set are a random sample of its shingles: how often members share one tells how alike they are.
        So many members of a bucket tell enough; the decision changes how pairs are found, not which.
        """
        some = level.where(F.col("n") > BLOCK).where(F.pmod(F.xxhash64("k"), F.col("n")) < SAMPLE).withColumn("n", F.least("n", F.lit(SAMPLE)))
        sample = some.select("k", "a", "bucket", "n").join(classes.select("k", "a", "buckets"), ["k", "a"])
        shares = sample.select("bucket", "n", F.explode("buckets").alias("other")).groupBy("bucket", "n", "other").agg(F.count("*").cast("double").alias("c"))
        alike = shares.groupBy("bucket", "n").agg((F.sum(F.col("c") * F.col("c")) / F.sum("c") / F.first("n")).alias("alike"))
        return stored(alike.where(F.col("alike") < ALIKE).select("bucket"), name)

    # Sets that have company are moved once; each brings along the buckets that it is split in first.
    mixed = unlike(level, "mixed0")
    company = level.join(mixed.withColumn("apart", F.lit(True)), "bucket", "left").groupBy("k", "a").agg(F.collect_list(F.when(F.col("apart"), F.col("bucket"))).alias("apart"))
    held = stored(scanned.select("k", "a", "size", "shingles").join(company, ["k", "a"]).dropDuplicates(["k", "a"]), "sets")
    apart = held.where(F.size("apart") > 0)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bucket = batch.column(batch.schema.get_field_index("shingles")), batch.column(batch.schema.get_field_index("bucket"))
            n = shingles.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), n)
            take, names = chosen(shingles.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64), n[row], bucket.to_numpy(zero_copy_only=False).view(np.uint64)[row], children)
            row = pa.array(row[take])
            yield pa.record_batch({"k": batch.column(batch.schema.get_field_index("k")).take(row), "a": batch.column(batch.schema.get_field_index("a")).take(row), "bucket": pa.array(names[take].view(np.int64))})

    leaves, depth = [], 1
    parts = apart.select("k", "a", "shingles", F.explode("apart").alias("bucket"))
    while depth < LEVELS and not mixed.isEmpty():
        leaves.append(level.join(mixed, "bucket", "left_anti"))
        level = stored(counted(parts.mapInArrow(split, f"k {kind}, a bigint, bucket bigint").distinct()), f"level{depth}")
        depth += 1
        if depth < LEVELS:
            mixed = unlike(level, f"mixed{depth}")
            parts = level.join(mixed, "bucket").select("k", "a", "bucket").join(apart.select("k", "a", "shingles"), ["k", "a"])
    for leaf in leaves:
        level = level.unionByName(leaf)

    lists = level.groupBy("k", "a").agg(F.collect_set(F.struct("bucket", "n")).alias("in"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (
        held.join(lists, ["k", "a"])
        .select("k", "size", "shingles", F.col("in.bucket").alias("buckets"), F.explode("in").alias("x"))
        .select("k", "size", "shingles", "buckets", "x.bucket", F.col("x.n").alias("n"))
        .withColumn("side", F.pmod(F.xxhash64("k"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("k", "size", "shingles", "buckets", "bucket", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket and block pair; a group may span batches."""
        rest = None
        for batch in _with_end(batches):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            where = [table.column(x).to_numpy() for x in ("bucket", "i", "j")]
            cut = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in where], axis=0), [True]]))
            if batch is not None:
                rest = table.slice(cut[-2]).to_batches()[0]
                cut = cut[:-1]
            keys, near, links = [], [], []
            sets, buckets = table.column("shingles").combine_chunks(), table.column("buckets").combine_chunks()
            sizes, sides, all_keys = table.column("size").to_numpy(), table.column("side").to_numpy(), table.column("k")
            for a, b in zip(cut[:-1], cut[1:], strict=True):
                if b - a < 2:
                    continue
                found = _links(where[0][a], sides[a:b], sizes[a:b], [x.values.to_numpy() for x in sets[a:b]], [x.values.to_numpy() for x in buckets[a:b]], where[1][a] != where[2][a], threshold)
                count = found.sum(axis=1)
                linked = np.flatnonzero(count)
                if len(linked):
                    keys.append(linked + a)
                    near.append(_lowest(found)[linked] + a)
                    links.append(count[linked])
            if keys:
                yield pa.record_batch({"k": _taken(all_keys, keys), "near": _taken(all_keys, near), "links": pa.array(np.concatenate(links).astype(np.int64))})

    found = rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(compare, f"k {kind}, near {kind}, links bigint")
    found = stored(found, "links")
    roots = components(found.select(F.col("k").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("k").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "k"), "k", "left")
    named = classes.select(*same, F.col("k").alias("copy_of")).join(links.withColumnRenamed("k", "copy_of"), "copy_of", "left")
    return scanned.select("k", *same).join(named, same, "left").select(
        F.col("k").alias(key),
        F.when(F.col("k").isNotNull(), F.coalesce("root", "copy_of")).alias("class_id"),
        F.when(F.col("k").isNotNull(), F.col("copy_of")).alias("copy_of"),
        F.when(F.col("k").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _taken(column: pa.ChunkedArray, rows: list[np.ndarray]) -> pa.Array:
    return column.combine_chunks().take(pa.array(np.concatenate(rows)))
