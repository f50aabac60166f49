"""Best-fit packing of tokenised documents into fixed-length sequences.

How many pieces there are of each length is all that packing depends on.  A
configuration is a way to fill one sequence.  Multiplicative weights price the
lengths, a knapsack finds the configuration worth most, and what they use
together is rounded down to whole sequences.  The remaining pieces go, longest
first, where they leave the least room.  Spark counts
the lengths and gives every piece its place; only the counts, one for each
length, reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.byte_pairs import PIECES
from cabcast.llm.words import slices
from cabcast.session import new_work_path

#: Rounds of pricing, the step of rounded lengths, and the share of the fractional plan that becomes whole sequences.
ROUNDS, STEP, SHARE = 1000, 16, 0.5
#: Pieces of one length are numbered in groups of about so many.
GROUP_ROWS = 50_000

Plan = list[tuple[list[tuple[int, int]], int]]


def best_configuration(price: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length so that a sequence is worth most; ``price[l]`` is what length l is worth."""
    worth = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = price[1 : room + 1] + worth[room - 1 :: -1] if room > 1 else price[1:2] + worth[:1]
        taken[room] = options.argmax() + 1
        worth[room] = options[taken[room] - 1]
    use, room = np.zeros(capacity + 1, np.int64), capacity
    while room and worth[room] > 0:
        if price[taken[room]] > 0:
            use[taken[room]] += 1
        room -= taken[room]
    return use


def fractional_plan(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, so that on average every length is covered once."""
    there, size = counts > 0, np.maximum(counts, 1)
    covered, plan = np.zeros(len(counts)), {}
    for _ in range(rounds):
        price = np.where(there, np.exp(covered[there].min() - covered) / size, 0)
        use = best_configuration(price * np.arange(len(price)), len(counts) - 1)
        step = (counts[use > 0] / use[use > 0]).min() / 4
        covered += use * step / size
        plan.setdefault(use.tobytes(), [use, 0.0])[1] += step
    mean = (covered * counts * np.arange(len(counts))).sum() / (counts * np.arange(len(counts))).sum()
    return [(use, x / mean) for use, x in plan.values()]


class Sequences:
    """Partly filled sequences, those filled alike kept together: room left, what they hold, and how many there are."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[tuple[list[tuple[int, int]], int]]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if some sequence has room r

    def add(self, use: list[tuple[int, int]], times: int) -> None:
        if times:
            room = self.capacity - sum(size * n for size, n in use)
            self.by_room[room].append((use, times))
            self.rooms |= 1 << room

    def best_fit(self, size: int, n: int) -> None:
        """Put ``n`` pieces of a length where they leave the least room; open new sequences if none has room."""
        while n:
            fits = self.rooms >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                use, times = self.by_room[room].pop()
                if not self.by_room[room]:
                    self.rooms ^= 1 << room
            else:
                room, use, times = self.capacity, [], n
            each = min(room // size, n)
            filled = min(times, n // each)
            self.add([*use, (size, each)], filled)
            if use:
                self.add(use, times - filled)
            n -= each * filled

    def plan(self) -> Plan:
        return [x for held in self.by_room for x in held]


def _filled(classes: list[int], left: np.ndarray, capacity: int) -> np.ndarray | None:
    """Pieces for one sequence: the longest left of each class, but last whichever piece fits the remaining room best."""
    taken, room = np.zeros(capacity + 1, np.int64), capacity
    for i, c in enumerate(classes):
        low, high = ((c - 1) * STEP, min(c * STEP, room)) if i < len(classes) - 1 else (0, room)
        there = np.flatnonzero(left[low + 1 : high + 1] > taken[low + 1 : high + 1])
        if not len(there):
            return None
        size = low + 1 + int(there[-1])
        taken[size] += 1
        room -= size
    return taken


def plan_sequences(counts: np.ndarray) -> Plan:
    """Configurations ``[(length, times), ...]`` with how many sequences use each; every piece is placed once.

    The linear program works on lengths rounded up to ``STEP``, of which there
    are many pieces each; the last piece of a sequence is chosen by its exact
    length.  The other pieces then go where they leave the least room.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    out = Sequences(capacity)
    out.add([(capacity, 1)], int(left[capacity]))
    left[capacity] = 0
    kinds = np.arange(capacity + 1)
    classes = -(-kinds // STEP)
    rounded = np.bincount(classes[: capacity // STEP * STEP + 1], left[: capacity // STEP * STEP + 1]).astype(np.int64)
    if rounded.any():
        for use, times in sorted(fractional_plan(rounded), key=lambda x: -x[1]):
            times = int(times * SHARE)
            wanted = [c for c in np.flatnonzero(use)[::-1] for _ in range(use[c])]
            while times > 0 and (taken := _filled(wanted, left, capacity)) is not None:
                # A group ends when one of its lengths runs out.
                sizes = np.flatnonzero(taken)[::-1]
                group = min(times, int((left[sizes] // taken[sizes]).min()))
                out.add([(int(size), int(taken[size])) for size in sizes], group)
                left -= taken * group
                times -= group
    for size in np.flatnonzero(left)[::-1]:
        out.best_fit(int(size), int(left[size]))
    return out.plan()


def tokenized_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int, end: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``k``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            for part, _, _ in slices(batch):
                rows = []
                for i, t in enumerate(part.column(1).to_pylist()):
                    ids = np.array([*encoding.encode_ordinary(t or ""), end], "<u4")
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    rows += [(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                columns = np.array(rows, np.int64).T
                yield pa.record_batch({
                    "k": part.column(0).take(pa.array(columns[0])), "piece": pa.array(columns[1].astype(np.int32)),
                    "start": pa.array(columns[2]), "length": pa.array(columns[3]), "ids_crc32": pa.array(columns[4]),
                })

    return docs.mapInArrow(scan, f"k {docs.schema['k'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, end: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as can be found.

    A document is its token ids, then ``end``.  Longer documents are cut into
    full sequences; their first piece takes the remainder.  One row a piece:
    ``key``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there; sequences have no gaps).

    Null texts count as empty: a single ``end``.  Repeated rows and rows with
    null keys are packed like any other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenized_pieces(docs, ranks, capacity, end, text, key).write.parquet(path := new_work_path(spark, "pieces"))
    pieces = spark.read.parquet(path)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts)

    # Where the n-th piece of a length goes: one range of n for each use of the length in a configuration.
    ranges, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for use, times in plan:
        offset = 0
        for size, n in use:
            ranges.append((size, used[size], n, sequence, offset))
            used[size] += n * times
            offset += size * n
        sequence += times
    ranges = np.array(sorted(ranges), np.int64).reshape(-1, 5)

    groups = F.floor(F.lit(1) + F.element_at(F.array(*[F.lit(int(c)) for c in counts[1:]]), F.col("length").cast("int")) / GROUP_ROWS)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("k", "piece", "ids_crc32"), groups))
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = sizes.select("length", "group", (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("k", "piece", "ids_crc32")
    numbered = pieces.withColumn("n", F.row_number().over(order)).join(before, ["length", "group"]).withColumn("n", F.col("n") + F.col("before") - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = np.int64(1 << 42)
        starts = ranges[:, 0] * far + ranges[:, 1]
        for batch in batches:
            size, n = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(starts, size * far + n, side="right") - 1
            _, first, times, sequence_id, offset = ranges[at].T
            n = n - first
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence_id + n // times), pa.array(offset + n % times * size)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[key].dataType.simpleString()
    columns = f"k {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return numbered.select("k", "piece", "start", "length", "ids_crc32", "n").mapInArrow(place, columns).withColumnRenamed("k", key)
