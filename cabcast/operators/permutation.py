"""Row-preserving random permutations of a column, distributed.

Rows get a seeded 64-bit hash of their content.  They are spread over
hash buckets of bounded size, ordered by the hash inside each bucket,
and each row takes the value of the next row in that order (the last
takes the first).  That cyclic shift is a permutation: every row stays
and the column's multiset, nulls included, is unchanged.  Neighbours in
hash order are unrelated rows, so permuted values are nearly
uncorrelated with the originals.  Buckets are hash-chosen, so no bucket
grows with a skewed key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1_000_000


def bucket_count(rows: int, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> int:
    """Number of hash buckets so that each holds about ``bucket_rows`` rows."""
    return max(1, math.ceil(rows / max(1, bucket_rows)))


def _row_hash(df: DataFrame, seed: Column, extra=()) -> Column:
    return F.xxhash64(seed, *extra, *[F.col(f"`{c}`") for c in df.columns])


def shifted_values(value: Column, partition_cols, order_col: Column) -> Column:
    """Value of the next row in ``order_col`` order within the partition, cyclically."""
    w = Window.partitionBy(*partition_cols).orderBy(order_col)
    nxt = F.lead(F.struct(value.alias("v"))).over(w)
    first = F.first(F.struct(value.alias("v"))).over(w)
    return F.coalesce(nxt, first)["v"]


def permute_column(df: DataFrame, column: str = "lag_1", seed: int = 42, rows: int | None = None,
                   bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Replace ``column`` by a seeded permutation of its own values, keeping every row.

    ``rows`` (the row count) sizes the buckets.  When omitted, the input is
    checkpointed into the shared folder first, so counting it and permuting
    it read the same stored rows instead of computing them twice.
    """
    if rows is None:
        from cabcast.session import shared_dir

        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.count() if rows is None else rows
    buckets = bucket_count(n, bucket_rows)
    h = _row_hash(df, F.lit(seed))
    staged = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    permuted = shifted_values(F.col(f"`{column}`"), [F.col("__b")], F.col("__h"))
    out_cols = [permuted.alias(column) if c == column else F.col(f"`{c}`") for c in df.columns]
    return staged.select(*out_cols)


def permuted_copies(df: DataFrame, columns, n_repeats: int, seed: int, rows: int,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One copy of ``df`` per (column, repeat) with that column alone permuted.

    Adds ``__feature`` (index into ``columns``) and ``__repeat``.  All
    copies are built in one plan with one window, so scoring them needs a
    single pass.
    """
    tags = F.array(*[
        F.struct(F.lit(i).alias("f"), F.lit(r).alias("r"))
        for i in range(len(columns)) for r in range(n_repeats)
    ])
    types = dict(df.dtypes)
    base_cols = list(df.columns)
    exploded = df.select(*[F.col(f"`{c}`") for c in base_cols], F.explode(tags).alias("__t"))
    value = F.array(*[F.col(f"`{c}`").cast("double") for c in columns])[F.col("__t.f")]
    h = F.xxhash64(F.lit(seed), F.col("__t.r"), F.col("__t.f"), *[F.col(f"`{c}`") for c in base_cols])
    buckets = bucket_count(rows, bucket_rows)
    staged = exploded.withColumn("__v", value).withColumn("__h", h).withColumn(
        "__b", F.pmod(F.col("__h"), F.lit(buckets))
    )
    permuted = shifted_values(F.col("__v"), [F.col("__t.f"), F.col("__t.r"), F.col("__b")], F.col("__h"))
    staged = staged.withColumn("__p", permuted)
    out = []
    for c in base_cols:
        if c in columns:
            i = list(columns).index(c)
            out.append(F.when(F.col("__t.f") == i, F.col("__p").cast(types[c])).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return staged.select(*out, F.col("__t.f").alias("__feature"), F.col("__t.r").alias("__repeat"))
