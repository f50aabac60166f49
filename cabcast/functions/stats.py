"""Statistical expressions: bins, exact and approximate quantiles, buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.functions.util import col


def bin_index(x, width) -> Column:
    """Equal-width bin of ``x``: ``floor(x / width)``."""
    w = F.lit(float(width)) if isinstance(width, (int, float)) else col(width)
    return F.floor(col(x) / w)


def exact_quantile(x: str, p: float) -> Column:
    """Exact discrete quantile: the smallest value with at least ``p`` of rows <= it.

    Spark's ``percentile_disc`` keeps a value -> count map per partial
    aggregate (map-side combined), so its memory grows with the number of
    distinct values, not with rows.
    """
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{x}`)")


def approx_quantiles(x, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles with rank error about ``1 / accuracy`` of the rows."""
    return F.percentile_approx(col(x), [float(p) for p in probs], accuracy)


def quantile_bucket(x, cuts) -> Column:
    """Number of cuts strictly below ``x``: a value equal to a cut stays in its bucket.

    With cuts (1, 1, 5) the values 1, 2, 5, 6 land in buckets 0, 2, 2, 3.
    ``cuts`` is an array column or a list of columns or numbers.
    """
    value = col(x)
    if isinstance(cuts, Column):
        return F.size(F.filter(cuts, lambda q: q < value)).cast("int")
    below = [F.when((F.lit(float(c)) if isinstance(c, (int, float)) else col(c)) < value, 1).otherwise(0)
             for c in cuts]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return total.cast("int")


def exact_quantiles(values, column: str, probs, accuracy: int = 10000, max_bracket: int = 2_000_000) -> dict:
    """Exact discrete quantiles of ``column`` with bounded memory per task.

    For each probability ``p`` the answer is the ``r = ceil(p * n)``-th
    smallest value.  A ``percentile_approx`` sketch (rank error at most
    ``n / accuracy``) gives a bracket ``[lo, hi]`` certain to hold it; rows
    below ``lo`` are counted exactly, and while the bracket holds more than
    ``max_bracket`` rows it is narrowed again with a sketch of the bracket
    alone.  ``percentile_disc`` then runs over the bracket only, so no task
    keeps a value -> count map larger than ``max_bracket`` entries, however
    many rows and distinct values there are.  A few small scalar jobs per
    probability; returns ``{p: value}`` (None when there are no values).
    """
    x = F.col(column)
    # The value column is kept for the few passes below, then released.
    data = values.select(x.alias("__x")).filter(F.col("__x").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(data, probs, accuracy, max_bracket)
    finally:
        data.unpersist()


def _exact_quantiles(data, probs, accuracy: int, max_bracket: int) -> dict:
    n = data.count()
    out = {}
    if 0 < n <= max_bracket:
        # Small enough for one exact aggregation answering every probability.
        fracs = [(max(1, math.ceil(float(p) * n)) - 0.5) / n for p in probs]
        row = data.agg(*[exact_quantile("__x", f).alias(f"q{i}") for i, f in enumerate(fracs)]).first()
        return {p: row[f"q{i}"] for i, p in enumerate(probs)}
    for p in probs:
        if n == 0:
            out[p] = None
            continue
        rank = max(1, math.ceil(float(p) * n))
        below = 0
        subset = data
        size = n
        local_rank = rank
        while True:
            if size <= max_bracket:
                frac = (local_rank - 0.5) / size
                out[p] = subset.agg(exact_quantile("__x", frac)).first()[0]
                break
            q = local_rank / size
            margin = 2.0 / accuracy
            lo, hi = subset.agg(
                F.percentile_approx("__x", [max(0.0, q - margin), min(1.0, q + margin)], accuracy)
            ).first()[0]
            stats = subset.agg(
                F.count_if(F.col("__x") < F.lit(lo)).alias("below"),
                F.count_if((F.col("__x") >= F.lit(lo)) & (F.col("__x") <= F.lit(hi))).alias("inside"),
            ).first()
            local_rank -= stats["below"]
            below += stats["below"]
            if stats["inside"] >= size:
                # The sketch could not narrow a run of equal values: the bracket is one value.
                out[p] = subset.agg(exact_quantile("__x", (local_rank - 0.5) / size)).first()[0]
                break
            subset = subset.filter((F.col("__x") >= F.lit(lo)) & (F.col("__x") <= F.lit(hi)))
            size = stats["inside"]
    return out
