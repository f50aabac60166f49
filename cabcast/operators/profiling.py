"""Table profiles: overview, nulls, duplicates, per-column statistics, quantiles.

Each profile is one aggregation over one scan; the wide one-row result
is turned into rows with ``inline`` (no join, no second pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.stats import approx_quantiles
from cabcast.functions.time import duration_seconds, speed_mph, tip_pct
from cabcast.functions.util import is_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TEXT_TYPES = (T.StringType, T.CharType, T.VarcharType)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type and the table's row count."""
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share (2 decimals) per column, largest first.

    NaN and empty text are values, not nulls.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return (
        wide.select(F.inline(rows), "__rows")
        .select(
            "column_name", "null_count",
            F.when(F.col("__rows") > 0, F.round(F.lit(100.0) * F.col("null_count") / F.col("__rows"), 2))
            .otherwise(F.lit(0.0)).alias("null_pct"),
        )
        .orderBy(F.desc("null_count"), F.asc("column_name"))
    )


def duplicate_stats(df: DataFrame, fraction: float | None = None, seed: int = 42) -> DataFrame:
    """Exact repeated rows over all columns (nulls equal nulls, NaN equals NaN).

    Copies are combined map-side, so a heavily repeated row costs one
    shuffled record per map task.  With ``fraction`` the counts are those of
    a Bernoulli sample of the rows (not scaled up), a cheap first look at a
    very large table.
    """
    if fraction is not None:
        df = df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    dup = F.col("total_rows") - F.col("distinct_rows")
    return totals.select(
        "total_rows", "distinct_rows", dup.alias("duplicate_rows"),
        F.when(F.col("total_rows") > 0, F.round(F.lit(100.0) * dup / F.col("total_rows"), 2))
        .otherwise(F.lit(0.0)).alias("duplicate_pct"),
    )


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Distinct whole rows, or distinct values of ``cols``."""
    return df.dropDuplicates() if not cols else df.select(*cols).distinct()


def approx_distinct(c: Column, lg_config_k: int = 14) -> Column:
    """Approximate distinct count of non-null values (DataSketches HLL).

    Values are hashed to 64 bits first, so any type is accepted.  With
    ``lg_config_k = 14`` the relative standard error is about 0.8%; the
    sketch lives in one object buffer, so a wide profile stays cheap to
    compile and merge.
    """
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)), F.lit(0)).cast("long")


def column_profile(df: DataFrame, lg_config_k: int = 14, accuracy: int = 1000) -> DataFrame:
    """Profile every column in one aggregation.

    Counts and null shares are exact, distinct counts come from an HLL
    sketch (see ``approx_distinct``), quartiles from the
    ``percentile_approx`` sketch (rank error about ``1 / accuracy`` of the
    rows, 0.1% by default), and min, max, mean and sample stddev of
    numeric columns are exact with NaN left out.  Text columns get their
    ordinal minimum and maximum instead.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        text = isinstance(f.dataType, TEXT_TYPES)
        aggs.append(F.count(c).alias(f"nn{i}"))
        aggs.append(approx_distinct(c, lg_config_k).alias(f"ad{i}"))
        null_d = F.lit(None).cast("double")
        null_s = F.lit(None).cast("string")
        if numeric:
            v = F.when(~F.isnan(c.cast("double")), c.cast("double"))
            aggs += [
                F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                F.avg(v).alias(f"av{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                approx_quantiles(v, (0.25, 0.5, 0.75), accuracy).alias(f"qs{i}"),
            ]
            num = [F.col(f"mn{i}"), F.col(f"qs{i}")[0], F.col(f"qs{i}")[1], F.col(f"qs{i}")[2],
                   F.col(f"mx{i}"), F.col(f"av{i}"), F.col(f"sd{i}")]
        else:
            num = [null_d] * 7
        if text:
            aggs += [F.min(c).alias(f"mt{i}"), F.max(c).alias(f"xt{i}")]
            txt = [F.col(f"mt{i}"), F.col(f"xt{i}")]
        else:
            txt = [null_s, null_s]
        nn = F.col(f"nn{i}")
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("total"),
            nn.alias("non_null"),
            (F.col("__rows") - nn).alias("null_count"),
            F.when(F.col("__rows") > 0, F.round(F.lit(100.0) * (F.col("__rows") - nn) / F.col("__rows"), 2))
            .otherwise(F.lit(0.0)).alias("null_pct"),
            F.col(f"ad{i}").alias("approx_distinct"),
            num[0].alias("min"), num[1].alias("q1"), num[2].alias("median"), num[3].alias("q3"),
            num[4].alias("max"), num[5].alias("mean"), num[6].alias("stddev"),
            txt[0].alias("min_text"), txt[1].alias("max_text"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.99)


def trip_measures(trips: DataFrame) -> dict[str, Column]:
    """Per-trip measures used for outlier cuts; null where undefined."""
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    return {
        "distance": F.col("trip_distance"),
        "duration_min": seconds / F.lit(60.0),
        "fare": F.col("fare_amt"),
        "speed_mph": speed_mph("trip_distance", "pickup_datetime", "dropoff_datetime"),
        "tip_pct": tip_pct("tip_amt", "fare_amt"),
    }


def trip_quantiles(trips: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 2000) -> DataFrame:
    """Approximate quantiles of distance, duration, fare, speed and tip share.

    One scan: each measure gets a ``percentile_approx`` sketch (rank error at
    most ``n / accuracy``, 0.05% of the values by default) and an exact count
    of the values considered; nulls and NaN are left out per measure.
    """
    measures = trip_measures(trips)
    aggs = []
    for i, (name, expr) in enumerate(measures.items()):
        v = F.when(is_number(expr), expr.cast("double"))
        aggs += [approx_quantiles(v, probs, accuracy).alias(f"q{i}"), F.count(v).alias(f"n{i}")]
    wide = trips.agg(*aggs)
    rows = []
    for i, name in enumerate(measures):
        for j, p in enumerate(probs):
            rows.append(F.struct(
                F.lit(name).alias("measure"), F.lit(float(p)).alias("probability"),
                F.col(f"q{i}")[j].alias("value"), F.col(f"n{i}").alias("n"),
            ))
    return wide.select(F.inline(F.array(*rows)))


# DuckDB SQL over ``trip_records``.
def _null_profile_sql() -> str:
    from cabcast.sources.trips import RAW_TRIP_COLUMNS

    parts = [
        f"SELECT '{raw}' AS column_name, (count(*) FILTER (WHERE \"{raw}\" IS NULL))::BIGINT AS null_count, "
        f"count(*) AS n FROM trip_records"
        for raw, _, _ in RAW_TRIP_COLUMNS
    ]
    return (
        "SELECT column_name, null_count, CASE WHEN n > 0 THEN round(100.0::DOUBLE * null_count / n, 2) "
        f"ELSE 0.0::DOUBLE END AS null_pct FROM ({' UNION ALL '.join(parts)}) ORDER BY null_count DESC, column_name"
    )


NULL_PROFILE_SQL = _null_profile_sql()

DUPLICATE_STATS_SQL = """
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows,
       CASE WHEN total_rows > 0 THEN round(100.0::DOUBLE * (total_rows - distinct_rows) / total_rows, 2)
            ELSE 0.0::DOUBLE END AS duplicate_pct
FROM (SELECT (SELECT count(*) FROM trip_records)::BIGINT AS total_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records))::BIGINT AS distinct_rows)
"""
