"""Time patterns, frequencies and histograms of trips.

Histogram bounds (an exact 0.99 quantile, a median) come from
``exact_quantiles``, which brackets the answer with a sketch and resolves
it exactly inside the bracket, so no task holds more than a bounded map of
values; the bounds then enter the histogram plan as literals, with no
cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.stats import exact_quantiles
from cabcast.functions.time import duration_seconds, speed_mph
from cabcast.functions.util import is_number

# Weekday names in display order Monday..Sunday, with Spark's dayofweek
# number of each (1 = Sunday ... 7 = Saturday).
WEEKDAYS = [
    (2, "Monday"), (3, "Tuesday"), (4, "Wednesday"), (5, "Thursday"),
    (6, "Friday"), (7, "Saturday"), (1, "Sunday"),
]


def _counts_over_domain(df: DataFrame, key: Column, domain: list[int], key_name: str,
                        extra: dict[int, list[Column]] | None = None) -> DataFrame:
    """Count rows per value of ``key`` over a fixed small domain, zeros included.

    One aggregation with a conditional count per domain value; no join.
    """
    k = df.select(key.alias("__k"))
    wide = k.agg(*[F.count_if(F.col("__k") == F.lit(v)).alias(f"c{i}") for i, v in enumerate(domain)])
    rows = []
    for i, v in enumerate(domain):
        fields = [F.lit(v).cast("int").alias(key_name)]
        fields += (extra or {}).get(v, [])
        fields.append(F.col(f"c{i}").alias("trip_count"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def fill_domain(counts: DataFrame, key: str, values, count_col: str = "trip_count") -> DataFrame:
    """Complete ``counts`` over a fixed domain of ``key`` values, missing ones as 0.

    Keys outside the domain, null included, are left out.  The domain is a
    literal table of ``len(values)`` rows, so broadcasting it is safe.
    """
    spark = counts.sparkSession
    key_type = counts.schema[key].dataType
    domain = spark.createDataFrame([(v,) for v in values], f"{key} {key_type.simpleString()}")
    joined = F.broadcast(domain).join(counts, key, "left")
    return joined.select(key, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour, all 24 hours present (0 when none)."""
    return _counts_over_domain(trips, F.hour("pickup_datetime"), list(range(24)), "hour")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday, Monday to Sunday, all seven present."""
    extra = {
        dow: [F.lit(name).alias("day_name"), F.lit(order).alias("display_order")]
        for order, (dow, name) in enumerate(WEEKDAYS, start=1)
    }
    return _counts_over_domain(
        trips, F.dayofweek("pickup_datetime"), [d for d, _ in WEEKDAYS], "dayofweek", extra
    )


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips per ``yyyy-MM`` pickup month, ascending, no gap filling."""
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("month")
    )


def trips_by_year(trips: DataFrame) -> DataFrame:
    """Trips per pickup year, ascending; exposes wrong-year records."""
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(F.year("pickup_datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("year")
    )


def passenger_counts(trips: DataFrame, low: int = 1, high: int = 6) -> DataFrame:
    """Frequency of reported passenger counts from ``low`` to ``high``, ascending."""
    return (
        trips.filter(F.col("passenger_count").between(low, high))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("passenger_count")
    )


def payment_counts(trips: DataFrame) -> DataFrame:
    """Frequency of payment labels exactly as stored, largest first."""
    return (
        trips.filter(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc("payment_type"))
    )


def tip_pct_by_hour(trips: DataFrame) -> DataFrame:
    """Mean of per-trip tip percentages by pickup hour (fare > 0), no gap filling."""
    considered = trips.filter(
        F.col("pickup_datetime").isNotNull()
        & (F.col("fare_amt") > 0) & ~F.isnan("fare_amt")
        & is_number("tip_amt")
    )
    return (
        considered.groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(
            F.avg(F.lit(100.0) * F.col("tip_amt") / F.col("fare_amt")).alias("mean_tip_pct"),
            F.count(F.lit(1)).alias("trip_count"),
        )
        .orderBy("hour")
    )


def _histogram(values: DataFrame, width: Column, bins: int, upper: Column | None, median: Column) -> DataFrame:
    """Equal-width histogram of column ``x`` of ``values``; bins 0..bins-1 only."""
    keep = values
    if upper is not None:
        keep = keep.filter(F.col("x") <= upper)
    binned = keep.select(F.floor(F.try_divide(F.col("x"), width)).alias("bin")).filter(
        F.col("bin").between(0, bins - 1)
    )
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("trip_count"))
    start = F.col("bin") * width
    return counted.select(
        "bin",
        start.alias("bin_start"),
        (start + width / F.lit(2.0)).alias("bin_center"),
        "trip_count",
        median.alias("median"),
    ).orderBy("bin")


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def quantile_histogram(values: DataFrame, bins: int = 50, upper_quantile: float = 0.99) -> DataFrame:
    """Histogram of ``x`` >= 0 in ``bins`` equal bins up to an exact quantile.

    The median is taken over all considered values before clipping.  A
    value whose bin index reaches ``bins`` is dropped; an upper bound of 0
    gives no rows.  Bounds come from ``exact_quantiles`` (bounded memory
    per task) and enter the histogram plan as literals.
    """
    considered = values.filter((F.col("x") >= 0) & ~F.isnan("x"))
    q = exact_quantiles(considered, "x", [upper_quantile, 0.5])
    upper, median = _lit(q[upper_quantile]), _lit(q[0.5])
    width = upper / F.lit(float(bins))
    return _histogram(considered, width, bins, upper, median)


def fixed_histogram(values: DataFrame, width: float, bins: int, upper: float) -> DataFrame:
    """Histogram of ``x`` in ``(0, upper]`` with fixed-width bins; median of that range."""
    considered = values.filter((F.col("x") > 0) & (F.col("x") <= F.lit(float(upper))))
    median = _lit(exact_quantiles(considered, "x", [0.5])[0.5])
    return _histogram(considered, F.lit(float(width)), bins, None, median)


def distance_histogram(trips: DataFrame, bins: int = 50, upper_quantile: float = 0.99) -> DataFrame:
    """Trip distances in ``bins`` equal bins up to the 0.99 quantile, with the median."""
    return quantile_histogram(trips.select(F.col("trip_distance").alias("x")), bins, upper_quantile)


def fare_histogram(trips: DataFrame, bins: int = 50, upper_quantile: float = 0.99) -> DataFrame:
    """Fares in ``bins`` equal bins up to the 0.99 quantile, with the median."""
    return quantile_histogram(trips.select(F.col("fare_amt").alias("x")), bins, upper_quantile)


def duration_histogram(trips: DataFrame, bins: int = 60, upper: float = 180) -> DataFrame:
    """Durations in minutes over ``(0, upper]`` in ``upper / bins``-minute bins."""
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    values = trips.select((seconds / F.lit(60.0)).alias("x")).filter(F.col("x").isNotNull())
    return fixed_histogram(values, upper / bins, bins, upper)


def speed_histogram(trips: DataFrame, bins: int = 50, upper: float = 100) -> DataFrame:
    """Average speed in mph over ``(0, upper]`` in ``upper / bins`` mph bins."""
    values = trips.select(
        speed_mph("trip_distance", "pickup_datetime", "dropoff_datetime").alias("x")
    ).filter(F.col("x").isNotNull())
    return fixed_histogram(values, upper / bins, bins, upper)


# DuckDB SQL over ``trip_records``.
from cabcast.sources.trips import sql_not_nan


def _trips() -> str:
    from cabcast.sources.trips import WITH_TRIPS

    return WITH_TRIPS


def exact_quantile_sql(source: str, p: float) -> str:
    """SQL scalar: smallest ``x`` of ``source`` with at least ``p`` of rows <= it."""
    return (f"(SELECT min(x) FROM (SELECT x, cume_dist() OVER (ORDER BY x) AS cd FROM {source}) "
            f"WHERE cd >= {float(p)!r}::DOUBLE)")


TRIPS_BY_HOUR_SQL = f"""{_trips()}
SELECT h.range::INTEGER AS hour, count(t.pickup_datetime)::BIGINT AS trip_count
FROM range(24) h LEFT JOIN trips t ON hour(t.pickup_datetime) = h.range
GROUP BY h.range
"""

TRIPS_BY_WEEKDAY_SQL = f"""{_trips()}
SELECT d.dow::INTEGER AS dayofweek, d.day_name, d.display_order::INTEGER AS display_order,
       count(t.pickup_datetime)::BIGINT AS trip_count
FROM (VALUES (2, 'Monday', 1), (3, 'Tuesday', 2), (4, 'Wednesday', 3), (5, 'Thursday', 4),
             (6, 'Friday', 5), (7, 'Saturday', 6), (1, 'Sunday', 7)) d(dow, day_name, display_order)
LEFT JOIN trips t ON dayofweek(t.pickup_datetime) + 1 = d.dow
GROUP BY ALL
"""

TRIPS_BY_MONTH_SQL = f"""{_trips()}
SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*)::BIGINT AS trip_count
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRIPS_BY_YEAR_SQL = f"""{_trips()}
SELECT year(pickup_datetime)::INTEGER AS year, count(*)::BIGINT AS trip_count
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PASSENGER_COUNTS_SQL = f"""{_trips()}
SELECT passenger_count, count(*)::BIGINT AS trip_count
FROM trips WHERE passenger_count BETWEEN 1 AND 6 GROUP BY 1 ORDER BY 1
"""

PAYMENT_COUNTS_SQL = f"""{_trips()}
SELECT payment_type, count(*)::BIGINT AS trip_count
FROM trips WHERE payment_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

TIP_PCT_BY_HOUR_SQL = f"""{_trips()}
SELECT hour(pickup_datetime)::INTEGER AS hour, avg(100.0::DOUBLE * tip_amt / fare_amt) AS mean_tip_pct,
       count(*)::BIGINT AS trip_count
FROM trips
WHERE pickup_datetime IS NOT NULL AND fare_amt > 0 AND {sql_not_nan('fare_amt')}
  AND tip_amt IS NOT NULL AND {sql_not_nan('tip_amt')}
GROUP BY 1 ORDER BY 1
"""


def _quantile_histogram_sql(value: str, bins: int = 50) -> str:
    return f"""{_trips()},
c AS (SELECT {value} AS x FROM trips WHERE {value} >= 0 AND {sql_not_nan(value)}),
q AS (SELECT {exact_quantile_sql('c', 0.99)} AS upper, {exact_quantile_sql('c', 0.5)} AS median),
b AS (SELECT floor(x / (q.upper / {bins}.0::DOUBLE))::BIGINT AS bin, q.upper / {bins}.0::DOUBLE AS w, q.median
      FROM c, q WHERE x <= q.upper AND q.upper > 0)
SELECT bin, bin * w AS bin_start, bin * w + w / 2.0::DOUBLE AS bin_center, count(*)::BIGINT AS trip_count,
       any_value(median) AS median
FROM b WHERE bin BETWEEN 0 AND {bins - 1} GROUP BY bin, w ORDER BY bin
"""


def _fixed_histogram_sql(value_sql: str, where: str, width: float, bins: int, upper: float) -> str:
    return f"""{_trips()},
c AS (SELECT x FROM (SELECT {value_sql} AS x FROM trips WHERE {where}) WHERE x > 0 AND x <= {float(upper)!r}::DOUBLE),
q AS (SELECT {exact_quantile_sql('c', 0.5)} AS median),
b AS (SELECT floor(x / {float(width)!r}::DOUBLE)::BIGINT AS bin, q.median FROM c, q)
SELECT bin, bin * {float(width)!r}::DOUBLE AS bin_start,
       bin * {float(width)!r}::DOUBLE + {float(width) / 2!r}::DOUBLE AS bin_center,
       count(*)::BIGINT AS trip_count, any_value(median) AS median
FROM b WHERE bin BETWEEN 0 AND {bins - 1} GROUP BY bin ORDER BY bin
"""


DISTANCE_HISTOGRAM_SQL = _quantile_histogram_sql("trip_distance")
FARE_HISTOGRAM_SQL = _quantile_histogram_sql("fare_amt")
DURATION_HISTOGRAM_SQL = _fixed_histogram_sql(
    "(epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0::DOUBLE",
    "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL", 3.0, 60, 180.0,
)
SPEED_HISTOGRAM_SQL = _fixed_histogram_sql(
    "trip_distance / ((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 3600.0::DOUBLE)",
    "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL "
    f"AND {sql_not_nan('trip_distance')} AND epoch(dropoff_datetime) - epoch(pickup_datetime) > 0", 2.0, 50, 100.0,
)
