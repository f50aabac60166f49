"""Geographic aggregates: density grids and the pickup raster."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.geo import EXPLORATION_BOX, grid_cell, in_box, pixel_intensity, pixel_rgba, pixel_xy, resolve_box, zone_corner
from cabcast.functions.util import col, is_number
from cabcast.operators.cleaning import POINT_COLUMNS


def _points(trips: DataFrame, points: str, box) -> DataFrame:
    if points not in POINT_COLUMNS:
        raise ValueError(f"points must be pickup or dropoff, not {points!r}")
    lon, lat = POINT_COLUMNS[points]
    keep = is_number(lon) & is_number(lat) & in_box(lon, lat, box)
    return trips.filter(keep).select(F.col(lon).alias("lon"), F.col(lat).alias("lat"))


def point_density(trips: DataFrame, points: str = "pickup", bins: int = 80, box=EXPLORATION_BOX) -> DataFrame:
    """``bins`` x ``bins`` density grid over the considered points' own extent.

    The top edge falls in the last bin; a zero span puts every point in
    bin 0.  The extent is a scalar subquery, so the plan stays one job.
    """
    pts = _points(trips, points, box)
    ext = pts.agg(F.struct(F.min("lon").alias("a"), F.max("lon").alias("b"),
                           F.min("lat").alias("c"), F.max("lat").alias("d")).alias("e")).scalar()
    lon_min, lon_max, lat_min, lat_max = ext["a"], ext["b"], ext["c"], ext["d"]
    lon_span, lat_span = lon_max - lon_min, lat_max - lat_min
    n = F.lit(bins)

    def to_bin(v, lo, span):
        raw = F.floor((v - lo) / span * n)
        return F.when(span > 0, F.least(raw, F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")

    binned = pts.select(
        to_bin(F.col("lon"), lon_min, lon_span).alias("x_bin"),
        to_bin(F.col("lat"), lat_min, lat_span).alias("y_bin"),
    )
    counted = binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("trip_count"))
    return counted.select(
        "x_bin", "y_bin",
        (lon_min + F.col("x_bin") * lon_span / n).alias("lon_from"),
        (lat_min + F.col("y_bin") * lat_span / n).alias("lat_from"),
        "trip_count",
    )


def raster_counts(trips: DataFrame, box=EXPLORATION_BOX, width: int = 2200, height: int = 1600) -> DataFrame:
    """Pickups per pixel of a ``width`` x ``height`` raster over the box."""
    b = resolve_box(box)
    pts = _points(trips, "pickup", b)
    x, y = pixel_xy("lon", "lat", b, width, height)
    return pts.select(x.alias("x"), y.alias("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("trip_count"))


def raster_summary(pixels: DataFrame) -> DataFrame:
    """Total points, busiest pixel and occupied pixels; ``0, 1, 0`` when empty."""
    return pixels.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("total_points"),
        F.coalesce(F.max("trip_count"), F.lit(1)).cast("long").alias("max_pixel_count"),
        F.count(F.lit(1)).alias("occupied_pixels"),
    )


def raster_pixel_colors(pixels: DataFrame) -> DataFrame:
    """Colour each occupied pixel on a log scale of its count relative to the busiest."""
    max_n = raster_summary(pixels).select("max_pixel_count").scalar()
    intensity = pixel_intensity(F.col("trip_count"), max_n)
    with_i = pixels.select("x", "y", "trip_count", intensity.alias("intensity"))
    rgba = pixel_rgba("intensity")
    return with_i.select("x", "y", "trip_count", "intensity", *[c.alias(k) for k, c in rgba.items()])


def pair_density(trips: DataFrame, box=EXPLORATION_BOX) -> DataFrame:
    """Trips per hour of day, pickup zone and dropoff zone; both points inside the box, edges included.

    Repeated rows count each time.  Trips within one zone count too.
    """
    points = ("start_lon", "start_lat", "end_lon", "end_lat")
    inside = in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box)
    for c in points:
        inside = inside & is_number(c)
    cells = trips.filter(inside & F.col("pickup_datetime").isNotNull()).groupBy(
        F.hour("pickup_datetime").alias("hour"), *[grid_cell(c).alias(c) for c in points]
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    names = zip(points, ("from_lon", "from_lat", "to_lon", "to_lat"), strict=True)
    return cells.select("hour", *[zone_corner(c).alias(name) for c, name in names], "trip_count")


def map_squares(lon, lat, zoom: int) -> tuple[Column, Column]:
    """Column and row of a point's square on a web map (Mercator) with ``2 ** (zoom + 2)`` squares a side."""
    side, angle = F.lit(float(1 << (zoom + 2))), F.radians(lat)
    x = F.floor((col(lon) + 180) / 360 * side)
    y = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2 * side)
    return x.cast("int"), y.cast("int")


def map_clusters(trips: DataFrame, zooms=range(11, 17), box=EXPLORATION_BOX) -> DataFrame:
    """Clusters of all pickups and dropoffs inside ``box`` for every zoom level, with mean points and counts.

    Trips are read and counted once, at the deepest zoom.  The squares of the
    others are sums of four: halving a square's place gives that of its parent.
    """
    deepest = max(zooms)
    ends = F.array(*[F.struct(F.lit(layer).alias("layer"), F.col(lon).alias("lon"), F.col(lat).alias("lat")) for layer, (lon, lat) in POINT_COLUMNS.items()])
    points = trips.select(F.inline(ends)).where(is_number("lon") & is_number("lat") & in_box("lon", "lat", box))
    x, y = map_squares("lon", "lat", deepest)
    counted = points.groupBy("layer", x.alias("x"), y.alias("y")).agg(F.sum("lon").alias("lon"), F.sum("lat").alias("lat"), F.count("*").alias("trip_count"))
    up = counted.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    halved = [F.expr(f"shiftright({c}, {deepest} - zoom)").alias(c) for c in ("x", "y")]
    total = up.groupBy("layer", "zoom", *halved).agg(F.sum("lon").alias("lon"), F.sum("lat").alias("lat"), F.sum("trip_count").alias("trip_count"))
    mean = [(F.col(c) / F.col("trip_count")).alias(c) for c in ("lon", "lat")]
    return total.select("layer", "zoom", "x", "y", *mean, "trip_count")


# DuckDB SQL over ``trip_records``.
def _pickups_sql() -> str:
    from cabcast.sources.trips import WITH_TRIPS, sql_not_nan

    return f"""{WITH_TRIPS},
c AS (SELECT start_lon AS lon, start_lat AS lat FROM trips
      WHERE start_lon IS NOT NULL AND start_lat IS NOT NULL AND {sql_not_nan('start_lon')} AND {sql_not_nan('start_lat')}
        AND start_lon BETWEEN -74.30::DOUBLE AND -73.65::DOUBLE AND start_lat BETWEEN 40.45::DOUBLE AND 40.95::DOUBLE)"""


POINT_DENSITY_SQL = f"""{_pickups_sql()},
e AS (SELECT min(lon) AS a, max(lon) AS b, min(lat) AS c0, max(lat) AS d FROM c),
binned AS (
  SELECT (CASE WHEN b - a > 0 THEN least(floor((lon - a) / (b - a) * 80), 79) ELSE 0 END)::INTEGER AS x_bin,
         (CASE WHEN d - c0 > 0 THEN least(floor((lat - c0) / (d - c0) * 80), 79) ELSE 0 END)::INTEGER AS y_bin,
         a, b, c0, d
  FROM c, e)
SELECT x_bin, y_bin, any_value(a) + x_bin * (any_value(b) - any_value(a)) / 80 AS lon_from,
       any_value(c0) + y_bin * (any_value(d) - any_value(c0)) / 80 AS lat_from, count(*)::BIGINT AS trip_count
FROM binned GROUP BY x_bin, y_bin
"""

RASTER_COUNTS_SQL = f"""{_pickups_sql()}
SELECT floor((lon - -74.30::DOUBLE) / (-73.65::DOUBLE - -74.30::DOUBLE) * 2199)::INTEGER AS x,
       floor((40.95::DOUBLE - lat) / (40.95::DOUBLE - 40.45::DOUBLE) * 1599)::INTEGER AS y,
       count(*)::BIGINT AS trip_count
FROM c GROUP BY 1, 2
"""

RASTER_SUMMARY_SQL = f"""
SELECT coalesce(sum(trip_count), 0)::BIGINT AS total_points, coalesce(max(trip_count), 1)::BIGINT AS max_pixel_count,
       count(*)::BIGINT AS occupied_pixels
FROM ({RASTER_COUNTS_SQL})
"""

# Each zoom counted on its own, from the points.
def _clusters_sql() -> str:
    from cabcast.sources.trips import WITH_TRIPS, sql_not_nan

    return f"""{WITH_TRIPS},
p AS (SELECT 'pickup' AS layer, start_lon AS lon, start_lat AS lat FROM trips
      UNION ALL SELECT 'dropoff', end_lon, end_lat FROM trips)
SELECT layer, zoom::INTEGER AS zoom, floor((lon + 180) / 360 * 2 ** (zoom + 2))::INTEGER AS x,
       floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** (zoom + 2))::INTEGER AS y,
       avg(lon) AS lon, avg(lat) AS lat, count(*)::BIGINT AS trip_count
FROM p, range(11, 17) z(zoom)
WHERE lon BETWEEN -74.30::DOUBLE AND -73.65::DOUBLE AND lat BETWEEN 40.45::DOUBLE AND 40.95::DOUBLE
  AND {sql_not_nan('lon')} AND {sql_not_nan('lat')}
GROUP BY 1, 2, 3, 4
"""


MAP_CLUSTERS_SQL = _clusters_sql()
