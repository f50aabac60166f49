"""Spatial expressions: boxes, grid cells, zone corners and raster pixels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.functions.util import col

GRID_SIZE = 0.01  # degrees per zone side
CORNER_DIGITS = 4  # zone corners are reported rounded to this many decimals


@dataclass(frozen=True)
class BBox:
    """A closed longitude-latitude box."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float

    @property
    def lon_span(self) -> float:
        return self.lon_max - self.lon_min

    @property
    def lat_span(self) -> float:
        return self.lat_max - self.lat_min


# Box used when cleaning trips for demand modelling.
CLEANING_BOX = BBox(lon_min=-74.3, lon_max=-73.7, lat_min=40.5, lat_max=40.9)
# Wider box used by the exploration maps and the raster.
EXPLORATION_BOX = BBox(lon_min=-74.30, lon_max=-73.65, lat_min=40.45, lat_max=40.95)

NAMED_BOXES = {"cleaning": CLEANING_BOX, "exploration": EXPLORATION_BOX}


def resolve_box(box) -> BBox:
    if isinstance(box, BBox):
        return box
    if isinstance(box, str):
        return NAMED_BOXES[box]
    return BBox(*box)


def in_box(lon, lat, box=CLEANING_BOX) -> Column:
    """Both coordinates inside the closed box; null or NaN counts as outside."""
    b = resolve_box(box)
    lon_c, lat_c = col(lon), col(lat)
    inside = lon_c.between(b.lon_min, b.lon_max) & lat_c.between(b.lat_min, b.lat_max)
    return F.coalesce(inside & ~F.isnan(lon_c) & ~F.isnan(lat_c), F.lit(False))


def grid_cell(coord, size: float = GRID_SIZE) -> Column:
    """Index of the grid cell holding ``coord``: ``floor(coord / size)`` in double."""
    return F.floor(col(coord) / F.lit(float(size)))


def zone_corner(cell, size: float = GRID_SIZE, digits: int = CORNER_DIGITS) -> Column:
    """South-west corner of a cell index, rounded to ``digits`` decimals."""
    return F.round(col(cell) * F.lit(float(size)), digits)


def pixel_xy(lon, lat, box=EXPLORATION_BOX, width: int = 2200, height: int = 1600) -> tuple[Column, Column]:
    """Raster pixel of a point; (0, 0) is the north-west corner of the box."""
    b = resolve_box(box)
    x = F.floor((col(lon) - F.lit(b.lon_min)) / F.lit(b.lon_span) * F.lit(width - 1)).cast("int")
    y = F.floor((F.lit(b.lat_max) - col(lat)) / F.lit(b.lat_span) * F.lit(height - 1)).cast("int")
    return x, y


def pixel_intensity(n, max_n) -> Column:
    """Log-scaled intensity ``ln(1 + n) / ln(1 + max_n)`` in [0, 1]."""
    return F.log1p(col(n)) / F.log1p(col(max_n))


def pixel_rgba(intensity) -> dict[str, Column]:
    """Colour ramp of a pixel: fixed red and blue, green and alpha from intensity."""
    i = col(intensity)
    return {
        "red": F.lit(255),
        "green": F.floor(F.lit(210.0) - F.lit(120.0) * i).cast("int"),
        "blue": F.lit(20),
        "alpha": F.floor(F.lit(35.0) + F.lit(220.0) * i).cast("int"),
    }
