"""Grid, geofence and distance expressions.

All of them are native ``Column`` expressions, so they stay inside
whole-stage code generation. Coordinates are widened from ``float`` to
``double`` before any arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude on a sphere of radius 6371 km.
KM_PER_DEGREE = 111.195


@dataclass(frozen=True)
class Grid:
    """A rectangular city box cut into square cells of ``1 / cells_per_degree`` degrees.

    The default box is roughly New York City: longitude -74.25 to -73.6875,
    latitude 40.5 to 40.9375, both bounds inclusive, with 512 cells per
    degree (288 columns by 224 rows). A power-of-two step keeps the
    arithmetic exact for float inputs.
    """

    west: float = -74.25
    east: float = -73.6875
    south: float = 40.5
    north: float = 40.9375
    cells_per_degree: int = 512

    @property
    def columns(self) -> int:
        return int(round((self.east - self.west) * self.cells_per_degree))

    @property
    def rows(self) -> int:
        return int(round((self.north - self.south) * self.cells_per_degree))


DEFAULT_GRID = Grid()


def _d(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def box_test(lon, lat, grid: Grid = DEFAULT_GRID) -> Column:
    """The point lies in the box, as plain range conjuncts (null for a null coordinate).

    Written as separate comparisons so a filter on it reaches the Parquet
    scan as pushed range predicates (the float-to-double widening is
    unwrapped by the optimizer); NaN compares above every bound.
    """
    x, y = _d(lon), _d(lat)
    return ((x >= grid.west) & (x <= grid.east) & (y >= grid.south) & (y <= grid.north)
            & ~F.isnan(x) & ~F.isnan(y))


def in_box(lon, lat, grid: Grid = DEFAULT_GRID) -> Column:
    """True when the point lies in the box; null and NaN coordinates are outside (never null)."""
    return F.coalesce(box_test(lon, lat, grid), F.lit(False))


def ride_box_test(grid: Grid = DEFAULT_GRID) -> Column:
    """Both endpoints in the box, null when a coordinate is null; for filters."""
    return box_test("start_lon", "start_lat", grid) & box_test("end_lon", "end_lat", grid)


def ride_in_box(grid: Grid = DEFAULT_GRID) -> Column:
    """Both the pickup and the drop-off point lie in the box (never null)."""
    return F.coalesce(ride_box_test(grid), F.lit(False))


def cell_col(lon, grid: Grid = DEFAULT_GRID) -> Column:
    return F.least(F.floor((_d(lon) - F.lit(grid.west)) * grid.cells_per_degree),
                   F.lit(grid.columns - 1))


def cell_row(lat, grid: Grid = DEFAULT_GRID) -> Column:
    return F.least(F.floor((_d(lat) - F.lit(grid.south)) * grid.cells_per_degree),
                   F.lit(grid.rows - 1))


def cell_id(lon, lat, grid: Grid = DEFAULT_GRID) -> Column:
    """Grid cell of a point, ``col + columns * row``; null outside the box."""
    cell = (cell_col(lon, grid) + F.lit(grid.columns) * cell_row(lat, grid)).cast("int")
    return F.when(in_box(lon, lat, grid), cell)


def cell_center_lon(cell, grid: Grid = DEFAULT_GRID) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    col = F.pmod(c, F.lit(grid.columns))
    return (F.lit(grid.west) + (col + 0.5) / grid.cells_per_degree).cast("float")


def cell_center_lat(cell, grid: Grid = DEFAULT_GRID) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    row = F.floor(c / F.lit(grid.columns))
    return (F.lit(grid.south) + (row + 0.5) / grid.cells_per_degree).cast("float")


def distance_km(anchor_lon, anchor_lat, lon, lat) -> Column:
    """Equirectangular distance in km from an anchor point, as double.

    ``dx = (lon - anchor_lon) * cos(radians(anchor_lat))``, ``dy = lat - anchor_lat``.
    """
    dx = (_d(lon) - _d(anchor_lon)) * F.cos(F.radians(_d(anchor_lat)))
    dy = _d(lat) - _d(anchor_lat)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dx * dx + dy * dy)


def direction_deg(anchor_lon, anchor_lat, lon, lat) -> Column:
    """Compass bearing in whole degrees 0..359 from the anchor to the point (0 north, 90 east)."""
    dx = (_d(lon) - _d(anchor_lon)) * F.cos(F.radians(_d(anchor_lat)))
    dy = _d(lat) - _d(anchor_lat)
    return F.pmod(F.floor(F.degrees(F.atan2(dx, dy)) + F.lit(1e-9)), F.lit(360)).cast("int")


def event_time() -> Column:
    """The event time of a ride event: pickup time on START, drop-off time on END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def event_lon() -> Column:
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def epoch_ms(ts) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
