"""Ride cleansing, event binning, sliding-window cell counts and popular places.

Every function maps a DataFrame to a DataFrame and works unchanged on batch
and streaming inputs. Window counts use Spark's ``window`` grouping, which
expands each row into its sliding windows and aggregates partially on the
map side before the single shuffle on ``(window, cell, is_start)``, so a
hot cell costs one row per map task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.functions import geo
from streamgrid.functions.geo import DEFAULT_GRID, Grid

WINDOW = "15 minutes"
SLIDE = "5 minutes"
POPULAR_THRESHOLD = 20


def cleanse(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep rides whose pickup and drop-off both lie in the city box; columns unchanged."""
    return rides.where(geo.ride_box_test(grid))


def cleanse_rejects(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The complement of :func:`cleanse`, for the quarantine table."""
    return rides.where(~geo.ride_in_box(grid))


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", geo.event_time())


def event_cells(cleansed: DataFrame, grid: Grid = DEFAULT_GRID, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event time, event cell and cell centre of cleansed ride events.

    The event point is the pickup on START rows and the drop-off on END
    rows; rows without an event time are left out.
    """
    cell = geo.cell_id(geo.event_lon(), geo.event_lat(), grid)
    if "event_time" not in cleansed.columns:
        # A stream adds it earlier, to carry its watermark.
        cleansed = cleansed.withColumn("event_time", geo.event_time())
    return (cleansed
            .where(F.col("event_time").isNotNull())
            .select("ride_id", "is_start", *keep, "event_time", cell.alias("cell"))
            .withColumn("centre_lon", geo.cell_center_lon("cell", grid))
            .withColumn("centre_lat", geo.cell_center_lat("cell", grid)))


def window_counts(cells: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                  time_col: str = "event_time") -> DataFrame:
    """Count rows per ``(cell, is_start)`` in every epoch-aligned sliding window."""
    return (cells
            .groupBy(F.window(time_col, window, slide).alias("w"), "cell", "is_start")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("cell", "is_start",
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    geo.epoch_ms("w.end").alias("window_end_ms"), "cnt"))


def popular(counts: DataFrame, threshold: int = POPULAR_THRESHOLD,
            grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Windows with at least ``threshold`` events, the cell replaced by its centre."""
    return (counts.where(F.col("cnt") >= threshold)
            .select(geo.cell_center_lon("cell", grid).alias("lon"),
                    geo.cell_center_lat("cell", grid).alias("lat"),
                    "window_end_ms", "is_start", "cnt"))


def popular_places(rides: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                   threshold: int = POPULAR_THRESHOLD, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cleanse, bin, count per sliding window and keep the popular windows."""
    cells = event_cells(cleanse(rides, grid), grid).select("event_time", "cell", "is_start")
    return popular(window_counts(cells, window, slide), threshold, grid)


def with_event_date(rides: DataFrame) -> DataFrame:
    """Attach ``event_date``, the UTC date of the event time (null when it is null)."""
    return rides.withColumn("event_date", geo.utc_date(geo.event_time()))


def trips(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per trip from its START and END events, copies and re-sent rows collapsed.

    ``has_start`` / ``has_end`` say which events the table holds (trips at the
    edges of the covered period have only one); ``minutes`` is set when the
    drop-off time is known; ``in_city`` holds when every event row of the
    trip lies in the box at both ends. One partial aggregate on ``ride_id``.
    """
    inside = geo.ride_in_box(grid)
    agg = rides.groupBy("ride_id").agg(
        F.min("taxi_id").alias("taxi_id"),
        F.min("start_time").alias("start_time"),
        F.max(F.when(~F.col("is_start"), F.col("end_time"))).alias("end_time"),
        F.max(F.col("is_start").cast("int")).cast("boolean").alias("has_start"),
        F.max((~F.col("is_start")).cast("int")).cast("boolean").alias("has_end"),
        F.count(F.lit(1)).alias("event_rows"),
        F.min(inside.cast("int")).cast("boolean").alias("in_city"))
    minutes = (F.unix_millis("end_time") - F.unix_millis("start_time")) / F.lit(60000.0)
    return agg.select("ride_id", "taxi_id", "start_time", "end_time", "has_start", "has_end",
                      "event_rows", minutes.alias("minutes"), "in_city")


def first_arrivals(rides: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """Ride events without copies and re-sent rows: of rows that differ only in ``arrival``, the first to arrive.

    Nulls equal each other, and so do NaNs and zeros of either sign. There is
    no limit on how much later a row may be sent again. Columns are unchanged.
    """
    content = [c for c in rides.columns if c != arrival]
    # Grouping unifies the zeros, so coordinates are taken from the row that stays.
    floats = [c for c, kind in rides.dtypes if kind in ("float", "double")]
    first = F.min(F.struct(arrival, *floats)).alias("_first")
    kept = rides.groupBy(*content).agg(first)
    return kept.select(*[F.col(f"_first.{c}") if c == arrival or c in floats else F.col(c) for c in rides.columns])
