"""Which cleansed ride events an event-time watermark drops from closed windows.

The watermark a row meets on arrival is the greatest event time among all
rows that arrived strictly before it (by ``ingest_time``), minus the
allowed delay. A row is dropped from each of its sliding windows whose end
is at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.functions import geo
from streamgrid.functions.geo import DEFAULT_GRID, Grid
from streamgrid.operators import rides as ride_ops
from streamgrid.operators.ordered import prefix_max_before

DEFAULT_DELAY_SECONDS = 60
ARRIVAL_BUCKET_SECONDS = 300


def interval_seconds(text: str) -> int:
    """Seconds of a simple interval string such as ``'15 minutes'``."""
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def arrival_watermark(rides: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                      bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Attach ``watermark_us``: the watermark each row meets when it arrives (null at first)."""
    rows = (rides.withColumn("_et_us", F.unix_micros(geo.event_time()))
            .withColumn("_ing_us", F.unix_micros("ingest_time")))
    bucket = F.floor(F.col("_ing_us") / F.lit(bucket_seconds * 1_000_000))
    return (prefix_max_before(rows, "_et_us", "_ing_us", bucket, "_max_before")
            .withColumn("watermark_us", F.col("_max_before") - F.lit(delay_seconds * 1_000_000))
            .drop("_et_us", "_ing_us", "_max_before"))


def late_drops(rides: DataFrame, window: str = ride_ops.WINDOW, slide: str = ride_ops.SLIDE,
               delay_seconds: int = DEFAULT_DELAY_SECONDS, grid: Grid = DEFAULT_GRID,
               bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """One row per (cleansed event, window) whose window had closed before the event arrived.

    The watermark is computed over all rows, cleansed or not, because the
    source advances it before any filter.
    """
    marked = arrival_watermark(rides, delay_seconds, bucket_seconds)
    cells = ride_ops.event_cells(ride_ops.cleanse(marked, grid), grid,
                                 keep=("ingest_time", "watermark_us"))
    slide_us = interval_seconds(slide) * 1_000_000
    n_windows = interval_seconds(window) // interval_seconds(slide)
    et_us = F.unix_micros("event_time")
    first_end = (F.floor(et_us / F.lit(slide_us)) + 1) * F.lit(slide_us)
    ends = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_windows - 1))).alias("_k"))
    end_us = first_end + F.col("_k") * F.lit(slide_us)
    return (ends.withColumn("_end_us", end_us)
            .where(F.col("watermark_us").isNotNull() & (F.col("_end_us") <= F.col("watermark_us")))
            .select("ride_id", "is_start", "ingest_time", "event_time", "cell",
                    (F.col("_end_us") / 1000).cast("bigint").alias("window_end_ms")))


def late_corrections(rides: DataFrame, threshold: int = ride_ops.POPULAR_THRESHOLD, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Popular windows with late events: the columns of ``popular_places`` and ``on_time_cnt``.

    A live job has counted between ``on_time_cnt`` and ``cnt`` events; below
    ``threshold`` it may have left the place out altogether.
    """
    cells = ride_ops.event_cells(ride_ops.cleanse(rides, grid), grid).select("event_time", "cell", "is_start")
    full = ride_ops.window_counts(cells).where(F.col("cnt") >= threshold)
    keys = ["cell", "is_start", "window_end_ms"]
    late = late_drops(rides, grid=grid).groupBy(*keys).agg(F.count(F.lit(1)).alias("late"))
    return (full.join(late, keys)
            .select(geo.cell_center_lon("cell", grid).alias("lon"), geo.cell_center_lat("cell", grid).alias("lat"),
                    "window_end_ms", "is_start", "cnt", (F.col("cnt") - F.col("late")).alias("on_time_cnt")))


def late_summary(rides: DataFrame, slide: str = ride_ops.SLIDE, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                 grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per UTC hour of arrival: cleansed events, those dropped from a closed window, and how late these were.

    Lateness is the time by which an event's own time lies behind the greatest one that
    had arrived before. The median and the 95th percentile are values that occur.
    """
    delay_us, slide_us = delay_seconds * 1_000_000, interval_seconds(slide) * 1_000_000
    events = ride_ops.event_cells(ride_ops.cleanse(arrival_watermark(rides, delay_seconds), grid), grid,
                                  keep=("ingest_time", "watermark_us"))
    event_us = F.unix_micros("event_time")
    first_end = (F.floor(event_us / F.lit(slide_us)) + 1) * slide_us
    late = F.when(first_end <= F.col("watermark_us"), (F.col("watermark_us") + delay_us - event_us) / F.lit(1e6))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingest_time") / 3600) * 3600)
    return (events.select(hour.alias("arrival_hour"), late.alias("late")).groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("events"), F.count("late").alias("dropped"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY late)").alias("median_late_seconds"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY late)").alias("p95_late_seconds"),
                 F.max("late").alias("max_late_seconds")))
