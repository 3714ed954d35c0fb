"""How well the fleet is used: activity per taxi and hour, and waits for the next passenger.

One taxi id can hold a large share of all events. Its rows are therefore cut
into periods before they are put in order, and a small table with a row or two per taxi and
period carries what follows from one period to the one before. What follows a row is
read with the latest row first, as a frame that grows costs one step for each row, and
one that shrinks is made again for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.functions import geo
from streamgrid.functions.geo import DEFAULT_GRID, Grid

HOUR_US = 3_600_000_000
PERIOD_SECONDS = 6 * 3600


def _first(events: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Of the events with equal ``keys``, the first to arrive."""
    first = F.min(F.struct("ingest_time", *columns)).alias("_first")
    return events.groupBy(*keys).agg(first).select(*keys, *[f"_first.{c}" for c in columns])


def hourly_activity(rides: DataFrame) -> DataFrame:
    """``taxi_id, hour, trips_started, trips_ended, minutes_driven`` per taxi and UTC hour with any of them.

    Copies and re-sent rows count once. A trip's minutes are divided over the hours it
    covers; trips that end no later than they start add none. Trips of one taxi that overlap add up.
    """
    timed = rides.where(F.col("is_start") | F.col("end_time").isNotNull())
    events = _first(timed, ["ride_id", "is_start"], "taxi_id", "start_time", "end_time")
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")

    def hour_of(us: Column) -> Column:
        return F.floor(us / HOUR_US)

    driven = events.where("NOT is_start AND end_time > start_time")
    hours = driven.select("taxi_id", start.alias("s"), end.alias("e"),
                          F.explode(F.sequence(hour_of(start), hour_of(end - 1))).alias("hour"))
    hours = hours.select("taxi_id", "hour", (F.least("e", (F.col("hour") + 1) * HOUR_US)
                                             - F.greatest("s", F.col("hour") * HOUR_US)).alias("us"))
    ends = events.select("taxi_id", hour_of(F.when(F.col("is_start"), start).otherwise(end)).alias("hour"), "is_start")
    both = ends.unionByName(hours, allowMissingColumns=True)
    return (both.groupBy("taxi_id", "hour")
            .agg(F.count_if("is_start").alias("trips_started"), F.count_if(~F.col("is_start")).alias("trips_ended"),
                 (F.coalesce(F.sum("us"), F.lit(0)) / 6e7).alias("minutes_driven"))
            .withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600)))


def _with_other(pickups: DataFrame, keys: list[str]) -> DataFrame:
    """Pickups with ``other``, the first later one (``at, ride_id``) of another ride."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("at"), F.desc("ride_id"))
    changes = F.lead("ride_id").over(latest_first) != F.col("ride_id")
    # Where a run of pickups of one ride ends, the next run has the other ride.
    return (pickups.withColumn("_changed", F.when(changes, F.struct("at", "ride_id")))
            .withColumn("other", F.min("_changed").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))).drop("_changed"))


def next_pickups(drop_offs: DataFrame, pickups: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """``drop_offs`` with ``next_us``, when their taxi next picks up another ride; null if it never does.

    Both have ``taxi_id, ride_id`` and a time ``at`` in epoch microseconds. A pickup at
    the very time of the drop-off counts.
    """
    period = F.floor(F.col("at") / (period_seconds * 1_000_000))
    pickups = pickups.select("taxi_id", "ride_id", "at").distinct().withColumn("period", period)
    keys = ["taxi_id", "period"]
    # The first pickups of two different rides are all that earlier periods need to know of a period.
    first = (_with_other(pickups, keys).groupBy(*keys).agg(F.min(F.struct("at", "ride_id", "other")).alias("f"))
             .select("taxi_id", "period", F.explode(F.array(F.struct("f.at", "f.ride_id"), "f.other")).alias("f"))
             .where("f IS NOT NULL").select("taxi_id", "period", "f.*"))
    rows = (drop_offs.withColumns({"period": period, "is_pickup": F.lit(False)})
            .unionByName(_with_other(pickups, keys).withColumn("is_pickup", F.lit(True)), allowMissingColumns=True))
    marks = rows.select(*keys).distinct()
    later = Window.partitionBy("taxi_id").orderBy(F.desc("period")).rangeBetween(Window.unboundedPreceding, -1)
    following = (marks.unionByName(_with_other(first, ["taxi_id"]), allowMissingColumns=True)
                 .withColumn("later", F.min(F.when(F.col("at").isNotNull(), F.struct("at", "ride_id", "other"))).over(later))
                 .where("at IS NULL").select(*keys, "later"))
    here = Window.partitionBy(*keys).orderBy(F.desc("at"), F.desc("is_pickup")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = F.array(F.struct("here.at", "here.ride_id"), "here.other", F.struct("later.at", "later.ride_id"), "later.other")
    other_rides = F.filter(candidates, lambda c: c.ride_id != F.col("ride_id"))
    return (rows.withColumn("here", F.min(F.when(F.col("is_pickup"), F.struct("at", "ride_id", "other"))).over(here))
            .where("NOT is_pickup").join(following, keys, "left")
            .withColumn("next_us", F.array_min(F.transform(other_rides, lambda c: c["at"])))
            .select(*drop_offs.columns, "next_us"))


def pickup_waits(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per drop-off cell: ``lon, lat, dropoffs, followed, median_wait_minutes`` until the same taxi's next pickup.

    Of a ride's drop-offs in the city only the first to arrive counts. ``followed``
    are those with a next pickup. The median is a wait that occurs, null without any.
    """
    cell = geo.cell_id("end_lon", "end_lat", grid)
    ends = rides.where("NOT is_start AND end_time IS NOT NULL").withColumn("cell", cell).where("cell IS NOT NULL")
    drop_offs = (_first(ends, ["ride_id"], "taxi_id", "end_time", "cell")
                 .select("taxi_id", "ride_id", F.unix_micros("end_time").alias("at"), "cell"))
    pickups = rides.where("is_start").select("taxi_id", "ride_id", F.unix_micros("start_time").alias("at"))
    waits = next_pickups(drop_offs, pickups).select("cell", ((F.col("next_us") - F.col("at")) / 6e7).alias("wait"))
    return (waits.groupBy("cell")
            .agg(F.count(F.lit(1)).alias("dropoffs"), F.count("wait").alias("followed"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("median_wait_minutes"))
            .select(geo.cell_center_lon("cell", grid).alias("lon"), geo.cell_center_lat("cell", grid).alias("lat"),
                    "dropoffs", "followed", "median_wait_minutes"))
