"""Fleet activity, waits for the next passenger, clean events and the pairs that nearest-taxi reports need."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.operators import fleet
from streamgrid.operators import rides as ride_ops
from streamgrid.plans import batch, published
from streamgrid.sources.tables import read_table

from compare import assert_same_rows, duckdb_result
from streamgrid.plans.reference_sql import BY_QUERY

T0 = dt.datetime(2026, 3, 2, 8, 50, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ["taxi_hourly_activity", "next_pickup_waits", "late_ride_summary", "ride_event_dedup",
                                  "late_place_corrections", "nearest_taxi_reports", "nearest_taxi_final"])
def test_odd_tables(spark, odd, name):
    query = getattr(batch, name, None) or getattr(published, name)
    assert_same_rows(query(spark, odd), duckdb_result(odd, BY_QUERY[name]))


def test_next_pickup_is_of_another_ride_in_any_period(spark):
    """Made-up pickups of one busy taxi; a ride may be picked up several times."""
    rnd = random.Random(11)
    pickups = [(rnd.choice([1, 1, 1, 2]), rnd.randint(1, 40), rnd.randint(0, 3000) * 1_000_000) for _ in range(300)]
    ends = [(t, r, at) for t in (1, 2, 3) for r in range(1, 45) for at in (rnd.randint(0, 3000) * 1_000_000,)]
    got = fleet.next_pickups(spark.createDataFrame(ends, "taxi_id long, ride_id long, at long"),
                             spark.createDataFrame(pickups, "taxi_id long, ride_id long, at long"), period_seconds=100)
    expected = [(t, r, at, min((p for u, q, p in pickups if u == t and q != r and p >= at), default=None)) for t, r, at in ends]
    assert rows(got.select("taxi_id", "ride_id", "at", "next_us")) == sorted(expected, key=str)


def test_a_busy_taxi_takes_one_step_for_each_row(spark, capsys):
    """A frame that ends with its partition would be made again for each row."""
    pickups = spark.range(10).selectExpr("1L AS taxi_id", "id AS ride_id", "id AS at")
    fleet.next_pickups(pickups, pickups).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan


def test_minutes_are_divided_over_hours(spark):
    def end(ride_id, minutes, arrival=0):
        return (ride_id, 5, None, False, T0, T0 + dt.timedelta(minutes=minutes), 0.0, 0.0, 0.0, 0.0, 1,
                T0 + dt.timedelta(minutes=arrival))
    rides = spark.createDataFrame([end(1, 90), end(1, 90, 7), end(2, 10), end(3, -5), end(4, 0)], schemas.RIDE_EVENT)
    got = {r["hour"].hour: (r["trips_started"], r["trips_ended"], r["minutes_driven"])
           for r in fleet.hourly_activity(rides.withColumn("hour", F.lit(0))).withColumn(
               "hour", F.col("hour").cast("timestamp")).collect()}
    assert sorted(got.values()) == [(0, 1, 20.0), (0, 1, 60.0), (0, 2, 20.0)]


def test_clean_events_are_input_rows_and_stay_clean(spark, odd):
    nan = float("nan")
    sent = [(1, 5, None, True, T0, None, zero, nan, 0.0, 0.0, 1, T0 + dt.timedelta(days=day)) for zero, day in ((-0.0, 0), (0.0, 9))]
    kept = ride_ops.first_arrivals(spark.createDataFrame(sent, schemas.RIDE_EVENT)).collect()
    assert [str(r["start_lon"]) for r in kept] == ["-0.0"]
    rides = read_table(spark, odd, "ride_events")
    clean = ride_ops.first_arrivals(rides)
    again = ride_ops.first_arrivals(clean)
    assert clean.exceptAll(rides).isEmpty() and clean.exceptAll(again).isEmpty() and again.exceptAll(clean).isEmpty()
