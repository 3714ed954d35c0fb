"""Laws that must hold for any input: tokens rejoin to the line, records round-trip,
predictions never look ahead, partitioning never changes a result."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.functions import codec
from streamgrid.functions.text import space_tokens
from streamgrid.operators import patterns, rides as ride_ops, travel_time as tt
from streamgrid.plans import batch

LINE_ALPHABET = st.sampled_from([" ", "\u00a0", "a", "B", "\t", "\u00e9", "e", "\u0301", ",", "\u3000"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=LINE_ALPHABET, max_size=12), min_size=1, max_size=40))
def test_tokens_rejoin_to_the_line_without_trailing_spaces(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in df.select("line", space_tokens("line").alias("t")).collect():
        line, tokens = row["line"], row["t"]
        if line == "":
            assert tokens == [""]
        else:
            assert " ".join(tokens) == line.rstrip(" ")
            assert tokens == [] or tokens[-1] != ""


COORD = st.integers(min_value=-(1 << 20), max_value=1 << 20).map(lambda k: k / 8192.0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-(2**63), max_value=2**63 - 1),
                          st.integers(min_value=0, max_value=2**40), st.booleans(),
                          st.integers(min_value=0, max_value=4_000_000_000),
                          st.integers(min_value=0, max_value=100_000), COORD, COORD, COORD, COORD),
                min_size=1, max_size=30))
def test_encoded_rides_decode_to_the_same_fields(spark, rides):
    rows = []
    for ride_id, taxi, is_start, start_s, dur, a, b, c, d in rides:
        start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start_s)
        rows.append((ride_id, taxi, is_start, start, None if is_start else start + dt.timedelta(seconds=dur),
                     a - 74.0, b + 40.7, c - 74.0, d + 40.7))
    df = spark.createDataFrame(rows, schemas.RIDE_RECORD)
    decoded = codec.decode_ride_record(df.select(codec.encode_ride_record().alias("p")), "p").select("_ride.*")
    assert decoded.where("NOT ok").count() == 0
    assert sorted(decoded.drop("ok").collect()) == sorted(df.collect())


def test_later_rows_never_change_an_earlier_prediction(spark, sf001):
    rides = spark.read.schema(schemas.RIDE_EVENT).parquet(f"{sf001}/ride_events.parquet")
    events = ride_ops.with_event_time(ride_ops.cleanse(rides))
    cut = events.select(F.percentile_approx(F.unix_seconds("event_time"), 0.5)).first()[0]

    def predictions(df):
        feats = tt.trip_features(df, keep=("event_time",))
        return {(r["ride_id"], r["event_time"]): r["predicted_minutes"]
                for r in tt.online_predictions(feats, "event_time", 600).collect()}

    full = predictions(events)
    early = predictions(events.where(F.unix_seconds("event_time") <= cut))
    assert early and all(full[k] == v for k, v in early.items())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    kv = spark.read.schema(schemas.KEY_VALUE).parquet(f"{sf001}/key_values.parquet")
    one = sorted(tuple(r) for r in patterns.running_totals(kv.coalesce(1)).collect())
    many = sorted(tuple(r) for r in patterns.running_totals(kv.repartition(13)).collect())
    assert one == many
    popular_a = sorted(tuple(r) for r in batch.popular_places(spark, sf001).collect())
    rides = spark.read.schema(schemas.RIDE_EVENT).parquet(f"{sf001}/ride_events.parquet").repartition(7, "taxi_id")
    popular_b = sorted(tuple(r) for r in ride_ops.popular_places(rides).collect())
    assert popular_a == popular_b
