"""Hand-built cases for the column functions: grid, geofence, tokens, parsing, encoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamgrid.functions import codec, geo
from streamgrid.functions.text import space_tokens


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("lon,lat,cell", [
    (-74.0, 40.6875, 27776),
    (-74.25, 40.5, 0),
    (-73.6875, 40.9375, 64511),
])
def test_cell_of_known_points(spark, lon, lat, cell):
    df = spark.createDataFrame([(lon, lat)], "lon float, lat float")
    assert df.select(geo.cell_id("lon", "lat").alias("c")).first()["c"] == cell


def test_cell_centre_of_known_cell(spark):
    row = spark.createDataFrame([(27776,)], "cell int").select(
        geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat")).first()
    assert row["lon"] == pytest.approx(-73.9990234375)
    assert row["lat"] == pytest.approx(40.6884765625)


def test_every_centre_maps_back_to_its_cell(spark):
    cells = spark.range(0, 288 * 224).select(F.col("id").cast("int").alias("cell"))
    back = cells.select("cell", geo.cell_id(geo.cell_center_lon("cell"), geo.cell_center_lat("cell")).alias("b"))
    assert back.where("cell <> b OR b IS NULL").count() == 0


def test_box_rejects_null_nan_and_outside(spark):
    rows = [(0.0, 0.0), (None, 40.7), (float("nan"), 40.7), (-74.0, float("nan")), (-74.25, 40.9375), (-74.26, 40.7)]
    df = spark.createDataFrame(rows, "lon float, lat float")
    got = [r["inside"] for r in df.select(geo.in_box("lon", "lat").alias("inside")).collect()]
    assert got == [False, False, False, False, True, False]


@pytest.mark.parametrize("line,tokens", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("Ta ta, ta", ["Ta", "ta,", "ta"]),
    ("a b c", ["a b", "c"]),
])
def test_space_tokens(spark, line, tokens):
    assert one(spark, space_tokens("s"), line, "s string") == tokens


@pytest.mark.parametrize("line,point", [
    ("-74,40.75", (-74.0, 40.75)),
    ("-74, 40.75", (-74.0, 40.75)),
    ("-74,40.75,extra", (-74.0, 40.75)),
    ("-74,\t40.75", (-74.0, 40.75)),
    ("  -74 , 40.75  ", (-74.0, 40.75)),
    ("-7.4e1,4.075E1", (-74.0, 40.75)),
    ("", None),
    ("-74", None),
    ("x,y", None),
    ("NaN,40.75", None),
    ("Infinity,40.75", None),
    ("-74;40.75", None),
    ("−74,40.75", None),
    ("-74,", None),
    ("1e39,40", None),
])
def test_query_point_parse(spark, line, point):
    df = codec.parse_query_point(spark.createDataFrame([(line,)], "line string"), "line")
    row = df.select("_pt.*").first()
    if point is None:
        assert row["ok"] is False
    else:
        assert row["ok"] is True
        assert (row["lon"], row["lat"]) == pytest.approx(point)


GOOD_START = "9000000075,2013400008,START,2026-03-02T00:02:10Z,,-73.977898,40.808895,-73.991333,40.773666"
GOOD_END = "9000000075,2013400008,END,2026-03-02T00:02:10Z,2026-03-02T00:12:10Z,-73.977898,40.808895,-73.991333,40.773666"


@pytest.mark.parametrize("payload,ok", [
    (GOOD_START, True),
    (GOOD_END, True),
    (" 9000000075 ,2013400008,\tSTART,2026-03-02T00:02:10Z,,-73.977898,40.808895,-73.991333,40.773666", True),
    (None, False),
    ("", False),
    ("﻿" + GOOD_START, False),
    (GOOD_START.replace("START", "start"), False),
    (GOOD_START + ",extra", False),
    (GOOD_START.rsplit(",", 1)[0], False),
    (GOOD_START.replace("-73.977898", "n/a"), False),
    (GOOD_START.replace("-73.977898", "NaN"), False),
    (GOOD_START.replace("-73.977898", ""), False),
    (GOOD_START.replace("2026-03-02T00:02:10Z", "2026-03-02 00:02:10"), False),
    (GOOD_START.replace(",,", ",2026-03-02T00:12:10Z,"), False),
    (GOOD_END.replace("2026-03-02T00:12:10Z", ""), False),
    (GOOD_START.replace("9000000075", "99999999999999999999"), False),
    (GOOD_START.replace("2026-03-02T00:02:10Z", "2026-02-30T00:02:10Z"), False),
])
def test_ride_record_decoding(spark, payload, ok):
    df = codec.decode_ride_record(spark.createDataFrame([(payload,)], "payload string"), "payload")
    assert df.select("_ride.ok").first()["ok"] is ok


def test_encoding_round_trips_through_decoding(spark):
    rows = [(1, 7, True, dt.datetime(2026, 3, 2, 0, 2, 10), None, -73.977898, 40.808895, -74.0, 40.6875),
            (-2, 8, False, dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 3, 0, 0, 1),
             -73.7, 40.9, -74.25, 40.5)]
    df = spark.createDataFrame(rows, "ride_id long, taxi_id long, is_start boolean, start_time timestamp, "
                                     "end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float")
    encoded = df.select(codec.encode_ride_record().alias("payload"))
    decoded = codec.decode_ride_record(encoded, "payload").select("_ride.*")
    assert decoded.where("NOT ok").count() == 0
    assert sorted(decoded.drop("ok").collect()) == sorted(df.collect())


def test_utc_time_text_ignores_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 0, 2, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(codec.utc_time_text("t").alias("s")).first()["s"] == "2026-03-02T00:02:10Z"
