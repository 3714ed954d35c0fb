"""Operators on small hand-built tables, with odd rows and bucket boundaries."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.operators import documents as docs
from streamgrid.operators import lateness, patterns, rides as ride_ops, travel_time as tt

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def kv(spark, rows):
    return spark.createDataFrame(rows, schemas.KEY_VALUE)


def test_running_totals_small_case(spark):
    df = kv(spark, [(1, "odd", 1), (2, "even", 2), (3, "odd", 3), (4, "even", 4)])
    got = sorted(tuple(r) for r in patterns.running_totals(df).collect())
    assert got == [(1, "odd", 1), (2, "even", 2), (3, "odd", 4), (4, "even", 6)]


def test_running_totals_nulls_overflow_and_exact_keys(spark):
    big = 2**31 - 1
    rows = [(1, "k", None), (2, "k", big), (3, "k", big), (4, "K", 5), (5, "k ", 1), (6, "", -3), (7, "k", None)]
    got = {r["seq"]: (r["key"], r["total"]) for r in patterns.running_totals(kv(spark, rows)).collect()}
    assert got == {1: ("k", 0), 2: ("k", big), 3: ("k", 2 * big), 4: ("K", 5), 5: ("k ", 1), 6: ("", -3),
                   7: ("k", 2 * big)}


def test_running_sum_is_the_same_for_any_bucket_width(spark):
    rnd = random.Random(7)
    rows = [(s, rnd.choice(["even", "odd", "x"]), rnd.choice([None, rnd.randint(-100, 100)]))
            for s in range(1, 400, 3)]
    df = kv(spark, rows)
    wide = sorted(tuple(r) for r in patterns.running_totals(df, bucket_width=1 << 30).collect())
    for width in (1, 4, 37):
        assert sorted(tuple(r) for r in patterns.running_totals(df, bucket_width=width).collect()) == wide
    totals = {}
    expected = []
    for s, k, v in rows:
        totals[k] = totals.get(k, 0) + (v or 0)
        expected.append((s, k, totals[k]))
    assert wide == sorted(expected)


def test_keyed_totals(spark):
    df = kv(spark, [(1, "a", None), (2, "b", 2), (3, "b", None), (4, "a", None), (5, "b", -7)])
    assert dict(tuple(r) for r in patterns.keyed_totals(df).collect()) == {"a": 0, "b": -5}


def tag(spark, control, data):
    c = spark.createDataFrame(control, schemas.SEQ_VALUE)
    d = spark.createDataFrame(data, schemas.SEQ_VALUE)
    return [r["message"] for r in patterns.control_tagging(c, d).orderBy("seq").collect()]


def test_control_tagging_control_first(spark):
    got = tag(spark, [(1, "DROP"), (2, "IGNORE")], [(3, "data"), (4, "DROP"), (5, "cognitus"), (6, "IGNORE")])
    assert got == ["listed control: DROP", "listed control: IGNORE", "accepted data", "controlled: DROP",
                   "accepted cognitus", "controlled: IGNORE"]


def test_control_tagging_data_first(spark):
    got = tag(spark, [(5, "DROP"), (6, "IGNORE")], [(1, "data"), (2, "DROP"), (3, "cognitus"), (4, "IGNORE")])
    assert got == ["accepted data", "accepted DROP", "accepted cognitus", "accepted IGNORE",
                   "listed control: DROP", "listed control: IGNORE"]


def test_control_tagging_exact_values_and_repeats(spark):
    got = tag(spark, [(1, "x"), (4, "x"), (6, "")], [(2, "X"), (3, "x "), (5, "x"), (7, ""), (8, "")])
    assert got == ["listed control: x", "accepted X", "accepted x ", "listed control: x", "controlled: x",
                   "listed control: ", "controlled: ", "controlled: "]


def test_line_tokens_positions(spark):
    lines = spark.createDataFrame([(1, T0, "a  b"), (2, T0, ""), (3, T0, "   "), (4, T0, " x ")], schemas.TEXT_LINE)
    got = sorted(tuple(r) for r in patterns.line_tokens(lines).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (4, 1, ""), (4, 2, "x")]


def test_word_counts_per_window(spark):
    rows = [(1, T0, "a b"), (2, T0 + dt.timedelta(seconds=4.9), "a"), (3, T0 + dt.timedelta(seconds=5), "a A")]
    counts = patterns.window_word_counts(patterns.words(spark.createDataFrame(rows, schemas.TEXT_LINE)))
    got = sorted((r["window_start"], r["word"], r["cnt"]) for r in counts.collect())
    w1 = T0 + dt.timedelta(seconds=5)
    assert got == [(T0, "a", 2), (T0, "b", 1), (w1, "A", 1), (w1, "a", 1)]


def ride(ride_id, is_start, t, lon, lat, end_lon=None, end_lat=None, ingest=None, end_t=None, taxi=1):
    end_lon = lon if end_lon is None else end_lon
    end_lat = lat if end_lat is None else end_lat
    start_t = t if is_start else t - dt.timedelta(minutes=10)
    end_time = None if is_start else (end_t or t)
    return (ride_id, taxi, None, is_start, start_t, end_time, lon, lat, end_lon, end_lat, 1, ingest or t)


def test_popular_threshold_is_inclusive(spark):
    base = T0 + dt.timedelta(minutes=1)
    rows = [ride(i, True, base, -74.0, 40.6875) for i in range(20)]
    rows += [ride(100 + i, True, base, -73.9, 40.7) for i in range(19)]
    rows += [ride(200 + i, True, base, -73.8, 40.8) for i in range(10)]
    rows += [ride(300 + i, False, base, -73.8, 40.8) for i in range(10)]
    out = ride_ops.popular_places(spark.createDataFrame(rows, schemas.RIDE_EVENT)).collect()
    assert len(out) == 3
    for r in out:
        assert (r["lon"], r["lat"], r["cnt"], r["is_start"]) == (
            pytest.approx(-73.9990234375), pytest.approx(40.6884765625), 20, True)


def test_window_counts_total_three_times_the_rows(spark):
    rnd = random.Random(3)
    rows = [ride(i, rnd.random() < 0.5, T0 + dt.timedelta(seconds=rnd.randint(0, 7200)),
                 -74.0 + rnd.random() * 0.2, 40.6 + rnd.random() * 0.2) for i in range(300)]
    cells = ride_ops.event_cells(spark.createDataFrame(rows, schemas.RIDE_EVENT))
    counts = ride_ops.window_counts(cells.select("event_time", "cell", "is_start"))
    assert counts.agg(F.sum("cnt")).first()[0] == 3 * 300


def test_document_of_the_example_window(spark):
    row = spark.createDataFrame([(27776, 1704067500000, True, 20)],
                                "cell int, window_end_ms long, is_start boolean, cnt long")
    popular = row.select(ride_ops.geo.cell_center_lon("cell").alias("lon"),
                         ride_ops.geo.cell_center_lat("cell").alias("lat"), "window_end_ms", "is_start", "cnt")
    doc = json.loads(docs.popular_documents(popular).first()["doc"])
    assert doc == {"time": "1704067500000", "location": "40.688477,-73.99902", "isStart": "true", "cnt": "20"}
    action = json.loads(docs.bulk_rows(popular).first()["action"])
    assert action == {"index": {"_index": "nyc-places", "_type": "popular-locations"}}


def test_late_drops_of_a_closed_window(spark):
    # Event at :01 arrives after an event at :20 has moved the watermark to :19.
    rows = [ride(1, True, T0 + dt.timedelta(minutes=20), -74.0, 40.7, ingest=T0 + dt.timedelta(minutes=20)),
            ride(2, True, T0 + dt.timedelta(minutes=1), -74.0, 40.7, ingest=T0 + dt.timedelta(minutes=21))]
    late = lateness.late_drops(spark.createDataFrame(rows, schemas.RIDE_EVENT))
    got = sorted((r["ride_id"], r["window_end_ms"]) for r in late.collect())
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [(2, ms + 5 * 60_000), (2, ms + 10 * 60_000), (2, ms + 15 * 60_000)]


def queries_df(spark, rows):
    return spark.createDataFrame(rows, "query_id long, registered_at timestamp, lon float, lat float")


def features_df(spark, rows):
    return spark.createDataFrame(rows, "ride_id long, is_start boolean, cell int, sector int, direction int, "
                                       "km double, minutes double, event_time timestamp")


@pytest.mark.parametrize("bucket_seconds", [1, 60, 10_000])
def test_online_prediction_example(spark, bucket_seconds):
    t = [T0 + dt.timedelta(minutes=m) for m in range(8)]
    rows = [(10, True, 5, 1, 50, 2.25, None, t[0]),
            (1, False, 5, 1, 50, 1.0, 5.0, t[1]),
            (11, True, 5, 1, 50, 2.25, None, t[2]),
            (2, False, 5, 1, 50, 1.0, 7.0, t[3]),
            (12, True, 5, 1, 50, 2.25, None, t[4]),
            (3, False, 5, 1, 50, 3.0, 10.0, t[5]),
            (13, True, 5, 1, 50, 2.25, None, t[5]),
            (14, True, 5, 2, 95, 2.25, None, t[6])]
    preds = tt.online_predictions(features_df(spark, rows), "event_time", bucket_seconds)
    got = {r["ride_id"]: r["predicted_minutes"] for r in preds.collect()}
    assert got == {10: -1, 11: -1, 12: -1, 13: 8, 14: -1}


def test_models_need_two_samples_and_spread(spark):
    rows = [(1, False, 5, 1, 50, 1.0, 5.0, T0), (2, False, 5, 1, 50, 1.0, 7.0, T0),
            (3, False, 6, 1, 50, 2.0, 4.0, T0), (4, True, 6, 1, 50, 2.0, None, T0)]
    models = {(r["cell"], r["sector"]): r for r in tt.fit_models(features_df(spark, rows)).collect()}
    assert models[(5, 1)]["n"] == 2 and models[(5, 1)]["slope"] is None
    assert models[(6, 1)]["n"] == 1 and models[(6, 1)]["intercept"] is None


def test_numbers_with_a_final_line_break_are_rejected(spark):
    from streamgrid.functions import codec
    rows = spark.createDataFrame([("40.7\n", "12\n"), ("40.7", "12")], "number string, whole string")
    got = rows.select(codec.parse_finite_float("number").alias("number"), codec.parse_int64("whole").alias("whole")).collect()
    assert [r["number"] is None for r in got] == [True, False]
    assert [r["whole"] is None for r in got] == [True, False]


def test_a_refused_document_fails_the_bulk_request():
    import pytest

    from streamgrid.sinks.search_index import check_reply
    check_reply(b'{"errors": false, "items": []}')
    with pytest.raises(RuntimeError, match="1 documents refused"):
        check_reply(b'{"errors": true, "items": [{"index": {"error": {"type": "mapping"}}}, {"index": {"status": 201}}]}')
