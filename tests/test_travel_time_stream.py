"""Streamed travel-time predictions are those of the whole input, however it is cut and whatever fails."""

import datetime as dt
import random

import pytest

from streamgrid import schemas
from streamgrid.operators import rides as ride_ops
from streamgrid.operators import travel_time as tt
from streamgrid.streaming import runner
from streamgrid.streaming import travel_time as stt

from file_stream import FileStream, scratch

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
HOME, AWAY = (-73.98, 40.75), (-73.90, 40.80)


def event(ride_id, is_start, minutes, arrival, start=AWAY):
    """A trip to one drop-off spot, so that all events share a model."""
    end = None if is_start else T0 + dt.timedelta(minutes=minutes)
    return (ride_id, 7, None, is_start, T0, end, *start, *HOME, 1, T0 + dt.timedelta(seconds=arrival))


def predictions(df):
    return sorted(tuple(r) for r in df.select("ride_id", "ingest_time", "predicted_minutes").collect())


def streamed(spark, chunks, **options):
    source = FileStream(spark, schemas.RIDE_EVENT)
    for chunk in chunks:
        source.add(chunk)
    out = scratch("out") + "/t"
    stt.travel_time_stream(spark, source.folder, out, scratch("ck"), max_files_per_trigger=1, trigger=None, **options)
    return predictions(stt.read_predictions(spark, out))


def whole(spark, rows):
    features = tt.trip_features(ride_ops.cleanse(spark.createDataFrame(rows, schemas.RIDE_EVENT)), keep=("ingest_time",))
    return predictions(tt.online_predictions(features, "ingest_time"))


def test_equal_arrival_times_in_two_micro_batches(spark):
    first = [event(1, False, 20, 10), event(2, False, 30, 20, (-73.91, 40.80)), event(3, True, 0, 60)]
    second = [event(4, False, 90, 60, (-73.905, 40.80))]
    expected = whole(spark, first + second)
    assert expected != whole(spark, first)  # the late drop-off matters
    assert streamed(spark, [first + second]) == streamed(spark, [first, second]) == expected


@pytest.fixture(scope="module")
def busy_hours():
    """Made-up trips over several time buckets, with copies and equal arrival times."""
    rnd = random.Random(3)
    rows = [event(i, rnd.random() < 0.4, rnd.randint(1, 90), 37 * (i // 3), (-73.9 - rnd.randint(0, 9) / 500, 40.8))
            for i in range(400)]
    return rows + rows[::50]


def test_late_files_are_corrected(spark, busy_hours):
    parts = [busy_hours[i::3] for i in range(3)]  # every file covers the whole time
    assert streamed(spark, parts) == whole(spark, busy_hours)


def test_failed_micro_batch_is_repeated(spark, busy_hours, monkeypatch):
    source = FileStream(spark, schemas.RIDE_EVENT)
    for i in range(0, 400, 100):
        source.add(busy_hours[i:i + 100])
    source.add(busy_hours[400:])
    out, checkpoint, failures = scratch("out") + "/t", scratch("ck"), []
    write = stt.tt.sample_sums

    def failing(*args, **options):
        """Fails after the micro-batch's predictions were written, before its sums are."""
        if len(failures) < 2 and runner.path_exists(spark, f"{out}/_batch={2 * len(failures)}"):
            failures.append(1)
            raise OSError("made up for the test")
        return write(*args, **options)

    monkeypatch.setattr(stt.tt, "sample_sums", failing)
    runner.run_with_restarts(lambda: stt.travel_time_stream(
        spark, source.folder, out, checkpoint, max_files_per_trigger=1, trigger=None), delay_seconds=0)
    assert len(failures) == 2
    assert predictions(stt.read_predictions(spark, out)) == whole(spark, busy_hours)


def test_wrong_setting_is_not_retried(spark):
    calls = []

    def start():
        calls.append(1)
        return stt.travel_time_stream(spark, scratch("src"), scratch("out"), scratch("ck"), trigger="no time")

    with pytest.raises(Exception):
        runner.run_with_restarts(start, delay_seconds=0)
    assert len(calls) == 1
