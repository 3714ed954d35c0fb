"""Stream jobs on small hand-built file streams: stream equals batch, and restarts lose nothing."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.operators import patterns
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.streaming import patterns as sp
from streamgrid.streaming import rides as sr
from streamgrid.streaming import runner

from file_stream import FileStream, scratch

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_running_totals_stream_equals_batch_across_a_restart(spark):
    rnd = random.Random(5)
    rows = [(s, rnd.choice(["even", "odd", "k1", ""]), rnd.choice([None, rnd.randint(-9, 9), 2**31 - 1]))
            for s in range(1, 300)]
    src = FileStream(spark, schemas.KEY_VALUE)
    out, ck = scratch("out") + "/t", scratch("ck")
    for chunk in (rows[:50], rows[50:120]):
        src.add(chunk)
    sp.running_totals_stream(spark, src.folder, out, ck, max_files_per_trigger=1)
    for chunk in (rows[120:121], rows[121:]):
        src.add(chunk)
    sp.running_totals_stream(spark, src.folder, out, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in runner.read_batches(spark, out, sp.RUNNING_OUT).collect())
    expected = sorted(tuple(r) for r in patterns.running_totals(spark.createDataFrame(rows, schemas.KEY_VALUE)).collect())
    assert got == expected


def test_keyed_totals_table_is_upserted_in_place(spark):
    src = FileStream(spark, schemas.KEY_VALUE)
    table, ck = KeyedTable(scratch("tbl") + "/t", ["key"], "key string, total long"), scratch("ck")
    src.add([(1, "a", 1), (2, "b", None)])
    src.add([(3, "a", 5)])
    sp.keyed_totals_update_stream(spark, src.folder, table, ck, max_files_per_trigger=1)
    assert dict(tuple(r) for r in table.read(spark).collect()) == {"a": 6, "b": 0}
    src.add([(4, "b", -2), (5, "c", 3)])
    sp.keyed_totals_update_stream(spark, src.folder, table, ck, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 6), ("b", -2), ("c", 3)]


def test_control_tagging_does_not_depend_on_stream_interleaving(spark):
    control = [(1, "DROP"), (4, "x"), (9, "IGNORE")]
    data = [(2, "data"), (3, "DROP"), (5, "x"), (6, "IGNORE"), (10, "IGNORE"), (11, "tail")]
    c_src, d_src = FileStream(spark, schemas.SEQ_VALUE), FileStream(spark, schemas.SEQ_VALUE)
    # The whole data stream arrives before the control stream has started.
    d_src.add(data[:3])
    d_src.add(data[3:])
    out, ck = scratch("out") + "/t", scratch("ck")
    c_src.add([(0, "warmup")])
    sp.control_tagging_stream(spark, c_src.folder, d_src.folder, out, ck, max_files_per_trigger=1)
    c_src.add(control)
    sp.control_tagging_stream(spark, c_src.folder, d_src.folder, out, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in sp.read_tagged(spark, out).collect())
    expected = sorted(tuple(r) for r in patterns.control_tagging(
        spark.createDataFrame(control + [(0, "warmup")], schemas.SEQ_VALUE),
        spark.createDataFrame(data, schemas.SEQ_VALUE)).collect())
    assert got == expected, (got, expected)


def ride(ride_id, is_start, t, ingest, lon=-74.0, lat=40.7, taxi=1):
    start_t = t if is_start else t - dt.timedelta(minutes=5)
    return (ride_id, taxi, None, is_start, start_t, None if is_start else t, lon, lat, lon, lat, 1, ingest)


def minute(m):
    return T0 + dt.timedelta(minutes=m)


@pytest.mark.parametrize("batches,expected", [
    # Values are minutes past the hour of pickups in one cell; each list is a micro-batch.
    ([[1, 7]], {5: 1, 10: 2, 15: 2, 20: 1}),
    ([[1, 7], [2], [59]], {5: 2, 10: 3, 15: 3, 20: 1}),
    ([[1, 7], [7], [2], [59]], {5: 1, 10: 4, 15: 4, 20: 2}),
])
def test_sliding_window_counts_with_late_rows(spark, batches, expected):
    src = FileStream(spark, schemas.RIDE_EVENT)
    n = 0
    for b, minutes in enumerate(batches):
        rows = []
        for m in minutes:
            n += 1
            rows.append(ride(n, True, minute(m), minute(100 + b)))
        src.add(rows)
    out, ck = scratch("out") + "/t", scratch("ck")
    sr.cell_window_counts_stream(spark, src.folder, out, ck, max_files_per_trigger=1)
    sr.complete_cell_window_counts(spark, src.folder, out, ck)
    rows = sr.read_windows(spark, out, sr.CELL_COUNT_SCHEMA).collect()
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = {(r["window_end_ms"] - base) // 60_000: r["cnt"] for r in rows if (r["window_end_ms"] - base) // 60_000 <= 20}
    assert got == expected
    keys = [(r["cell"], r["is_start"], r["window_end_ms"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_topic_decoding_resumes_without_loss_or_duplicates(spark, sf001):
    from pyspark.sql import functions as F

    from streamgrid.sources import messages as msg
    from streamgrid.streaming import messages as sm

    messages = spark.read.schema(schemas.RIDE_MESSAGE).parquet(f"{sf001}/ride_messages.parquet").collect()
    src = FileStream(spark, schemas.RIDE_MESSAGE)
    rides, quarantine, ck = scratch("rides") + "/t", scratch("bad") + "/t", scratch("ck")
    half = len(messages) // 2
    src.add(messages[:half])
    sm.decode_topic_stream(spark, rides, quarantine, ck, export_path=src.folder, max_files_per_trigger=1)
    src.add(messages[half:])
    sm.decode_topic_stream(spark, rides, quarantine, ck, export_path=src.folder, max_files_per_trigger=1)
    table = spark.createDataFrame(messages, schemas.RIDE_MESSAGE)
    got = runner.read_batches(spark, rides, msg.decoded_rides(table).schema)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, msg.decoded_rides(table).collect()))
    bad = runner.read_batches(spark, quarantine, msg.rejected_messages(table).schema)
    assert bad.count() + got.count() == len(messages)
    assert bad.select("topic_partition", "msg_offset").distinct().count() == bad.count()
    assert got.where(F.col("ride_id").isNull()).count() == 0


def test_windows_appear_once_when_a_completed_stream_resumes(spark):
    src = FileStream(spark, schemas.RIDE_EVENT)
    out, ck = scratch("out") + "/t", scratch("ck")
    n = 0
    for minutes in ([1, 7], [8], [59], []):
        if minutes:
            src.add([ride(n + i, True, minute(m), minute(100 + n)) for i, m in enumerate(minutes)])
            n += len(minutes)
        sr.cell_window_counts_stream(spark, src.folder, out, ck, max_files_per_trigger=1)
        sr.complete_cell_window_counts(spark, src.folder, out, ck)
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = sr.read_windows(spark, out, sr.CELL_COUNT_SCHEMA).collect()
    assert sorted(((r["window_end_ms"] - base) // 60_000, r["cnt"]) for r in rows) == [
        (5, 1), (10, 3), (15, 3), (20, 2), (60, 1), (65, 1), (70, 1)]


def test_late_lines_still_count(spark):
    src = FileStream(spark, schemas.TEXT_LINE)
    out, ck = scratch("out") + "/t", scratch("ck")
    src.add([(1, minute(60), "a b")])
    src.add([(2, minute(0), "a"), (3, minute(60), "a")])
    sp.word_count_stream(spark, src.folder, out, ck, max_files_per_trigger=1)
    got = sorted((r["window_start"], r["word"], r["cnt"]) for r in sp.read_word_counts(spark, out).collect())
    assert [(w, c) for _, w, c in got] == [("a", 1), ("a", 2), ("b", 1)]


def test_repeated_batch_without_rows_replaces_the_first_attempt(spark, tmp_path):
    path, rows = str(tmp_path / "out"), spark.range(3)
    runner.write_batch(rows.union(rows), path, 0)
    runner.write_batch(rows, path, 1)
    runner.write_batch(rows.limit(0), path, 0)
    assert sorted(r["id"] for r in runner.read_batches(spark, path, rows.schema).collect()) == [0, 1, 2]


def test_word_counts_of_a_large_table_are_added_up_in_more_tasks(spark, monkeypatch):
    """A task that adds up counts gets about as many of them however many there are."""
    out, end = scratch("out") + "/t", T0 + dt.timedelta(seconds=5)
    for batch_id in range(2):
        rows = [(T0, end, f"w{i}", i + batch_id) for i in range(600)]
        runner.write_batch(spark.createDataFrame(rows, sp.WORD_COUNT_OUT), out, batch_id)
    monkeypatch.setattr(sp, "COUNTS_PER_TASK", 20)
    got = sp.read_word_counts(spark, out).withColumn("task", F.spark_partition_id()).collect()
    assert {r["word"]: r["cnt"] for r in got} == {f"w{i}": 2 * i + 1 for i in range(600)}
    assert len({r["task"] for r in got}) > 50
