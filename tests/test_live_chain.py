"""Publishing and counting through a topic: nothing is lost or repeated, whichever job fails or stops."""

import datetime as dt

from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.operators import rides as ride_ops
from streamgrid.streaming import messages as sm
from streamgrid.streaming import rides as sr
from streamgrid.streaming import runner

from file_stream import FileStream, scratch

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def pickups(first_id, minute, count):
    at = T0 + dt.timedelta(minutes=minute)
    return [(first_id + i, i, None, True, at, None, -73.98, 40.75, -73.90, 40.80, 1, at) for i in range(count)]


def windows(df):
    return sorted(tuple(r) for r in df.select("window_end_ms", "is_start", "cnt").collect())


def test_chain_stops_and_resumes(spark):
    source, chunks = FileStream(spark, schemas.RIDE_EVENT), [pickups(0, 0, 22), pickups(100, 40, 25), pickups(200, 90, 30)]
    lost = [(900, 1, None, False, T0, None, -73.98, 40.75, -73.90, 40.80, 1, T0)]  # an END event without its time
    export, out, rejects, ck1, ck2 = (scratch(n) + "/t" for n in ("topic", "out", "rejects", "ck", "ck"))
    for i, chunk in enumerate(chunks):
        source.add(chunk + (lost if i == 1 else []))
        sm.publish_cleansed_stream(spark, source.folder, rejects, ck1, export_path=export, max_files_per_trigger=1)
        sm.popular_places_topic_stream(spark, out, ck2, export_path=export)
    closed = windows(runner.read_batches(spark, out, sr.POPULAR_SCHEMA))
    expected = windows(ride_ops.popular_places(spark.createDataFrame(sum(chunks, []), schemas.RIDE_EVENT)))
    assert closed == expected[:6]  # the windows of the last pickups are open
    for _ in range(2):
        sm.complete_popular_places_topic(spark, out, ck2, export_path=export)
    assert windows(sr.read_windows(spark, out, sr.POPULAR_SCHEMA)) == expected
    assert [r["ride_id"] for r in runner.read_batches(spark, rejects, schemas.RIDE_EVENT).collect()] == [900]


def test_index_has_one_document_per_window(spark):
    source = FileStream(spark, schemas.RIDE_EVENT)
    out, index, ck = (scratch(n) + "/t" for n in ("out", "index", "ck"))
    for minute, count in ((0, 22), (1, 5), (60, 21)):
        source.add(pickups(1000 * minute, minute, count))
        sr.popular_places_stream(spark, source.folder, out, ck, index_folder=index, max_files_per_trigger=1)
        sr.complete_popular_places(spark, source.folder, out, ck, index_folder=index)
    actions = spark.read.text(index).where(F.col("value").startswith('{"index"'))
    ids = actions.select(F.get_json_object("value", "$.index._id").alias("id"))
    assert ids.where("id IS NULL").isEmpty()
    assert ids.distinct().count() == sr.read_windows(spark, out, sr.POPULAR_SCHEMA).count() == 6
