"""Tables, topics and index requests: repeated and separate loads, empty tables, folders named by URI."""

import tempfile
from streamgrid.sinks import search_index
from streamgrid.sinks.keyed import KeyedTable


def scratch():
    return tempfile.mkdtemp(prefix="sink-", dir="/tmp")


def test_keyed_table_without_rows(spark):
    table = KeyedTable(scratch() + "/t", ["k"], "k string, v long")
    assert table.read(spark).collect() == []
    table.upsert(spark.createDataFrame([], "k string, v long"), 1)
    assert table.read(spark).collect() == []
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v long"), 2)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 1)]


def test_requests_are_recorded_in_a_folder_named_by_uri(spark):
    bulk = spark.createDataFrame([("{\"index\": {}}", "{}")] * 3, "action string, doc string")
    for prefix in ("", "file:", "file://"):
        folder = scratch() + "/requests"
        search_index.send_bulk(bulk, search_index.folder_transport(prefix + folder))
        assert spark.read.text(folder).count() == 6


def test_keyed_table_reads_one_snapshot_and_what_follows(spark):
    path = scratch() + "/t"
    table, expected = KeyedTable(path, ["k"], "k string, v long", every=3), {}
    for version in (0, 1, 2, 4, 4, 9, 10):  # one repeated, and a period without any
        changes = {"a": version, f"k{version}": 1}
        table.upsert(spark.createDataFrame(list(changes.items()), "k string, v long"), version)
        expected |= changes
        assert dict(map(tuple, table.read(spark).collect())) == expected
    files = table.read(spark).inputFiles()
    assert not [f for f in files if "changes-0" in f or "changes-1" in f] and [f for f in files if "snapshot-3" in f]
