"""Queries whose result is the content of tables, topics or index files a job writes.

Each function runs its job into a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns the written
content read back, so the result reflects what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgrid.operators import documents as docs
from streamgrid.operators import rides as ride_ops
from streamgrid.plans import jobs
from streamgrid.session import new_run_dir
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.sources.tables import read_ride_events, read_table, table_path


def ride_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-partitioned ride archive after loading the same input twice."""
    archive = new_run_dir(spark, "ride-archive")
    for _ in range(2):
        jobs.ride_archive_job(spark, table_path(data_dir, "ride_events"), archive)
    return jobs.read_archive(spark, archive)


def popular_places_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-index ``(action, doc)`` pairs of the popular places, also written as bulk files."""
    folder = new_run_dir(spark, "popular-places-bulk")
    jobs.export_index_job(spark, table_path(data_dir, "ride_events"), folder)
    popular = ride_ops.popular_places(read_table(spark, data_dir, "ride_events"))
    return docs.bulk_rows(popular)


def popular_places_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index content after upserting the popular-place documents twice over the same input."""
    index = KeyedTable(new_run_dir(spark, "popular-places-index"), ["doc_id"], "doc_id string, doc string")
    for version in (1, 2):
        jobs.upsert_index_job(spark, table_path(data_dir, "ride_events"), index, version)
    return index.read(spark)


def popular_places_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places after publishing cleansed rides to a topic and reading it back."""
    topic = new_run_dir(spark, "topic-cleansedRides")
    jobs.publish_cleansed_job(spark, read_table(spark, data_dir, "ride_events"), export_path=topic,
                              unpublishable_path=new_run_dir(spark, "unpublishable-rides"))
    return jobs.popular_places_from_topic(spark, export_path=topic)


def ride_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of ride events without copies and re-sent rows that other jobs read."""
    clean = new_run_dir(spark, "clean-ride-events")
    jobs.clean_events_job(spark, table_path(data_dir, "ride_events"), clean)
    return read_ride_events(spark, clean)


def late_place_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular windows that late events changed, after their index documents were replaced or added."""
    corrections = new_run_dir(spark, "late-place-corrections")
    index = KeyedTable(new_run_dir(spark, "popular-places-index"), ["doc_id"], "doc_id string, doc string")
    jobs.late_corrections_job(spark, table_path(data_dir, "ride_events"), corrections, index, version=1)
    return spark.read.parquet(corrections)
