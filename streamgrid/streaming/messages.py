"""Rides through message topics: decode a ride topic, publish cleansed rides, and find popular places in these.

Decoding sends valid records to a ride table and the rest to quarantine. The live
chain is two jobs that can be stopped and started apart: one publishes cleansed
rides, the other counts what it reads from their topic.

A topic is subscribed from its earliest offset (Kafka with a consumer
group, or a topic export folder); offsets live in the checkpoint, so a
restarted job continues after the last committed micro-batch without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.operators import rides as ride_ops
from streamgrid.plans import jobs
from streamgrid.session import ship_package
from streamgrid.sinks import topic as topic_sink
from streamgrid.sources import messages as msg
from streamgrid.sources.tables import read_stream_table
from streamgrid.streaming import rides as sr
from streamgrid.streaming import runner

DECODED_COLUMNS = ["topic_partition", "msg_offset", "msg_time", *schemas.RIDE_RECORD_COLUMNS]


def decode_topic_stream(spark: SparkSession, rides_path: str, quarantine_path: str, checkpoint: str, *,
                        topic: str = "rides", bootstrap_servers: str | None = None,
                        export_path: str | None = None, group_id: str = "ride-decoder",
                        max_files_per_trigger: int | None = None, trigger: str | None = None):
    """Append decoded rides and quarantined messages per micro-batch."""
    ship_package(spark)
    messages = msg.read_topic_stream(spark, topic, bootstrap_servers=bootstrap_servers,
                                     export_path=export_path, group_id=group_id,
                                     max_files_per_trigger=max_files_per_trigger)
    decoded = msg.decode_messages(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        runner.write_batch(batch.where(F.col("_ride.ok")).select(
            "topic_partition", "msg_offset", "msg_time",
            *[F.col(f"_ride.{c}").alias(c) for c in schemas.RIDE_RECORD_COLUMNS]), rides_path, batch_id)
        runner.write_batch(batch.where(~F.col("_ride.ok")).select("topic_partition", "msg_offset", "payload"),
                           quarantine_path, batch_id)
        batch.unpersist()

    return runner.start(decoded.writeStream.foreachBatch(write), checkpoint, trigger)


def publish_cleansed_stream(spark: SparkSession, source: str, unpublishable_path: str, checkpoint: str, *,
                            topic: str = jobs.CLEANSED_TOPIC, bootstrap_servers: str | None = None,
                            export_path: str | None = None, max_files_per_trigger: int | None = None,
                            trigger: str | None = None):
    """Publish rides inside the city box as they arrive; those whose record would not decode go to ``unpublishable_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        cleansed = ride_ops.cleanse(batch).persist()
        runner.write_batch(cleansed.where(~jobs.encodable()), unpublishable_path, batch_id)
        topic_sink.publish_batch(jobs.encode_messages(cleansed.where(jobs.encodable())), topic, batch_id,
                                 bootstrap_servers=bootstrap_servers, export_path=export_path)
        cleansed.unpersist()

    rides = read_stream_table(spark, source, "ride_events", max_files_per_trigger)
    return runner.start(rides.writeStream.foreachBatch(write), checkpoint, trigger)


def popular_places_topic_stream(spark: SparkSession, output_path: str, checkpoint: str, *,
                                topic: str = jobs.CLEANSED_TOPIC, bootstrap_servers: str | None = None,
                                export_path: str | None = None, group_id: str = "popular-places",
                                trigger: str | None = None, threshold: int = ride_ops.POPULAR_THRESHOLD):
    """Append each popular window of a topic of cleansed rides once, when it is final (see ``streaming.rides``).

    A micro-batch takes all that is published, so rides that were published
    together are never late for each other.
    """
    ship_package(spark)
    messages = msg.read_topic_stream(spark, topic, bootstrap_servers=bootstrap_servers, export_path=export_path, group_id=group_id)
    return sr.emit_popular_places(msg.decoded_rides(messages), output_path, checkpoint, trigger=trigger, threshold=threshold)


def complete_popular_places_topic(spark: SparkSession, output_path: str, checkpoint: str, *,
                                  topic: str = jobs.CLEANSED_TOPIC, bootstrap_servers: str | None = None,
                                  export_path: str | None = None, threshold: int = ride_ops.POPULAR_THRESHOLD) -> None:
    """When both jobs have read all of their input, write the popular windows that are still open."""
    messages = msg.read_topic(spark, topic, bootstrap_servers=bootstrap_servers, export_path=export_path)
    sr.complete_emitted_places(msg.decoded_rides(messages), output_path, checkpoint, threshold=threshold)
