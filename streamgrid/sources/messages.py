"""Message-topic sources and the ride-record decoding that follows them.

A topic is read either from a Kafka cluster (``bootstrap_servers`` given;
needs the Spark Kafka connector on the classpath) or from a topic export:
a Parquet folder with ``topic_partition, msg_offset, msg_time, msg_key,
payload``. Both give the same columns, so decoding is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgrid import schemas
from streamgrid.functions.codec import decode_ride_record

MESSAGE_COLUMNS = [f.name for f in schemas.RIDE_MESSAGE.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
               export_path: str | None = None, group_id: str | None = None) -> DataFrame:
    """Read a whole topic from its earliest offset as a batch DataFrame."""
    if bootstrap_servers:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        return _from_kafka(reader.load())
    if export_path is None:
        raise ValueError("give bootstrap_servers or export_path")
    return spark.read.schema(schemas.RIDE_MESSAGE).option("recursiveFileLookup", "true").parquet(export_path)


def read_topic_stream(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
                      export_path: str | None = None, group_id: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest offset as a stream.

    Offsets are tracked by the streaming checkpoint, so a restarted query
    resumes without loss or duplicates.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        return _from_kafka(reader.load())
    if export_path is None:
        raise ValueError("give bootstrap_servers or export_path")
    reader = spark.readStream.schema(schemas.RIDE_MESSAGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(export_path)


def decode_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Attach the decoded ride record as ``_ride`` (a struct with an ``ok`` flag)."""
    return decode_ride_record(messages, payload_col)


def decoded_rides(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed rides, with their topic position."""
    d = decode_messages(messages)
    return (d.where(F.col("_ride.ok"))
            .select("topic_partition", "msg_offset", "msg_time",
                    *[F.col(f"_ride.{c}").alias(c) for c in schemas.RIDE_RECORD_COLUMNS]))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be decoded, payload exactly as stored."""
    d = decode_messages(messages)
    return d.where(~F.col("_ride.ok")).select("topic_partition", "msg_offset", "payload")
