"""Running stream jobs and writing their micro-batches exactly once.

A job either runs continuously (``trigger='10 seconds'`` style processing
time) or as a bounded replay (``trigger=None``: read everything available,
in as many micro-batches as ``maxFilesPerTrigger`` allows, then stop). Both
keep their source offsets and state in ``checkpoint``, so a stopped job
resumes where it left off.

Micro-batch output goes through ``foreachBatch`` into a folder per batch id
(``_batch=<id>``); a batch replayed after a failure overwrites its own
folder, so nothing is lost or written twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamgrid.session import ship_package

BATCH = "_batch"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a stream; with ``trigger=None`` run to the end of the available input and wait."""
    ship_package(SparkSession.getActiveSession())
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    # With partitionBy, Spark may sort all rows by the batch id that they share.
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in listed]


def read_numbered_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` with their batch id in ``_batch`` (empty if none yet)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch column (empty if none yet)."""
    return read_numbered_batches(spark, path, schema).drop(BATCH)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def last_batch(spark: SparkSession, checkpoint: str) -> tuple[int, int]:
    """Id and event-time watermark (epoch milliseconds) of the last micro-batch in ``checkpoint``; -1 and 0 if none."""
    if not path_exists(spark, f"{checkpoint}/offsets"):
        return -1, 0
    mark = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    last = (spark.read.text(f"{checkpoint}/offsets").select(F.col("_metadata.file_name").cast("long").alias("id"),
                                                            mark.alias("mark"))
            .where("mark IS NOT NULL").agg(F.max(F.struct("id", "mark")).alias("last")).first()["last"])
    return (last["id"], last["mark"]) if last else (-1, 0)


def run_with_restarts(start_query: Callable[[], StreamingQuery], attempts: int = 20,
                      delay_seconds: float = 10.0) -> StreamingQuery:
    """Run a stream until it ends, restarting it from its checkpoint after a failure.

    ``start_query`` starts the query (with its checkpoint location set). A run
    that fails is started again up to ``attempts`` times, ``delay_seconds`` apart,
    and resumes without loss or duplicates. A query that can't be started, for
    instance because a path or a setting is wrong, is not tried again.
    """
    for _ in range(attempts):
        try:
            query = start_query()
            query.awaitTermination()
            return query
        except StreamingQueryException:
            time.sleep(delay_seconds)
    query = start_query()
    query.awaitTermination()
    return query
