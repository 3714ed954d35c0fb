"""Folders of plain text files as streams, with each line's number in the whole folder.

Text lines carry no ids. A line is named by its place instead: the lines of earlier
micro-batches, those of earlier files and file parts, and those before it in its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART = ["file", "offset"]


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``line, file, offset`` of every line of the folder's files; only a line feed ends a line.

    ``offset`` is where the part of the file starts that one task reads.
    Files are taken in the order of their modification times.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
                                      F.col("_metadata.file_block_start").alias("offset"))


def number_lines(batch: DataFrame, before: int) -> DataFrame:
    """``line_no, line`` of a micro-batch of :func:`read_text_stream` that follows ``before`` lines.

    Takes the batch as the stream hands it over, since rows must still lie as they were read.
    Only one row for each file part is put in order, never the lines.
    """
    read = batch.withColumn("at", F.monotonically_increasing_id())
    parts = read.groupBy(*PART).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.orderBy(*PART).rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*PART, (F.coalesce(earlier, F.lit(0)) + before + 1 - F.col("first")).alias("shift"))
    return read.join(starts, PART).select((F.col("at") + F.col("shift")).alias("line_no"), "line")
