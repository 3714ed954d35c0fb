"""The general stream patterns over Structured Streaming.

* Word counts per tumbling window, by line time or by processing time. Each
  micro-batch appends its own counts, and reading adds them up, so a line
  counts however late it comes.
* Running totals per key, one output per record.
* Current totals per key, upserted after every micro-batch.
* Control-list tagging of two streams ordered by a shared sequence. A message
  is written at once; if the control row that decides it is read later, a
  correction follows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgrid.operators import patterns as pat
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.sources.tables import read_stream_table
from streamgrid.sources.text_files import read_text_stream
from streamgrid.streaming import runner
from streamgrid.streaming.state import StateTable

COUNTS_PER_TASK = 250_000
WORD_COUNT_OUT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def _word_counts(lines: DataFrame, time_col: str, output_path: str, checkpoint: str, window: str,
                 trigger: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = pat.window_word_counts(pat.words(batch, time_col), window, time_col)
        runner.write_batch(counts.select(*WORD_COUNT_OUT.names), output_path, batch_id)

    return runner.start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def word_count_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                      window: str = pat.WORD_WINDOW, max_files_per_trigger: int | None = None,
                      trigger: str | None = None):
    """Word counts per window of line time; read them with :func:`read_word_counts`."""
    lines = read_stream_table(spark, source, "text_lines", max_files_per_trigger)
    return _word_counts(lines, "ts", output_path, checkpoint, window, trigger)


def word_count_processing_time(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                               window: str = pat.WORD_WINDOW, max_files_per_trigger: int | None = None,
                               trigger: str | None = None):
    """Word counts per window of the clock time at which each line is read."""
    lines = (read_stream_table(spark, source, "text_lines", max_files_per_trigger)
             .withColumn("read_at", F.current_timestamp()))
    return _word_counts(lines, "read_at", output_path, checkpoint, window, trigger)


def word_count_text_folder(spark: SparkSession, folder: str, output_path: str, checkpoint: str,
                           window: str = pat.WORD_WINDOW, max_files_per_trigger: int | None = None,
                           trigger: str | None = None):
    """Word counts of a growing folder of text files, per window of the clock time at which each line is read."""
    lines = read_text_stream(spark, folder, max_files_per_trigger).select("line", F.current_timestamp().alias("read_at"))
    return _word_counts(lines, "read_at", output_path, checkpoint, window, trigger)


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts of all micro-batches so far, one row per window and word."""
    keys = ["window_start", "window_end", "word"]
    counts = runner.read_batches(spark, output_path, WORD_COUNT_OUT)
    # With a fixed number of tasks, the memory of each would grow with the table.
    tasks = math.ceil(counts.count() / COUNTS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        counts = counts.repartition(tasks, *keys)
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def keyed_totals_update_stream(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                               max_files_per_trigger: int | None = None, trigger: str | None = None):
    """Current total per key; the keys changed by a micro-batch are upserted."""
    kv = read_stream_table(spark, source, "key_values", max_files_per_trigger)
    totals = (kv.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("_total"))
              .select("key", F.coalesce("_total", F.lit(0).cast("bigint")).alias("total")))
    writer = totals.writeStream.outputMode("update").foreachBatch(table.upsert)
    return runner.start(writer, checkpoint, trigger)


RUNNING_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
])


def running_totals_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: str | None = None):
    """One running total per record, in ``seq`` order per key, appended per micro-batch.

    The source must deliver each key's records in ``seq`` order across
    micro-batches; within a micro-batch any order is fine. The totals so far
    are kept as a table in the checkpoint folder.
    """
    def add_totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("total").alias("total"))

    so_far = StateTable(f"{checkpoint}/totals", "key string, total long", add_totals)

    def write(batch: DataFrame, batch_id: int) -> None:
        carry = so_far.read(batch.sparkSession, batch_id).select(F.col("key").alias("_key"), F.col("total").alias("_before"))
        totals = (pat.running_totals(batch).join(carry, F.col("key").eqNullSafe(F.col("_key")), "left")
                  .withColumn("total", F.col("total") + F.coalesce("_before", F.lit(0))))
        runner.write_batch(totals.select(*RUNNING_OUT.names), output_path, batch_id)
        so_far.write(pat.keyed_totals(batch), batch_id)

    kv = read_stream_table(spark, source, "key_values", max_files_per_trigger)
    return runner.start(kv.writeStream.foreachBatch(write), checkpoint, trigger)


# --- control tagging -------------------------------------------------------------

TAG_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("corrects", T.BooleanType()),
])


def control_tagging_stream(spark: SparkSession, control_source: str, data_source: str, output_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           trigger: str | None = None):
    """Tag data values against the control values listed before them, as two streams.

    The first listing of each value and the data rows are kept as tables in the
    checkpoint folder. A data row is tagged by the listings read so far. When a
    control row with its value and a smaller ``seq`` is read later, a row that
    ``corrects`` the message follows; only then are earlier data rows read again.
    :func:`read_tagged` gives the messages as they stand.
    """
    def first_listings(rows: DataFrame) -> DataFrame:
        return rows.groupBy("value").agg(F.min("listed_at").alias("listed_at"))

    listings = StateTable(f"{checkpoint}/listed", "value string, listed_at long", first_listings)
    control = read_stream_table(spark, control_source, "control_words", max_files_per_trigger)
    data = read_stream_table(spark, data_source, "data_words", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        control, data = batch.where("is_control"), batch.where("NOT is_control").select("seq", "value")
        new = first_listings(control.select("value", F.col("seq").alias("listed_at")))
        known = listings.read(batch.sparkSession, batch_id)
        tagged = pat.control_messages(control).unionByName(pat.tag_data(data, first_listings(known.unionByName(new))))
        # Only a listing before all known ones of its value can change a message.
        sooner = (new.join(known.withColumnRenamed("listed_at", "known_at"), "value", "left")
                  .where("known_at IS NULL OR listed_at < known_at"))
        messages = tagged.withColumn("corrects", F.lit(False))
        if not sooner.isEmpty():
            earlier = (runner.read_numbered_batches(batch.sparkSession, f"{checkpoint}/data", data.schema)
                       .where(F.col(runner.BATCH) < batch_id))
            overtaken = earlier.join(sooner, "value").where("seq > listed_at AND (known_at IS NULL OR seq <= known_at)")
            message = F.concat(F.lit(pat.CONTROLLED_PREFIX), "value").alias("message")
            messages = messages.unionByName(overtaken.select("seq", message).distinct().withColumn("corrects", F.lit(True)))
        runner.write_batch(messages, output_path, batch_id)
        runner.write_batch(data, f"{checkpoint}/data", batch_id)
        listings.write(new, batch_id)
        batch.unpersist()

    both = control.withColumn("is_control", F.lit(True)).unionByName(data.withColumn("is_control", F.lit(False)))
    return runner.start(both.writeStream.foreachBatch(write), checkpoint, trigger)


def read_tagged(spark: SparkSession, output_path: str) -> DataFrame:
    """``seq, message`` of every row read by :func:`control_tagging_stream`, corrections applied."""
    rows = runner.read_batches(spark, output_path, TAG_OUT)
    corrections = rows.where("corrects").select("seq", F.col("message").alias("corrected"))
    return (rows.where("NOT corrects").join(corrections, "seq", "left")
            .select("seq", F.coalesce("corrected", "message").alias("message")))
