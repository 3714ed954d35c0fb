"""Ride jobs over Structured Streaming: cleansing, sliding-window cell counts, popular places.

Sources are folders of ride-event Parquet files read in arrival order. The
event time carries a 60-second watermark. Window counts run in append mode,
so each window is emitted once, when the watermark passes its end; rows
arriving for an already closed window are dropped (and reported by
``streamgrid.operators.lateness``). When a bounded replay has read all of
its input, :func:`complete_cell_window_counts` and :func:`complete_popular_places`
write the windows that are still open. :func:`read_windows` reads either output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgrid import schemas
from streamgrid.functions import geo
from streamgrid.operators import documents as docs
from streamgrid.operators import rides as ride_ops
from streamgrid.sinks import search_index
from streamgrid.sources.tables import read_ride_events, read_stream_table
from streamgrid.streaming import runner

WATERMARK_DELAY = "60 seconds"

CELL_COUNT_SCHEMA = T.StructType([
    T.StructField("cell", T.IntegerType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("cnt", T.LongType()),
])

POPULAR_SCHEMA = T.StructType([
    T.StructField("lon", T.FloatType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("cnt", T.LongType()),
])


def ride_cleansing_stream(spark: SparkSession, source: str, output_path: str, quarantine_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          trigger: str | None = None):
    """Append rides inside the city box to ``output_path`` and the rest to quarantine.

    The event time is declared with a 60-second disorder bound; the job
    keeps no state, so late rows are kept like any other.
    """
    rides = (read_stream_table(spark, source, "ride_events", max_files_per_trigger)
             .withColumn("event_time", geo.event_time())
             .withWatermark("event_time", WATERMARK_DELAY)
             .withColumn("_kept", geo.ride_in_box()))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        runner.write_batch(batch.where("_kept").select(*schemas.RIDE_EVENT_COLUMNS), output_path, batch_id)
        runner.write_batch(batch.where("NOT _kept").select(*schemas.RIDE_EVENT_COLUMNS),
                           quarantine_path, batch_id)
        batch.unpersist()

    return runner.start(rides.writeStream.foreachBatch(write), checkpoint, trigger)


def _window_counts(rides: DataFrame) -> DataFrame:
    """Counts of a ride stream's final windows."""
    timed = (rides.withColumn("event_time", geo.event_time())
             .where(F.col("event_time").isNotNull())
             .withWatermark("event_time", WATERMARK_DELAY))
    return ride_ops.window_counts(ride_ops.event_cells(ride_ops.cleanse(timed)).select("event_time", "cell", "is_start"))


def cell_window_counts_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, trigger: str | None = None):
    """Append each final ``(cell, is_start, window)`` count once the watermark passes the window."""
    counts = _window_counts(read_stream_table(spark, source, "ride_events", max_files_per_trigger))
    writer = counts.writeStream.outputMode("append").foreachBatch(runner.batch_writer(output_path))
    return runner.start(writer, checkpoint, trigger)


def popular_places_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                          index_folder: str | None = None,
                          transport_factory: Callable[[], Callable[[str], None]] | None = None,
                          max_files_per_trigger: int | None = None, trigger: str | None = None,
                          threshold: int = ride_ops.POPULAR_THRESHOLD):
    """Append each final popular window once and send it to the search index.

    Documents go to ``transport_factory`` (one bulk request per document)
    and, when ``index_folder`` is given, to bulk files per micro-batch. Their ids
    follow from the window, so a window that is sent again replaces its document.
    """
    rides = read_stream_table(spark, source, "ride_events", max_files_per_trigger)
    return emit_popular_places(rides, output_path, checkpoint, index_folder, transport_factory, trigger, threshold)


def _send(popular: DataFrame, batch_id: int, index_folder: str | None,
          transport_factory: Callable[[], Callable[[str], None]] | None) -> None:
    bulk = docs.bulk_rows(popular, with_id=True)
    if index_folder:
        search_index.write_bulk_files(bulk, f"{index_folder}/batch={batch_id}", mode="overwrite")
    if transport_factory:
        search_index.send_bulk(bulk, transport_factory, batch_size=1)


def emit_popular_places(rides: DataFrame, output_path: str, checkpoint: str, index_folder: str | None = None,
                        transport_factory: Callable[[], Callable[[str], None]] | None = None,
                        trigger: str | None = None, threshold: int = ride_ops.POPULAR_THRESHOLD):
    """:func:`popular_places_stream` over any stream of rides."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        runner.write_batch(batch, output_path, batch_id)
        _send(batch, batch_id, index_folder, transport_factory)
        batch.unpersist()

    popular = ride_ops.popular(_window_counts(rides), threshold)
    return runner.start(popular.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def _open_window_counts(rides: DataFrame, watermark_ms: int) -> DataFrame:
    """Batch counts of the windows that the watermark has not passed yet."""
    earliest = F.timestamp_millis(F.lit(watermark_ms)) - F.expr(f"INTERVAL {ride_ops.WINDOW}")
    cells = ride_ops.event_cells(ride_ops.cleanse(rides)).select("event_time", "cell", "is_start")
    return ride_ops.window_counts(cells.where(F.col("event_time") >= earliest)).where(
        F.col("window_end_ms") > watermark_ms)


def complete_cell_window_counts(spark: SparkSession, source: str, output_path: str, checkpoint: str) -> None:
    """At the end of the input, write the still-open windows with their counts so far.

    The stream may resume later and be completed again: :func:`read_windows` gives each window once.
    """
    last, watermark_ms = runner.last_batch(spark, checkpoint)
    rest = _open_window_counts(read_ride_events(spark, source), watermark_ms)
    runner.write_batch(rest.select(*CELL_COUNT_SCHEMA.names), output_path, _completion_after(last))


def complete_popular_places(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                            index_folder: str | None = None,
                            transport_factory: Callable[[], Callable[[str], None]] | None = None,
                            threshold: int = ride_ops.POPULAR_THRESHOLD) -> None:
    """At the end of the input, write the still-open popular windows and index them."""
    complete_emitted_places(read_ride_events(spark, source), output_path, checkpoint, index_folder, transport_factory, threshold)


def complete_emitted_places(rides: DataFrame, output_path: str, checkpoint: str, index_folder: str | None = None,
                            transport_factory: Callable[[], Callable[[str], None]] | None = None,
                            threshold: int = ride_ops.POPULAR_THRESHOLD) -> None:
    """:func:`complete_popular_places` with all rides that the stream has read."""
    spark = rides.sparkSession
    last, watermark_ms = runner.last_batch(spark, checkpoint)
    completion = _completion_after(last)
    runner.write_batch(ride_ops.popular(_open_window_counts(rides, watermark_ms), threshold), output_path, completion)
    rest = (runner.read_numbered_batches(spark, output_path, POPULAR_SCHEMA)
            .where(F.col(runner.BATCH) == completion).drop(runner.BATCH))
    _send(rest, completion, index_folder, transport_factory)


def _completion_after(batch_id: int) -> int:
    """Completions have negative batch ids, the latest the smallest."""
    return -batch_id - 2


def read_windows(spark: SparkSession, output_path: str, schema: T.StructType) -> DataFrame:
    """The windows of a stream, each once: as the stream closed it, else as the latest completion left it."""
    values = [c for c in ("window_start", "window_end", "cnt") if c in schema.names]
    keys = [c for c in schema.names if c not in values]
    batch = F.col(runner.BATCH)
    rows = runner.read_numbered_batches(spark, output_path, schema)
    latest = F.max_by(F.struct(*values), F.when(batch >= 0, F.lit((1 << 63) - 1)).otherwise(-batch))
    return rows.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*").select(*schema.names)
