"""Online travel-time prediction and the served model table over Structured Streaming.

Rides are ordered by arrival. Each pickup is predicted at once, from the
drop-offs that precede it and were read so far. If one that precedes it is read
later, as when two events arrive at the same time and fall into two
micro-batches, a correction follows. :func:`read_predictions` gives the
predictions as they stand, which are the same for any micro-batches.

The regression's sums are kept per ``(cell, sector)`` and time bucket, so a
micro-batch reads sums for all time before its first bucket and single events
only from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgrid.operators import rides as ride_ops
from streamgrid.operators import travel_time as tt
from streamgrid.operators.ordered import DEFAULT_TIME_BUCKET_SECONDS
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.sources.tables import read_stream_table
from streamgrid.streaming import runner
from streamgrid.streaming.state import DailyRows, StateTable

PREDICTION_OUT = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("cell", T.IntegerType()),
    T.StructField("sector", T.IntegerType()),
    T.StructField("predicted_minutes", T.IntegerType()),
    T.StructField("corrects", T.BooleanType()),
])
EVENTS = "ride_id long, is_start boolean, ingest_time timestamp, cell int, sector int, km double, minutes double"


def _features_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    rides = read_stream_table(spark, source, "ride_events", max_files_per_trigger)
    return tt.trip_features(ride_ops.cleanse(rides), keep=("ingest_time",))


def travel_time_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: str | None = "1 second",
                       bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS):
    """Predict every pickup from the drop-offs that arrived before it; read the result with :func:`read_predictions`.

    Sums, events and source offsets are kept in ``checkpoint`` with every
    micro-batch (each second by default). A restarted job resumes from there, and a
    repeated micro-batch replaces what it wrote, so no output is lost or repeated.
    """
    sums = StateTable(f"{checkpoint}/sums", tt.SAMPLE_SUMS, tt.add_sums)
    events = DailyRows(f"{checkpoint}/events", "ingest_time", EVENTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.select("ride_id", "is_start", "ingest_time", "cell", "sector", "km", "minutes").persist()
        first = new.agg(F.min(F.unix_micros("ingest_time"))).first()[0]
        if first is not None:
            # Events in buckets before the first new one's count by their sums alone.
            bucket = first // (bucket_seconds * 1_000_000)
            before = sums.read(session, batch_id).where(F.col("bucket") < bucket)
            known = events.read(session, bucket * bucket_seconds * 1_000_000, batch_id).withColumn("is_new", F.lit(False))
            predictions = tt.online_predictions(known.unionByName(new.withColumn("is_new", F.lit(True))), "ingest_time",
                                                bucket_seconds, before, keep=("is_new",)).persist()
            samples = new.where("NOT is_start AND minutes IS NOT NULL")
            since = samples.groupBy(*tt.GROUP).agg(F.min("ingest_time").alias("since"))
            corrected = (predictions.where("NOT is_new").join(since, tt.GROUP).where("ingest_time >= since")
                         .drop("since").distinct())
            runner.write_batch(predictions.where("is_new").unionByName(corrected).withColumn("corrects", ~F.col("is_new"))
                               .select(*PREDICTION_OUT.names), output_path, batch_id)
            predictions.unpersist()
        sums.write(tt.sample_sums(new, "ingest_time", bucket_seconds), batch_id)
        events.write(new, batch_id)
        new.unpersist()

    features = _features_stream(spark, source, max_files_per_trigger)
    return runner.start(features.writeStream.foreachBatch(write), checkpoint, trigger)


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """``ride_id, ingest_time, predicted_minutes`` of every pickup read so far, corrections applied."""
    key = ["ride_id", "ingest_time", *tt.GROUP]
    rows = runner.read_numbered_batches(spark, output_path, PREDICTION_OUT)
    latest = (rows.where("corrects").groupBy(*key)
              .agg(F.max_by("predicted_minutes", runner.BATCH).alias("corrected")))
    return (rows.where("NOT corrects").join(latest, key, "left")
            .select("ride_id", "ingest_time", F.coalesce("corrected", "predicted_minutes").alias("predicted_minutes")))


MODEL_TABLE = "cell int, sector int, n long, slope double, intercept double"


def travel_time_model_table_upsert(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                                   max_files_per_trigger: int | None = None, trigger: str | None = None):
    """Keep the least-squares model per ``(cell, sector)`` as streaming aggregate state.

    After every micro-batch the models of the groups that received samples
    are upserted into ``table``.
    """
    feats = _features_stream(spark, source, max_files_per_trigger)
    models = tt.fit_models(feats)
    writer = models.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: table.upsert(batch, batch_id))
    return runner.start(writer, checkpoint, trigger)
