"""Batch queries over the package's tables, each a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the Parquet tables (``ride_events``,
``ride_messages``, ``query_lines``, ``text_lines``, ``key_values``,
``control_words``, ``data_words``). Each function returns a lazy DataFrame;
nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgrid.functions.codec import encode_ride_record
from streamgrid.operators import documents as docs
from streamgrid.operators import fleet, lateness, patterns, proximity, rides as ride_ops, travel_time as tt
from streamgrid.sources import messages as msg
from streamgrid.sources.tables import read_table, table_path


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


# --- rides: cleansing, cells, windows ---------------------------------------

def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with both endpoints in the city box, all columns unchanged."""
    return ride_ops.cleanse(_rides(spark, data_dir))


def ride_event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, event cell and cell centre of each cleansed ride event."""
    return ride_ops.event_cells(ride_cleansing(spark, data_dir))


def cell_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed pickups and drop-offs per cell in 15-minute windows sliding by 5 minutes."""
    cells = ride_event_cells(spark, data_dir).select("event_time", "cell", "is_start")
    return ride_ops.window_counts(cells)


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with at least 20 pickups or 20 drop-offs in a sliding window."""
    return ride_ops.popular_places(_rides(spark, data_dir))


def popular_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search document of each popular window."""
    return docs.popular_documents(popular_places(spark, data_dir))


def late_ride_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed events a 60-second watermark drops from already closed windows."""
    return lateness.late_drops(_rides(spark, data_dir))


def ride_event_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with their UTC event date, the rows of the date-partitioned archive."""
    return ride_ops.with_event_date(_rides(spark, data_dir))


def cleansed_ride_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rides as ``(key, value)`` messages: taxi id and the CSV ride record."""
    return ride_cleansing(spark, data_dir).select(
        F.col("taxi_id").cast("string").alias("key"), encode_ride_record().alias("value"))


# --- ride messages -----------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.read_topic(spark, "rides", export_path=table_path(data_dir, "ride_messages"))


def ride_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rides of every valid message, with its topic position."""
    return msg.decoded_rides(_messages(spark, data_dir))


def ride_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload fails decoding."""
    return msg.rejected_messages(_messages(spark, data_dir))


def message_popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places computed from the decoded messages of the raw ride topic."""
    return ride_ops.popular_places(ride_message_decode(spark, data_dir))


# --- standing queries ----------------------------------------------------------

def _query_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_lines")


def query_point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted query lines as standing query points."""
    return proximity.query_points(_query_lines(spark, data_dir))


def query_point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query lines that are not a finite point."""
    return proximity.query_rejects(_query_lines(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = proximity.drop_offs(_rides(spark, data_dir), "end_time")
    return proximity.pair_queries(ends, query_point_parse(spark, data_dir), "end_time")


def query_ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query paired with every drop-off at or after its registration, with km."""
    return _pairs(spark, data_dir)


def _near_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    ends = proximity.drop_offs(_rides(spark, data_dir), "end_time")
    return proximity.near_pairs(ends, query_point_parse(spark, data_dir), "end_time")


def nearest_taxi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, each drop-off strictly closer than all earlier ones."""
    return proximity.nearest_reports(_near_pairs(spark, data_dir), "end_time")


def nearest_taxi_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the closest drop-off since registration."""
    return proximity.nearest_final(_near_pairs(spark, data_dir), "end_time")


# --- travel time ---------------------------------------------------------------

def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination cell, direction sector, distance and minutes of cleansed events."""
    return tt.trip_features(ride_cleansing(spark, data_dir))


def travel_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model per destination cell and direction sector."""
    return tt.fit_models(trip_features(spark, data_dir))


def _start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = tt.trip_features(ride_ops.with_event_time(ride_cleansing(spark, data_dir)),
                             keep=("event_time",))
    return tt.online_predictions(feats, "event_time")


def travel_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online prediction for each ride with a pickup, from earlier drop-offs only.

    Copies of a pickup sit at the same position and get the same
    prediction, so the result keeps one row per ride.
    """
    return (_start_predictions(spark, data_dir)
            .dropDuplicates(["ride_id"]).select("ride_id", "predicted_minutes"))


def _actual_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = trip_features(spark, data_dir)
    return (feats.where(~F.col("is_start") & F.col("minutes").isNotNull())
            .groupBy("ride_id")
            .agg(F.min("minutes").alias("actual_minutes"), F.min("cell").alias("cell"),
                 F.min("sector").alias("sector")))


def _prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = travel_time_predictions(spark, data_dir).where(F.col("predicted_minutes") != tt.NO_PREDICTION)
    return (pred.join(_actual_minutes(spark, data_dir), "ride_id")
            .withColumn("error", F.col("predicted_minutes") - F.col("actual_minutes")))


def travel_time_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual minutes for each ride with both."""
    return _prediction_errors(spark, data_dir).select(
        "ride_id", "predicted_minutes", "actual_minutes", "error")


def travel_time_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and mean absolute prediction error per destination cell and sector."""
    return (_prediction_errors(spark, data_dir).groupBy("cell", "sector")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_abs_error")))


# --- general patterns ----------------------------------------------------------

def word_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5-second tumbling window of the line time."""
    return patterns.window_word_counts(patterns.words(read_table(spark, data_dir, "text_lines")))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of every line, with its position."""
    return patterns.line_tokens(read_table(spark, data_dir, "text_lines"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running total of the key after each key-value record."""
    return patterns.running_totals(read_table(spark, data_dir, "key_values"))


def keyed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total per key."""
    return patterns.keyed_totals(read_table(spark, data_dir, "key_values"))


def control_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data values tagged by whether the control stream listed them before."""
    return patterns.control_tagging(read_table(spark, data_dir, "control_words"),
                                    read_table(spark, data_dir, "data_words"))


def ride_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip, joining its pickup and drop-off events."""
    return ride_ops.trips(_rides(spark, data_dir))


def query_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each standing query is served: rides that ended since, and the wait for the first report."""
    ends = proximity.drop_offs(_rides(spark, data_dir))
    return proximity.query_coverage(ends, proximity.query_points(read_table(spark, data_dir, "query_lines")))


# --- fleet and late events ----------------------------------------------------

def taxi_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started and ended and minutes driven per taxi and UTC hour."""
    return fleet.hourly_activity(_rides(spark, data_dir))


def next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis wait longest for their next passenger, per drop-off cell."""
    return fleet.pickup_waits(_rides(spark, data_dir))


def late_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, how many events a 60-second watermark drops and how late they were."""
    return lateness.late_summary(_rides(spark, data_dir))
