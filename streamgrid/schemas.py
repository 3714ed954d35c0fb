"""Explicit schemas of every input and output table."""

from pyspark.sql import types as T

RIDE_EVENT = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("ingest_time", T.TimestampType()),
])

RIDE_EVENT_COLUMNS = [f.name for f in RIDE_EVENT.fields]

# The nine fields a ride record carries on the wire (CSV files and messages).
RIDE_RECORD = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
])

RIDE_RECORD_COLUMNS = [f.name for f in RIDE_RECORD.fields]

RIDE_MESSAGE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

QUERY_LINE = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

KEY_VALUE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

SEQ_VALUE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

TABLE_SCHEMAS = {
    "ride_events": RIDE_EVENT,
    "ride_messages": RIDE_MESSAGE,
    "query_lines": QUERY_LINE,
    "text_lines": TEXT_LINE,
    "key_values": KEY_VALUE,
    "control_words": SEQ_VALUE,
    "data_words": SEQ_VALUE,
}
