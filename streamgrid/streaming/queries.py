"""Standing location queries over Structured Streaming.

Query lines and ride events are read as one stream. A query takes effect from
its arrival (``registered_at``) and sees the drop-offs that arrive at or after
it (``ingest_time``). Each micro-batch pairs its new drop-offs with all known
queries and its new queries with the drop-offs read before; nearest-taxi reports need
only the pairs that can be closer than what was reported. Queries, reports and
drop-offs are kept as tables in the checkpoint folder; of the drop-offs, a new query
reads only the days since its registration. No row waits for the other
input, so every pair is made once, in the micro-batch that reads its later half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.sources.tables import read_stream_table
from streamgrid.sources.text_files import number_lines, read_text_stream
from streamgrid.streaming import runner

QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("lat", T.FloatType()),
])
TEXT_QUERY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("lat", T.FloatType()),
])
PAIR_OUT = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("km", T.FloatType()),
])
DROP_OFFS = "ride_id long, taxi_id long, ingest_time timestamp, end_lon float, end_lat float"
QUERIES = "query_id long, registered_at timestamp, lon float, lat float"
BEST_TABLE = "query_id long, ride_id long, taxi_id long, ingest_time timestamp, km float"


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows
