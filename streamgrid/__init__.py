"""Geospatial and event-stream analytics on Spark DataFrames.

The package turns taxi-ride event tables and streams into cleansed rides,
busy grid cells per sliding window, nearest-drop-off reports for standing
location queries and online travel-time predictions. It also carries three
general stream patterns: windowed word counts, running totals per key and
control-list tagging.

Layout:

* ``functions`` - native ``Column`` expressions (grid, distance, parsing,
  encoding, tokenising); no Python UDFs.
* ``sources`` - readers with explicit schemas for tables, CSV ride files,
  message topics and text streams.
* ``sinks`` - append tables, keyed upsert tables, message and bulk-index
  writers.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleansing,
  window counts, running aggregates, joins with standing queries,
  regression).
* ``plans`` - the end-to-end jobs, each a function of a Spark session and
  paths, plus a command line in ``streamgrid.__main__``.
* ``streaming`` - the same jobs over Structured Streaming, with state,
  watermarks and checkpoints.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
