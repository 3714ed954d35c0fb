"""Reference SQL for the batch queries, written independently of the DataFrame code.

Each constant is a DuckDB statement over the package's tables registered as
views under their own names (``ride_events``, ``ride_messages``,
``query_lines``, ``text_lines``, ``key_values``, ``control_words``,
``data_words``). The tests run both and compare the rows; the statements
are plain SQL, deliberately naive (cross joins, global windows), and meant
only as a second statement of what each query returns.
"""

# A point is in the city box when both coordinates, as double, lie within the
# inclusive bounds; NaN and null are outside.
_IN_BOX = """
      {p}lon::DOUBLE BETWEEN -74.25 AND -73.6875 AND {p}lat::DOUBLE BETWEEN 40.5 AND 40.9375
  AND NOT isnan({p}lon) AND NOT isnan({p}lat)"""

_CLEANSED_WHERE = "(" + _IN_BOX.format(p="start_") + ") AND (" + _IN_BOX.format(p="end_") + ")"


def _cleansed(source: str) -> str:
    return f"SELECT * FROM {source} WHERE {_CLEANSED_WHERE}"


# Grid column and row of a double point: 512 cells per degree from (-74.25, 40.5).
_GX = "least(floor(({lon} + 74.25) * 512), 287)::BIGINT"
_GY = "least(floor(({lat} - 40.5) * 512), 223)::BIGINT"


def _events(cleansed: str) -> str:
    """Event time in micros, kind and event grid position of cleansed rows."""
    return f"""
  SELECT *, {_GX.format(lon='ev_lon')} AS gx, {_GY.format(lat='ev_lat')} AS gy FROM (
    SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
      epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS t_us,
      CASE WHEN is_start THEN start_lon ELSE end_lon END::DOUBLE AS ev_lon,
      CASE WHEN is_start THEN start_lat ELSE end_lat END::DOUBLE AS ev_lat
    FROM ({cleansed}))
  WHERE t_us IS NOT NULL"""


# The three 15-minute windows sliding by 5 minutes that hold an event, by end.
_WINDOW_ENDS = """
  SELECT *, ((floor(t_us / 300000000)::BIGINT + 1 + k) * 300000000) AS end_us
  FROM ({events}) CROSS JOIN (VALUES (0), (1), (2)) AS ks(k)"""


def _popular(rides: str) -> str:
    windows = _WINDOW_ENDS.format(events=_events(_cleansed(rides)))
    return f"""
SELECT (-74.25 + (gx + 0.5) / 512)::FLOAT AS lon, (40.5 + (gy + 0.5) / 512)::FLOAT AS lat,
  (end_us // 1000)::BIGINT AS window_end_ms, is_start, count(*) AS cnt
FROM ({windows}) GROUP BY gx, gy, is_start, end_us HAVING count(*) >= 20"""


RIDE_CLEANSING = _cleansed("ride_events")

RIDE_EVENT_CELLS = f"""
SELECT ride_id, is_start, event_time, (gx + 288 * gy)::INTEGER AS cell,
  (-74.25 + (gx + 0.5) / 512)::FLOAT AS centre_lon, (40.5 + (gy + 0.5) / 512)::FLOAT AS centre_lat
FROM ({_events(RIDE_CLEANSING)})"""

CELL_WINDOW_COUNTS = f"""
SELECT (gx + 288 * gy)::INTEGER AS cell, is_start,
  to_timestamp((end_us - 900000000) / 1000000) AS window_start, to_timestamp(end_us / 1000000) AS window_end,
  (end_us // 1000)::BIGINT AS window_end_ms, count(*) AS cnt
FROM ({_WINDOW_ENDS.format(events=_events(RIDE_CLEANSING))})
GROUP BY gx, gy, is_start, end_us"""

POPULAR_PLACES = _popular("ride_events")

# Shortest decimal text that reads back as the same float, with ".0" on whole numbers.
_SHORTEST = "coalesce(" + ", ".join(
    f"CASE WHEN printf('%.{n}g', {{c}}::DOUBLE)::FLOAT = {{c}} THEN printf('%.{n}g', {{c}}::DOUBLE) END"
    for n in range(1, 10)) + ")"


def _float_text(c: str) -> str:
    s = _SHORTEST.format(c=c)
    return f"CASE WHEN contains({s}, '.') OR contains({s}, 'e') THEN {s} ELSE {s} || '.0' END"


_DOC = ("""'{"time":"' || window_end_ms::VARCHAR || '","location":"' || """
        + _float_text("lat") + " || ',' || " + _float_text("lon")
        + """ || '","isStart":"' || CASE WHEN is_start THEN 'true' ELSE 'false' END || '","cnt":"' || cnt::VARCHAR || '"}'""")

POPULAR_PLACE_DOCUMENTS = f"""
SELECT lon, lat, window_end_ms, is_start, {_DOC} AS doc FROM ({POPULAR_PLACES})"""

LATE_RIDE_DROPS = f"""
WITH r AS (
  SELECT *, epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS et_us,
    epoch_us(ingest_time) AS ing_us FROM ride_events),
arrivals AS (SELECT ing_us, max(et_us) AS mx FROM r GROUP BY ing_us),
wm AS (
  SELECT ing_us,
    max(mx) OVER (ORDER BY ing_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm_us
  FROM arrivals),
marked AS (SELECT r.* EXCLUDE (et_us), wm.wm_us FROM r JOIN wm USING (ing_us))
SELECT ride_id, is_start, ingest_time, event_time, (gx + 288 * gy)::INTEGER AS cell,
  (end_us // 1000)::BIGINT AS window_end_ms
FROM ({_WINDOW_ENDS.format(events=_events(_cleansed('marked')))})
WHERE wm_us IS NOT NULL AND end_us <= wm_us"""

LATE_PLACE_CORRECTIONS = f"""
SELECT (-74.25 + (cell % 288 + 0.5) / 512)::FLOAT AS lon, (40.5 + (cell // 288 + 0.5) / 512)::FLOAT AS lat,
  window_end_ms, is_start, cnt, cnt - late AS on_time_cnt
FROM ({CELL_WINDOW_COUNTS}) JOIN (
  SELECT cell, is_start, window_end_ms, count(*) AS late FROM ({LATE_RIDE_DROPS}) GROUP BY ALL)
  USING (cell, is_start, window_end_ms)
WHERE cnt >= 20"""

LATE_RIDE_SUMMARY = f"""
WITH before AS (
  SELECT DISTINCT r.ingest_time, (SELECT max(epoch_us(CASE WHEN o.is_start THEN o.start_time ELSE o.end_time END))
                                  FROM ride_events o WHERE o.ingest_time < r.ingest_time) AS greatest_us
  FROM ride_events r),
events AS (
  SELECT epoch_us(ingest_time) // 3600000000 AS h,
    CASE WHEN (t_us // 300000000 + 1) * 300000000 <= greatest_us - 60000000 THEN (greatest_us - t_us) / 1e6 END AS late
  FROM ({_events(RIDE_CLEANSING)}) JOIN before USING (ingest_time)),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY h, late IS NULL ORDER BY late) AS share FROM events)
SELECT to_timestamp(h * 3600) AS arrival_hour, count(*) AS events, count(late) AS dropped,
  min(late) FILTER (share >= 0.5) AS median_late_seconds, min(late) FILTER (share >= 0.95) AS p95_late_seconds,
  max(late) AS max_late_seconds
FROM ranked GROUP BY h"""

RIDE_EVENT_DEDUP = """
SELECT * EXCLUDE (nth) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id, taxi_id, driver_id, is_start, start_time, end_time,
    start_lon, start_lat, end_lon, end_lat, passenger_cnt ORDER BY ingest_time) AS nth
  FROM ride_events)
WHERE nth = 1"""

TAXI_HOURLY_ACTIVITY = """
WITH firsts AS (
  SELECT *, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM ride_events WHERE is_start OR end_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY ingest_time) = 1),
parts AS (
  SELECT taxi_id, s // 3600000000 AS h, 1 AS started, 0 AS ended, 0 AS us FROM firsts WHERE is_start
  UNION ALL SELECT taxi_id, e // 3600000000, 0, 1, 0 FROM firsts WHERE NOT is_start
  UNION ALL SELECT taxi_id, h, 0, 0, least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)
  FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM firsts WHERE NOT is_start AND e > s))
SELECT taxi_id, to_timestamp(h * 3600) AS hour, sum(started)::BIGINT AS trips_started, sum(ended)::BIGINT AS trips_ended,
  (sum(us) / 6e7)::DOUBLE AS minutes_driven
FROM parts GROUP BY taxi_id, h"""

NEXT_PICKUP_WAITS = f"""
WITH ends AS (
  SELECT * FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL AND {_IN_BOX.format(p='end_')}
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time) = 1),
nexts AS (
  SELECT e.ride_id, min(p.start_time) AS next_time
  FROM ends e JOIN ride_events p ON p.is_start AND p.taxi_id = e.taxi_id AND p.ride_id <> e.ride_id AND p.start_time >= e.end_time
  GROUP BY e.ride_id),
waits AS (
  SELECT {_GX.format(lon='end_lon::DOUBLE')} AS gx, {_GY.format(lat='end_lat::DOUBLE')} AS gy,
    (epoch_us(next_time) - epoch_us(end_time)) / 6e7 AS wait
  FROM ends LEFT JOIN nexts USING (ride_id)),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY gx, gy, wait IS NULL ORDER BY wait) AS share FROM waits)
SELECT (-74.25 + (gx + 0.5) / 512)::FLOAT AS lon, (40.5 + (gy + 0.5) / 512)::FLOAT AS lat,
  count(*) AS dropoffs, count(wait) AS followed, min(wait) FILTER (share >= 0.5) AS median_wait_minutes
FROM ranked GROUP BY gx, gy"""

_UTC_TEXT = "strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%SZ')"

_ENCODED = f"""ride_id::VARCHAR || ',' || taxi_id::VARCHAR || ',' || CASE WHEN is_start THEN 'START' ELSE 'END' END
  || ',' || {_UTC_TEXT.format(c='start_time')} || ',' || coalesce({_UTC_TEXT.format(c='end_time')}, '')
  || ',' || {_float_text('start_lon')} || ',' || {_float_text('start_lat')}
  || ',' || {_float_text('end_lon')} || ',' || {_float_text('end_lat')}"""

CLEANSED_RIDE_PUBLISH = f"""
SELECT taxi_id::VARCHAR AS key, {_ENCODED} AS value FROM ({RIDE_CLEANSING})"""

_INT64 = "CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN try_cast({f} AS BIGINT) END"
_TIME = ("CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
         "THEN timezone('UTC', try_strptime({f}, '%Y-%m-%dT%H:%M:%SZ')) END")
_FLOAT = ("CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "AND isfinite(try_cast({f} AS FLOAT)) THEN try_cast({f} AS FLOAT) END")

_DECODE_FIELDS = f"""
    {_INT64.format(f='p[1]')} AS ride_id, {_INT64.format(f='p[2]')} AS taxi_id,
    CASE p[3] WHEN 'START' THEN true WHEN 'END' THEN false END AS is_start,
    {_TIME.format(f='p[4]')} AS start_time, {_TIME.format(f='p[5]')} AS end_v,
    {_FLOAT.format(f='p[6]')} AS start_lon, {_FLOAT.format(f='p[7]')} AS start_lat,
    {_FLOAT.format(f='p[8]')} AS end_lon, {_FLOAT.format(f='p[9]')} AS end_lat"""

_DECODE_OK = """
  payload IS NOT NULL AND len(p) = 9 AND ride_id IS NOT NULL AND taxi_id IS NOT NULL
  AND is_start IS NOT NULL AND start_time IS NOT NULL
  AND CASE WHEN is_start THEN p[5] = '' ELSE end_v IS NOT NULL END
  AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL"""

_MESSAGE_FIELDS = f"""
  SELECT *, {_DECODE_FIELDS} FROM (
    SELECT *, list_transform(string_split(payload, ','), lambda x: regexp_replace(x, '^[ \\t]+|[ \\t]+$', '', 'g')) AS p
    FROM ride_messages)"""

RIDE_MESSAGE_DECODE = f"""
SELECT topic_partition, msg_offset, msg_time, ride_id, taxi_id, is_start, start_time,
  CASE WHEN is_start THEN NULL ELSE end_v END AS end_time, start_lon, start_lat, end_lon, end_lat
FROM ({_MESSAGE_FIELDS}) WHERE {_DECODE_OK}"""

RIDE_MESSAGE_REJECTS = f"""
SELECT topic_partition, msg_offset, payload FROM ({_MESSAGE_FIELDS})
WHERE NOT coalesce({_DECODE_OK}, false)"""

MESSAGE_POPULAR_PLACES = _popular(f"({RIDE_MESSAGE_DECODE})")

# Query lines: split at a comma and the ASCII whitespace after it, trim code points
# up to U+0020, then read the first two fields as finite ASCII decimals.
_QUERY_FIELDS = f"""
  SELECT *, {_FLOAT.format(f='f1')} AS lon, {_FLOAT.format(f='f2')} AS lat FROM (
    SELECT *, regexp_replace(parts[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f1,
      regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f2
    FROM (SELECT *, regexp_split_to_array(line, ',[ \\t\\n\\x0B\\f\\r]*') AS parts FROM query_lines))"""

QUERY_POINT_PARSE = f"""
SELECT query_id, registered_at, lon, lat FROM ({_QUERY_FIELDS})
WHERE len(parts) >= 2 AND lon IS NOT NULL AND lat IS NOT NULL"""

QUERY_POINT_REJECTS = f"""
SELECT query_id, registered_at, line FROM ({_QUERY_FIELDS})
WHERE NOT (len(parts) >= 2 AND lon IS NOT NULL AND lat IS NOT NULL)"""

def pairs_sql(time_col: str) -> str:
    """Every accepted query with every END row whose ``time_col`` is at or after its registration."""
    return f"""
SELECT * FROM (
  SELECT q.query_id, r.ride_id, r.taxi_id, r.{time_col},
    (111.195 * sqrt(pow((r.end_lon::DOUBLE - q.lon::DOUBLE) * cos(radians(q.lat::DOUBLE)), 2)
                    + pow(r.end_lat::DOUBLE - q.lat::DOUBLE, 2)))::FLOAT AS km
  FROM ride_events r JOIN ({QUERY_POINT_PARSE}) q ON r.{time_col} >= q.registered_at
  WHERE NOT r.is_start)
WHERE km IS NOT NULL AND NOT isnan(km)"""


def reports_sql(time_col: str) -> str:
    """Pairs strictly closer than every earlier pair of their query, in ``(time_col, ride_id)`` order."""
    return f"""
SELECT query_id, ride_id, taxi_id, {time_col}, km FROM (
  SELECT *, min(km) OVER (PARTITION BY query_id ORDER BY {time_col}, ride_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM (SELECT DISTINCT * FROM ({pairs_sql(time_col)})))
WHERE prev IS NULL OR km < prev"""


def final_sql(time_col: str) -> str:
    """The closest pair of each query, the earliest on ties."""
    return f"""
SELECT query_id, ride_id, taxi_id, {time_col}, km FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY km, {time_col}, ride_id) AS rn
  FROM ({pairs_sql(time_col)}))
WHERE rn = 1"""


QUERY_RIDE_DISTANCES = pairs_sql("end_time")
NEAREST_TAXI_REPORTS = reports_sql("end_time")
NEAREST_TAXI_FINAL = final_sql("end_time")

QUERY_COVERAGE = f"""
SELECT q.query_id, count(DISTINCT p.ride_id) AS candidates,
  (epoch_us(min(p.end_time)) - epoch_us(min(q.registered_at))) / 1e6 AS seconds_to_first_report
FROM ({QUERY_POINT_PARSE}) q LEFT JOIN ({QUERY_RIDE_DISTANCES}) p ON p.query_id = q.query_id AND p.km < 'infinity'
GROUP BY q.query_id"""

# Features with the drop-off as anchor: distance, compass bearing to the pickup,
# its 45-degree sector, the drop-off cell and (on END rows) travel minutes.
_FEATURES = f"""
SELECT ride_id, is_start, (gx + 288 * gy)::INTEGER AS cell, (direction // 45)::INTEGER AS sector,
  direction, km, minutes, event_time, ingest_time
FROM (
  SELECT *, ((floor(degrees(atan2(dx, dy)) + 1e-9)::BIGINT % 360 + 360) % 360)::INTEGER AS direction,
    111.195 * sqrt(dx * dx + dy * dy) AS km,
    {_GX.format(lon='end_lon::DOUBLE')} AS gx, {_GY.format(lat='end_lat::DOUBLE')} AS gy,
    CASE WHEN NOT is_start THEN (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 END AS minutes,
    CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
  FROM (
    SELECT *, (start_lon::DOUBLE - end_lon::DOUBLE) * cos(radians(end_lat::DOUBLE)) AS dx,
      start_lat::DOUBLE - end_lat::DOUBLE AS dy
    FROM ({RIDE_CLEANSING})))"""

TRIP_FEATURES = f"""
SELECT ride_id, is_start, cell, sector, direction, km, minutes FROM ({_FEATURES})"""

TRAVEL_TIME_MODELS = f"""
SELECT cell, sector, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(km) >= 1e-9 THEN regr_slope(minutes, km) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(km) >= 1e-9 THEN regr_intercept(minutes, km) END AS intercept
FROM ({_FEATURES}) WHERE NOT is_start AND minutes IS NOT NULL
GROUP BY cell, sector"""

def start_predictions_sql(time_col: str) -> str:
    """One prediction per START row from the END samples before it, ordered by ``time_col``."""
    return f"""
  SELECT ride_id, cell, sector, {time_col},
    CASE WHEN n >= 2 AND vx >= 1e-9 THEN floor(greatest(0, a + b * km) + 1e-6)::INTEGER ELSE -1 END
      AS predicted_minutes
  FROM (
    SELECT *,
      count(sx) OVER w AS n, var_pop(sx) OVER w AS vx,
      regr_slope(sy, sx) OVER w AS b, regr_intercept(sy, sx) OVER w AS a
    FROM (
      SELECT *, CASE WHEN NOT is_start AND minutes IS NOT NULL THEN km END AS sx,
        CASE WHEN NOT is_start AND minutes IS NOT NULL THEN minutes END AS sy
      FROM ({_FEATURES}))
    WINDOW w AS (PARTITION BY cell, sector ORDER BY {time_col}, is_start, ride_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WHERE is_start"""


_START_PREDICTIONS = start_predictions_sql("event_time")

TRAVEL_TIME_PREDICTIONS = f"""
SELECT DISTINCT ride_id, predicted_minutes FROM ({_START_PREDICTIONS})"""

_ERRORS = f"""
  SELECT p.ride_id, p.predicted_minutes, e.actual_minutes,
    p.predicted_minutes - e.actual_minutes AS error, e.cell, e.sector
  FROM ({TRAVEL_TIME_PREDICTIONS}) p
  JOIN (SELECT ride_id, min(minutes) AS actual_minutes, min(cell) AS cell, min(sector) AS sector
        FROM ({_FEATURES}) WHERE NOT is_start AND minutes IS NOT NULL GROUP BY ride_id) e
  USING (ride_id)
  WHERE p.predicted_minutes <> -1"""

TRAVEL_TIME_PREDICTION_ERROR = f"""
SELECT ride_id, predicted_minutes, actual_minutes, error FROM ({_ERRORS})"""

TRAVEL_TIME_ERROR_SUMMARY = f"""
SELECT cell, sector, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM ({_ERRORS}) GROUP BY cell, sector"""

# Tokens: one empty token for an empty line, none for spaces only, otherwise the
# split at U+0020 of the line without its trailing spaces.
_TOKENS = """
  SELECT line_id, ts, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines"""

LINE_TOKENS = f"""
SELECT line_id, generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS word FROM ({_TOKENS})"""

WORD_COUNT_WINDOWS = f"""
SELECT to_timestamp(b * 5) AS window_start, to_timestamp(b * 5 + 5) AS window_end, word, count(*) AS cnt
FROM (SELECT floor(epoch_us(ts) / 5000000)::BIGINT AS b, unnest(toks) AS word FROM ({_TOKENS}))
GROUP BY b, word"""

RUNNING_TOTALS = """
SELECT seq, key, coalesce(sum(value::BIGINT) OVER (PARTITION BY key ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS total
FROM key_values"""

KEYED_TOTALS = """
SELECT key, coalesce(sum(value::BIGINT), 0) AS total FROM key_values GROUP BY key"""

CONTROL_TAGGING = """
SELECT seq, 'listed control: ' || value AS message FROM control_words
UNION ALL
SELECT d.seq, CASE WHEN EXISTS (SELECT 1 FROM control_words c WHERE c.value = d.value AND c.seq < d.seq)
                   THEN 'controlled: ' || d.value ELSE 'accepted ' || d.value END
FROM data_words d"""

RIDE_EVENT_ARCHIVE = """
SELECT *, CAST(timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS DATE) AS event_date
FROM ride_events"""

POPULAR_PLACES_INDEX_EXPORT = f"""
SELECT '{{"index":{{"_index":"nyc-places","_type":"popular-locations"}}}}' AS action, doc
FROM ({POPULAR_PLACE_DOCUMENTS})"""

POPULAR_PLACES_INDEX_UPSERT = f"""
SELECT {_float_text('lat')} || ',' || {_float_text('lon')} || '_' || window_end_ms::VARCHAR || '_'
  || CASE WHEN is_start THEN 'start' ELSE 'end' END AS doc_id, doc
FROM ({POPULAR_PLACE_DOCUMENTS})"""

POPULAR_PLACES_FROM_TOPIC = POPULAR_PLACES

RIDE_TRIPS = f"""
SELECT ride_id, min(taxi_id) AS taxi_id, min(start_time) AS start_time,
  max(CASE WHEN NOT is_start THEN end_time END) AS end_time,
  bool_or(is_start) AS has_start, bool_or(NOT is_start) AS has_end, count(*) AS event_rows,
  (epoch_ms(max(CASE WHEN NOT is_start THEN end_time END)) - epoch_ms(min(start_time))) / 60000.0 AS minutes,
  bool_and(coalesce({_CLEANSED_WHERE}, false)) AS in_city
FROM ride_events GROUP BY ride_id"""

BY_QUERY = {
    "ride_trips": RIDE_TRIPS,
    "ride_event_dedup": RIDE_EVENT_DEDUP,
    "taxi_hourly_activity": TAXI_HOURLY_ACTIVITY,
    "next_pickup_waits": NEXT_PICKUP_WAITS,
    "late_ride_summary": LATE_RIDE_SUMMARY,
    "late_place_corrections": LATE_PLACE_CORRECTIONS,
    "ride_event_archive": RIDE_EVENT_ARCHIVE,
    "popular_places_index_export": POPULAR_PLACES_INDEX_EXPORT,
    "popular_places_index_upsert": POPULAR_PLACES_INDEX_UPSERT,
    "popular_places_from_topic": POPULAR_PLACES_FROM_TOPIC,
    "ride_cleansing": RIDE_CLEANSING,
    "ride_event_cells": RIDE_EVENT_CELLS,
    "cell_window_counts": CELL_WINDOW_COUNTS,
    "popular_places": POPULAR_PLACES,
    "popular_place_documents": POPULAR_PLACE_DOCUMENTS,
    "late_ride_drops": LATE_RIDE_DROPS,
    "cleansed_ride_publish": CLEANSED_RIDE_PUBLISH,
    "ride_message_decode": RIDE_MESSAGE_DECODE,
    "ride_message_rejects": RIDE_MESSAGE_REJECTS,
    "message_popular_places": MESSAGE_POPULAR_PLACES,
    "query_point_parse": QUERY_POINT_PARSE,
    "query_point_rejects": QUERY_POINT_REJECTS,
    "query_ride_distances": QUERY_RIDE_DISTANCES,
    "nearest_taxi_reports": NEAREST_TAXI_REPORTS,
    "nearest_taxi_final": NEAREST_TAXI_FINAL,
    "query_coverage": QUERY_COVERAGE,
    "trip_features": TRIP_FEATURES,
    "travel_time_models": TRAVEL_TIME_MODELS,
    "travel_time_predictions": TRAVEL_TIME_PREDICTIONS,
    "travel_time_prediction_error": TRAVEL_TIME_PREDICTION_ERROR,
    "travel_time_error_summary": TRAVEL_TIME_ERROR_SUMMARY,
    "line_tokens": LINE_TOKENS,
    "word_count_windows": WORD_COUNT_WINDOWS,
    "running_totals": RUNNING_TOTALS,
    "keyed_totals": KEYED_TOTALS,
    "control_tagging": CONTROL_TAGGING,
}
