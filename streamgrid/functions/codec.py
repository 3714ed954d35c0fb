"""Parsing and encoding of ride records and query lines as native expressions.

A ride record on the wire (CSV file line or message payload) is nine
comma-separated fields: ride id, taxi id, ``START`` or ``END``, start time,
end time (empty on START), start lon, start lat, end lon, end lat. Times are
``YYYY-MM-DDTHH:MM:SSZ`` in UTC. Validation is strict so that a decoded
record always encodes back to the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-field patterns of the ride record format.
INT64_PATTERN = r"^-?[0-9]+\z"
UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
# An ASCII decimal: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FLOAT_MAX = 3.4028234663852886e38

RIDE_FIELD_COUNT = 9


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.regexp_replace(_c(c), r"^[ \t]+|[ \t]+\z", "")


def strip_controls(c) -> Column:
    """Trim leading and trailing spaces and control characters (code points up to U+0020)."""
    return F.regexp_replace(_c(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def parse_int64(c) -> Column:
    """A base-10 64-bit integer of ASCII digits with an optional minus, else null."""
    c = _c(c)
    return F.when(c.rlike(INT64_PATTERN), c.try_cast("bigint"))


def parse_utc_time(c) -> Column:
    """A valid ``YYYY-MM-DDTHH:MM:SSZ`` UTC time, else null."""
    c = _c(c)
    return F.when(c.rlike(UTC_TIME_PATTERN), F.try_to_timestamp(c, F.lit(UTC_TIME_FORMAT)))


def parse_finite_float(c) -> Column:
    """The nearest float of an ASCII decimal with a finite float value, else null."""
    c = _c(c)
    value = c.try_cast("float")
    finite = ~F.isnan(value) & (F.abs(value.cast("double")) <= F.lit(FLOAT_MAX))
    return F.when(c.rlike(DECIMAL_PATTERN) & finite, value)


def decode_ride_record(df: DataFrame, payload: str, out: str = "_ride") -> DataFrame:
    """Attach ``out``, the decoded CSV ride record: a struct of the nine ride fields plus ``ok``.

    ``ok`` is true only when every rule holds: exactly nine fields, each
    trimmed of spaces and tabs; integer ids; a kind of exactly START or
    END; a valid start time; an end time that is empty on START and valid
    on END; four finite decimal coordinates. The ride fields are null when
    ``ok`` is false. Fields are parsed in separate projections so that each
    is evaluated once per row.
    """
    fields = F.transform(F.split(F.col(payload), ",", -1), strip_blanks)
    d = df.withColumn("_f", F.when(F.col(payload).isNotNull(), fields))
    f = [F.get(F.col("_f"), i) for i in range(RIDE_FIELD_COUNT)]
    d = d.withColumns({
        "_n": F.coalesce(F.size("_f"), F.lit(0)),
        "_rid": parse_int64(f[0]), "_tid": parse_int64(f[1]),
        "_st": F.when(f[2] == "START", F.lit(True)).when(f[2] == "END", F.lit(False)),
        "_t0": parse_utc_time(f[3]), "_t1": parse_utc_time(f[4]), "_t1raw": f[4],
        "_x0": parse_finite_float(f[5]), "_y0": parse_finite_float(f[6]),
        "_x1": parse_finite_float(f[7]), "_y1": parse_finite_float(f[8]),
    })
    end_ok = F.when(F.col("_st"), F.col("_t1raw") == F.lit("")).otherwise(F.col("_t1").isNotNull())
    ok = (F.col("_n") == RIDE_FIELD_COUNT)
    for c in ["_rid", "_tid", "_st", "_t0", "_x0", "_y0", "_x1", "_y1"]:
        ok = ok & F.col(c).isNotNull()
    d = d.withColumn("_ok", F.coalesce(ok & end_ok, F.lit(False)))
    ok_col = F.col("_ok")
    ride = F.struct(
        ok_col.alias("ok"),
        F.when(ok_col, F.col("_rid")).alias("ride_id"),
        F.when(ok_col, F.col("_tid")).alias("taxi_id"),
        F.when(ok_col, F.col("_st")).alias("is_start"),
        F.when(ok_col, F.col("_t0")).alias("start_time"),
        F.when(ok_col & ~F.col("_st"), F.col("_t1")).alias("end_time"),
        F.when(ok_col, F.col("_x0")).alias("start_lon"),
        F.when(ok_col, F.col("_y0")).alias("start_lat"),
        F.when(ok_col, F.col("_x1")).alias("end_lon"),
        F.when(ok_col, F.col("_y1")).alias("end_lat"),
    )
    temp = ["_f", "_n", "_rid", "_tid", "_st", "_t0", "_t1", "_t1raw", "_x0", "_y0", "_x1", "_y1", "_ok"]
    return d.withColumn(out, ride).drop(*temp)


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_time_text(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_seconds(_c(ts))
    days = F.floor(secs / F.lit(86400))
    tod = secs - days * F.lit(86400)
    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"), F.lit("T"),
        _two_digits(F.floor(tod / 3600)), F.lit(":"), _two_digits(F.floor(F.pmod(tod, F.lit(3600)) / 60)),
        F.lit(":"), _two_digits(F.pmod(tod, F.lit(60))), F.lit("Z"))


def float_text(c) -> Column:
    """Shortest decimal text that reads back as the same float (``-73.99902``, ``-74.0``)."""
    return _c(c).cast("float").cast("string")


def encode_ride_record() -> Column:
    """The CSV ride record of a ride row: nine fields, commas, no spaces."""
    return F.concat_ws(
        ",",
        F.col("ride_id").cast("string"), F.col("taxi_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        utc_time_text("start_time"),
        F.coalesce(utc_time_text("end_time"), F.lit("")),
        float_text("start_lon"), float_text("start_lat"),
        float_text("end_lon"), float_text("end_lat"))


def parse_query_point(df: DataFrame, line: str, out: str = "_pt") -> DataFrame:
    """Attach ``out``, the parsed ``"lon, lat"`` query line: a struct ``(ok, lon, lat)``.

    The line is split at each comma together with the whitespace after it;
    fields after the second are ignored. Both of the first two fields,
    trimmed of spaces and control characters, must be ASCII decimals with a
    finite float value.
    """
    parts = F.split(F.col(line), r",\s*", -1)
    d = df.withColumn("_parts", parts).withColumns({
        "_lon": parse_finite_float(strip_controls(F.get(F.col("_parts"), 0))),
        "_lat": parse_finite_float(strip_controls(F.get(F.col("_parts"), 1))),
    })
    ok = F.coalesce((F.size("_parts") >= 2) & F.col("_lon").isNotNull() & F.col("_lat").isNotNull(),
                    F.lit(False))
    d = d.withColumn("_ok", ok)
    pt = F.struct(F.col("_ok").alias("ok"), F.when(F.col("_ok"), F.col("_lon")).alias("lon"),
                  F.when(F.col("_ok"), F.col("_lat")).alias("lat"))
    return d.withColumn(out, pt).drop("_parts", "_lon", "_lat", "_ok")
