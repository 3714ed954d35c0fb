"""Travel-time regression per destination cell and direction sector.

Features come from cleansed rides. A model is the least-squares line of
travel minutes on trip distance, fitted per ``(cell, sector)``. The online
prediction for a pickup uses only the drop-offs ordered before it in its
group, which is a cumulative regression: it is computed from prefix sums of
sufficient statistics, bucketed in time so a busy cell never lands in one
task. Distances and minutes are counted from a typical trip's, which keeps the
sums of squares accurate and lets sums of different runs be added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.functions import geo
from streamgrid.functions.geo import DEFAULT_GRID, Grid
from streamgrid.operators.ordered import DEFAULT_TIME_BUCKET_SECONDS, time_bucket

SECTOR_DEGREES = 45
MIN_VARIANCE = 1e-9
NO_PREDICTION = -1
FLOOR_EPSILON = 1e-6

GROUP = ["cell", "sector"]
# A typical trip; any constants near the middle of the samples do.
TYPICAL_KM = 5.0
TYPICAL_MINUTES = 15.0
SUMS = ["n", "x", "y", "xx", "xy"]
SAMPLE_SUMS = "cell int, sector int, bucket long, n long, x double, y double, xx double, xy double"


def trip_features(cleansed: DataFrame, grid: Grid = DEFAULT_GRID,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Model key and regression features of cleansed ride events.

    ``km`` and ``direction`` are measured from the drop-off to the pickup;
    ``cell`` is the drop-off cell on START and END rows alike; ``minutes``
    is set on END rows only.
    """
    km = geo.distance_km("end_lon", "end_lat", "start_lon", "start_lat")
    direction = geo.direction_deg("end_lon", "end_lat", "start_lon", "start_lat")
    minutes = F.when(~F.col("is_start"),
                     (F.unix_millis("end_time") - F.unix_millis("start_time")) / F.lit(60000.0))
    return (cleansed
            .withColumn("direction", direction)
            .select("ride_id", "is_start", *keep,
                    geo.cell_id("end_lon", "end_lat", grid).alias("cell"),
                    F.floor(F.col("direction") / SECTOR_DEGREES).cast("int").alias("sector"),
                    "direction", km.alias("km"), minutes.alias("minutes")))


def _valid_model(n: Column, var_x: Column) -> Column:
    return (n >= 2) & (var_x >= MIN_VARIANCE)


def fit_models(features: DataFrame) -> DataFrame:
    """Least-squares line of minutes on km per ``(cell, sector)`` over END samples.

    ``slope`` and ``intercept`` are null with fewer than two samples or a
    population variance of km below 1e-9.
    """
    samples = features.where(~F.col("is_start") & F.col("minutes").isNotNull())
    agg = samples.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("km").alias("_var"),
        F.regr_slope("minutes", "km").alias("_slope"),
        F.regr_intercept("minutes", "km").alias("_intercept"))
    ok = _valid_model(F.col("n"), F.col("_var"))
    return agg.select(*GROUP, "n", F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_intercept")).alias("intercept"))


def predict_minutes(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column, km: Column) -> Column:
    """Prediction from sums over ``n`` samples, counted from the typical trip."""
    nn = F.when(n >= 2, n.cast("double"))
    mx, my = sx / nn, sy / nn
    var_x = sxx / nn - mx * mx
    ok = F.coalesce(var_x >= MIN_VARIANCE, F.lit(False))
    slope = (sxy / nn - mx * my) / F.when(ok, var_x)
    value = TYPICAL_MINUTES + my + slope * (km - TYPICAL_KM - mx)
    pred = F.floor(F.greatest(F.lit(0.0), value) + F.lit(FLOOR_EPSILON)).cast("int")
    return F.when(ok, pred).otherwise(F.lit(NO_PREDICTION))


def _with_terms(features: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Features with their time bucket and what each adds to the sums; only samples add anything."""
    sample = ~F.col("is_start") & F.col("minutes").isNotNull()
    x, y = F.col("km") - TYPICAL_KM, F.col("minutes") - TYPICAL_MINUTES
    terms = {"n": F.lit(1).cast("long"), "x": x, "y": y, "xx": x * x, "xy": x * y}
    return features.withColumns({"bucket": time_bucket(time_col, bucket_seconds),
                                 **{name: F.when(sample, term).otherwise(0) for name, term in terms.items()}})


def sample_sums(features: DataFrame, time_col: str, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """Sums over the END samples of each ``(cell, sector)`` and time bucket (columns of ``SAMPLE_SUMS``)."""
    return add_sums(_with_terms(features, time_col, bucket_seconds).where("n > 0"))


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per group and bucket from several."""
    return sums.groupBy(*GROUP, "bucket").agg(*[F.sum(s).alias(s) for s in SUMS])


def online_predictions(features: DataFrame, time_col: str = "event_time",
                       bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
                       before: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict every START row from the END samples strictly before it in its group.

    Order within a group is ``(time_col, END before START, ride_id)``.
    ``before`` has the sums of samples that precede all rows (see
    :func:`sample_sums`). Returns ``ride_id, <time_col>, predicted_minutes``
    per START row (copies included) plus the group columns and those in ``keep``.
    """
    rows = _with_terms(features, time_col, bucket_seconds)
    per_bucket = add_sums(rows)
    if before is not None:
        per_bucket = per_bucket.unionByName(before.select(*GROUP, "bucket", *SUMS))
    earlier = Window.partitionBy(*GROUP).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*GROUP, "bucket", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in SUMS])
    within = (Window.partitionBy(*GROUP, "bucket")
              .orderBy(time_col, "is_start", "ride_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = [F.col(f"{s}_before") + F.sum(s).over(within) for s in SUMS]
    return (rows.join(carry, [*GROUP, "bucket"])
            .withColumn("predicted_minutes", predict_minutes(*sums, F.col("km")))
            .where(F.col("is_start"))
            .select("ride_id", time_col, *GROUP, "predicted_minutes", *keep))
