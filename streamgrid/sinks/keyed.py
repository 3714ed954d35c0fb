"""A keyed table updated in place by micro-batches (upserts), on plain Parquet files.

Each upsert writes only the changed rows, tagged with a monotonically
increasing version (a stream's batch id), to the version's own folder; a
rewrite of the same version replaces that folder, so a retried micro-batch
never adds duplicates. Every so many versions the current rows are written as a
snapshot. Reading takes, per key, the row of the highest version in the last
snapshot and the versions since, so its cost doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgrid.streaming.runner import folder_names, path_exists

VERSION = "_version"
SNAPSHOT_EVERY = 50


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: str, every: int = SNAPSHOT_EVERY):
        """``schema`` lists the columns as in ``"key string, total long"``; a table without rows has them too.

        A new snapshot is taken when a version passes a multiple of ``every``.
        """
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.every = every

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace the rows of ``changes`` by key, as ``version``.

        Versions don't decrease, but for a repeat of the last one.
        """
        spark, period = changes.sparkSession, version // self.every
        earlier = [p for p in self._periods(spark) if p < period]
        snapshot = f"{self.path}/snapshot-{period}"
        if earlier and not path_exists(spark, f"{snapshot}/_SUCCESS"):
            self._latest(self._rows(spark, max(earlier))).write.mode("overwrite").parquet(snapshot)
        (changes.withColumn(VERSION, F.lit(int(version)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION).parquet(f"{self.path}/changes-{period}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current content: one row per key, the latest version's."""
        periods = self._periods(spark)
        if not periods:
            return spark.createDataFrame([], self.schema)
        return self._latest(self._rows(spark, max(periods))).drop(VERSION)

    def _periods(self, spark: SparkSession) -> list[int]:
        return [int(name.removeprefix("changes-")) for name in folder_names(spark, self.path) if name.startswith("changes-")]

    def _rows(self, spark: SparkSession, period: int) -> DataFrame:
        """The snapshot with which ``period`` began and the versions written in it."""
        reader = spark.read.schema(f"{self.schema}, {VERSION} long")
        rows, snapshot = reader.parquet(f"{self.path}/changes-{period}"), f"{self.path}/snapshot-{period}"
        return rows.unionByName(reader.parquet(snapshot)) if path_exists(spark, f"{snapshot}/_SUCCESS") else rows

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col(VERSION)).alias("_row")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*").select(*rows.columns)
