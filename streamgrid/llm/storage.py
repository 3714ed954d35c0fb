"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgrid.session import new_run_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the written table.

    Later steps read the files instead of computing the rows again, and a
    lost executor costs no more than its running tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make the package importable in the executors' Python workers."""
    ship_package(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rows_named(docs: DataFrame, names: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows of ``docs`` whose id and text are named in ``names`` (columns ``doc_id, print``), each named row once.

    ``print`` is ``xxhash64`` of the text; ``docs`` keeps its columns.
    """
    # One key for both the join and the window, so that the texts are shuffled once.
    key = F.concat_ws(":", "print", F.col("doc_id").cast("string"))
    row_key = F.concat_ws(":", F.xxhash64(F.col(text)), F.col(doc_id).cast("string"))
    return (docs.withColumn("__key", row_key).join(names.select(key.alias("__key")), "__key", "left_semi")
            .withColumn("__copy", F.row_number().over(Window.partitionBy("__key").orderBy("__key")))
            .where("__copy = 1").select(*docs.columns))
