"""From raw documents to a training mix: the corpus operators in the order of production.

Each stage reads what its predecessor kept. Its result is written as Parquet
under the shared checkpoint folder and read again, so a lost executor never
repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgrid.llm import queries
from streamgrid.llm.benchmark_leaks import drop_leaked
from streamgrid.llm.exact_copies import drop_exact_copies
from streamgrid.llm.language import keep_known_languages
from streamgrid.llm.near_copies import drop_near_copies
from streamgrid.llm.storage import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_known_languages(docs, queries.language_model(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaked(docs, table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is used."""
    return queries.training_mix(docs)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
