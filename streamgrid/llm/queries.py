"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgrid.llm import licences
from streamgrid.llm.benchmark_leaks import benchmark_leaks
from streamgrid.llm.exact_copies import exact_copies
from streamgrid.llm.language import LanguageModel, identify, train
from streamgrid.llm.lexical_search import best_documents
from streamgrid.llm.mixing import mix_sources
from streamgrid.llm.near_copies import near_copies
from streamgrid.llm.page_text import page_texts
from streamgrid.llm.personal_data import KINDS, personal_data
from streamgrid.llm.repeated_lines import drop_repeated_lines
from streamgrid.llm.repeated_passages import drop_repeated_passages
from streamgrid.llm.storage import table

# Kind of publication of each source, and the weights of the training mix at each level.
SOURCE_DOMAINS = {"reference": ["src10", "src11", "src12", "src13", "src14"],
                  "books": ["src15", "src16", "src17", "src18", "src19"]}
MIX_WEIGHTS = {"domain": {"web": 0.5, "reference": 0.3, "books": 0.2},
               "lang": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}}


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies(table(spark, data_dir, "documents")).drop("print")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of every document once repeated 20-word passages are removed."""
    return (drop_repeated_passages(table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it stays."""
    return near_copies(table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Documents that no language model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_model(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the model's certainty and whether it is a known language at all."""
    docs = table(spark, data_dir, "documents")
    return identify(docs.withColumn("held_out", held_out()), language_model(docs)).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def training_mix(docs: DataFrame) -> DataFrame:
    """``docs`` that enter the training mix, and how often."""
    domain = F.lit("web")
    for name, sources in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return mix_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIX_WEIGHTS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix with their place in the tree of sources."""
    return training_mix(table(spark, data_dir, "documents")).select("doc_id", "domain", "lang", "source", "copies")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occurred before, exactly or but for a few words."""
    return (drop_repeated_lines(table(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed", "text"))


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_texts(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = table(spark, data_dir, "documents")
    return licences.licence_notices(docs, licences.train(docs))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item in the rare terms they share."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with the number of strict matches of each kind and their digest."""
    strict = F.filter("spans", lambda s: s.strict)
    kinds = F.transform(strict, lambda s: s.kind)
    counts = [(F.size(strict) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
