"""Exact duplicate documents, with very frequent texts decided before any shuffle.

A Misra-Gries summary over the text digests names every digest that may hold
more than a given share of the rows. Those few are counted exactly and their
winners are broadcast, so the rows of a huge group of copies are decided in
the tasks that read them. All other digests go through one ordinary shuffle,
in which no group is larger than that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import rows_named, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a text whose white-space runs count as one space; null is empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(column, F.lit("")), WHITE_SPACE, " "), 256)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", heavy_share: float = 0.001) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, print``.

    Of equal texts the row with the smallest id stays. A null text equals an
    empty one, a null id sorts last, and of repeated rows with one id exactly
    one is kept. Other columns of ``docs`` are ignored; an empty table gives
    an empty result. ``print`` is ``xxhash64`` of the text as given. ``heavy_share`` bounds the broadcast: at most
    ``1 / heavy_share`` digests can be that frequent.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"),
                              F.xxhash64(F.col(text)).alias("print"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    size = F.count(F.lit(1))

    frequent = (rows.stat.freqItems(["text_sha256"], heavy_share)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")).distinct())
    winners = stored(rows.join(F.broadcast(frequent), "text_sha256")
                     .groupBy("text_sha256").agg(first.alias("first"), size.alias("group_size")), "frequent-texts")

    heavy = rows.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    light = (rows.join(F.broadcast(winners), "text_sha256", "left_anti")
             .withColumns({"first": first.over(same_text), "group_size": size.over(same_text)}))
    return heavy.unionByName(light).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "print")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its exact copies, columns unchanged (see ``exact_copies`` for the rules)."""
    return rows_named(docs, exact_copies(docs, doc_id, text).where("kept"), doc_id, text)
