"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored


def _flipped(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("label").alias("node"), F.col("node").alias("label"))


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a, b``) but the smallest of each component.

    ``label`` is that smallest node. Each round first hooks every node's larger
    neighbours, then its smaller ones, to the smallest node it can see, until
    only stars are left. Neighbours are never gathered in one place, and every
    round starts from a written table.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    edges = stored(edges.where("node != label").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionByName(_flipped(edges))
        smallest = both.groupBy("node").agg(F.min("label").alias("root"))
        larger = (both.join(smallest, "node").where("label > node")
                  .select(F.col("label").alias("node"), F.least("node", "root").alias("label")).distinct())
        smallest = larger.groupBy("node").agg(F.min("label").alias("root"))
        smaller = larger.join(smallest, "node").where("label != root").select(
            F.col("label").alias("node"), F.col("root").alias("label"))
        edges = stored(smaller.unionByName(smallest.withColumnRenamed("root", "label")).distinct(), "links")
