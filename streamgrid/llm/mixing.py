"""A training mix that meets target weights at every level of a tree of sources.

The token budget is divided from the root down, at each node by the children's
weights. A child that can't use its share, even with its texts repeated as
often as allowed, passes the shortage on to its siblings; only when all of
them are full does it reach the next level up. Each leaf then takes whole
epochs of its texts and, for the rest of its budget, a prefix of one more
epoch in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored


def _name(level: str) -> Column:
    return F.coalesce(F.col(level).cast("string"), F.lit("unknown"))


def _weight(level: str, weights: Mapping[str, float], parent: Sequence[str]) -> Column:
    """Weight of a node: as listed, or such that values that aren't listed keep their share of the parent's tokens."""
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for name, weight in weights.items() for x in (name, float(weight))))[F.col(level)]
    siblings = Window.partitionBy(*parent)
    per_token = F.sum(listed).over(siblings) / F.sum(F.when(listed > 0, F.col("capacity"))).over(siblings)
    return F.coalesce(listed, F.col("capacity") * per_token, F.col("capacity"))


def _divide(nodes: DataFrame, parent: Sequence[str], level: str) -> DataFrame:
    """Divide each parent's ``budget`` among its ``nodes`` (``capacity, weight``): water-filling by weight."""
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), level)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (nodes.withColumn("rate", rate)
            .withColumn("level_rate", F.first(F.when(F.col("capacity") > F.col("weight") * F.col("rate"), F.col("rate")),
                                              ignorenulls=True).over(everyone))
            .withColumn("budget", F.least("capacity", F.coalesce(F.col("weight") * F.col("level_rate"), "capacity")))
            .drop("rate", "level_rate", "weight"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total_tokens: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with ``budget``, the tokens that each may contribute."""
    for level in levels:  # a node of weight 0 can't use its siblings' or its parent's share either
        out = [name for name, weight in weights.get(level, {}).items() if weight <= 0]
        leaves = leaves.where(~F.col(level).isin(out)) if out else leaves
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    budgets = leaves.select(F.lit(0).alias("root"), F.lit(float(total_tokens)).alias("budget")).distinct()
    path = ["root"]
    for level in levels:
        nodes = (leaves.withColumn("root", F.lit(0)).groupBy(*path, level).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("weight", _weight(level, weights.get(level, {}), path)).where("weight > 0"))
        budgets = _divide(nodes.join(budgets, path), path, level).drop("capacity")
        path.append(level)
    return leaves.drop("capacity").join(budgets.drop("root"), list(levels))


def _tokens(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                total_tokens: int | None = None, max_epochs: int = 4, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that enter the mix, with ``copies``, the number of times each does.

    ``levels`` are columns from the root of the tree to its leaves, and
    ``weights`` gives the weight of their values; siblings share in proportion,
    values that aren't listed keep their share of the parent's tokens, or share
    equally at a level without weights, and one of weight 0 stays out.
    ``total_tokens`` is the size of the mix, by default that of the corpus;
    words count as tokens. Null level values are one value, ``unknown``. A text
    without words never enters. The last text of a leaf is the last that still
    fits its budget. Repeated rows share one fate; a column ``copies`` of
    ``docs`` is replaced, and an empty table gives an empty result.
    """
    names = [f"__{level}" for level in levels]
    named = docs.withColumns({name: _name(level) for name, level in zip(names, levels, strict=True)})
    sized = stored(named.select(*names, F.col(doc_id).alias("id"), _tokens(text).alias("tokens")).where("tokens > 0"),
                   "document-tokens")
    leaves = stored(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaf-tokens")
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, {f"__{k}": v for k, v in weights.items()}, total_tokens, max_epochs)
    plan = stored(budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens")))
                  .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                  .select(*names, "epochs", "rest"), "leaf-plan")

    def place(identifier: str, epochs: str = "epochs") -> Column:
        """Place of a text in the epoch that its leaf takes only a part of."""
        return F.xxhash64(F.lit(seed), F.col(epochs), F.col(identifier))

    placed = sized.join(plan, names).where("rest > 0").withColumn("place", place("id"))
    # Whole slices first, by their sums; then the texts of the slice in which the budget ends.
    part = F.shiftright("place", 52)
    slices = placed.groupBy(*names, part.alias("slice")).agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .where("before <= rest AND before + tokens > rest").select(*names, "slice", "before"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    first_out = (placed.withColumn("slice", part).join(ends, [*names, "slice"])
                 .withColumn("so_far", F.col("before") + so_far).where("so_far > rest")
                 .groupBy(*names).agg(F.min("place").alias("end")))
    plan = stored(plan.join(first_out, names, "left")
                  .select(*names, F.col("epochs").alias("__epochs"), F.col("end").alias("__end")), "leaf-ends")

    in_part = F.coalesce(place(doc_id, "__epochs") < F.col("__end"), F.lit(False))
    return (named.drop("copies").join(plan, names).withColumn("copies", (F.col("__epochs") + in_part.cast("int")).cast("int"))
            .where((F.col("copies") > 0) & (_tokens(text) > 0))
            .select(*(c for c in docs.columns if c != "copies"), "copies"))
