"""Training conversations from trees of replies.

Paths from a tree's root to its leaves are found by iterated self-joins that
double the distance they cover each time, so a thread of a thousand replies
takes ten joins. Branches are ranked by the mean score of their messages, and
each chosen path becomes one text with the turns marked by control strings and
the assistant's words listed as the part to learn from.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """No control string can stand in the result: each ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    """A line break ends the role, so one inside it is written as ``<|n``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree, leaf, node, position`` for every message on a chosen path; positions count from 1 at the root.

    ``messages`` has ``tree, node, parent, score``. A message whose parent is
    null or missing is a root; replies in a circle have no root and are left
    out; of rows with one ``tree`` and ``node`` one is used. With ``branches``
    only that many paths of each tree stay, those with the highest mean score
    (null scores count as 0, ties go to the smaller leaf).
    """
    nodes = (messages.groupBy("tree", "node")
             .agg(F.min(F.struct("parent", "score")).alias("row")).select("tree", "node", "row.*"))
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    hops = stored(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).alias("depth")), "replies")
    steps, most = [hops], math.ceil(math.log2(max(2, hops.count()))) + 1
    while len(steps) <= most and not hops.where("up IS NOT NULL").isEmpty():
        above = hops.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("depth").alias("deeper"))
        hops = stored(hops.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth")), "replies")
        steps.append(hops)
    leaves = hops.where("up IS NULL").join(parents, ["tree", "node"], "left_anti")
    if branches is not None:
        order = Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), "node")
        leaves = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    paths = stored(leaves.select("tree", F.col("node").alias("leaf"), "node", F.col("depth").alias("position")), "paths")
    for k, step in enumerate(steps[:-1]):  # each step adds the messages 2**k above those found so far
        higher = (paths.join(step.select("tree", "node", "up").where("up IS NOT NULL"), ["tree", "node"])
                  .select("tree", "leaf", F.col("up").alias("node"), (F.col("position") - 2**k).alias("position")))
        paths = stored(paths.unionByName(higher), "paths")
    return paths


def format_paths(paths: DataFrame, messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``tree, leaf, formatted, mask``: one text for each path.

    ``messages`` has ``tree, node, role, text``; nulls count as empty. ``mask``
    lists start and length, in characters, of the texts of role ``learn_from``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    turns = (paths.join(messages.select("tree", "node", head.alias("head"), escape(text).alias("body"),
                                        (role == learn_from).alias("learn")), ["tree", "node"])
             .withColumn("turn", F.concat("head", "body", F.lit(END))))
    so_far = Window.partitionBy("tree", "leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = turns.withColumn("start", F.sum(F.char_length("turn").cast("long")).over(so_far)
                            - F.char_length("body") - len(END))
    whole = ends.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct(
        "position", "turn", "learn", "start", F.char_length("body").alias("size")))).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["size"]))
    return whole.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), mask.alias("mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learned``, the unescaped texts under the mask in a row."""
    pieces = F.filter(F.split("formatted", START.replace("|", r"\|")), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        line = F.locate("\n", piece)
        body = F.substr(piece, line + 1, F.char_length(piece) - line - len(END))
        return F.struct(_unescape_role(F.substr(piece, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text"))

    learned = F.transform("mask", lambda m: unescape(F.substr("formatted", (m["start"] + 1).cast("int"), m["size"])))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "learned": F.array_join(learned, "")})


def conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """Conversations given as numbered turns, as formatted texts that ``read_back`` can take apart.

    Returns ``tree`` (the conversation), ``leaf``, ``formatted`` and ``mask``.
    Every row is a turn and answers the row before it, in the order of
    ``turn``, role and text (nulls first), so repeated rows are repeated turns.
    Turns without a conversation form one together.
    """
    # Joins match a struct that holds a null, but not a null.
    rows = messages.select(F.struct(F.col(conversation).alias("id")).alias("tree"), F.col(turn).alias("turn"),
                           F.col(role).alias("role"), F.col(text).alias("text"))
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = stored(rows.withColumn("node", F.row_number().over(order)), "turns")
    replies = rows.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return format_paths(reply_paths(replies), rows).withColumn("tree", F.col("tree.id"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and the text to learn from, as sizes and digests."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
