"""The general stream patterns: word counts, running totals and control-list tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.functions.text import space_tokens
from streamgrid.operators.ordered import DEFAULT_SEQ_BUCKET, running_sum, seq_bucket

WORD_WINDOW = "5 seconds"

LISTED_PREFIX = "listed control: "
CONTROLLED_PREFIX = "controlled: "
ACCEPTED_PREFIX = "accepted "


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token: ``line_id, pos`` (1-based) and ``word``."""
    return (lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "word"))
            .select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word"))


def words(lines: DataFrame, time_col: str = "ts") -> DataFrame:
    """One row per token with the line's time: ``<time_col>, word``."""
    return lines.select(time_col, F.explode(space_tokens("line")).alias("word"))


def window_word_counts(tokens: DataFrame, window: str = WORD_WINDOW, time_col: str = "ts") -> DataFrame:
    """Count each word per epoch-aligned tumbling window of ``time_col``."""
    return (tokens.groupBy(F.window(time_col, window).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "cnt"))


def keyed_totals(kv: DataFrame) -> DataFrame:
    """Total of the non-null values per exact key, 64-bit, 0 when all are null."""
    return kv.groupBy("key").agg(
        F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0).cast("bigint")).alias("total"))


def running_totals(kv: DataFrame, bucket_width: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """The key's running total after every record, in ``seq`` order: ``seq, key, total``."""
    return (running_sum(kv, ["key"], "value", ["seq"], seq_bucket("seq", bucket_width))
            .select("seq", "key", "total"))


def control_messages(control: DataFrame) -> DataFrame:
    return control.select("seq", F.concat(F.lit(LISTED_PREFIX), F.col("value")).alias("message"))


def tag_data(data: DataFrame, listed: DataFrame) -> DataFrame:
    """Tag data rows against ``listed(value, listed_at)``: listed strictly before their seq."""
    tagged = data.join(listed, "value", "left")
    controlled = F.col("listed_at").isNotNull() & (F.col("listed_at") < F.col("seq"))
    message = F.when(controlled, F.concat(F.lit(CONTROLLED_PREFIX), F.col("value"))) \
               .otherwise(F.concat(F.lit(ACCEPTED_PREFIX), F.col("value")))
    return tagged.select("seq", message.alias("message"))


def control_tagging(control: DataFrame, data: DataFrame) -> DataFrame:
    """One message per row of either input, ordered by their shared ``seq``.

    A value is listed at position ``s`` when a control row with exactly that
    value has a smaller seq, so only the first listing of each value
    matters: the join side is one row per distinct control value.
    """
    listed = control.groupBy("value").agg(F.min("seq").alias("listed_at"))
    return control_messages(control).unionByName(tag_data(data, listed))
