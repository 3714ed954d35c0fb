"""Search documents for popular places and their bulk-index actions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgrid.functions.codec import float_text

INDEX_NAME = "nyc-places"
MAPPING_TYPE = "popular-locations"


def index_action(index: str = INDEX_NAME, mapping_type: str | None = MAPPING_TYPE,
                 doc_id: Column | None = None) -> Column:
    """The bulk ``index`` action line; with ``doc_id`` the action carries ``_id``."""
    meta = {"_index": index}
    if mapping_type:
        meta["_type"] = mapping_type
    if doc_id is None:
        return F.lit(json.dumps({"index": meta}, separators=(",", ":")))
    fields = [F.lit(v).alias(k) for k, v in meta.items()] + [doc_id.alias("_id")]
    return F.to_json(F.struct(F.struct(*fields).alias("index")))


def location_text(lon="lon", lat="lat") -> Column:
    """``"lat,lon"``, latitude first, each as the shortest text of its float."""
    return F.concat_ws(",", float_text(lat), float_text(lon))


def document(lon="lon", lat="lat") -> Column:
    """JSON search document: time, location, isStart and cnt, all strings."""
    return F.to_json(F.struct(
        F.col("window_end_ms").cast("string").alias("time"),
        location_text(lon, lat).alias("location"),
        F.when(F.col("is_start"), F.lit("true")).otherwise(F.lit("false")).alias("isStart"),
        F.col("cnt").cast("string").alias("cnt"),
    ))


def document_id(lon="lon", lat="lat") -> Column:
    """Stable id from location, window end and kind; distinct triples give distinct ids."""
    return F.concat_ws("_", location_text(lon, lat), F.col("window_end_ms").cast("string"),
                       F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("end")))


def popular_documents(popular: DataFrame) -> DataFrame:
    """One document per popular window, beside its key columns."""
    return popular.select("lon", "lat", "window_end_ms", "is_start", document().alias("doc"))


def bulk_rows(popular: DataFrame, index: str = INDEX_NAME,
              mapping_type: str | None = MAPPING_TYPE, with_id: bool = False) -> DataFrame:
    """``(action, doc)`` pairs of a bulk request, one pair per popular window."""
    action = index_action(index, mapping_type, document_id() if with_id else None)
    return popular.select(action.alias("action"), document().alias("doc"))


def bulk_lines(bulk: DataFrame) -> DataFrame:
    """Newline-delimited bulk body: the action line directly followed by its document line."""
    return bulk.select(F.concat_ws("\n", "action", "doc").alias("value"))
