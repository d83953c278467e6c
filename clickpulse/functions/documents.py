"""Search documents, bulk actions and document ids, as column expressions.

Documents hold every value as a string of decimal digits, with the field
names the indices were created with: ``itemId``, ``cnt``, ``bayCnt``,
``showCnt``, ``@timestamp`` (window start, epoch ms) and ``to`` (window end).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def count_document(item="item_id", cnt="cnt", start="window_start_ms", end="window_end_ms") -> Column:
    """``{"itemId", "cnt", "@timestamp", "to"}`` for the purchase and view feeds."""
    return F.to_json(
        F.struct(
            _text(item).alias("itemId"),
            _text(cnt).alias("cnt"),
            _text(start).alias("@timestamp"),
            _text(end).alias("to"),
        )
    )


def full_document(
    item="item_id", buys="buy_cnt", views="view_cnt", start="window_start_ms", end="window_end_ms"
) -> Column:
    """``{"itemId", "bayCnt", "showCnt", "@timestamp", "to"}`` for the full feed."""
    return F.to_json(
        F.struct(
            _text(item).alias("itemId"),
            _text(buys).alias("bayCnt"),
            _text(views).alias("showCnt"),
            _text(start).alias("@timestamp"),
            _text(end).alias("to"),
        )
    )


def keyed_document(item="item_id", cnt="cnt") -> Column:
    """One-entry object from the item id (decimal text) to the count, a JSON number."""
    return F.to_json(F.create_map(_text(item), F.col(cnt) if isinstance(cnt, str) else cnt))


def window_doc_id(item="item_id", start="window_start_ms", end="window_end_ms") -> Column:
    """Stable id ``item:start_ms:end_ms`` so a rewrite replaces the document."""
    return F.concat_ws(":", _text(item), _text(start), _text(end))


def bulk_index_action(index_name: str | Column, doc_id: str | Column, version: Column | None = None) -> Column:
    """The bulk-API action line ``{"index": {"_index": ..., "_id": ...}}``.

    With a ``version``, the service keeps a stored document of a higher one.
    """
    index_col = F.lit(index_name) if isinstance(index_name, str) else index_name
    id_col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    fields = [index_col.alias("_index"), id_col.alias("_id")]
    if version is not None:
        fields += [version.alias("version"), F.lit("external_gte").alias("version_type")]
    return F.to_json(F.struct(F.struct(*fields).alias("index")))


def bulk_delete_action(index_name: str | Column, doc_id: str | Column) -> Column:
    """The bulk-API action line ``{"delete": {"_index": ..., "_id": ...}}``."""
    index_col = F.lit(index_name) if isinstance(index_name, str) else index_name
    id_col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.to_json(F.struct(F.struct(index_col.alias("_index"), id_col.alias("_id")).alias("delete")))
