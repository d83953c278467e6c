"""Window counts as search documents for the three feeds.

One row of counts yields up to three documents -- ``idx_full`` always,
``idx_bay`` with purchases, ``idx_show`` with views -- produced in a single
pass with ``explode`` rather than three scans of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions import documents as D



def feed_documents(
    counts: DataFrame,
    indices: tuple[str, ...] = settings.COUNT_INDICES,
    full_index: str = settings.INDEX_FULL,
    buy_index: str = settings.INDEX_BUY,
    view_index: str = settings.INDEX_VIEW,
    versioned: bool = False,
) -> DataFrame:
    """Documents of the chosen feeds, each with its stable id; ``versioned`` adds the number of events it counts as ``version``."""
    candidates = []
    if full_index in indices:
        events = (F.col("buy_cnt") + F.col("view_cnt")).alias("version")
        candidates.append(F.struct(F.lit(full_index).alias("index_name"), D.full_document().alias("document"), events))
    if buy_index in indices:
        candidates.append(
            F.when(
                F.col("buy_cnt") > 0,
                F.struct(F.lit(buy_index).alias("index_name"), D.count_document(cnt="buy_cnt").alias("document"), F.col("buy_cnt").alias("version")),
            )
        )
    if view_index in indices:
        candidates.append(
            F.when(
                F.col("view_cnt") > 0,
                F.struct(F.lit(view_index).alias("index_name"), D.count_document(cnt="view_cnt").alias("document"), F.col("view_cnt").alias("version")),
            )
        )
    exploded = counts.select(
        "item_id", "window_start_ms", "window_end_ms", F.explode(F.array(*candidates)).alias("d")
    ).filter(F.col("d").isNotNull())
    return exploded.select(
        F.col("d.index_name").alias("index_name"),
        D.window_doc_id().alias("doc_id"),
        "item_id",
        "window_start_ms",
        "window_end_ms",
        F.col("d.document").alias("document"),
        *([F.col("d.version").alias("version")] if versioned else []),
    )


def bulk_actions(documents: DataFrame) -> DataFrame:
    """Bulk-API action and source lines for documents with ids.

    A null document becomes a ``delete`` action with no source line. Documents
    with a ``version`` replace only those of the same or a lower one.
    """
    version = F.col("version") if "version" in documents.columns else None
    index_action = D.bulk_index_action(F.col("index_name"), F.col("doc_id"), version)
    delete_action = D.bulk_delete_action(F.col("index_name"), F.col("doc_id"))
    return documents.select(
        "index_name",
        "doc_id",
        F.when(F.col("document").isNull(), delete_action).otherwise(index_action).alias("action"),
        "document",
    )


def keyed_documents(pairs: DataFrame) -> DataFrame:
    """``{"<item_id>": cnt}`` documents from (item_id, cnt) pairs."""
    return pairs.select(D.keyed_document().alias("document"))


def publish_counts(
    counts: DataFrame, writer, batch_id: int = 0, indices: tuple[str, ...] = settings.COUNT_INDICES, versioned: bool = False
) -> None:
    """Write the feeds of item window counts under stable ids.

    ``writer`` is a bulk writer or a file index store.  Because ids are
    ``item:start_ms:end_ms``, publishing corrected counts (for example the
    windows late records touched) overwrites the earlier documents.  With
    ``versioned``, a document never overwrites one that counts more events.
    """
    columns = ["index_name", "doc_id", "document", *(["version"] if versioned else [])]
    docs = feed_documents(counts, indices=indices, versioned=versioned).select(*columns)
    writer.write(docs, batch_id)
