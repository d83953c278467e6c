"""Jobs over the documents stored in the search indices (``index_documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.operators import index_docs
from clickpulse.operators.documents import publish_counts
from clickpulse.plans.backfill import COUNT_COLUMNS, log_item_counts
from clickpulse.session import materialize, new_run_dir
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sources.tables import read_index_documents


def duplicate_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows stored more than once under different ids, with the ids."""
    dups = index_docs.duplicate_documents(read_index_documents(spark, tables_dir))
    return dups.select(*index_docs.LOGICAL_KEY, "n_docs", "doc_ids")


def compact_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indices with one document per window: the latest written.

    The stored documents are loaded into a file index store, the superseded
    copies are deleted from it, and what remains is returned with its
    original write time.
    """
    docs = read_index_documents(spark, tables_dir)
    store = FileIndexStore(new_run_dir(spark, "compact_index_documents") + "/indices")
    store.write(docs.select("index_name", "doc_id", F.col("source").alias("document")), 0)
    index_docs.delete_superseded(docs, store, 1)
    kept = store.read(spark).select("index_name", "doc_id")
    return docs.join(kept, ["index_name", "doc_id"], "left_semi").select(
        "index_name", "doc_id", "indexed_at", "source"
    )


def reconcile_index_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted full-index documents against counts recomputed from the backfill files."""
    compacted = index_docs.compact_documents(read_index_documents(spark, tables_dir))
    full = index_docs.parse_sources(compacted.filter(F.col("index_name") == settings.INDEX_FULL))
    return index_docs.reconcile(full, log_item_counts(spark, tables_dir).select(*COUNT_COLUMNS))


def sql_item_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The t_ItemBay table over the purchase index, queried with SQL."""
    index_docs.register_item_tables(spark, read_index_documents(spark, tables_dir))
    return spark.sql(f"SELECT itemId, cnt FROM {settings.SQL_TABLE_PURCHASES}")


def sql_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The t_ItemShow table over the view index, queried with SQL."""
    index_docs.register_item_tables(spark, read_index_documents(spark, tables_dir))
    return spark.sql(f"SELECT itemId, cnt FROM {settings.SQL_TABLE_VIEWS}")


def sql_item_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, stored purchases and views summed over both index tables."""
    index_docs.register_item_tables(spark, read_index_documents(spark, tables_dir))
    return spark.sql(index_docs.ITEM_ACTIVITY_TOTALS_SQL)


def merge_full_documents(store: FileIndexStore, counts: DataFrame, batch_id: int) -> DataFrame:
    """Write recomputed counts into the full index of ``store`` and return the index.

    Ids are stable, so a new document replaces the stored one of the same id,
    other documents stay, and a rerun leaves the index as it was.  ``is_new``
    marks the documents that batch ``batch_id`` wrote.
    """
    publish_counts(counts, store, batch_id, indices=(settings.INDEX_FULL,))
    merged = store.read_versions(counts.sparkSession, settings.INDEX_FULL)
    return merged.select("doc_id", F.col("document").alias("source"), (F.col("version") == batch_id).alias("is_new"))


def index_upsert_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored full index, loaded into a file index store, after merging in the recomputed counts."""
    stored = read_index_documents(spark, tables_dir).filter(F.col("index_name") == settings.INDEX_FULL)
    store = FileIndexStore(new_run_dir(spark, "index_upsert_full") + "/indices")
    store.write(stored.select("index_name", "doc_id", F.col("source").alias("document")), 0)
    return merge_full_documents(store, log_item_counts(spark, tables_dir), 1)


def index_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full index rolled up to one document per item and day, written to the daily index."""
    rollup = materialize(index_docs.daily_rollup(read_index_documents(spark, tables_dir)))
    store = FileIndexStore(new_run_dir(spark, "index_daily_rollup") + "/indices")
    store.write(index_docs.daily_documents(rollup), 0)
    return rollup
