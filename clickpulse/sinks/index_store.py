"""A search index kept as Parquet files, with overwrite-by-id semantics.

Each write lands in a folder of its own, and of a replayed batch only the last
complete attempt is read, so writes are idempotent.  Reading
keeps, per (index, id), the document of the highest version -- the same result
an index gives when documents are written with stable ids.  Documents without a
version have their batch number as one; an index has either kind, not both.  A null document
deletes its id.  This stands in for
the search service where none is reachable, and it is the durable record of
what a streaming job published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.index_docs import parse_sources
from clickpulse.sinks.files import matching_paths, read_batches, stored_bytes, write_batch_partition

#: Stored bytes whose documents a task compares when the store is read.
TASK_BYTES = 8 << 20
#: Up to this many tasks Spark writes shuffled rows straight to files; for more it gathers them in memory.
MOST_TASKS = 200


class FileIndexStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, documents: DataFrame, batch_id: int) -> None:
        """Store documents (``index_name``, ``doc_id``, ``document`` and perhaps ``version``) as batch ``batch_id``."""
        version = F.col("version") if "version" in documents.columns else F.lit(batch_id)
        rows = documents.select("index_name", "doc_id", "document", version.cast("long").alias("version"))
        write_batch_partition(rows, self.root, batch_id, ("index_name",))

    def delete(self, ids: DataFrame, batch_id: int) -> None:
        """Delete documents by (``index_name``, ``doc_id``) as batch ``batch_id``."""
        self.write(ids.select("index_name", "doc_id", F.lit(None).cast("string").alias("document")), batch_id)

    def read(self, spark: SparkSession, index_name: str | None = None) -> DataFrame:
        """Current documents: the highest version of each id."""
        return self.read_versions(spark, index_name).drop("version")

    def read_versions(self, spark: SparkSession, index_name: str | None = None) -> DataFrame:
        """Current documents, each with its ``version``."""
        stored = read_batches(spark, self.root, "doc_id string, document string, version long, index_name string, batch long")
        if index_name is not None:
            stored = stored.filter(F.col("index_name") == index_name)
        # More documents take more tasks, not larger ones, until those that read them would need the memory.
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = stored_bytes(spark, matching_paths(spark, f"{self.root}/batch=*")) // TASK_BYTES
        many = [min(tasks, MOST_TASKS)] if tasks and not tasks <= usual <= MOST_TASKS else []
        latest = stored.repartition(*many, "index_name", "doc_id").groupBy("index_name", "doc_id").agg(
            F.max(F.struct("version", "batch", "document")).alias("last")
        )
        return latest.filter(F.col("last.document").isNotNull()).select(
            "index_name", "doc_id", F.col("last.document").alias("document"), F.col("last.version").alias("version")
        )

    def snapshot(self, spark: SparkSession, target_root: str) -> "FileIndexStore":
        """Copy the current documents into a new store as a single batch.

        Reads of a long-running store group over every batch ever written; a
        snapshot starts a compact store with the same content.  Nothing is
        deleted from this store.
        """
        target = FileIndexStore(target_root)
        target.write(self.read(spark), batch_id=0)
        return target

    def feed_rows(self, spark: SparkSession, index_name: str) -> DataFrame:
        """A purchase or view index read back as (item_id, cnt, window_start_ms, window_end_ms)."""
        docs = parse_sources(self.read(spark, index_name).withColumnRenamed("document", "source"))
        return docs.select("item_id", "cnt", "window_start_ms", "window_end_ms")

    def window_counts(self, spark: SparkSession, index_name: str) -> DataFrame:
        """The full index read back as item window counts."""
        docs = parse_sources(self.read(spark, index_name).withColumnRenamed("document", "source"))
        return docs.select(
            F.col("item_id"),
            F.col("bay_cnt").alias("buy_cnt"),
            F.col("show_cnt").alias("view_cnt"),
            F.col("window_start_ms"),
            F.col("window_end_ms"),
        )
