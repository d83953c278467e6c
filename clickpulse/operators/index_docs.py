"""Working with documents stored in the search indices.

Stored sources are JSON objects whose numbers may be strings of digits or JSON
numbers (older writers differ).  They are parsed once per row with
``from_json`` into string fields -- a number token keeps its text -- and then
cast, so both spellings give the same integer.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpulse import settings
from clickpulse.functions.windows import ms_to_date

SOURCE_FIELDS = StructType(
    [StructField(name, StringType()) for name in ("itemId", "cnt", "bayCnt", "showCnt", "@timestamp", "to")]
)
_DIGITS = r"^-?[0-9]+\z"
LOGICAL_KEY = ["index_name", "item_id", "window_start_ms", "window_end_ms"]


def _integer(text: F.Column, type_name: str) -> F.Column:
    return F.when(F.regexp_like(text, F.lit(_DIGITS)), text.try_cast(type_name))


def parse_sources(docs: DataFrame, source_col: str = "source", int_type: str = "bigint") -> DataFrame:
    """Add item_id, window bounds and counts read from each document's JSON."""
    parsed = docs.withColumn("_src", F.from_json(F.col(source_col), SOURCE_FIELDS))
    return parsed.select(
        *docs.columns,
        _integer(F.col("_src.itemId"), "int").alias("item_id"),
        _integer(F.col("_src.`@timestamp`"), "bigint").alias("window_start_ms"),
        _integer(F.col("_src.to"), "bigint").alias("window_end_ms"),
        _integer(F.col("_src.cnt"), int_type).alias("cnt"),
        _integer(F.col("_src.bayCnt"), int_type).alias("bay_cnt"),
        _integer(F.col("_src.showCnt"), int_type).alias("show_cnt"),
    )


def window_documents(docs: DataFrame, indices=settings.COUNT_INDICES) -> DataFrame:
    """Documents of the window-count indices, parsed."""
    return parse_sources(docs.filter(F.col("index_name").isin(*indices)))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Logical windows stored more than once, with all their ids (sorted).

    One aggregate gathers ids and counts; the many windows stored once are
    dropped after it.  A document without a readable item or window is a copy
    of nothing.
    """
    parsed = window_documents(docs).select(*LOGICAL_KEY, "doc_id").dropna(subset=LOGICAL_KEY)
    found = parsed.groupBy(*LOGICAL_KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return found.filter(F.col("n_docs") >= 2)


def compact_documents(docs: DataFrame) -> DataFrame:
    """Keep, per logical window of each count index, the most recently written document.

    Ties on ``indexed_at`` go to the greatest ``doc_id``.  The winner is
    chosen with a ``max`` over (indexed_at, doc_id, source), which Spark
    pre-aggregates in each task.  Documents of other indices and those without a
    readable item or window are all kept.
    """
    parsed = window_documents(docs)
    complete = functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in LOGICAL_KEY])
    unreadable = parsed.filter(~complete)
    latest = parsed.filter(complete).groupBy(*LOGICAL_KEY).agg(
        F.max(F.struct("indexed_at", "doc_id", "source")).alias("w")
    )
    kept = latest.select("index_name", "w.doc_id", "w.indexed_at", "w.source")
    others = docs.filter(~F.col("index_name").isin(*settings.COUNT_INDICES) | F.col("index_name").isNull())
    columns = ["index_name", "doc_id", "indexed_at", "source"]
    return kept.unionByName(others.select(*columns)).unionByName(unreadable.select(*columns))


def documents_to_delete(docs: DataFrame) -> DataFrame:
    """Ids that compaction drops: stored documents that are not the kept copy."""
    kept = compact_documents(docs).select("index_name", "doc_id")
    return docs.join(kept, ["index_name", "doc_id"], "left_anti").select("index_name", "doc_id")


def delete_superseded(docs: DataFrame, writer, batch_id: int = 0) -> None:
    """Remove from the indices every window document that compaction drops."""
    writer.delete(documents_to_delete(docs), batch_id)


def item_count_table(docs: DataFrame, index_name: str) -> DataFrame:
    """The SQL table over a purchase or view index: itemId and cnt as INT, one row per document."""
    parsed = parse_sources(docs.filter(F.col("index_name") == index_name), int_type="int")
    return parsed.select(F.col("item_id").alias("itemId"), F.col("cnt").alias("cnt"))


def register_item_tables(spark: SparkSession, docs: DataFrame) -> None:
    """Register ``t_ItemBay`` and ``t_ItemShow`` as queryable views."""
    item_count_table(docs, settings.INDEX_BUY).createOrReplaceTempView(settings.SQL_TABLE_PURCHASES)
    item_count_table(docs, settings.INDEX_VIEW).createOrReplaceTempView(settings.SQL_TABLE_VIEWS)


# Per item, total purchases and views stored in the two index tables.
ITEM_ACTIVITY_TOTALS_SQL = f"""
SELECT itemId,
       COALESCE(SUM(bay), 0) AS bay_total,
       COALESCE(SUM(show), 0) AS show_total
FROM (
  SELECT itemId, CAST(cnt AS BIGINT) AS bay, CAST(NULL AS BIGINT) AS show
  FROM {settings.SQL_TABLE_PURCHASES} WHERE itemId IS NOT NULL
  UNION ALL
  SELECT itemId, CAST(NULL AS BIGINT) AS bay, CAST(cnt AS BIGINT) AS show
  FROM {settings.SQL_TABLE_VIEWS} WHERE itemId IS NOT NULL
) AS stored
GROUP BY itemId
"""


def reconcile(index_full: DataFrame, counts: DataFrame) -> DataFrame:
    """Compare compacted full-index documents with recomputed window counts.

    One row per window on either side; ``status`` is match, mismatch,
    missing_in_index or missing_in_log.
    """
    key = ["item_id", "window_start_ms", "window_end_ms"]
    index_side = index_full.select(
        *key, F.col("bay_cnt").alias("index_buy"), F.col("show_cnt").alias("index_view"),
        F.lit(True).alias("_in_index"),
    )
    log_side = counts.select(
        *key, F.col("buy_cnt").alias("log_buy"), F.col("view_cnt").alias("log_view"),
        F.lit(True).alias("_in_log"),
    )
    joined = index_side.join(log_side, key, "full_outer")
    agree = F.col("index_buy").eqNullSafe(F.col("log_buy")) & F.col("index_view").eqNullSafe(F.col("log_view"))
    status = (
        F.when(F.col("_in_log").isNull(), F.lit("missing_in_log"))
        .when(F.col("_in_index").isNull(), F.lit("missing_in_index"))
        .when(agree, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(*key, "index_buy", "index_view", "log_buy", "log_view", status.alias("status"))


def daily_rollup(docs: DataFrame, index_name: str = settings.INDEX_FULL, window_ms: int = 60_000) -> DataFrame:
    """Purchases and views per item and UTC day from the documents of the full index.

    Windows overlap by half; those that start on a multiple of their length
    cover each moment once, and only they are added up. Of documents for the
    same item and window the latest written counts.
    """
    key = ["item_id", "window_start_ms", "window_end_ms"]
    parsed = parse_sources(docs.filter(F.col("index_name") == index_name)).dropna(subset=[*key, "bay_cnt", "show_cnt"])
    side_by_side = parsed.filter((F.col("window_end_ms") - F.col("window_start_ms") == window_ms) & (F.col("window_start_ms") % window_ms == 0))
    latest = side_by_side.groupBy(*key).agg(F.max(F.struct("indexed_at", "doc_id", "bay_cnt", "show_cnt")).alias("last"))
    return latest.groupBy("item_id", ms_to_date(F.col("window_start_ms")).alias("day")).agg(
        F.sum("last.bay_cnt").alias("buy_cnt"), F.sum("last.show_cnt").alias("view_cnt")
    )


def daily_documents(rollup: DataFrame, index_name: str = settings.INDEX_DAILY) -> DataFrame:
    """One document per item and day, under the stable id ``item:day``."""
    text = {"itemId": "item_id", "day": "day", "bayCnt": "buy_cnt", "showCnt": "view_cnt"}
    return rollup.select(
        F.lit(index_name).alias("index_name"),
        F.concat_ws(":", F.col("item_id").cast("string"), F.col("day").cast("string")).alias("doc_id"),
        F.to_json(F.struct(*(F.col(c).cast("string").alias(name) for name, c in text.items()))).alias("document"),
    )
