"""Reports and feeds computed from the typed backfill files (``behavior_log``).

All counts follow the job's rule: rows need all five fields, only the exact
behaviours ``buy`` and ``pv`` count, repeated rows count each time, and
windows are Spark ``window`` buckets on event time ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.documents import keyed_document, window_doc_id
from clickpulse.functions.windows import ms_to_date
from clickpulse.operators import counting, distinct, documents, filtering, panes, ranking, routing, sessions
from clickpulse.operators.encoding import encode_wire_events as _encode
from clickpulse.operators.profiling import behavior_profile
from clickpulse.operators.sketches import window_view_quantiles
from clickpulse.sinks.elastic import BulkIndexWriter
from clickpulse.sinks.files import read_written, write_partitioned_counts
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sinks.topic_files import FileTopic
from clickpulse.session import materialize, new_run_dir
from clickpulse.sources.tables import read_behavior_log

COUNT_COLUMNS = ["item_id", "buy_cnt", "view_cnt", "window_start_ms", "window_end_ms"]


def counted_events(spark: SparkSession, tables_dir: str, allowed=settings.COUNTED_BEHAVIORS) -> DataFrame:
    return filtering.complete_counted_events(read_behavior_log(spark, tables_dir), allowed)


def log_item_counts(
    spark: SparkSession, tables_dir: str, size: str = settings.WINDOW_SIZE, slide: str = settings.WINDOW_SLIDE
) -> DataFrame:
    """Item window counts of the complete, counted backfill events."""
    return counting.item_window_counts(counted_events(spark, tables_dir), "ts", size, slide)


def filter_behaviors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete backfill events whose behaviour is exactly ``buy`` or ``pv``."""
    events = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    return filtering.filter_behaviors(events, settings.COUNTED_BEHAVIORS)


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and views per item in 60 s windows every 30 s, by event time."""
    return log_item_counts(spark, tables_dir).select(*COUNT_COLUMNS)


def _published_feed(spark: SparkSession, tables_dir: str, index_name: str, job: str) -> DataFrame:
    store = FileIndexStore(new_run_dir(spark, job) + "/indices")
    documents.publish_counts(log_item_counts(spark, tables_dir), store, 0, indices=(index_name,))
    return store.feed_rows(spark, index_name)


def purchased_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase feed: item windows with purchases, carrying the purchase count.

    The feed is written to the purchase index (``idx_bay``) and read back.
    ``routing.purchased`` gives the same rows without writing.
    """
    return _published_feed(spark, tables_dir, settings.INDEX_BUY, "purchased_items")


def viewed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view feed: item windows with page views, carrying the view count.

    The feed is written to the view index (``idx_show``) and read back.
    ``routing.viewed`` gives the same rows without writing.
    """
    return _published_feed(spark, tables_dir, settings.INDEX_VIEW, "viewed_items")


def short_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts in the short 20 s windows every 10 s, without window bounds."""
    counts = counting.window_counts(
        counted_events(spark, tables_dir),
        ("item_id",),
        "ts",
        settings.SHORT_WINDOW_SIZE,
        settings.SHORT_WINDOW_SLIDE,
        bounds=False,
    )
    return counts.select("item_id", "buy_cnt", "view_cnt")


def log_short_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts in the short 20 s windows every 10 s."""
    return log_item_counts(spark, tables_dir, settings.SHORT_WINDOW_SIZE, settings.SHORT_WINDOW_SLIDE)


def purchase_only_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive route of the short windows: purchases and no views, as (item_id, cnt)."""
    return routing.purchase_only(log_short_window_counts(spark, tables_dir))


def view_only_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive route of the short windows: views and no purchases, as (item_id, cnt)."""
    return routing.view_only(log_short_window_counts(spark, tables_dir))


def keyed_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed documents ``{"<item>": purchases}`` for short windows bought in but not viewed.

    The documents are written to the ``output_test`` index under window ids
    and read back.
    """
    counts = log_short_window_counts(spark, tables_dir)
    only = counts.filter((F.col("buy_cnt") > 0) & (F.col("view_cnt") == 0))
    docs = only.select(
        F.lit(settings.INDEX_PURCHASE_ONLY).alias("index_name"),
        window_doc_id().alias("doc_id"),
        keyed_document(cnt="buy_cnt").alias("document"),
    )
    store = FileIndexStore(new_run_dir(spark, "keyed_count_documents") + "/indices")
    store.write(docs, 0)
    return store.read(spark, settings.INDEX_PURCHASE_ONLY).select("document")


def tumbling_hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and views per item per UTC clock hour."""
    counts = counting.window_counts(counted_events(spark, tables_dir), ("item_id",), "ts", "1 hour", None)
    return counts.select(*COUNT_COLUMNS)


def multi_length_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and views per item in the short, the main and the hourly windows, from one scan."""
    windows = settings.WINDOW_LENGTHS_MS
    counts = panes.item_pane_counts(counted_events(spark, tables_dir), panes.pane_ms(windows))
    return panes.windows_from_panes(counts, windows).select(*COUNT_COLUMNS)


def category_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and views per category in 60 s windows every 30 s."""
    counts = counting.window_counts(counted_events(spark, tables_dir), ("category_id",))
    return counts.select("category_id", "buy_cnt", "view_cnt", "window_start_ms", "window_end_ms")


def user_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and views per user in 60 s windows every 30 s."""
    counts = counting.window_counts(counted_events(spark, tables_dir), ("user_id",))
    return counts.select("user_id", "buy_cnt", "view_cnt", "window_start_ms", "window_end_ms")


def behavior_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every store behaviour (pv, cart, fav, buy) per item window."""
    events = filtering.complete_counted_events(read_behavior_log(spark, tables_dir), settings.ALL_BEHAVIORS)
    counts = counting.window_counts(events, ("item_id",), measures=counting.ALL_BEHAVIOR_MEASURES)
    return counts.select(
        "item_id", "window_start_ms", "window_end_ms", "pv_cnt", "cart_cnt", "fav_cnt", "buy_cnt"
    )


def distinct_event_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item window counts with rows repeated in all five fields counted once."""
    events = counted_events(spark, tables_dir).dropDuplicates()
    return counting.item_window_counts(events).select(*COUNT_COLUMNS)


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide purchases and views per window, with the number of active items."""
    return counting.window_totals(log_item_counts(spark, tables_dir)).select(
        "window_start_ms", "window_end_ms", "buy_cnt", "view_cnt", "items"
    )


def item_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the whole period: purchases, views and purchases per view."""
    return counting.item_totals(counted_events(spark, tables_dir)).select(
        "item_id", "buy_cnt", "view_cnt", "rate"
    )


def top_purchased_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most bought items of each window."""
    return ranking.top_per_window(log_item_counts(spark, tables_dir), "buy_cnt", 10)


def top_viewed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed items of each window."""
    return ranking.top_per_window(log_item_counts(spark, tables_dir), "view_cnt", 10)


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the purchase (idx_bay) and view (idx_show) feeds."""
    docs = documents.feed_documents(
        log_item_counts(spark, tables_dir), indices=(settings.INDEX_BUY, settings.INDEX_VIEW)
    )
    return docs.select("index_name", "item_id", "window_start_ms", "document")


def full_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the full feed (idx_full), one per item window."""
    docs = documents.feed_documents(log_item_counts(spark, tables_dir), indices=(settings.INDEX_FULL,))
    return docs.select("item_id", "window_start_ms", "document")


def bulk_index_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-request action and source lines for all three feeds, with stable ids.

    The documents go to the search service named by ``clickpulse.elastic.host``
    in the session, or else to a file index store.
    """
    docs = materialize(documents.feed_documents(log_item_counts(spark, tables_dir)))
    host = spark.conf.get("clickpulse.elastic.host", None)
    writer = BulkIndexWriter(host) if host else FileIndexStore(new_run_dir(spark, "bulk_index_actions") + "/indices")
    writer.write(docs, 0)
    return documents.bulk_actions(docs)


def behavior_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct behaviour string with its row count and whether it is counted."""
    return behavior_profile(read_behavior_log(spark, tables_dir))


def encode_wire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill events published as keyed wire messages, for replay through the topic."""
    events = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    topic = FileTopic(new_run_dir(spark, "encode_wire_events") + "/topic")
    topic.publish(_encode(events))
    return topic.read(spark).select(F.col("message_key").cast("string"), F.col("value").cast("string"))


def exact_distinct_users_per_item_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers and viewers per item window."""
    return distinct.exact_window_users(counted_events(spark, tables_dir))


def approx_distinct_users_per_item_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of buyers and viewers per item window."""
    return distinct.approx_window_users(counted_events(spark, tables_dir))


def user_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split by 30 minutes of inactivity, with their counts."""
    events = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    return sessions.user_sessions(events, gap_minutes=30)


def approx_view_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: items viewed and the 50th, 90th and 99th percentile of their views."""
    return window_view_quantiles(log_item_counts(spark, tables_dir))


def window_counts_with_date(counts: DataFrame) -> DataFrame:
    return counts.select(*COUNT_COLUMNS, ms_to_date(F.col("window_start_ms")).alias("window_date"))


def window_counts_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write item window counts as Parquet partitioned by window date; return the files' rows.

    The write replaces only the date partitions it produces, so a rerun
    leaves no duplicates and keeps other dates.
    """
    out = new_run_dir(spark, "window_counts_to_files") + "/counts"
    counts = window_counts_with_date(log_item_counts(spark, tables_dir))
    write_partitioned_counts(counts, out)
    return read_written(spark, out, counts.schema.simpleString()[7:-1].replace(":", " ")).select(*COUNT_COLUMNS, "window_date")


def item_activity_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill of the three feeds from the typed event files.

    Counts are written to the full, purchase and view indices under stable
    ids (a rerun overwrites); the returned rows are the full index's content.
    """
    counts = log_item_counts(spark, tables_dir).select(*COUNT_COLUMNS)
    store = FileIndexStore(new_run_dir(spark, "item_activity_backfill") + "/indices")
    documents.publish_counts(counts, store, batch_id=0)
    return store.window_counts(spark, settings.INDEX_FULL)


def item_behavior_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the backfill: distinct viewers, carters, favers and buyers, and buyers per viewer."""
    events = filtering.drop_incomplete(read_behavior_log(spark, tables_dir))
    return distinct.behavior_funnel(events).select(
        "item_id", "viewers", "carters", "favers", "buyers", "buyers_per_viewer"
    )
