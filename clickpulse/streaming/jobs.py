"""The streaming jobs: live counting with fan-out, raw landing, and variants.

Every job takes a streaming DataFrame of topic records (from
:func:`clickpulse.sources.topic.kafka_stream` or
:func:`~clickpulse.sources.topic.replay_stream`) and a checkpoint folder, so
a restart resumes where the last committed micro-batch ended.

Counting adds up stored partial counts (:mod:`clickpulse.streaming.partials`):
each micro-batch publishes the sums of the item windows it touched under the
stable id ``item:start_ms:end_ms``.  No record is ever too late, whatever order
topic partitions are read in; a replayed micro-batch replaces its own partial
counts and rewrites the same ids.  A window's counts only grow, so their sum
serves as the version of its documents, and writes may arrive in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse import settings
from clickpulse.functions.documents import keyed_document, window_doc_id
from clickpulse.operators import counting, decoding, filtering
from clickpulse.operators.documents import publish_counts
from clickpulse.operators.offsets import unread_from
from clickpulse.operators.paths import abandoned_carts
from clickpulse.operators.sessions import PARTIAL_SESSIONS, join_partial_sessions, partial_sessions
from clickpulse.sinks.files import read_batches, write_batch_partition
from clickpulse.sinks.quarantine import write_quarantine
from clickpulse.streaming.partials import PartialCounts

CART_MOMENTS = "user_id int, item_id int, behavior string, ts timestamp, latest timestamp"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def counted_events(messages: DataFrame, allowed=settings.COUNTED_BEHAVIORS) -> DataFrame:
    """Valid records with a counted behaviour, keeping partition, offset and arrival time."""
    events = decoding.decode_events(messages, keep=("kafka_partition", "kafka_offset", "broker_ts"))
    return filtering.filter_behaviors(events, allowed)


def counting_batches(
    publish,
    partials_path: str,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
    quarantine_path: str | None = None,
    time_col: str = "broker_ts",
):
    """A ``foreachBatch`` function that counts records and publishes running item window counts.

    Records are decoded once, for the counts and the quarantine.  ``publish``
    receives the complete counts of every window that the micro-batch touched.
    """
    partials = PartialCounts(partials_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decoding.with_decoded(batch)
        invalid = F.col("error").isNotNull()
        if quarantine_path:
            slim = decoded.select("kafka_partition", "kafka_offset", "error", F.when(invalid, F.col("value")).alias("value"), "item_id", "behavior", time_col)
            decoded = slim.persist()
            write_quarantine(decoded.filter(invalid), quarantine_path, batch_id)
        try:
            valid = decoding.rows_where(decoded, ~invalid, ["item_id", "behavior", time_col])
            sums = partials.add(counting.item_window_counts(valid, time_col, size, slide), batch_id)
        finally:
            if quarantine_path:
                decoded.unpersist()
        publish(sums, batch_id)

    return run


@dataclass
class FanoutJob:
    """Handle of the live job."""

    counts: StreamingQuery

    def await_termination(self) -> None:
        self.counts.awaitTermination()

    def stop(self) -> None:
        if self.counts.isActive:
            self.counts.stop()


def publish_feeds(writer, indices=settings.COUNT_INDICES, versioned: bool = False):
    """A ``foreachBatch`` function writing the three feeds of one micro-batch.

    With ``versioned``, for counts that only grow, a document never replaces one
    that counts more.

    All documents of a count row are generated in one pass over the
    micro-batch (``explode``), so the aggregate is evaluated once without
    caching it.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_counts(batch, writer, batch_id, indices, versioned)

    return publish


def start_item_activity_stream(
    messages: DataFrame,
    writer,
    checkpoint_dir: str,
    quarantine_path: str | None = None,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
    available_now: bool = False,
    trigger_interval: str | None = "10 seconds",
    time_col: str = "broker_ts",
) -> FanoutJob:
    """The main job: decode, keep purchases and views, count per item on arrival time, publish.

    With ``time_col="ts"`` windows go by event time instead, and those of late
    records are published again.

    ``writer`` is a :class:`~clickpulse.sinks.elastic.BulkIndexWriter` or a
    :class:`~clickpulse.sinks.index_store.FileIndexStore`.  Records that fail
    decoding go to ``quarantine_path`` (Parquet, read by ``read_quarantine``)
    with their reason.  Keep the trigger interval well below the slide so
    arrival windows close promptly.
    """
    run = counting_batches(publish_feeds(writer, versioned=True), f"{checkpoint_dir}/partial-counts", size, slide, quarantine_path, time_col)
    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_dir}/counts")
    return FanoutJob(_trigger(w, available_now, trigger_interval).start())


def start_event_time_stream(
    messages: DataFrame,
    writer,
    checkpoint_dir: str,
    delay: str = settings.WATERMARK_DELAY,
    available_now: bool = False,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Event-time variant: watermark ``ts`` with ``delay``, emit each window once when it closes.

    Append mode publishes a window only after the watermark passes its end;
    records arriving later than that are dropped from the closed windows
    (Spark reports them as ``numRowsDroppedByWatermark``).
    """
    events = counted_events(messages).withWatermark("ts", delay)
    counts = counting.item_window_counts(events, "ts")
    w = (
        counts.writeStream.outputMode("append")
        .foreachBatch(publish_feeds(writer))
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
    )
    return _trigger(w, available_now, trigger_interval).start()


def start_wall_clock_stream(
    messages: DataFrame,
    writer,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Processing-time mode: windows of the reading machine's clock.

    Each record is stamped with the micro-batch's processing time, so all
    records of one micro-batch share a timestamp; results depend on when
    the job runs and are not repeatable.
    """
    events = counted_events(messages).withColumn("processed_at", F.current_timestamp())
    events = events.withWatermark("processed_at", "0 seconds")
    counts = counting.item_window_counts(events, "processed_at")
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish_feeds(writer))
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
    )
    return _trigger(w, available_now, trigger_interval).start()


def publish_purchase_only(writer, index_name: str = settings.INDEX_PURCHASE_ONLY):
    """``foreachBatch`` for the purchase-only feed: ``{"<item>": buys}`` for windows bought but not viewed.

    A window that gains a view after it was published is deleted from the
    index (a null document), so the index ends with exactly the windows
    that are purchase-only over all their records.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        only = F.col("view_cnt") == 0
        docs = batch.filter("buy_cnt > 0").select(  # a window without purchases was never published
            F.lit(index_name).alias("index_name"),
            window_doc_id().alias("doc_id"),
            F.when(only, keyed_document(cnt="buy_cnt")).alias("document"),
        )
        writer.write(docs, batch_id)

    return publish


def start_purchase_only_stream(
    messages: DataFrame,
    writer,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str | None = "5 seconds",
) -> StreamingQuery:
    """The short-window job: 20 s windows every 10 s of arrival time, purchase-only items indexed."""
    run = counting_batches(
        publish_purchase_only(writer), f"{checkpoint_dir}/partial-counts", settings.SHORT_WINDOW_SIZE, settings.SHORT_WINDOW_SLIDE
    )
    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_dir}/counts")
    return _trigger(w, available_now, trigger_interval).start()


def start_raw_landing(
    messages: DataFrame,
    landing_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str | None = "30 seconds",
) -> StreamingQuery:
    """Append every record, valid or not, to a Parquet landing table, exactly once.

    The file sink commits each micro-batch in its own log next to the data,
    so a restart neither rewrites nor skips a record.  Files are partitioned
    by topic partition so replays can read one partition's history.
    """
    w = (
        messages.select("topic", "kafka_partition", "kafka_offset", "broker_ts", "message_key", "value")
        .writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", f"{checkpoint_dir}/landing")
        .partitionBy("kafka_partition")
        .outputMode("append")
    )
    return _trigger(w, available_now, trigger_interval).start()


def start_resumed_stream(
    messages: DataFrame,
    starts: DataFrame,
    writer,
    checkpoint_dir: str,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
    available_now: bool = False,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Count only records at or after each partition's committed offset.

    ``starts`` (one row per partition: ``kafka_partition``,
    ``committed_offset``, e.g. from
    :func:`clickpulse.operators.offsets.latest_commits`) is joined to the
    stream as a static table, so no record before a committed position is
    ever counted, whatever offsets the source itself starts from.  With
    Kafka, also pass the positions as ``starting_offsets`` to
    :func:`clickpulse.sources.topic.kafka_stream` so older records are not
    even fetched, and register an :class:`OffsetCommitter` to record new
    positions after each written batch.
    """
    run = counting_batches(publish_feeds(writer, versioned=True), f"{checkpoint_dir}/partial-counts", size, slide)
    w = unread_from(messages, starts).writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_dir}/counts")
    return _trigger(w, available_now, trigger_interval).start()


def start_user_session_stream(
    messages: DataFrame,
    sessions_path: str,
    checkpoint_dir: str,
    gap_minutes: int = 30,
    available_now: bool = False,
    trigger_interval: str | None = "1 minute",
) -> StreamingQuery:
    """Per-user activity sessions by event time; :func:`read_user_sessions` reads them.

    Every valid record counts (any behaviour); two consecutive events
    ``gap_minutes`` or more apart belong to different sessions.  Each
    micro-batch stores the partial sessions of its own records under its batch
    id, and they are joined when read.  A record may therefore come at any time
    and in any order, also one that bridges two sessions; a replayed micro-batch
    is read once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        events = decoding.decode_events(batch, keep=()).persist()  # sampled for its ranges, then read
        try:
            write_batch_partition(partial_sessions(events, gap_minutes), sessions_path, batch_id)
        finally:
            events.unpersist()

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_dir}/sessions")
    return _trigger(w, available_now, trigger_interval).start()


def read_user_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """The sessions of all records that the session job has taken so far, the latest ones still open."""
    return join_partial_sessions(read_batches(spark, sessions_path, PARTIAL_SESSIONS))


def start_cart_stream(
    messages: DataFrame,
    carts_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str | None = "1 minute",
) -> StreamingQuery:
    """Cart events and purchases as they come; :func:`read_abandoned_carts` tells which carts were left.

    Each micro-batch stores the distinct ones among its records under its batch
    id, with the time of the latest event of any kind. So records may come late,
    repeatedly and in any order, and a replayed micro-batch is read once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        events = decoding.decode_events(batch, keep=())
        wanted = F.col("behavior").isin(settings.BEHAVIOR_CART, settings.BEHAVIOR_BUY)
        # All other events share one row, which only carries their latest time.
        key = [F.when(wanted, F.col(c)).alias(c) for c in ("user_id", "item_id", "behavior", "ts")]
        write_batch_partition(events.groupBy(*key).agg(F.max("ts").alias("latest")), carts_path, batch_id)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_dir}/carts")
    return _trigger(w, available_now, trigger_interval).start()


def read_abandoned_carts(spark: SparkSession, carts_path: str) -> DataFrame:
    """Carts of all records so far that were left for 24 hours without a purchase of the item."""
    moments = read_batches(spark, carts_path, CART_MOMENTS)
    until = moments.agg(F.max(F.unix_micros("latest"))).first()[0]
    return abandoned_carts(moments.where("behavior is not null").drop("latest"), F.lit(until).cast("long"))
