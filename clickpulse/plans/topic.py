"""Reports and counts computed from the raw topic records (``behavior_messages``).

Every job decodes payloads with the same rule (see
:mod:`clickpulse.operators.decoding`); redelivered copies are separate
records unless a job says it removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.operators import corrections, counting, decoding, documents, filtering, history, lateness, offsets, profiling, redelivery, repair, sketches
from clickpulse.operators.encoding import encode_wire_events
from clickpulse.plans.backfill import COUNT_COLUMNS
from clickpulse.session import materialize, new_run_dir
from clickpulse.sinks.files import read_written, write_partitioned_counts
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sinks.quarantine import read_quarantine, write_quarantine
from clickpulse.sinks.topic_files import FileTopic
from clickpulse.operators.strictness import run_strict_gate
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.sources.tables import read_behavior_log, read_consumer_offsets, read_messages


def _valid_events(spark: SparkSession, tables_dir: str, keep=("kafka_partition", "kafka_offset", "broker_ts")):
    return decoding.decode_events(read_messages(spark, tables_dir), keep=keep)


def _counted(events: DataFrame) -> DataFrame:
    return filtering.filter_behaviors(events, settings.COUNTED_BEHAVIORS)


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records as typed events, redelivered copies included."""
    return decoding.decode_events(read_messages(spark, tables_dir))


def event_time_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's ts text and the UTC instant it names (null when off-pattern)."""
    return decoding.event_time_text(read_messages(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that fail decoding with the first failing field; also written to a quarantine table."""
    rejected = decoding.rejected_messages(read_messages(spark, tables_dir))
    path = new_run_dir(spark, "validate_events") + "/quarantine"
    write_quarantine(rejected, path, batch_id=0)
    return read_quarantine(spark, path)


def message_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per partition and reason."""
    return decoding.error_summary(read_messages(spark, tables_dir))


def strict_decode_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fail-fast decoder over the whole topic and report how it ended.

    The strict gate raises on the first undecodable record, before any
    behaviour filter.  The report has one row: whether the job stopped, the
    error Spark raised, and the earliest undecodable record by (partition,
    offset) -- the record a single-partition consumer stops on.
    """
    return run_strict_gate(read_messages(spark, tables_dir))


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events with producer redeliveries removed (first copy kept)."""
    return redelivery.first_valid_deliveries(read_messages(spark, tables_dir))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records against distinct messages per partition."""
    return redelivery.redelivery_summary(read_messages(spark, tables_dir)).select(
        "kafka_partition", "records", "messages", "redelivered"
    )


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records that arrived after every window holding their event time had closed."""
    late = lateness.late_records(_valid_events(spark, tables_dir))
    return late.select(
        "kafka_partition", "kafka_offset", "item_id", "behavior", "ts", "broker_ts", "lateness_ms"
    )


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per partition, for choosing a watermark."""
    return lateness.arrival_delay_quantiles(_valid_events(spark, tables_dir))


def arrival_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item window counts timed by arrival (broker_ts), the stand-in for processing time."""
    counts = counting.item_window_counts(_counted(_valid_events(spark, tables_dir)), "broker_ts")
    return counts.select(*COUNT_COLUMNS)


def replay_event_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item window counts of the topic by event time, no record lost to lateness."""
    counts = counting.item_window_counts(_counted(_valid_events(spark, tables_dir)), "ts")
    return counts.select(*COUNT_COLUMNS)


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected counts for the item windows that late records touched."""
    return lateness.late_window_corrections(_counted(_valid_events(spark, tables_dir))).select(*COUNT_COLUMNS)


def backfill_stream_union_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event-time count over the backfill files and the topic together."""
    backfill = filtering.drop_incomplete(read_behavior_log(spark, tables_dir)).select(*EVENT_COLUMNS)
    live = _valid_events(spark, tables_dir, keep=()).select(*EVENT_COLUMNS)
    counts = counting.item_window_counts(_counted(backfill.unionByName(live)), "ts")
    return counts.select(*COUNT_COLUMNS)


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, end offset and unread records per consumer group and partition."""
    return offsets.consumer_lag(read_messages(spark, tables_dir), read_consumer_offsets(spark, tables_dir))


def restart_from_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the records the counting group had not yet processed.

    Each partition resumes at the group's latest committed offset (from the
    first record when it has none); the rest is the arrival-time count.  The
    counts are published first, then the group's new positions are committed.
    """
    run = new_run_dir(spark, "restart_from_committed_offsets")
    store = FileIndexStore(f"{run}/indices")
    commits = offsets.latest_commits(read_consumer_offsets(spark, tables_dir), settings.COUNTING_CONSUMER_GROUP)
    unread = offsets.unread_from(read_messages(spark, tables_dir), commits)
    events = decoding.decode_events(unread, keep=("kafka_partition", "kafka_offset", "broker_ts"))
    documents.publish_counts(counting.item_window_counts(_counted(events), "broker_ts"), store, 0, indices=(settings.INDEX_FULL,))
    offsets.next_positions(unread, settings.COUNTING_CONSUMER_GROUP).write.parquet(f"{run}/consumer_offsets")
    return store.window_counts(spark, settings.INDEX_FULL)


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with at least 1% of all page views, from one bounded-memory pass."""
    views = _valid_events(spark, tables_dir, keep=()).filter(F.col("behavior") == settings.BEHAVIOR_VIEW)
    return sketches.heavy_hitters(views, "item_id", share=0.01, error=0.0025, estimate_col="est_views")


def watermark_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item window, the purchases and views a 100 ms event-time watermark would drop."""
    events = _counted(_valid_events(spark, tables_dir)).select(
        "item_id", "behavior", "ts", "kafka_partition", "kafka_offset", "broker_ts"
    )
    # Decode once: range partitioning samples its input before it shuffles it.
    drops = lateness.watermark_drops(materialize(events), delay_ms=100)
    return drops.select("item_id", "window_start_ms", "window_end_ms", "dropped_buy", "dropped_view", "dropped")


def message_error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality trend: per arrival hour, records, undecodable records and their share."""
    return decoding.error_rate_by_hour(read_messages(spark, tables_dir))


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill files and topic as one history: each event once, filed by UTC date.

    Records and rows that can't be used are quarantined with the reason.
    """
    run, log = new_run_dir(spark, "event_history"), read_behavior_log(spark, tables_dir)
    decoded = materialize(decoding.with_decoded(read_messages(spark, tables_dir).select("kafka_partition", "kafka_offset", "value")))
    write_quarantine(decoded.where("error is not null"), f"{run}/rejected-records", 0)
    history.incomplete_rows(log).write.parquet(f"{run}/rejected-rows")
    events = history.distinct_events(filtering.drop_incomplete(log), decoded.where("error is null"))
    write_partitioned_counts(events, f"{run}/events", "event_date")
    columns = "user_id int, item_id int, category_id int, behavior string, ts timestamp, copies long, event_date date"
    return read_written(spark, f"{run}/events", columns).select(*EVENT_COLUMNS, "event_date", "copies")


def purchase_last_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each purchase, when the buyer last viewed the item, over backfill files and topic."""
    log = filtering.drop_incomplete(read_behavior_log(spark, tables_dir)).select(*EVENT_COLUMNS)
    live = _valid_events(spark, tables_dir, keep=()).select(*EVENT_COLUMNS)
    return history.last_view_before_purchase(log.unionByName(live))


def repair_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records that a repair makes valid; they go back to the topic, the others stay in quarantine."""
    run = new_run_dir(spark, "repair_rejected_messages")
    rejected = decoding.rejected_messages(read_messages(spark, tables_dir))
    tried = materialize(repair.repair_rejected(materialize(rejected)))
    repaired = tried.where("repaired")
    FileTopic(f"{run}/topic").publish(encode_wire_events(repaired))
    write_quarantine(tried.where("not repaired"), f"{run}/quarantine", 0)
    return repaired.select("kafka_partition", "kafka_offset", "error", *EVENT_COLUMNS)


def processing_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records waited until each consumer group had committed past them, by hour of arrival."""
    return offsets.processing_delay_by_hour(read_messages(spark, tables_dir), read_consumer_offsets(spark, tables_dir))


def payload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types in the payloads of each hour, with the first record of each."""
    return profiling.payload_fields(read_messages(spark, tables_dir))


def correct_published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item windows whose published counts late, repaired or repeated records make wrong; their documents are written anew.

    Documents keep their ids, so a rerun replaces them by the same ones.
    """
    changed = materialize(corrections.count_corrections(read_messages(spark, tables_dir)))
    right = changed.withColumnsRenamed({"buy_after": "buy_cnt", "view_after": "view_cnt"})
    documents.publish_counts(right, FileIndexStore(new_run_dir(spark, "correct_published_counts") + "/indices"))
    return changed
