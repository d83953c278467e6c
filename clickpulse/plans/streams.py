"""Streaming jobs run to completion over a stored copy of the topic.

Each function replays ``behavior_messages`` through Spark's file stream
source (the same plan a Kafka source would feed), runs the job with an
``availableNow`` trigger under a fresh folder of the session's checkpoint
root, and returns what the job published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse import settings
from clickpulse.schemas import MESSAGE_SCHEMA
from clickpulse.session import even_tasks, new_run_dir
from clickpulse.sinks.files import stored_bytes
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sources.tables import table_path
from clickpulse.sources.topic import replay_stream
from clickpulse.streaming import jobs

RAW_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "message_key", "value"]


def _topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic records as a stream.

    What is stored is taken as one micro-batch, however many files hold it and
    in whatever order, so the files never decide which records come too late.
    """
    return replay_stream(spark, table_path(tables_dir, "behavior_messages"))


def _even_tasks(spark: SparkSession, tables_dir: str):
    """Tasks of even size for a job that counts the whole stored topic in one micro-batch."""
    return even_tasks(spark, stored_bytes(spark, [table_path(tables_dir, "behavior_messages")]))


def _run_fanout(spark: SparkSession, tables_dir: str, job: str, quarantine: bool, time_col: str = "broker_ts") -> FileIndexStore:
    run = new_run_dir(spark, job)
    store = FileIndexStore(f"{run}/indices")
    with _even_tasks(spark, tables_dir):
        handle = jobs.start_item_activity_stream(
            _topic_replay(spark, tables_dir),
            store,
            f"{run}/checkpoint",
            f"{run}/quarantine" if quarantine else None,
            available_now=True,
            time_col=time_col,
        )
        handle.await_termination()
    return store


def item_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job on the arrival clock, with quarantine; returns the full index's window counts."""
    store = _run_fanout(spark, tables_dir, "item_activity_stream", quarantine=True)
    return store.window_counts(spark, settings.INDEX_FULL)


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read and one aggregation feeding three indices; returns every stored document with its id."""
    store = _run_fanout(spark, tables_dir, "stream_fanout", quarantine=False)
    return store.read(spark).select("index_name", "doc_id", "document")


def event_time_item_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time mode with a 100 ms watermark; returns the closed windows published."""
    run = new_run_dir(spark, "event_time_item_stream")
    store = FileIndexStore(f"{run}/indices")
    jobs.start_event_time_stream(
        _topic_replay(spark, tables_dir), store, f"{run}/checkpoint", available_now=True
    ).awaitTermination()
    return store.window_counts(spark, settings.INDEX_FULL)


def wall_clock_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts in windows of the machine clock at processing time (not repeatable)."""
    run = new_run_dir(spark, "wall_clock_item_counts")
    store = FileIndexStore(f"{run}/indices")
    jobs.start_wall_clock_stream(
        _topic_replay(spark, tables_dir), store, f"{run}/checkpoint", available_now=True
    ).awaitTermination()
    return store.window_counts(spark, settings.INDEX_FULL)


def purchase_only_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short-window feed: purchase-only 20 s arrival windows as keyed documents."""
    run = new_run_dir(spark, "purchase_only_stream")
    store = FileIndexStore(f"{run}/indices")
    with _even_tasks(spark, tables_dir):
        jobs.start_purchase_only_stream(
            _topic_replay(spark, tables_dir), store, f"{run}/checkpoint", available_now=True
        ).awaitTermination()
    return store.read(spark, settings.INDEX_PURCHASE_ONLY).select("document")


def raw_message_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record appended once to a landing table; returns the table."""
    run = new_run_dir(spark, "raw_message_landing")
    landing = f"{run}/landing"
    jobs.start_raw_landing(
        _topic_replay(spark, tables_dir), landing, f"{run}/checkpoint", available_now=True
    ).awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(landing).select(*RAW_COLUMNS)


def user_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions (30-minute gap) of the topic by event time, gathered by a stream."""
    run = new_run_dir(spark, "user_session_stream")
    path = f"{run}/sessions"
    jobs.start_user_session_stream(
        _topic_replay(spark, tables_dir), path, f"{run}/checkpoint", available_now=True
    ).awaitTermination()
    return jobs.read_user_sessions(spark, path)


def versioned_index_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three indices by event time, each document with the number of events it counts as its version."""
    store = _run_fanout(spark, tables_dir, "versioned_index_updates", quarantine=False, time_col="ts")
    return store.read_versions(spark).select("index_name", "doc_id", "version", "document")


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that a user put into the cart and didn't buy within 24 hours, gathered by a stream."""
    run = new_run_dir(spark, "abandoned_carts")
    jobs.start_cart_stream(_topic_replay(spark, tables_dir), f"{run}/carts", f"{run}/checkpoint", available_now=True).awaitTermination()
    return jobs.read_abandoned_carts(spark, f"{run}/carts")
