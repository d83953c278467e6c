"""Inputs on which a job has nothing, or something unusual, to return."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import decoding, index_docs
from clickpulse.plans import backfill, index, streams, topic
from clickpulse.schemas import EVENT_SCHEMA, INDEX_DOCUMENT_SCHEMA, MESSAGE_SCHEMA, OFFSETS_SCHEMA
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sources.topic import replay_stream
from clickpulse.streaming import jobs
from tests.compare import assert_same_rows, spark_rows

WHEN = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
# Made up for the test: one valid event that is neither a purchase nor a view.
CART = bytearray(b'{"user_id":1,"item_id":2,"category_id":3,"behavior":"cart","ts":"2024-03-04 11:59:59"}')
WRITING_JOBS = [
    topic.validate_events, backfill.purchased_items, backfill.viewed_items, backfill.keyed_count_documents,
    backfill.item_activity_backfill, backfill.window_counts_to_files, streams.event_time_item_stream,
    streams.item_activity_stream, streams.stream_fanout, streams.purchase_only_stream, streams.wall_clock_item_counts,
]


def tables(spark, messages, events):
    folder = tempfile.mkdtemp(prefix="edge-")
    for name, rows, schema in (
        ("behavior_messages", messages, MESSAGE_SCHEMA), ("behavior_log", events, EVENT_SCHEMA),
        ("consumer_offsets", [], OFFSETS_SCHEMA), ("index_documents", [], INDEX_DOCUMENT_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark):
    return tables(spark, [], [])


@pytest.fixture(scope="module")
def cart_tables(spark):
    return tables(spark, [("user_behavior", 0, 5, WHEN, None, CART)], [(1, 2, 3, "cart", WHEN)])


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda f: f.__name__)
def test_jobs_that_write_return_no_rows_when_nothing_counts(spark, empty_tables, cart_tables, job):
    assert job(spark, empty_tables).collect() == []
    assert job(spark, cart_tables).collect() == []


def test_session_stream_counts_events_of_every_behaviour(spark, empty_tables, cart_tables):
    assert streams.user_session_stream(spark, empty_tables).collect() == []
    assert [(r.events, r.buy_cnt, r.view_cnt) for r in streams.user_session_stream(spark, cart_tables).collect()] == [(1, 0, 0)]


def test_index_jobs_on_empty_tables(spark, empty_tables):
    for job in (index.compact_index_documents, index.duplicate_index_documents, index.index_upsert_full, topic.consumer_lag_report):
        assert job(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "payload, error",
    [
        (CART, None),
        (CART + b" trailing", "not_json"),
        (CART + CART, "not_json"),
        (CART + b"," + CART, "not_json"),
        (CART + b"]", "not_json"),
        (CART + b" \n", None),
        (CART.replace(b'"item_id":2', b'"item_id":1e7'), None),
        (CART.replace(b'"item_id":2', b'"item_id":15e-1'), "item_id"),
        (CART.replace(b'"item_id":2', b'"item_id":1e10'), "item_id"),
        (CART.replace(b'"item_id":2', b'"item_id":"1E7"'), "item_id"),
        (CART.replace(b'"item_id":2', b'"item_id":"12\\n"'), "item_id"),
        (CART.replace(b'11:59:59"', b'11:59:59\\n"'), "ts"),
    ],
)
def test_payload_is_exactly_one_object(spark, payload, error):
    row = spark.createDataFrame([("user_behavior", 0, 5, WHEN, None, payload)], MESSAGE_SCHEMA)
    found = decoding.with_decoded(row).first()
    assert found.error == error
    if b"1e7" in payload:
        assert found.item_id == 10_000_000


def test_documents_without_a_key_are_copies_of_nothing(spark):
    rows = [("idx_full", name, WHEN, source) for name, source in (("a", "{}"), ("b", "no json"), ("c", '{"itemId":"1"}'))]
    docs = spark.createDataFrame(rows, INDEX_DOCUMENT_SCHEMA)
    assert {r.doc_id for r in index_docs.compact_documents(docs).collect()} == {"a", "b", "c"}
    assert index_docs.documents_to_delete(docs).count() == 0
    assert index_docs.duplicate_documents(docs).count() == 0


def test_one_topic_partition_after_the_other_loses_no_record(spark, sf001):
    """Partitions read in turn: most records of the second come hours behind the newest of the first."""
    base = tempfile.mkdtemp(prefix="by-partition-")
    messages = spark.read.parquet(f"{sf001}/behavior_messages.parquet").withColumn("half", F.col("kafka_partition") % 3)
    for half in range(3):
        messages.filter(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(f"{base}/src")
    store = FileIndexStore(f"{base}/idx")
    stream = replay_stream(spark, f"{base}/src", max_files_per_trigger=1)
    jobs.start_item_activity_stream(stream, store, f"{base}/ckpt", f"{base}/q", available_now=True).await_termination()
    assert_same_rows(spark_rows(store.window_counts(spark, "idx_full")), spark_rows(topic.arrival_window_counts(spark, sf001)), "by partition")
