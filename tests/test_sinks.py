"""Sinks: bulk sender, file index store, partitioned files, quarantine."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.documents import bulk_actions
from clickpulse.plans import backfill
from clickpulse.sinks import elastic, index_store
from clickpulse.sinks.files import read_batches, write_batch_partition, write_partitioned_counts
from clickpulse.sinks.index_store import FileIndexStore


def _ok(url, body):
    return 200, json.dumps({"errors": False, "items": []}).encode()


def test_bulk_body_and_chunking():
    calls = []

    def transport(url, body):
        calls.append((url, body))
        return _ok(url, body)

    # Made-up action/source rows with placeholder ids.
    rows = [{"action": json.dumps({"index": {"_index": "idx_full", "_id": str(i)}}), "document": "{}"} for i in range(5)]
    sent = elastic.send_partition(rows, "http://search:9200/", 2, transport)
    assert sent == 5
    assert [c[0] for c in calls] == ["http://search:9200/_bulk"] * 3
    assert calls[0][1].decode().count("\n") == 4
    assert calls[0][1].endswith(b"\n")


def test_bulk_response_with_failed_items_fails():
    def transport(url, body):
        # A made-up bulk response reporting one rejected document.
        return 200, json.dumps({"errors": True, "items": [
            {"index": {"_index": "idx_bay", "_id": "1:0:60000", "status": 400, "error": {"type": "mapper_parsing_exception"}}}
        ]}).encode()

    with pytest.raises(elastic.BulkIndexError, match="1 bulk items failed"):
        elastic.send_partition([{"action": "{}", "document": "{}"}], "http://x", 10, transport)


def busy_service(turns):
    """A made-up service that takes every other document while it is busy, and notes what it was sent."""
    sent = []

    def transport(url, body):
        ids = [json.loads(line)["index"]["_id"] for line in body.decode().splitlines()[::2]]
        sent.append(ids)
        if len(sent) == 1 and turns:
            return 429, b"busy"
        statuses = [429 if k % 2 and len(sent) <= turns else 409 if i == "old" else 201 for k, i in enumerate(ids)]
        items = [{"index": {"_id": i, "status": s, **({"error": {"type": "made-up"}} if s > 300 else {})}} for i, s in zip(ids, statuses)]
        return 200, json.dumps({"errors": any(s > 300 for s in statuses), "items": items}).encode()

    return sent, transport


def test_only_documents_that_a_busy_service_turned_away_are_sent_again():
    rows = [{"action": json.dumps({"index": {"_id": i}}), "document": "{}"} for i in ("a", "b", "old", "d", "e")]
    waits, (sent, transport) = [], busy_service(3)
    assert elastic.send_partition(rows, "http://x", 10, transport, wait=waits.append) == 5
    assert sent == [["a", "b", "old", "d", "e"], ["a", "b", "old", "d", "e"], ["b", "d"], ["d"]]
    assert waits == [1, 2, 4]


def test_a_service_that_stays_busy_fails_the_batch():
    rows = [{"action": json.dumps({"index": {"_id": i}}), "document": "{}"} for i in ("a", "b")]
    with pytest.raises(elastic.BulkIndexError, match="busy"):
        elastic.send_partition(rows * 2, "http://x", 10, busy_service(99)[1], pauses=(0, 0), wait=lambda s: None)


def test_versions_reach_the_service(spark):
    docs = spark.createDataFrame([("idx", "1", "{}", 7)], "index_name string, doc_id string, document string, version long")
    assert json.loads(bulk_actions(docs).first().action) == {"index": {"_index": "idx", "_id": "1", "version": 7, "version_type": "external_gte"}}


def test_bulk_http_error_fails():
    with pytest.raises(elastic.BulkIndexError, match="HTTP 500"):
        elastic.turned_away(500, b"unavailable", 1)


class FileTransport:
    """Records each bulk body in a folder, standing in for the search service."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, body):
        fd, path = tempfile.mkstemp(dir=self.folder, suffix=".ndjson")
        with os.fdopen(fd, "wb") as f:
            f.write(body)
        return _ok(url, body)


def test_bulk_writer_sends_every_document_with_stable_ids(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="bulk-")
    docs = backfill.bulk_index_actions(spark, sf0001).select("index_name", "doc_id", "document")
    elastic.BulkIndexWriter("http://search:9200", 100, FileTransport(folder)).write(docs)
    elastic.BulkIndexWriter("http://search:9200", 100, FileTransport(folder)).write(docs)
    actions = []
    for name in os.listdir(folder):
        lines = open(os.path.join(folder, name), encoding="utf-8").read().splitlines()
        actions += [json.loads(a)["index"] for a in lines[0::2]]
    ids = {(a["_index"], a["_id"]) for a in actions}
    assert len(actions) == 2 * docs.count()
    assert len(ids) == docs.count()


def test_index_store_overwrites_by_id_and_replays(spark):
    store = FileIndexStore(tempfile.mkdtemp(prefix="idx-"))
    df = spark.createDataFrame([("idx_full", "a", "1"), ("idx_full", "b", "1")], "index_name string, doc_id string, document string")
    store.write(df, 0)
    store.write(spark.createDataFrame([("idx_full", "a", "2")], df.schema), 1)
    store.write(spark.createDataFrame([("idx_full", "a", "2")], df.schema), 1)  # replayed batch
    store.write(spark.createDataFrame([("idx_full", "b", None)], df.schema), 2)  # delete
    got = {(r.doc_id, r.document) for r in store.read(spark).collect()}
    assert got == {("a", "2")}


def test_last_complete_attempt_of_a_batch_counts(spark):
    """Batch 1 runs three times: once whole, once whole with other rows, and once stopped half-way."""
    base = tempfile.mkdtemp(prefix="batches-")
    assert read_batches(spark, base, "id long").count() == 0
    for batch, rows in ((0, 2), (1, 3), (1, 5), (2, 0)):
        write_batch_partition(spark.range(rows), base, batch)
    spark.range(100).write.parquet(f"{base}/batch=1/attempt={2**62}")
    os.rename(f"{base}/batch=1/attempt={2**62}/_SUCCESS", f"{base}/batch=1/attempt={2**62}/_started")
    stored = read_batches(spark, base, "id long, batch long")
    assert {r.batch: r["count"] for r in stored.groupBy("batch").count().collect()} == {0: 2, 1: 5}


def test_partitioned_counts_rerun_replaces_partitions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="counts-") + "/c"
    counts = backfill.window_counts_with_date(backfill.log_item_counts(spark, sf0001))
    write_partitioned_counts(counts, out)
    write_partitioned_counts(counts, out)
    stored = spark.read.parquet(out)
    assert stored.count() == counts.count()
    one_day = counts.filter(F.col("window_date") == counts.agg(F.min("window_date")).first()[0])
    write_partitioned_counts(one_day, out)
    assert spark.read.parquet(out).count() == counts.count()


def test_compaction_deletes_superseded_documents(spark, sf001):
    from clickpulse.operators import index_docs
    from clickpulse.plans import index
    from clickpulse.sources.tables import read_index_documents

    docs = read_index_documents(spark, sf001)
    store = FileIndexStore(tempfile.mkdtemp(prefix="idx-compact-"))
    store.write(docs.select("index_name", "doc_id", F.col("source").alias("document")), 0)
    index_docs.delete_superseded(docs, store, 1)
    left = {(r.index_name, r.doc_id) for r in store.read(spark).collect()}
    kept = {(r.index_name, r.doc_id) for r in index.compact_index_documents(spark, sf001).collect()}
    assert left == kept


def test_bulk_delete_lines_have_no_source():
    # Made-up bulk lines: one delete and one index action.
    rows = [{"action": '{"delete":{"_index":"idx_bay","_id":"1"}}', "document": None},
            {"action": '{"index":{"_index":"idx_bay","_id":"2"}}', "document": "{}"}]
    assert elastic.bulk_body([(r["action"], r["document"]) for r in rows]).decode().splitlines() == [
        '{"delete":{"_index":"idx_bay","_id":"1"}}', '{"index":{"_index":"idx_bay","_id":"2"}}', "{}"
    ]


def test_corrections_overwrite_published_windows(spark, sf001):
    from clickpulse.operators import counting, decoding, filtering, lateness
    from clickpulse.operators.documents import publish_counts
    from clickpulse.plans import topic
    from tests.compare import spark_rows

    events = filtering.filter_behaviors(decoding.decode_events(
        spark.read.parquet(f"{sf001}/behavior_messages.parquet"), keep=("broker_ts",)))
    on_time = events.filter(~lateness.is_late(F.col("ts"), F.col("broker_ts")))
    store = FileIndexStore(tempfile.mkdtemp(prefix="idx-corrections-"))
    publish_counts(counting.item_window_counts(on_time), store, 0)  # what a stream published in time
    publish_counts(topic.late_window_corrections(spark, sf001), store, 1)
    full = store.window_counts(spark, "idx_full")
    replay = topic.replay_event_time_counts(spark, sf001)
    assert spark_rows(full) == spark_rows(replay.select(*full.columns))


def test_snapshot_keeps_the_current_documents(spark):
    root = tempfile.mkdtemp(prefix="idx-snap-")
    store = FileIndexStore(f"{root}/live")
    schema = "index_name string, doc_id string, document string"
    store.write(spark.createDataFrame([("idx_full", "a", "1"), ("idx_full", "b", "1")], schema), 0)
    store.write(spark.createDataFrame([("idx_full", "a", "2"), ("idx_full", "b", None)], schema), 1)
    snap = store.snapshot(spark, f"{root}/snap")
    assert {(r.doc_id, r.document) for r in snap.read(spark).collect()} == {("a", "2")}
    assert spark.read.parquet(f"{root}/snap").select("batch").distinct().count() == 1


@pytest.fixture
def large_store(spark, monkeypatch):
    """A store that counts as large: its files are worth some 20 tasks."""
    store = FileIndexStore(tempfile.mkdtemp(prefix="idx-large-"))
    for batch, version in enumerate((2, 3, 1)):
        store.write(spark.range(500).selectExpr("if(id % 2 = 0, 'idx_full', 'idx_bay') index_name", "cast(id as string) doc_id", f"'{version}' document", f"{version} version"), batch)
    size = index_store.stored_bytes(spark, [store.root])
    monkeypatch.setattr(index_store, "TASK_BYTES", size // 20)
    return store


def test_a_large_store_is_read_by_more_tasks(spark, large_store):
    assert large_store.read(spark).rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_large_store_keeps_the_highest_version(spark, large_store):
    rows = large_store.read_versions(spark).collect()
    assert len({(r.index_name, r.doc_id) for r in rows}) == len(rows) == 500
    assert {(r.version, r.document) for r in rows} == {(3, "3")}


def test_a_very_large_store_is_read_without_gathering_documents_in_memory(spark, large_store, monkeypatch):
    monkeypatch.setattr(index_store, "TASK_BYTES", 10)
    assert large_store.read(spark).rdd.getNumPartitions() == 200
    assert {(r.doc_id, r.version) for r in large_store.read_versions(spark).collect()} == {(str(i), 3) for i in range(500)}
