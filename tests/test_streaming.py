"""Streaming jobs: equality with batch, restarts, late data, idempotent writes."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse import session
from clickpulse.operators.counting import item_window_counts
from clickpulse.operators.documents import feed_documents
from clickpulse.plans import streams, topic
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sources.topic import replay_stream
from clickpulse.streaming import jobs, partials
from tests import brute
from tests.compare import assert_same_rows, spark_rows

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()),
        ("broker_ts", pa.timestamp("us", tz="UTC")),
        ("message_key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def write_messages(folder, name, events, first_offset):
    """Write made-up topic records: events are (item, behaviour, event second, arrival second)."""
    rows = []
    for i, (item, behavior, ts_s, arrival_s) in enumerate(events):
        event_time = dt.datetime.fromtimestamp(T0 + ts_s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        payload = {"user_id": 1, "item_id": item, "category_id": 1, "behavior": behavior, "ts": event_time}
        rows.append({
            "topic": "user_behavior", "kafka_partition": 0, "kafka_offset": first_offset + i,
            "broker_ts": (T0 + arrival_s) * 1_000_000, "message_key": str(item).encode(),
            "value": json.dumps(payload).encode(),
        })
    table = pa.Table.from_pylist(rows, schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_item_activity_stream_equals_batch_arrival_counts(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    streamed = streams.item_activity_stream(spark, tables_dir)
    batch = topic.arrival_window_counts(spark, tables_dir)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "stream vs batch")


def test_a_larger_topic_is_counted_by_more_tasks(spark, sf0001, monkeypatch):
    size = os.path.getsize(f"{sf0001}/behavior_messages.parquet")
    monkeypatch.setattr(session, "TASK_BYTES", size // 20)
    usual, write, partitions = spark.conf.get("spark.sql.shuffle.partitions"), FileIndexStore.write, []

    def noting_write(store, documents, batch_id):
        partitions.append(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        write(store, documents, batch_id)

    monkeypatch.setattr(FileIndexStore, "write", noting_write)
    streamed = streams.item_activity_stream(spark, sf0001)
    assert partitions == [20]
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert_same_rows(spark_rows(streamed), spark_rows(topic.arrival_window_counts(spark, sf0001)), "many tasks")


def test_stream_fanout_documents_equal_batch_documents(spark, sf001):
    streamed = streams.stream_fanout(spark, sf001)
    batch = feed_documents(topic.arrival_window_counts(spark, sf001)).select("index_name", "doc_id", "document")
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "fan-out")


def test_raw_landing_equals_input(spark, sf001):
    landed = streams.raw_message_landing(spark, sf001)
    source = spark.read.parquet(f"{sf001}/behavior_messages.parquet")
    assert_same_rows(spark_rows(landed), spark_rows(source.select(*landed.columns)), "landing")


def test_restart_resumes_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    src, ckpt = f"{base}/src", f"{base}/ckpt"
    os.makedirs(src)
    store = FileIndexStore(f"{base}/idx")
    landing = f"{base}/landing"
    write_messages(src, "part-0.parquet", [(10, "pv", 5, 6), (10, "buy", 31, 32), (20, "buy", 59, 60)], 100)

    def run():
        stream = replay_stream(spark, src)
        jobs.start_item_activity_stream(stream, store, ckpt, f"{base}/quarantine", available_now=True).await_termination()
        jobs.start_raw_landing(replay_stream(spark, src), landing, ckpt, available_now=True).awaitTermination()

    run()
    run()  # a restart with nothing new writes nothing twice
    write_messages(src, "part-1.parquet", [(10, "pv", 62, 63), (20, "cart", 64, 65)], 103)
    run()
    got = spark_rows(store.window_counts(spark, "idx_full"))
    # counts by arrival second: windows [start, start+60)
    expected = Counter({
        (10, 0, 1, -30000, 30000): 1, (10, 1, 1, 0, 60000): 1, (10, 1, 1, 30000, 90000): 1,
        (10, 0, 1, 60000, 120000): 1, (20, 1, 0, 30000, 90000): 1, (20, 1, 0, 60000, 120000): 1,
    })
    expected = Counter({(i, b, v, s + T0 * 1000, e + T0 * 1000): n for (i, b, v, s, e), n in expected.items()})
    assert_same_rows(got, expected, "restart counts")
    landed = spark.read.parquet(landing)
    assert landed.count() == 5
    assert landed.select("kafka_offset").distinct().count() == 5


def test_event_time_stream_drops_late_rows_from_closed_windows(spark):
    """Append mode with a 100 ms watermark: only closed windows emit; late rows miss them."""
    base = tempfile.mkdtemp(prefix="stream-late-")
    src, ckpt = f"{base}/src", f"{base}/ckpt"
    os.makedirs(src)
    store = FileIndexStore(f"{base}/idx")

    def step(name, events, offset):
        write_messages(src, name, events, offset)
        jobs.start_event_time_stream(replay_stream(spark, src), store, ckpt, available_now=True).awaitTermination()

    step("s1.parquet", [(10, "pv", 5, 5), (10, "buy", 65, 65)], 0)
    step("s2.parquet", [(10, "pv", 10, 70), (10, "pv", 45, 71)], 2)
    step("s3.parquet", [(99, "pv", 1000, 1000)], 4)
    got = {(r["item_id"], r["window_start_ms"] // 1000 - T0, r["buy_cnt"], r["view_cnt"])
           for r in store.window_counts(spark, "idx_full").filter(F.col("item_id") == 10).collect()}
    assert got == {(10, -30, 0, 1), (10, 0, 0, 1), (10, 30, 1, 1), (10, 60, 1, 0)}


def test_purchase_only_stream_deletes_windows_that_gain_views(spark):
    base = tempfile.mkdtemp(prefix="stream-purchase-only-")
    src, ckpt = f"{base}/src", f"{base}/ckpt"
    os.makedirs(src)
    store = FileIndexStore(f"{base}/idx")
    write_messages(src, "a.parquet", [(7, "buy", 1, 1), (8, "buy", 1, 1)], 0)
    jobs.start_purchase_only_stream(replay_stream(spark, src), store, ckpt, available_now=True).awaitTermination()
    write_messages(src, "b.parquet", [(8, "pv", 5, 5)], 2)
    jobs.start_purchase_only_stream(replay_stream(spark, src), store, ckpt, available_now=True).awaitTermination()
    docs = sorted(json.dumps(json.loads(r["document"])) for r in store.read(spark, "output_test").collect())
    assert docs == ['{"7": 1}', '{"7": 1}']


def test_purchase_only_stream_matches_batch_rule(spark, sf001):
    got = Counter(json.dumps(json.loads(r["document"]), sort_keys=True)
                  for r in streams.purchase_only_stream(spark, sf001).collect())
    from clickpulse.operators import counting, routing
    events = jobs.counted_events(spark.read.parquet(f"{sf001}/behavior_messages.parquet"))
    counts = counting.item_window_counts(events, "broker_ts", "20 seconds", "10 seconds")
    expected = Counter(json.dumps({str(r["item_id"]): r["cnt"]}, sort_keys=True)
                       for r in routing.purchase_only(counts).collect())
    assert got == expected


def test_resumed_stream_counts_only_uncommitted_records(spark):
    from clickpulse.operators.offsets import latest_commits
    from clickpulse.schemas import OFFSETS_SCHEMA

    base = tempfile.mkdtemp(prefix="stream-resume-")
    src, ckpt = f"{base}/src", f"{base}/ckpt"
    os.makedirs(src)
    write_messages(src, "p.parquet", [(10, "pv", 5, 6), (10, "buy", 7, 8), (11, "pv", 9, 10)], 100)
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame(
        [("item-window-counter", "user_behavior", 0, 101, when, None),
         ("item-window-counter", "user_behavior", 0, 101, when, None),
         ("other", "user_behavior", 0, 103, when, None)],
        OFFSETS_SCHEMA,
    )
    store = FileIndexStore(f"{base}/idx")
    jobs.start_resumed_stream(replay_stream(spark, src), latest_commits(commits, "item-window-counter"),
                              store, ckpt, available_now=True).awaitTermination()
    got = {(r.item_id, r.buy_cnt, r.view_cnt) for r in store.window_counts(spark, "idx_full").collect()}
    assert got == {(10, 1, 0), (11, 0, 1)}


def test_commit_rows_from_kafka_progress():
    from clickpulse.streaming.commits import commit_rows

    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = commit_rows('{"user_behavior": {"1": 50, "0": 17}}', "g", when)
    assert rows == [("g", "user_behavior", 0, 17, when, None), ("g", "user_behavior", 1, 50, when, None)]
    assert commit_rows({"logOffset": 3}, "g", when) == []


def test_late_records_join_sessions_of_earlier_micro_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-sessions-")
    src, ckpt, out = f"{base}/src", f"{base}/ckpt", f"{base}/sessions"
    os.makedirs(src)

    def sessions_after(name, events, offset):
        if events:
            write_messages(src, name, events, offset)
        jobs.start_user_session_stream(replay_stream(spark, src), out, ckpt, available_now=True).awaitTermination()
        found = jobs.read_user_sessions(spark, out).select(F.unix_seconds("session_start") - T0, F.unix_seconds("session_end") - T0, "events", "buy_cnt", "view_cnt")
        return sorted(map(tuple, found.collect()))

    # Made-up activity of user 1; 2800 is exactly 30 minutes after 1000, so it starts a session.
    assert sessions_after("a", [(10, "pv", 0, 1), (10, "buy", 1000, 1001), (10, "pv", 2800, 2801), (10, "pv", 900000, 900000)], 0) == [
        (0, 2800, 2, 1, 1), (2800, 4600, 1, 0, 1), (900000, 901800, 1, 0, 1),
    ]
    bridged = [(0, 4600, 4, 1, 2), (900000, 901800, 1, 0, 1)]
    assert sessions_after("b", [(10, "cart", 1500, 900001)], 4) == bridged  # ten days late
    assert sessions_after("c", [], 5) == bridged


def test_wall_clock_counts_put_each_event_in_two_aligned_windows(spark, sf001):
    counts = streams.wall_clock_item_counts(spark, sf001)
    totals = counts.agg(F.sum("buy_cnt"), F.sum("view_cnt")).first()
    events = jobs.counted_events(spark.read.parquet(f"{sf001}/behavior_messages.parquet"))
    buys = events.filter(F.col("behavior") == "buy").count()
    views = events.filter(F.col("behavior") == "pv").count()
    assert (totals[0], totals[1]) == (2 * buys, 2 * views)
    assert counts.filter((F.col("window_start_ms") % 30_000 != 0)
                         | (F.col("window_end_ms") - F.col("window_start_ms") != 60_000)).count() == 0


def test_event_time_stream_emits_the_closed_windows_of_a_replay(spark, sf001):
    streamed = streams.event_time_item_stream(spark, sf001)
    events = jobs.counted_events(spark.read.parquet(f"{sf001}/behavior_messages.parquet"))
    watermark_ms = events.agg(F.max(F.unix_millis("ts"))).first()[0] - 100
    closed = topic.replay_event_time_counts(spark, sf001).filter(F.col("window_end_ms") <= watermark_ms)
    assert_same_rows(spark_rows(streamed), spark_rows(closed.select(*streamed.columns)), "closed windows")


@pytest.mark.parametrize("files", [1, 6, 70])
def test_event_time_stream_does_not_depend_on_files(spark, files):
    """The same records in any number of files that each span the whole period; none came late."""
    base = tempfile.mkdtemp(prefix="stream-unordered-")
    src = f"{base}/behavior_messages.parquet"
    os.makedirs(src)
    for k in range(files):
        write_messages(src, f"{k}.parquet", [(s % 20, "pv", s, s) for s in range(k, 600, files)], 1000 * k)
    streamed = streams.event_time_item_stream(spark, base)
    closed = topic.replay_event_time_counts(spark, base).filter(F.col("window_end_ms") <= (T0 + 599) * 1000 - 100)
    assert_same_rows(spark_rows(streamed), spark_rows(closed.select(*streamed.columns)), f"{files} files")


def test_live_job_quarantines_every_rejected_record(spark, sf001):
    from clickpulse.operators import decoding

    base = tempfile.mkdtemp(prefix="stream-quarantine-")
    store = FileIndexStore(f"{base}/idx")
    source = replay_stream(spark, f"{sf001}/behavior_messages*.parquet")
    jobs.start_item_activity_stream(source, store, f"{base}/ckpt", f"{base}/q", available_now=True).await_termination()
    quarantined = spark.read.parquet(f"{base}/q").select("kafka_partition", "kafka_offset", "error", "value")
    expected = decoding.rejected_messages(spark.read.parquet(f"{sf001}/behavior_messages.parquet"))
    assert_same_rows(spark_rows(quarantined), spark_rows(expected), "quarantine")


def split_by_arrival(spark, tables_dir, folder, files=4):
    """Write the topic table as ``files`` Parquet files, one per slice of arrival order."""
    from pyspark.sql import Window

    messages = spark.read.parquet(f"{tables_dir}/behavior_messages.parquet")
    arrival = Window.orderBy("broker_ts", "kafka_partition", "kafka_offset")
    parts = messages.withColumn("_part", F.ntile(files).over(arrival)).cache()
    for i in range(1, files + 1):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    parts.unpersist()


def test_live_job_over_several_micro_batches_equals_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-multibatch-")
    src = f"{base}/src"
    split_by_arrival(spark, sf001, src)
    store = FileIndexStore(f"{base}/idx")
    handle = jobs.start_item_activity_stream(
        replay_stream(spark, src, max_files_per_trigger=1), store, f"{base}/ckpt", None, available_now=True
    )
    handle.await_termination()
    assert len([p for p in handle.counts.recentProgress if p["numInputRows"] > 0]) == 4
    assert_same_rows(spark_rows(store.window_counts(spark, "idx_full")),
                     spark_rows(topic.arrival_window_counts(spark, sf001)), "multi-batch")


def test_purchase_only_feed_over_several_micro_batches_matches_batch_rule(spark, sf001):
    from clickpulse.operators import counting, routing

    base = tempfile.mkdtemp(prefix="stream-multibatch-po-")
    src = f"{base}/src"
    split_by_arrival(spark, sf001, src)
    store = FileIndexStore(f"{base}/idx")
    jobs.start_purchase_only_stream(
        replay_stream(spark, src, max_files_per_trigger=1), store, f"{base}/ckpt", available_now=True
    ).awaitTermination()
    got = Counter(json.dumps(json.loads(r["document"]), sort_keys=True)
                  for r in store.read(spark, "output_test").collect())
    events = jobs.counted_events(spark.read.parquet(f"{sf001}/behavior_messages.parquet"))
    counts = counting.item_window_counts(events, "broker_ts", "20 seconds", "10 seconds")
    expected = Counter(json.dumps({str(r["item_id"]): r["cnt"]}, sort_keys=True)
                       for r in routing.purchase_only(counts).collect())
    assert got == expected


def test_event_time_job_over_several_micro_batches(spark, sf001):
    """Per micro-batch watermarks, as Spark applies them to late rows.

    Batch N drops a row from a window that ended at or before the previous
    batch's eviction watermark, which holds event times up to batch N-2
    (minus 100 ms); windows are emitted once the final watermark passes them.
    """
    import glob
    from collections import defaultdict

    from tests import brute

    base = tempfile.mkdtemp(prefix="stream-multibatch-et-")
    src = f"{base}/src"
    split_by_arrival(spark, sf001, src)
    store = FileIndexStore(f"{base}/idx")
    jobs.start_event_time_stream(
        replay_stream(spark, src, max_files_per_trigger=1), store, f"{base}/ckpt", available_now=True
    ).awaitTermination()
    got = spark_rows(store.window_counts(spark, "idx_full"))

    files = sorted(glob.glob(f"{src}/*.parquet"), key=os.path.getmtime)
    batch_maxima = []
    counts = defaultdict(lambda: [0, 0])
    for k, path in enumerate(files):
        earlier = [m for m in batch_maxima[: max(k - 1, 0)] if m is not None]
        watermark = max(earlier) - 100_000 if earlier else None
        batch_max = None
        for row in pq.read_table(path).to_pylist():
            error, e = brute.decode(row["value"])
            if error is not None or e["behavior"] not in ("buy", "pv"):
                continue
            for start in brute.window_starts(e["ts"]):
                if watermark is not None and (start + 60_000) * 1000 <= watermark:
                    continue
                counts[(e["item_id"], start)][0 if e["behavior"] == "buy" else 1] += 1
            batch_max = e["ts"] if batch_max is None else max(batch_max, e["ts"])
        batch_maxima.append(batch_max)
    watermark = max(m for m in batch_maxima if m is not None) - 100_000
    expected = Counter({
        (item, b, v, start, start + 60_000): 1
        for (item, start), (b, v) in counts.items()
        if (start + 60_000) * 1000 <= watermark
    })
    assert_same_rows(got, expected, "event time, several batches")


def test_session_job_over_one_file_per_topic_partition_equals_batch(spark, sf001):
    """Partitions that are read one after the other bring most records hours late."""
    from clickpulse.operators import decoding, sessions

    base = tempfile.mkdtemp(prefix="stream-multibatch-sessions-")
    src, out = f"{base}/src", f"{base}/sessions"
    messages = spark.read.parquet(f"{sf001}/behavior_messages.parquet")
    partitions = [r[0] for r in messages.select("kafka_partition").distinct().collect()]
    for p in partitions:
        messages.filter(F.col("kafka_partition") == p).coalesce(1).write.mode("append").parquet(src)
    query = jobs.start_user_session_stream(
        replay_stream(spark, src, max_files_per_trigger=1), out, f"{base}/ckpt", available_now=True
    )
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == len(partitions) > 1
    streamed = jobs.read_user_sessions(spark, out)
    batch = sessions.user_sessions(decoding.decode_events(messages, keep=()))
    assert_same_rows(spark_rows(streamed), spark_rows(batch.select(*streamed.columns)), "sessions, several batches")


def test_raw_landing_across_a_restart_equals_the_topic(spark, sf001):
    from pyspark.sql import Window

    base = tempfile.mkdtemp(prefix="stream-landing-restart-")
    src, landing, ckpt = f"{base}/src", f"{base}/landing", f"{base}/ckpt"
    messages = spark.read.parquet(f"{sf001}/behavior_messages.parquet")
    arrival = Window.orderBy("broker_ts", "kafka_partition", "kafka_offset")
    parts = messages.withColumn("_part", F.ntile(4).over(arrival)).cache()

    def arrive(i):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)

    def run():
        jobs.start_raw_landing(replay_stream(spark, src, max_files_per_trigger=1), landing, ckpt,
                               available_now=True).awaitTermination()

    arrive(1)
    arrive(2)
    run()
    arrive(3)
    arrive(4)
    run()
    run()
    parts.unpersist()
    landed = spark.read.parquet(landing).select(*messages.columns)
    assert_same_rows(spark_rows(landed), spark_rows(messages), "landing across restarts")


def test_micro_batches_read_only_few_stored_counts(spark, sf0001, monkeypatch):
    """Counts of many micro-batches are merged by hour, also across a restart that repeats the last one."""
    monkeypatch.setattr(partials, "MERGE_AFTER", 2)
    base = tempfile.mkdtemp(prefix="stream-partials-")
    events = topic._valid_events(spark, sf0001).withColumn("slice", F.col("kafka_offset") % 9).cache()
    stored = partials.PartialCounts(f"{base}/counts")
    latest = {}
    for k in [*range(6), 5, 6, 7, 8]:
        if k == 5:
            stored = partials.PartialCounts(f"{base}/counts")
        sums = stored.add(item_window_counts(events.where(F.col("slice") == k), "broker_ts"), k)
        latest |= {(r.item_id, r.window_start_ms): (r.buy_cnt, r.view_cnt) for r in sums.collect()}
        assert all(len(paths) <= 3 for paths in stored.stored.values())
    expected = {(r.item_id, r.window_start_ms): (r.buy_cnt, r.view_cnt) for r in topic.arrival_window_counts(spark, sf0001).collect()}
    assert latest == expected


def test_versioned_documents_survive_late_writes_and_small_batches(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-versions-")
    split_by_arrival(spark, sf0001, f"{base}/src")
    store = FileIndexStore(f"{base}/idx")
    source = replay_stream(spark, f"{base}/src", max_files_per_trigger=1)
    jobs.start_item_activity_stream(source, store, f"{base}/ckpt", available_now=True, time_col="ts").await_termination()
    columns = ["index_name", "doc_id", "version", "document"]
    expected = spark_rows(feed_documents(topic.replay_event_time_counts(spark, sf0001), versioned=True).select(*columns))
    assert_same_rows(spark_rows(store.read_versions(spark).select(*columns)), expected, "versions")
    first = spark.read.parquet(f"{base}/idx").where("batch = 0").select(*columns)
    store.write(first, 99)  # a retry that comes after newer writes
    assert_same_rows(spark_rows(store.read_versions(spark).select(*columns)), expected, "versions after a late retry")
    assert_same_rows(spark_rows(streams.versioned_index_updates(spark, sf0001)), expected, "one micro-batch")


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_abandoned_carts(spark, request, tables):
    tables_dir, day = request.getfixturevalue(tables), 86_400_000_000
    events = [e for _, error, e in brute.decoded(brute.read_messages(tables_dir)) if error is None]
    bought, last = {}, max(e["ts"] for e in events)
    for e in events:
        if e["behavior"] == "buy":
            bought.setdefault((e["user_id"], e["item_id"]), []).append(e["ts"])
    carts = {(e["user_id"], e["item_id"], e["ts"]) for e in events if e["behavior"] == "cart" and e["ts"] + day <= last}
    expected = Counter(c for c in carts if not any(c[2] <= b <= c[2] + day for b in bought.get(c[:2], [])))
    assert expected
    assert_same_rows(spark_rows(streams.abandoned_carts(spark, tables_dir)), expected, "one micro-batch")
    base = tempfile.mkdtemp(prefix="stream-carts-")
    split_by_arrival(spark, tables_dir, f"{base}/src")
    source = replay_stream(spark, f"{base}/src", max_files_per_trigger=1)
    jobs.start_cart_stream(source, f"{base}/carts", f"{base}/ckpt", available_now=True).awaitTermination()
    assert_same_rows(spark_rows(jobs.read_abandoned_carts(spark, f"{base}/carts")), expected, "several micro-batches")
