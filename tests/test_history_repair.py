"""Event history, repaired records, commit delays and the daily rollup on small made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickpulse.operators import decoding, history, index_docs, offsets, repair
from clickpulse.operators.encoding import encode_wire_events
from clickpulse.plans.index import merge_full_documents
from clickpulse.sinks.index_store import FileIndexStore
from clickpulse.sinks.topic_files import FileTopic

EVENT = "user_id int, item_id int, category_id int, behavior string, ts timestamp"
UTC = dt.timezone.utc


def at(hour, minute=0, second=0, day=5):
    return dt.datetime(2024, 3, day, hour, minute, second, tzinfo=UTC)


def instants(df, *columns):
    """Rows with timestamps as seconds since the epoch."""
    shown = [F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return [tuple(r) for r in df.select(*shown).select(*columns).collect()]


def test_history_holds_each_event_once(spark):
    row = (1, 2, 3, "pv", at(23, 59, 59))
    log = spark.createDataFrame([row, row, (1, 2, 3, "PV", at(23, 59, 59))], EVENT)
    live = spark.createDataFrame([row, (1, 2, 3, "pv", at(0, day=6))], EVENT)
    found = history.distinct_events(log, live).select("behavior", F.col("event_date").cast("string"), "copies")
    assert sorted(map(tuple, found.collect())) == [("PV", "2024-03-05", 1), ("pv", "2024-03-05", 3), ("pv", "2024-03-06", 1)]
    broken = spark.createDataFrame([row, (1, None, 3, None, at(1)), (1, 2, 3, "pv", None)], EVENT)
    assert sorted(r.error for r in history.incomplete_rows(broken).collect()) == ["item_id", "ts"]


def test_last_view_before_each_purchase(spark):
    rows = [
        (1, 7, 0, "pv", at(1)), (1, 7, 0, "pv", at(2)), (1, 7, 0, "buy", at(3)), (1, 7, 9, "buy", at(3)), (1, 7, 0, "pv", at(4)),
        (1, 7, 0, "buy", at(4)), (1, 8, 0, "buy", at(5)), (2, 7, 0, "buy", at(1)), (2, 7, 0, "pv", at(2)), (1, 8, 0, "PV", at(4)),
    ]
    found = instants(history.last_view_before_purchase(spark.createDataFrame(rows, EVENT)), "user_id", "item_id", "bought_at", "viewed_at", "wait_s")
    s = lambda t: int(t.timestamp())
    assert sorted(found, key=lambda r: r[:3]) == [
        (1, 7, s(at(3)), s(at(2)), 3600), (1, 7, s(at(4)), s(at(4)), 0), (1, 8, s(at(5)), None, None), (2, 7, s(at(1)), None, None),
    ]


# Deliberately broken payloads, made up for the test: payload, and the repaired instant or None.
GOOD = {"user_id": 1, "item_id": "2", "category_id": 3.0, "behavior": "pv", "ts": "2024-03-05 10:00:00"}
PAYLOADS = [
    (json.dumps([GOOD]), at(10)),
    (json.dumps({"event": GOOD, "source": "app"}), at(10)),
    (json.dumps([{"event": GOOD | {"ts": "2024-03-05T10:00:00.123+02:00"}}]), at(8)),
    (json.dumps(GOOD | {"ts": "2024-03-05T10:00:00Z"}), at(10)),
    (json.dumps(GOOD | {"ts": "2024-03-05 10:00:00 -05:30"}), at(15, 30)),
    (json.dumps(GOOD | {"ts": "2024-03-05 10:00:00.5"}), at(10)),
    (json.dumps([GOOD, GOOD]), None),
    (json.dumps([GOOD, None]), None),
    (json.dumps([[GOOD]]), None),
    (json.dumps({"event": GOOD, "user_id": None}), None),
    (json.dumps({"event": [GOOD]}), None),
    (json.dumps([GOOD]) + " x", None),
    (json.dumps(GOOD | {"ts": "2024-03-05 10:00:00  Z"}), None),
    (json.dumps(GOOD | {"ts": "2024-03-05 10:00:00+19:00"}), None),
    (json.dumps(GOOD | {"ts": "2024-03-05 10:00:00."}), None),
    (json.dumps(GOOD | {"ts": "2024-02-30T10:00:00"}), None),
    (json.dumps(GOOD | {"user_id": 2.5}), None),
    ("[null]", None), ("[]", None), ("null", None), ("", None), (None, None),
]


def test_repair_of_wrapped_and_differently_dated_records(spark, tmp_path):
    rows = [(0, i, p.encode() if p is not None else None) for i, (p, _) in enumerate(PAYLOADS)]
    rejected = decoding.rejected_messages(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary"))
    assert rejected.count() == len(PAYLOADS)
    tried = repair.repair_rejected(rejected)
    expected = {i: int(t.timestamp()) for i, (_, t) in enumerate(PAYLOADS) if t}
    assert dict(instants(tried.where("repaired"), "kafka_offset", "ts")) == expected
    assert tried.where("not repaired").count() == len(PAYLOADS) - len(expected)

    topic = FileTopic(str(tmp_path / "topic"))
    for _ in range(2):  # the second run replaces the first
        topic.publish(encode_wire_events(tried.where("repaired")))
    published = topic.read(spark)
    assert published.select("kafka_partition", "kafka_offset").distinct().count() == published.count() == len(expected)
    assert sorted(r[0] for r in instants(decoding.decode_events(published), "ts")) == sorted(expected.values())
    assert FileTopic(str(tmp_path / "none")).read(spark).count() == 0


def test_delay_until_a_group_has_committed_past_a_record(spark):
    records = [("t", 0, o, at(1, o % 60)) for o in range(1000, 1050)] + [("t", 1, 5, at(2))]
    commits = [
        ("a", "t", 0, 1010, at(3)), ("a", "t", 0, 1030, at(4)), ("a", "t", 0, 1030, at(5)), ("a", "t", 0, 1005, at(6)),
        ("a", "t", 0, 1020, at(7)), ("b", "t", 1, 9000, at(1)), ("b", "other", 0, 9000, at(1)),
    ]
    messages = spark.createDataFrame(records, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp")
    log = spark.createDataFrame(commits, "consumer_group string, topic string, kafka_partition int, committed_offset long, commit_ts timestamp")
    expected = []
    for group in "ab":
        for hour in (1, 2):
            inside = [r for r in records if r[3].hour == hour]
            past = [[c[4] for c in commits if c[:3] == (group, *r[:2]) and c[3] > r[2]] for r in inside]
            waits = [(min(p) - r[3]).total_seconds() for p, r in zip(past, inside) if p]
            stats = (sum(waits) / len(waits), max(waits)) if waits else (None, None)
            expected.append((group, int(at(hour).timestamp()), len(inside), len(waits), *stats))
    assert sorted(instants(offsets.processing_delay_by_hour(messages, log), "*")) == expected
    positions = offsets.next_positions(messages, "a").select("kafka_partition", "committed_offset")
    assert sorted(map(tuple, positions.collect())) == [(0, 1050), (1, 6)]


def test_daily_rollup_counts_each_moment_once(spark):
    day = int(at(0).timestamp() * 1000)

    def doc(name, start, buys, views, written=1, length=60_000, item="7"):
        source = {"itemId": item, "bayCnt": buys, "showCnt": views, "@timestamp": str(start), "to": start + length}
        return ("idx_full", name, at(written), json.dumps(source))

    rows = [
        doc("a", day, 1, 2), doc("b", day, "5", "6", 2), doc("c", day + 30_000, 9, 9), doc("d", day + 60_000, 1, 1), doc("e", day + 86_400_000, 0, 3),
        doc("f", day, 9, 9, length=120_000), doc("g", day, None, 1), doc("h", day, 1, 1, item="12\n"), ("idx_full", "i", at(9), "{"), ("idx_bay", "j", at(9), "{}"),
    ]
    rollup = index_docs.daily_rollup(spark.createDataFrame(rows, "index_name string, doc_id string, indexed_at timestamp, source string"))
    found = sorted((r.item_id, str(r.day), r.buy_cnt, r.view_cnt) for r in rollup.collect())
    assert found == [(7, "2024-03-05", 6, 7), (7, "2024-03-06", 0, 3)]
    assert {r.doc_id for r in index_docs.daily_documents(rollup).collect()} == {"7:2024-03-05", "7:2024-03-06"}


def test_merging_twice_into_one_index_changes_nothing(spark, tmp_path):
    store = FileIndexStore(str(tmp_path / "indices"))
    stored = [("idx_full", "old", "{}"), ("idx_full", "7:0:60000", "{}"), ("idx_bay", "7:0:60000", "{}")]
    store.write(spark.createDataFrame(stored, "index_name string, doc_id string, document string"), 0)
    counts = spark.createDataFrame([(7, 1, 2, 0, 60_000)], "item_id int, buy_cnt long, view_cnt long, window_start_ms long, window_end_ms long")
    source = {"itemId": "7", "bayCnt": "1", "showCnt": "2", "@timestamp": "0", "to": "60000"}
    for batch_id in (1, 2):
        merged = merge_full_documents(store, counts, batch_id)
        assert {r.doc_id: (json.loads(r.source), r.is_new) for r in merged.collect()} == {"old": ({}, False), "7:0:60000": (source, True)}
        assert merged.count() == 2
    assert [r.document for r in store.read(spark, "idx_bay").collect()] == ["{}"]
