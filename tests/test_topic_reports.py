"""Topic reports against brute-force statements over decoded records."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickpulse.plans import topic
from tests import brute
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def topic_data(request):
    tables_dir = request.getfixturevalue(request.param)
    msgs = brute.read_messages(tables_dir)
    valid = []
    for m, error, event in brute.decoded(msgs):
        if error is None:
            valid.append({**event, "kafka_partition": m["kafka_partition"], "kafka_offset": m["kafka_offset"],
                          "broker_ts": m["broker_us"]})
    return tables_dir, msgs, valid


def _late(e):
    end_ms = (e["ts"] // 1000 // 30_000) * 30_000 + 60_000
    return e["broker_ts"] >= end_ms * 1000


def test_arrival_and_replay_counts(spark, topic_data):
    tables_dir, _, valid = topic_data
    assert_same_rows(spark_rows(topic.arrival_window_counts(spark, tables_dir)),
                     brute.window_counts(valid, "broker_ts"), "arrival_window_counts")
    assert_same_rows(spark_rows(topic.replay_event_time_counts(spark, tables_dir)),
                     brute.window_counts(valid, "ts"), "replay_event_time_counts")


def test_late_message_report(spark, topic_data):
    tables_dir, _, valid = topic_data
    expected = Counter(
        (e["kafka_partition"], e["kafka_offset"], e["item_id"], e["behavior"], e["ts"], e["broker_ts"],
         (e["broker_ts"] - e["ts"]) // 1000)
        for e in valid if _late(e)
    )
    assert_same_rows(spark_rows(topic.late_message_report(spark, tables_dir)), expected, "late_message_report")


def test_late_window_corrections(spark, topic_data):
    tables_dir, _, valid = topic_data
    counted = [e for e in valid if e["behavior"] in ("buy", "pv")]
    touched = {(e["item_id"], s) for e in counted if _late(e) for s in brute.window_starts(e["ts"])}
    full = brute.window_counts(counted, "ts")
    expected = Counter({row: 1 for row in full if (row[0], row[3]) in touched})
    assert_same_rows(spark_rows(topic.late_window_corrections(spark, tables_dir)), expected, "late_window_corrections")


def test_dedup_redelivered_messages(spark, topic_data):
    tables_dir, msgs, _ = topic_data
    first = {}
    for m in msgs:
        key = (m["kafka_partition"], m["message_key"], m["value"])
        if key not in first or m["kafka_offset"] < first[key]["kafka_offset"]:
            first[key] = m
    expected = Counter()
    for m in first.values():
        error, e = brute.decode(m["value"])
        if error is None:
            expected[(m["kafka_partition"], m["kafka_offset"], e["user_id"], e["item_id"], e["category_id"],
                      e["behavior"], e["ts"])] += 1
    assert_same_rows(spark_rows(topic.dedup_redelivered_messages(spark, tables_dir)), expected, "dedup")


def test_backfill_stream_union_counts(spark, topic_data):
    tables_dir, _, valid = topic_data
    log = pq.read_table(f"{tables_dir}/behavior_log.parquet").to_pylist()
    events = list(valid)
    for r in log:
        if any(r[c] is None for c in ("user_id", "item_id", "category_id", "behavior", "ts")):
            continue
        events.append({"item_id": r["item_id"], "behavior": r["behavior"], "ts": int(r["ts"].timestamp() * 1e6)})
    assert_same_rows(spark_rows(topic.backfill_stream_union_counts(spark, tables_dir)),
                     brute.window_counts(events, "ts"), "backfill_stream_union_counts")


def test_restart_from_committed_offsets(spark, topic_data):
    tables_dir, msgs, _ = topic_data
    commits = pq.read_table(f"{tables_dir}/consumer_offsets.parquet").to_pylist()
    latest = {}
    for c in commits:
        if c["consumer_group"] != "item-window-counter":
            continue
        key = c["kafka_partition"]
        rank = (c["commit_ts"], c["committed_offset"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, c["committed_offset"])
    events = []
    for m in msgs:
        start = latest.get(m["kafka_partition"])
        if start is not None and m["kafka_offset"] < start[1]:
            continue
        error, e = brute.decode(m["value"])
        if error is None:
            events.append({**e, "broker_ts": m["broker_us"]})
    assert_same_rows(spark_rows(topic.restart_from_committed_offsets(spark, tables_dir)),
                     brute.window_counts(events, "broker_ts"), "restart_from_committed_offsets")


def test_heavy_hitters_bounds(spark, topic_data):
    tables_dir, _, valid = topic_data
    views = Counter(e["item_id"] for e in valid if e["behavior"] == "pv")
    total = sum(views.values())
    got = {r["item_id"]: r["est_views"] for r in topic.approx_heavy_hitter_items(spark, tables_dir).collect()}
    for item, n in views.items():
        if n >= 0.01 * total:
            assert item in got, (item, n, total)
    for item, est in got.items():
        assert views[item] >= 0.005 * total
        assert abs(est - views[item]) <= 0.005 * total


def test_arrival_delay_quantiles_within_rank_error(spark, topic_data):
    tables_dir, _, valid = topic_data
    delays = defaultdict(list)
    for e in valid:
        delays[e["kafka_partition"]].append((e["broker_ts"] - e["ts"]) / 1e6)
    rows = topic.arrival_delay_quantiles(spark, tables_dir).collect()
    assert {r["kafka_partition"] for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r["kafka_partition"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            got = r[col]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks, (col, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (col, got)


def test_redelivery_summary_counts_tombstones(spark, topic_data):
    tables_dir, msgs, _ = topic_data
    per = defaultdict(Counter)
    for m in msgs:
        per[m["kafka_partition"]][(m["message_key"], m["value"])] += 1
    expected = Counter(
        (p, sum(c.values()), len(c), sum(c.values()) - len(c)) for p, c in per.items()
    )
    assert_same_rows(spark_rows(topic.redelivery_summary(spark, tables_dir)), expected, "redelivery_summary")


def test_watermark_dropped_rows_matches_arrival_order_replay(spark, topic_data):
    tables_dir, _, valid = topic_data
    counted = sorted(
        (e for e in valid if e["behavior"] in ("buy", "pv")),
        key=lambda e: (e["broker_ts"], e["kafka_partition"], e["kafka_offset"]),
    )
    seen_max = None
    dropped = defaultdict(lambda: [0, 0])
    for e in counted:
        if seen_max is not None:
            watermark = seen_max - 100_000
            for start in brute.window_starts(e["ts"]):
                if (start + 60_000) * 1000 <= watermark:
                    dropped[(e["item_id"], start)][0 if e["behavior"] == "buy" else 1] += 1
        seen_max = e["ts"] if seen_max is None else max(seen_max, e["ts"])
    expected = Counter({(i, s, s + 60_000, b, v, b + v): 1 for (i, s), (b, v) in dropped.items()})
    assert_same_rows(spark_rows(topic.watermark_dropped_rows(spark, tables_dir)), expected, "watermark drops")


def test_message_error_rate_by_hour(spark, topic_data):
    tables_dir, msgs, _ = topic_data
    per_hour = defaultdict(lambda: [0, 0])
    for m in msgs:
        hour = m["broker_us"] // 3_600_000_000 * 3_600_000_000
        per_hour[hour][0] += 1
        per_hour[hour][1] += brute.decode(m["value"])[0] is not None
    expected = Counter({(h, n, bad, round(bad / n, 9)): 1 for h, (n, bad) in per_hour.items()})
    assert_same_rows(spark_rows(topic.message_error_rate_by_hour(spark, tables_dir)), expected, "error rate")


def test_committed_positions_as_starting_offsets(spark):
    import datetime as dt

    from clickpulse.operators.offsets import committed_positions
    from clickpulse.schemas import OFFSETS_SCHEMA

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up commit log: a rewind on partition 0 is the latest commit; a repeated row.
    rows = [
        ("g", "user_behavior", 0, 500, t, None),
        ("g", "user_behavior", 0, 300, t + dt.timedelta(seconds=5), "reset"),
        ("g", "user_behavior", 1, 70, t, None),
        ("g", "user_behavior", 1, 70, t, None),
        ("other", "user_behavior", 2, 9, t, None),
    ]
    commits = spark.createDataFrame(rows, OFFSETS_SCHEMA)
    assert committed_positions(commits, "g", partitions=[0, 1, 2]) == {0: 300, 1: 70, 2: -2}


def test_consumer_lag_with_an_empty_commit_log(spark, sf001):
    from clickpulse.operators.offsets import consumer_lag
    from clickpulse.schemas import OFFSETS_SCHEMA
    from clickpulse.sources.tables import read_messages

    empty = spark.createDataFrame([], OFFSETS_SCHEMA)
    report = consumer_lag(read_messages(spark, sf001), empty)
    assert report.count() == 0
    assert report.schema["consumer_group"].dataType.simpleString() == "string"


def test_heavy_hitters_without_views(spark):
    from clickpulse.operators.sketches import heavy_hitters

    empty = spark.createDataFrame([], "item_id int")
    assert heavy_hitters(empty, "item_id").count() == 0


def test_watermark_drops_when_most_records_arrive_in_one_second(spark):
    import datetime as dt
    import random

    from clickpulse.operators.lateness import watermark_drops

    rng = random.Random(7)
    t0 = 1_709_251_200  # 2024-03-01 00:00:00 UTC
    rows = []
    # Made-up arrivals: 3,000 records within one broker second, event times spread over
    # ten minutes before it, then a trickle of later arrivals.
    for k in range(3000):
        rows.append((k % 17, "pv" if k % 5 else "buy", t0 + rng.randint(0, 600), 0, k,
                     t0 + 900 + k / 10_000))
    for k in range(200):
        rows.append((k % 17, "pv", t0 + rng.randint(0, 1200), 1, k, t0 + 901 + k))
    df = spark.createDataFrame(
        [(i, b, dt.datetime.fromtimestamp(ts, dt.timezone.utc), p, o, dt.datetime.fromtimestamp(a, dt.timezone.utc))
         for i, b, ts, p, o, a in rows],
        "item_id int, behavior string, ts timestamp, kafka_partition int, kafka_offset long, broker_ts timestamp",
    )
    got = spark_rows(watermark_drops(df, 100, ranges=8).select(
        "item_id", "window_start_ms", "window_end_ms", "dropped_buy", "dropped_view", "dropped"))
    events = [{"item_id": i, "behavior": b, "ts": ts * 1_000_000, "broker_ts": round(a * 1_000_000),
               "kafka_partition": p, "kafka_offset": o} for i, b, ts, p, o, a in rows]
    events.sort(key=lambda e: (e["broker_ts"], e["kafka_partition"], e["kafka_offset"]))
    seen, dropped = None, defaultdict(lambda: [0, 0])
    for e in events:
        if seen is not None:
            for start in brute.window_starts(e["ts"]):
                if (start + 60_000) * 1000 <= seen - 100_000:
                    dropped[(e["item_id"], start)][0 if e["behavior"] == "buy" else 1] += 1
        seen = e["ts"] if seen is None else max(seen, e["ts"])
    expected = Counter({(i, s, s + 60_000, b, v, b + v): 1 for (i, s), (b, v) in dropped.items()})
    assert expected
    assert_same_rows(got, expected, "hot second")
