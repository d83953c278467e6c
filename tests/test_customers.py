"""Reports on customers and corrections, against plain-Python restatements of what they count."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import audience, item_pairs, paths, profiling, trends
from clickpulse.operators.counting import item_window_counts
from clickpulse.plans import customers, topic
from tests import brute
from tests.compare import assert_same_rows, spark_rows

DAY, HOUR = 86_400_000_000, 3_600_000_000
EVENTS = "user_id int, item_id int, category_id int, behavior string, ts timestamp"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def live(tables):
    return [e for _, error, e in brute.decoded(brute.read_messages(tables)) if error is None]


@pytest.fixture(scope="module")
def events(tables, live):
    rows = pq.read_table(os.path.join(tables, "behavior_log.parquet")).to_pylist()
    log = [r | {"ts": round(r["ts"].timestamp() * 1_000_000)} for r in rows if None not in r.values()]
    return log + live


def day_of(us):
    return (dt.date(1970, 1, 1) + dt.timedelta(days=us // DAY)).isoformat()


def expected_paths(events):
    times = defaultdict(set)
    for e in events:
        times[e["user_id"], e["behavior"]].add(e["ts"])
    found = {}
    for (user, behavior), views in times.items():
        for v in views if behavior == "pv" else ():
            carts = [c for c in times.get((user, "cart"), ()) if v <= c <= v + DAY]
            took = [b - v for b in times.get((user, "buy"), ()) if b <= v + DAY and any(c <= b for c in carts)]
            steps, fastest = found.get((user, day_of(v)), (1, math.inf))
            found[user, day_of(v)] = max(steps, 3 if took else 2 if carts else 1), min([fastest, *took])
    return Counter((u, d, s, None if f == math.inf else f // 1_000_000) for (u, d), (s, f) in found.items())


def test_purchase_paths(spark, tables, events):
    assert_same_rows(spark_rows(customers.purchase_paths(spark, tables)), expected_paths(events))


def test_purchase_paths_of_a_user_with_most_events(spark):
    """Made-up events: one user acts every few seconds over three days, and others at the limits of a day."""
    at = lambda s: dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    rows = [(1, k % 7, 1, ("pv", "cart", "fav", "buy")[k * k % 4 if k % 50 else 3], at(k * 61 % 259_200)) for k in range(3_000)]
    rows += [(2, 1, 1, b, at(s)) for b, s in (("pv", 10), ("cart", 86_410), ("buy", 86_410), ("pv", 86_411), ("cart", 172_812))]
    frame = spark.createDataFrame(rows, EVENTS)
    plain = [{"user_id": r[0], "behavior": r[3], "ts": int(r[4].timestamp() * 1_000_000)} for r in rows]
    assert_same_rows(spark_rows(paths.purchase_paths(frame.unionAll(frame).repartition(3))), expected_paths(plain))


def expected_pairs(events, least_users=2, one_in=10_000):
    items, found = defaultdict(set), Counter()
    for e in events:
        if e["behavior"] in ("buy", "pv"):
            items[e["behavior"], e["user_id"]].add(e["item_id"])
    users = Counter(behavior for behavior, _ in items)
    for (behavior, _), of_user in items.items():
        found.update((behavior, *pair) for pair in combinations(sorted(of_user), 2))
    return Counter((*pair, n) for pair, n in found.items() if n >= max(least_users, users[pair[0]] / one_in))


def test_item_pairs(spark, tables, events):
    assert_same_rows(spark_rows(customers.item_pairs_by_shared_users(spark, tables)), expected_pairs(events))


@pytest.mark.parametrize("least_users, one_in", [(2, 10_000), (3, 10_000), (2, 12)])
def test_item_pairs_with_busy_users(spark, monkeypatch, least_users, one_in):
    """Made-up events: two users with a third of all rows each, whose items are cut into many chunks."""
    monkeypatch.setattr(item_pairs, "CHUNK", 8)
    rows = [(u, i, 1, b) for u in (1, 2) for i in range(60) for b in ("pv", "buy") if (i + u) % 3]
    rows += [(3 + k % 40, k * k % 60, 1, "pv") for k in range(120)]
    frame = spark.createDataFrame(rows + rows[:50], "user_id int, item_id int, category_id int, behavior string").repartition(3)
    plain = [{"user_id": r[0], "item_id": r[1], "behavior": r[3]} for r in rows]
    assert_same_rows(spark_rows(item_pairs.pairs_by_shared_users(frame, least_users, one_in)), expected_pairs(plain, least_users, one_in))


def test_item_pairs_of_long_lists_stay_lists(spark):
    """Made-up events: 20 users with 3,000 items each make 90 million pairs, but no more rows than pairs of blocks."""
    used = spark.range(60_000).selectExpr("'pv' behavior", "cast(id % 20 as int) user_id", "cast(id div 20 % 4 as int) block", "cast(id div 80 as int) slot")
    rows = item_pairs._blocks_of_users(used).selectExpr("count(*) n", "sum(size(left) + size(right)) items").first()
    assert (rows.n, rows["items"]) == (20 * 10, 60_000 * 5)


def test_audience_overlap(spark, tables, events):
    users = defaultdict(set)
    for e in events:
        if e["behavior"] in ("buy", "pv"):
            users[e["item_id"], e["ts"] // DAY, e["behavior"]].add(e["user_id"])
    expected = Counter()
    for item, day in {key[:2] for key in users}:
        viewers, buyers = (set().union(*(users.get((item, d, b), ()) for d in range(day - 6, day + 1))) for b in ("pv", "buy"))
        expected[item, day_of(day * DAY), len(viewers), len(buyers), len(viewers & buyers)] += 1
    assert_same_rows(spark_rows(customers.item_audience_overlap(spark, tables)), expected)  # exact while sets are small


def test_audience_of_large_sets_and_any_hours(spark):
    """Made-up events: 30,000 viewers of one item, of whom a third buy it, over 100 hours."""
    user, hour = F.col("id").cast("int"), F.col("id") % 100
    made = spark.range(30_000).select(user.alias("user_id"), F.lit(7).alias("item_id"), F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"), F.timestamp_seconds(hour * 3600).alias("ts"))
    frame = made.unionAll(made.where("user_id % 3 = 0").withColumn("behavior", F.lit("buy")))
    summaries = audience.hourly_audience(frame).cache()
    for first, end in ((0, 100), (20, 70), (3, 4)):
        row, union = audience.audience_between(summaries, first, end).first(), 300 * (end - first)
        assert abs(row.viewers - union) <= 0.05 * union and abs(row.buyers - union / 3) <= 0.05 * union and abs(row.both - union / 3) <= 0.05 * union


def test_cumulative_visitors(spark, tables, live):
    slots, expected = {e["ts"] // (600 * 1_000_000) for e in live}, Counter()
    for slot in slots:
        seen = [e for e in live if e["ts"] // DAY == slot // 144 and e["ts"] < (slot + 1) * 600_000_000]
        expected[(slot + 1) * 600_000_000, len({e["user_id"] for e in seen}), len({e["user_id"] for e in seen if e["behavior"] == "buy"})] += 1
    assert_same_rows(spark_rows(customers.cumulative_daily_visitors(spark, tables)), expected)


def expected_trends(views, half_life=6, top=10):
    """``views``: item and microseconds."""
    expected = Counter()
    for hour in {us // HOUR for _, us in views}:
        scores, end = Counter(), (hour + 1) * HOUR
        for item, us in views:
            if us < end:
                scores[item] += 0.5 ** ((end - us) / HOUR / half_life)
        ranked = sorted((-math.floor(s * 10_000 + 0.5), item) for item, s in scores.items())
        expected.update((hour * HOUR, k + 1, item, -s / 10_000) for k, (s, item) in enumerate(ranked[:top]) if s)
    return expected


def test_trending_items(spark, tables, live):
    assert_same_rows(spark_rows(customers.trending_items(spark, tables)), expected_trends([(e["item_id"], e["ts"]) for e in live if e["behavior"] == "pv"]))


@pytest.mark.parametrize("half_life", [0.25, 6])
def test_trends_with_gaps_and_ties(spark, half_life):
    """Made-up views: many items with equal scores, long gaps, and hours beyond 500 half-lives."""
    views = [(k * 7 % 31, (k * k * 977 % (3_600 * 40) + (k % 3) * 3_600 * 130) * 1_000_000) for k in range(900)]
    views += [(100 + k, 5_000_000) for k in range(15)] + [(50, 3_600_000_000 * 3_200), (51, 3_600_000_000 * 3_201)]
    frame = spark.createDataFrame([(item, us) for item, us in views], "item_id int, us long").select("item_id", F.timestamp_micros("us").alias("ts"))
    assert_same_rows(spark_rows(trends.trending_items(frame, half_life)), expected_trends(views, half_life))


def test_payload_drift(spark, tables):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    first, counts = {}, Counter()
    for m in brute.read_messages(tables):
        for field, value in (brute.load_object(m["value"]) or {}).items():
            key = m["broker_us"] // HOUR * HOUR, field, kinds[type(value)]
            counts[key] += 1
            first[key] = min(first.get(key, (math.inf,)), (m["broker_us"], m["kafka_partition"], m["kafka_offset"]))
    earliest = {}
    for hour, *rest in counts:
        earliest[tuple(rest)] = min(hour, earliest.get(tuple(rest), hour))
    expected = Counter((*key, n, *first[key][1:], earliest[key[1:]] == key[0]) for key, n in counts.items())
    assert_same_rows(spark_rows(topic.payload_drift(spark, tables)), expected)


def test_payload_fields_name_the_first_record(spark):
    """Made-up records: equal times, offsets against the order of arrival, negative and null positions, and times before 1970."""
    big = 2**63 - 1
    places = [
        (1, 5, 70), (0, 9, 70), (0, 8, 70), (0, 1, 71),  # equal times: the lower partition, then the lower offset
        (2, big, HOUR), (2, 3, HOUR + 1), (3, -big, 2 * HOUR + 1), (3, big, 2 * HOUR),
        (0, 4, 3 * HOUR), (0, None, 3 * HOUR), (None, 6, 4 * HOUR), (0, 2, 4 * HOUR), (0, None, 5 * HOUR + 1), (0, 7, 5 * HOUR),
        (1, 2, None), (0, 5, None), (0, 3, None), (1, 8, -1), (1, 9, -HOUR),
    ]
    frame = spark.createDataFrame([(*p, b'{"a": 1}') for p in places], "kafka_partition int, kafka_offset long, us long, value binary")
    got = profiling.payload_fields(frame.withColumn("broker_ts", F.timestamp_micros("us")))
    nulls_first = lambda place: [(x is not None, x or 0) for x in place]
    hours = defaultdict(list)
    for partition, offset, us in places:
        hours[None if us is None else us // HOUR * HOUR].append((us, partition, offset))
    expected = Counter((hour, "a", "number", len(found), *min(found, key=nulls_first)[1:], None if hour is None else hour == -HOUR) for hour, found in hours.items())
    assert_same_rows(spark_rows(got), expected)


def test_corrected_counts_equal_a_full_recount(spark, tables):
    """The counts before and after are also those of the jobs that report late, repeated and repaired records."""
    number = lambda df: {(r.item_id, r.window_start_ms): (r.buy_cnt, r.view_cnt) for r in df.collect()}
    valid = topic._counted(topic._valid_events(spark, tables))
    late = topic.late_message_report(spark, tables).select("kafka_partition", "kafka_offset")
    published = number(item_window_counts(valid.join(late, ["kafka_partition", "kafka_offset"], "left_anti")))
    messages = {(m["kafka_partition"], m["kafka_offset"]): (m["kafka_partition"], m["message_key"], m["value"]) for m in brute.read_messages(tables)}
    seen, repaired = set(), []
    for r in topic.repair_rejected_messages(spark, tables).collect():
        if (copy := messages[r.kafka_partition, r.kafka_offset]) not in seen:
            seen.add(copy)
            repaired.append((r.item_id, r.behavior, r.ts))
    once = topic.dedup_redelivered_messages(spark, tables).select("item_id", "behavior", "ts")
    right = number(item_window_counts(once.unionAll(spark.createDataFrame(repaired, once.schema))))
    expected = Counter()
    for item, start in published.keys() | right.keys():
        before, after = (side.get((item, start), (0, 0)) for side in (published, right))
        if before != after:
            expected[item, start, start + 60_000, *before, *after] += 1
    assert expected
    assert_same_rows(spark_rows(topic.correct_published_counts(spark, tables)), expected)
