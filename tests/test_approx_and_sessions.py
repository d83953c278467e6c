"""Approximate queries within their stated error; sessions for a very active user."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import distinct, sessions
from clickpulse.plans import backfill
from clickpulse.schemas import EVENT_SCHEMA
from tests.compare import assert_same_rows, spark_rows


def test_approx_distinct_users_within_error(spark, sf001):
    exact = {(r.item_id, r.window_start_ms): (r.buyers, r.viewers)
             for r in backfill.exact_distinct_users_per_item_window(spark, sf001).collect()}
    approx = {(r.item_id, r.window_start_ms): (r.buyers, r.viewers)
              for r in backfill.approx_distinct_users_per_item_window(spark, sf001).collect()}
    assert set(exact) == set(approx)
    within_10 = total = 0
    for key, pair in exact.items():
        for e, a in zip(pair, approx[key]):
            if e == 0:
                assert a == 0
                continue
            total += 1
            within_10 += abs(a - e) <= 0.1 * e
            assert abs(a - e) <= 0.25 * e
    assert within_10 >= 0.95 * total


@pytest.mark.parametrize("size, slide", [(60, 30), (50, 20), (30, None), (1500, 600)])
def test_exact_distinct_users_with_odd_rows(spark, size, slide):
    """Made-up events: repeats, nulls, an uncounted behaviour, and times around midnight of 1 January 1970."""
    rows = [(k * k % 5 or None, k * 7 % 3 or None, ("buy", "pv", "cart", "pv", None)[k % 5], None if k % 50 == 9 else (k * 37 % 1900 - 950) * 1_000_000 - k % 2) for k in range(700)]
    rows += [(1, 1, "buy", year * 31_556_952_000_000 + k * 10_000_000) for year in (300, 5_000) for k in range(20)]  # beyond what a double counts exactly
    users = {}
    for user, item, behavior, us in rows * 2:
        if us is not None:
            step = (slide or size) * 1_000_000
            for start in range(us // step * step, us - size * 1_000_000, -step):
                users.setdefault((item, start // 1000, start // 1000 + size * 1000), set()).add((behavior, user))
    expected = Counter((*key, *(sum(b == counted for b, _ in found) for counted in ("buy", "pv"))) for key, found in users.items())
    frame = spark.createDataFrame(rows * 2, "user_id int, item_id int, behavior string, us long").withColumn("ts", F.timestamp_micros("us"))
    got = distinct.exact_window_users(frame, f"{size} seconds", slide and f"{slide} seconds")
    assert_same_rows(spark_rows(got), expected)


def test_approx_view_quantiles_within_rank_error(spark, sf001):
    counts = backfill.log_item_counts(spark, sf001)
    per_window = {}
    for r in counts.filter("view_cnt > 0").select("window_start_ms", "view_cnt").collect():
        per_window.setdefault(r.window_start_ms, []).append(r.view_cnt)
    rows = backfill.approx_view_count_quantiles(spark, sf001).collect()
    assert {r.window_start_ms for r in rows} == set(per_window)
    for r in rows:
        values = sorted(per_window[r.window_start_ms])
        n = len(values)
        assert r.n_items == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _brute_sessions(rows, gap_s=1800):
    out = []
    by_user = {}
    for u, ts, b in rows:
        by_user.setdefault(u, []).append((ts, b))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for ts, b in evs:
            if cur is None or (ts - cur["last"]).total_seconds() >= gap_s:
                if cur:
                    out.append(cur)
                cur = {"u": u, "start": ts, "last": ts, "n": 0, "buy": 0, "pv": 0}
            cur["last"] = ts
            cur["n"] += 1
            cur["buy"] += b == "buy"
            cur["pv"] += b == "pv"
        out.append(cur)
    return out


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_sessions_split_a_hot_user_across_ranges(spark, ranges):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up activity: a user active every 7 s for two hours (one long session crossing
    # many buckets), then a 30-minute pause exactly, then more; a second user with gaps.
    for k in range(0, 7200, 7):
        rows.append((1, t0 + dt.timedelta(seconds=k), "pv" if k % 3 else "buy"))
    rows.append((1, t0 + dt.timedelta(seconds=7196 + 1800), "pv"))
    rows.append((1, t0 + dt.timedelta(seconds=7196 + 1800), "cart"))
    for k in (0, 1799, 3598, 5500):
        rows.append((2, t0 + dt.timedelta(seconds=k), "buy"))
    df = spark.createDataFrame([(u, 1, 1, b, ts) for u, ts, b in rows], EVENT_SCHEMA)
    got = sessions.user_sessions(df, 30, ranges)
    expected = {}
    for s in _brute_sessions(rows):
        key = (s["u"], int(s["start"].timestamp() * 1e6), int((s["last"] + dt.timedelta(minutes=30)).timestamp() * 1e6),
               s["n"], s["buy"], s["pv"])
        expected[key] = expected.get(key, 0) + 1
    assert_same_rows(spark_rows(got.select("user_id", "session_start", "session_end", "events", "buy_cnt", "view_cnt")),
                     Counter(expected), "sessions")


def test_approx_distinct_users_on_a_hot_item(spark):
    from clickpulse.operators.distinct import approx_window_users

    # Made-up traffic: 20,000 distinct viewers and 300 buyers of one item within one window.
    t0 = dt.datetime(2024, 3, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
    views = spark.range(20_000).select(
        F.col("id").cast("int").alias("user_id"), F.lit(7).alias("item_id"), F.lit(1).alias("category_id"),
        F.lit("pv").alias("behavior"), F.lit(t0).alias("ts"))
    buys = views.limit(300).withColumn("behavior", F.lit("buy"))
    got = approx_window_users(views.unionByName(buys)).collect()
    assert len(got) == 2
    for r in got:
        assert abs(r.viewers - 20_000) <= 0.05 * 20_000
        assert r.buyers == 300
