"""Hand-made golden case: window edges, a duplicate, case sensitivity, overlapping routes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import counting, documents, filtering, ranking, routing
from clickpulse.schemas import EVENT_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_MS = 1704067200000

# Made-up events: (user, item, category, behaviour, seconds after T0).
EVENTS = [
    (1, 10, 1, "pv", 5),
    (5, 30, 3, "cart", 10),
    (6, 30, 3, "BUY", 10),
    (2, 10, 1, "pv", 29),
    (2, 10, 1, "buy", 30),
    (3, 20, 2, "buy", 59),
    (3, 20, 2, "buy", 59),
    (4, 10, 1, "pv", 60),
    (7, None, 1, "pv", 61),
    (8, 10, 1, None, 62),
]

EXPECTED = {
    (10, -30, 30, 0, 2),
    (10, 0, 60, 1, 2),
    (10, 30, 90, 1, 1),
    (10, 60, 120, 0, 1),
    (20, 0, 60, 2, 0),
    (20, 30, 90, 2, 0),
}


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(u, i, c, b, T0 + dt.timedelta(seconds=s)) for u, i, c, b, s in EVENTS]
    events = filtering.complete_counted_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    return counting.item_window_counts(events).cache()


def _as_offsets(rows):
    return {(r[0], (r[1] - T0_MS) // 1000, (r[2] - T0_MS) // 1000, r[3], r[4]) for r in rows}


def test_window_counts(counts):
    rows = counts.select("item_id", "window_start_ms", "window_end_ms", "buy_cnt", "view_cnt").collect()
    assert _as_offsets(rows) == EXPECTED


def test_routes_overlap(counts):
    bought = {(r.item_id, (r.window_start_ms - T0_MS) // 1000, r.cnt) for r in routing.purchased(counts).collect()}
    viewed = {(r.item_id, (r.window_start_ms - T0_MS) // 1000, r.cnt) for r in routing.viewed(counts).collect()}
    assert bought == {(10, 0, 1), (10, 30, 1), (20, 0, 2), (20, 30, 2)}
    assert viewed == {(10, -30, 2), (10, 0, 2), (10, 30, 1), (10, 60, 1)}
    assert sorted(tuple(r) for r in routing.purchase_only(counts).collect()) == [(20, 2), (20, 2)]
    assert sorted(tuple(r) for r in routing.view_only(counts).collect()) == [(10, 1), (10, 2)]


def test_documents_of_one_window(counts):
    docs = documents.feed_documents(counts.filter(F.col("window_start_ms") == T0_MS).filter("item_id = 10"))
    got = {r.index_name: (r.doc_id, json.loads(r.document)) for r in docs.collect()}
    doc_id = f"10:{T0_MS}:{T0_MS + 60000}"
    assert got == {
        "idx_full": (doc_id, {"itemId": "10", "bayCnt": "1", "showCnt": "2",
                              "@timestamp": str(T0_MS), "to": str(T0_MS + 60000)}),
        "idx_bay": (doc_id, {"itemId": "10", "cnt": "1", "@timestamp": str(T0_MS), "to": str(T0_MS + 60000)}),
        "idx_show": (doc_id, {"itemId": "10", "cnt": "2", "@timestamp": str(T0_MS), "to": str(T0_MS + 60000)}),
    }
    actions = {json.dumps(json.loads(r.action), sort_keys=True) for r in documents.bulk_actions(docs).collect()}
    assert json.dumps({"index": {"_index": "idx_bay", "_id": doc_id}}, sort_keys=True) in actions


def test_keyed_documents(counts):
    docs = [json.loads(r.document) for r in documents.keyed_documents(routing.purchase_only(counts)).collect()]
    assert docs == [{"20": 2}, {"20": 2}]


def test_top_items_per_window(counts):
    top = ranking.top_per_window(counts, "view_cnt", 1).collect()
    assert {((r.window_start_ms - T0_MS) // 1000, r.rank, r.item_id) for r in top} == {
        (-30, 1, 10), (0, 1, 10), (30, 1, 10), (60, 1, 10)
    }


def test_allow_list_rejects_null(spark):
    df = spark.createDataFrame([], EVENT_SCHEMA)
    with pytest.raises(ValueError):
        filtering.filter_behaviors(df, ["buy", None])


def test_input_order_and_partitioning_do_not_matter(spark, counts):
    rows = [(u, i, c, b, T0 + dt.timedelta(seconds=s)) for u, i, c, b, s in reversed(EVENTS)]
    shuffled = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(5)
    again = counting.item_window_counts(filtering.complete_counted_events(shuffled))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))
