"""Laws of the window counts over generated events."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.operators import counting, filtering, routing
from clickpulse.schemas import EVENT_SCHEMA

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

# Generated events: a few items, behaviours including odd spellings, times over ten minutes.
events_strategy = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.integers(1, 4),
        st.sampled_from(["buy", "pv", "cart", "fav", "BUY", " pv", "pv "]),
        st.integers(0, 600),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy)
def test_window_count_laws(spark, events):
    rows = [(u, i, 1, b, T0 + dt.timedelta(seconds=s)) for u, i, b, s in events]
    df = filtering.complete_counted_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    counts = counting.item_window_counts(df).cache()
    buys = sum(1 for _, _, b, _ in events if b == "buy")
    views = sum(1 for _, _, b, _ in events if b == "pv")
    totals = counts.agg(F.sum("buy_cnt"), F.sum("view_cnt"), F.count(F.lit(1))).first()
    # every event lies in size / slide = 2 windows
    assert (totals[0] or 0) == 2 * buys
    assert (totals[1] or 0) == 2 * views
    assert counts.filter((F.col("buy_cnt") == 0) & (F.col("view_cnt") == 0)).count() == 0
    assert counts.filter(F.col("window_end_ms") - F.col("window_start_ms") != 60_000).count() == 0
    assert counts.filter(F.col("window_start_ms") % 30_000 != 0).count() == 0
    # the purchase and view routes together cover every row
    keys = {(r.item_id, r.window_start_ms) for r in counts.collect()}
    routed = {(r.item_id, r.window_start_ms) for r in routing.purchased(counts).union(routing.viewed(counts)).collect()}
    assert routed == keys
    assert totals[2] == len(keys)
    counts.unpersist()
