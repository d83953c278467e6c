"""Windows of several lengths, added up from shared panes."""

from collections import Counter

import pytest

from clickpulse.operators import counting, panes
from clickpulse.plans import backfill
from tests.compare import assert_same_rows, spark_rows


def test_equal_to_one_count_per_length(spark, sf001):
    each = backfill.item_window_counts(spark, sf001).unionByName(backfill.tumbling_hourly_item_counts(spark, sf001))
    each = each.unionByName(backfill.log_short_window_counts(spark, sf001).select(*each.columns))
    assert_same_rows(spark_rows(backfill.multi_length_window_counts(spark, sf001)), spark_rows(each), "several lengths")


def test_all_lengths_share_one_scan(spark, sf001):
    plan = backfill.multi_length_window_counts(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_slides_that_do_not_divide_the_size(spark):
    """Made-up events around the epoch, with windows of 50 s every 20 s."""
    seconds = [-61, -60, -1, 0, 9, 10, 19, 20, 49, 50, 50, None]
    rows = [(i % 2, "buy" if i % 3 else "pv", s) for i, s in enumerate(seconds)] + [(None, "buy", 5), (1, "cart", 5)]
    events = spark.createDataFrame(rows, "item_id int, behavior string, s long").selectExpr("item_id", "behavior", "timestamp_seconds(s) AS ts")
    windows = [(50_000, 20_000), (50_000, 20_000)]
    assert panes.pane_ms(windows) == 10_000
    found = panes.windows_from_panes(panes.item_pane_counts(events, 10_000), windows)
    expected = counting.item_window_counts(events, "ts", "50 seconds", "20 seconds").select(*found.columns)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))


@pytest.mark.parametrize("windows", [[], [(0, 0)], [(10, 20)], [(10, 0)]])
def test_impossible_windows_are_refused(windows):
    with pytest.raises(ValueError):
        panes.pane_ms(windows)
