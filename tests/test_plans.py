"""Physical plans: one shuffle for the core count, pruned scans, no Python in hot paths."""

from clickpulse.operators.documents import feed_documents
from clickpulse.plans import backfill, index, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_count_has_one_exchange_and_no_python(spark, sf001):
    df = backfill.item_window_counts(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Expand" in plan
    assert "ReadSchema: struct<user_id:int,item_id:int,category_id:int,behavior:string,ts:timestamp>" in plan


def test_core_count_pushes_the_behaviour_filter_into_the_scan(spark, sf001):
    plan = backfill.item_window_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(behavior" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = backfill.item_conversion_rates(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<user_id:int,item_id:int,category_id:int,behavior:string,ts:timestamp>" in plan
    plan = topic.redelivery_summary(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<kafka_partition:int,message_key:binary,value:binary>" in plan


def test_redelivery_shuffles_digests_not_payloads(spark, sf001):
    plan = topic.dedup_redelivered_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert "_digest" in exchanges[0] and "value" not in exchanges[0]


def test_decoding_parses_once(spark, sf001):
    plan = topic.decode_events(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("parseJson") == 1


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = backfill.top_viewed_items(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_feed_documents_scan_once(spark, sf001):
    plan = feed_documents(backfill.log_item_counts(spark, sf001))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Generate" in plan


def test_compaction_has_no_sort_merge_join(spark, sf001):
    plan = index.compact_index_documents(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan


def test_payload_fields_are_counted_without_sorting_them(spark, sf001):
    plan = topic.payload_drift(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    above = plan[: plan.index("Generate variant_explode")].splitlines()
    assert [line for line in above if "Aggregate" in line][-1].lstrip(" +-").startswith("HashAggregate")


def test_distinct_users_are_shuffled_by_window_number(spark, sf001):
    lines = _plan(backfill.exact_distinct_users_per_item_window(spark, sf001)).splitlines()
    shuffled = [below.partition("output=")[2] for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 2
    assert all("number" in columns and "window" not in columns and "behavior" not in columns for columns in shuffled)
