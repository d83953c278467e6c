"""Corrections of event-time counts that were published while records came in.

What was published counts every copy of a record and leaves out late ones. The
right counts have each message once, whenever it came, and also the rejected
records that could be repaired. Both follow from one row for each message: how
many times it was published and how many times it should have been.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.windows import sliding_window, window_end_ms, window_start_ms
from clickpulse.operators.decoding import rows_where, with_decoded
from clickpulse.operators.lateness import is_late
from clickpulse.operators.redelivery import value_digest
from clickpulse.operators.repair import repair_rejected
from clickpulse.session import materialize

EVENT = ["item_id", "behavior", "ts"]


def _message_counts(messages: DataFrame) -> DataFrame:
    """``item_id``, ``behavior``, ``ts`` of each counted message, with ``before`` and ``after``: how often it was and should be counted."""
    decoded = with_decoded(messages.withColumn("digest", value_digest()))
    rejected = F.col("error").isNotNull()
    copy = ["kafka_partition", "message_key", "digest"]
    records = decoded.withColumn("value", F.when(rejected, F.col("value")))
    wanted = rejected | F.col("behavior").isin(*settings.COUNTED_BEHAVIORS)
    records = materialize(rows_where(records, wanted, [*copy, "kafka_offset", "broker_ts", "error", "value", *EVENT]))
    on_time = F.count_if(~is_late(F.col("ts"), F.col("broker_ts")))
    valid = records.where("error is null").groupBy(*copy, *EVENT).agg(on_time.alias("before"))
    again = repair_rejected(records.where("error is not null").dropDuplicates(copy).drop(*EVENT))
    repaired = rows_where(again, F.col("repaired") & F.col("behavior").isin(*settings.COUNTED_BEHAVIORS), EVENT)
    return valid.select(*EVENT, "before", F.lit(1).alias("after")).unionByName(repaired.select(*EVENT, F.lit(0).alias("before"), F.lit(1).alias("after")))


def count_corrections(messages: DataFrame, size: str = settings.WINDOW_SIZE, slide: str = settings.WINDOW_SLIDE) -> DataFrame:
    """Item windows whose published and right counts differ, with both.

    Returns ``item_id``, ``window_start_ms``, ``window_end_ms``, ``buy_before``,
    ``view_before``, ``buy_after`` and ``view_after``. Published counts with these
    rows in their place equal a full recount.
    """
    count = lambda when, behavior: F.sum(F.when(F.col("behavior") == behavior, F.col(when)).otherwise(0))
    names = {f"{name}_{when}": count(when, behavior) for when in ("before", "after") for name, behavior in (("buy", settings.BEHAVIOR_BUY), ("view", settings.BEHAVIOR_VIEW))}
    counts = _message_counts(messages).groupBy(sliding_window("ts", size, slide).alias("window"), "item_id").agg(*(c.alias(n) for n, c in names.items()))
    changed = counts.where("buy_before != buy_after or view_before != view_after")
    return changed.select("item_id", window_start_ms().alias("window_start_ms"), window_end_ms().alias("window_end_ms"), *names)
