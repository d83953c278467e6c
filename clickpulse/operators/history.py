"""Events of the backfill files and the topic as one history."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.windows import ms_to_date
from clickpulse.schemas import EVENT_COLUMNS


def distinct_events(*sources: DataFrame) -> DataFrame:
    """Each event of the sources once, with its UTC date and how often it was loaded or delivered."""
    events = functools.reduce(DataFrame.unionByName, (s.select(*EVENT_COLUMNS) for s in sources))
    counted = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*EVENT_COLUMNS, ms_to_date(F.unix_millis("ts")).alias("event_date"), "copies")


def incomplete_rows(events: DataFrame) -> DataFrame:
    """Typed rows that lack a field, with the name of the first missing one as ``error``."""
    missing = F.coalesce(*(F.when(F.col(c).isNull(), F.lit(c)) for c in EVENT_COLUMNS))
    return events.select(*EVENT_COLUMNS, missing.alias("error")).where("error is not null")


def last_view_before_purchase(events: DataFrame) -> DataFrame:
    """Each purchase (user, item, time) with the buyer's latest view of the item up to then.

    Events are first reduced to one row per user, item and instant, so a busy
    pair sorts no more rows than it has distinct times.
    """
    bought, viewed = F.col("behavior") == settings.BEHAVIOR_BUY, F.col("behavior") == settings.BEHAVIOR_VIEW
    times = (
        events.where(bought | viewed)
        .groupBy("user_id", "item_id", "ts")
        .agg(F.bool_or(bought).alias("bought"), F.bool_or(viewed).alias("viewed"))
    )
    so_far = Window.partitionBy("user_id", "item_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = times.withColumn("viewed_at", F.max(F.when(F.col("viewed"), F.col("ts"))).over(so_far)).where("bought")
    wait = F.floor((F.unix_micros("ts") - F.unix_micros("viewed_at")) / F.lit(1_000_000))
    return last.select("user_id", "item_id", F.col("ts").alias("bought_at"), "viewed_at", wait.cast("long").alias("wait_s"))
