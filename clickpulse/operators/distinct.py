"""Distinct buyers and viewers per item window, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.windows import duration_us, sliding_window, window_end_ms, window_start_ms

OUT = ["item_id", "window_start_ms", "window_end_ms", "buyers", "viewers"]


def exact_window_users(
    events: DataFrame, size: str = settings.WINDOW_SIZE, slide: str | None = settings.WINDOW_SLIDE
) -> DataFrame:
    """Exact distinct users per item window and behaviour.

    First one row per (window, item, user) -- combined inside each task before
    the shuffle, and spread by user, so a hot item takes many tasks -- then a
    plain conditional count per item window. Both shuffles carry windows by
    number, which takes far fewer bytes than their bounds.
    """
    size_us, slide_us = duration_us(size), duration_us(slide or size)
    number = F.call_function("div", F.unix_micros(sliding_window("ts", size, slide)["start"]), slide_us)
    users = events.select(number.alias("number"), "item_id", "user_id", "behavior").groupBy("number", "item_id", "user_id").agg(
        F.bool_or(F.col("behavior") == settings.BEHAVIOR_BUY).alias("buys"),
        F.bool_or(F.col("behavior") == settings.BEHAVIOR_VIEW).alias("views"),
    )
    counts = users.groupBy("number", "item_id").agg(F.count_if("buys").alias("buyers"), F.count_if("views").alias("viewers"))
    start = F.col("number") * slide_us
    bounds = F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + size_us).alias("end"))
    return counts.withColumn("window", bounds).select(
        "item_id", window_start_ms().alias("window_start_ms"), window_end_ms().alias("window_end_ms"),
        "buyers", "viewers",
    )


def approx_window_users(
    events: DataFrame,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
    lg_config_k: int = 12,
) -> DataFrame:
    """HyperLogLog estimates of distinct buyers and viewers per item window.

    Uses Spark's DataSketches HLL aggregate: a sketch holds a plain list of
    hashes while a group is small (exact, and a few bytes for the typical
    item window) and turns into a fixed array of ``2**lg_config_k`` registers
    once it grows, so a hot item's state stays bounded (relative standard
    error about 1.04 / sqrt(2**lg_config_k), 1.6% at the default).  Sketches
    merge across tasks.  A behaviour with no users estimates 0.
    """
    buyer = F.when(F.col("behavior") == settings.BEHAVIOR_BUY, F.col("user_id"))
    viewer = F.when(F.col("behavior") == settings.BEHAVIOR_VIEW, F.col("user_id"))
    counts = events.groupBy(sliding_window("ts", size, slide).alias("window"), "item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(buyer, lg_config_k)).alias("buyers"),
        F.hll_sketch_estimate(F.hll_sketch_agg(viewer, lg_config_k)).alias("viewers"),
    )
    return counts.select(
        "item_id", window_start_ms().alias("window_start_ms"), window_end_ms().alias("window_end_ms"),
        "buyers", "viewers",
    )


def behavior_funnel(events: DataFrame, behaviors=settings.ALL_BEHAVIORS) -> DataFrame:
    """Per item, the distinct users at each behaviour step, and buyers per viewer.

    Users are deduplicated per (item, behaviour) first -- a shuffle on all
    three columns, pre-aggregated in each task -- so a hot item's users are
    spread over many tasks before the per-item count.
    """
    steps = events.filter(F.col("behavior").isin(*behaviors)).select("item_id", "behavior", "user_id").dropDuplicates()
    names = {"pv": "viewers", "cart": "carters", "fav": "favers", "buy": "buyers"}
    funnel = steps.groupBy("item_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(names.get(b, f"{b}_users")) for b in behaviors]
    )
    rate = F.when(F.col("viewers") > 0, F.col("buyers").cast("double") / F.col("viewers"))
    return funnel.withColumn("buyers_per_viewer", rate)


def visitors_since_midnight(events: DataFrame, minutes: int = 10) -> DataFrame:
    """Distinct users, and distinct buyers, from midnight UTC to the end of each slot of ``minutes`` that has an event.

    A user counts in the slot of their first event of the day, and those numbers
    are summed up through the day. ``minutes`` must divide a day.
    """
    slot_s = minutes * 60
    slot, per_day = F.floor(F.unix_micros("ts") / (slot_s * 1_000_000)), 86_400 // slot_s
    seen = events.groupBy("user_id", slot.alias("slot")).agg(F.bool_or(F.col("behavior") == settings.BEHAVIOR_BUY).alias("bought"))
    seen = seen.withColumn("day", F.floor(F.col("slot") / per_day))
    users = Window.partitionBy("user_id", "day")
    first = {"is_new": F.min("slot").over(users) == F.col("slot"), "buys_first": F.min(F.when(F.col("bought"), F.col("slot"))).over(users) == F.col("slot")}
    new = seen.withColumns(first).groupBy("day", "slot").agg(F.count_if("is_new").alias("visitors"), F.count_if("buys_first").alias("buyers"))
    so_far = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.select(F.timestamp_seconds((F.col("slot") + 1) * slot_s).alias("slot_end"), *(F.sum(c).over(so_far).alias(c) for c in ("visitors", "buyers")))
