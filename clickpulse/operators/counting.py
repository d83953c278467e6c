"""Conditional counts per key and time window.

The count is one ``groupBy(window, key).agg(count_if ...)``: Spark
pre-aggregates inside each task before the single shuffle, so a hot item
sends one partial row per task and window instead of its raw events, and the
state kept by a streaming run is one counter per behaviour per key and window.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.windows import sliding_window, window_end_ms, window_start_ms

# Output column -> behaviour value of the main job's two counts.
BUY_VIEW_MEASURES = {"buy_cnt": settings.BEHAVIOR_BUY, "view_cnt": settings.BEHAVIOR_VIEW}
# The same rule generalised to every behaviour the store emits.
ALL_BEHAVIOR_MEASURES = {f"{b}_cnt": b for b in settings.ALL_BEHAVIORS}


def window_counts(
    events: DataFrame,
    keys: Iterable[str] = ("item_id",),
    time_col: str = "ts",
    size: str = settings.WINDOW_SIZE,
    slide: str | None = settings.WINDOW_SLIDE,
    measures: Mapping[str, str] = BUY_VIEW_MEASURES,
    behavior_col: str = "behavior",
    bounds: bool = True,
    extra_aggs: Iterable = (),
) -> DataFrame:
    """Count events per key and window, one column per behaviour.

    Only events whose behaviour is one of the measured values take part, so
    every output row has at least one non-zero count.  Returns the keys, the
    counts and (with ``bounds``) ``window_start_ms``/``window_end_ms``.
    """
    keys = list(keys)
    measured = events.filter(F.col(behavior_col).isin(*measures.values()))
    aggs = [F.count_if(F.col(behavior_col) == F.lit(v)).alias(name) for name, v in measures.items()]
    grouped = measured.groupBy(sliding_window(time_col, size, slide).alias("window"), *keys).agg(
        *aggs, *extra_aggs
    )
    extra_names = [c for c in grouped.columns if c not in {"window", *keys, *measures}]
    cols = [*keys, *measures]
    if bounds:
        cols += [window_start_ms().alias("window_start_ms"), window_end_ms().alias("window_end_ms")]
    return grouped.select(*cols, *extra_names)


def item_window_counts(
    events: DataFrame,
    time_col: str = "ts",
    size: str = settings.WINDOW_SIZE,
    slide: str | None = settings.WINDOW_SLIDE,
) -> DataFrame:
    """Purchases and views per item and window: the core count of the job."""
    return window_counts(events, ("item_id",), time_col, size, slide)


def window_totals(counts: DataFrame) -> DataFrame:
    """Store-wide sums of per-item window counts, with the number of active items."""
    return counts.groupBy("window_start_ms", "window_end_ms").agg(
        F.sum("buy_cnt").alias("buy_cnt"),
        F.sum("view_cnt").alias("view_cnt"),
        F.count(F.lit(1)).alias("items"),
    )


def item_totals(events: DataFrame) -> DataFrame:
    """Purchases, views and purchases per view for each item over all events."""
    counted = events.filter(F.col("behavior").isin(*BUY_VIEW_MEASURES.values()))
    totals = counted.groupBy("item_id").agg(
        F.count_if(F.col("behavior") == settings.BEHAVIOR_BUY).alias("buy_cnt"),
        F.count_if(F.col("behavior") == settings.BEHAVIOR_VIEW).alias("view_cnt"),
    )
    rate = F.when(F.col("view_cnt") > 0, F.col("buy_cnt").cast("double") / F.col("view_cnt"))
    return totals.withColumn("rate", rate)
