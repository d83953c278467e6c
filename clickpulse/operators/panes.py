"""Counts of several window lengths from one pass over the events.

Events are counted once in panes, short stretches of time that every wanted
window is made of. Windows of any length are then sums of panes, so a further
length costs no further scan, and a hot item costs at most one row per pane,
however many events it has. Panes can be stored and added up later.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.counting import BUY_VIEW_MEASURES


def pane_ms(windows: Sequence[tuple[int, int]]) -> int:
    """The longest pane that all ``windows``, pairs of size and slide in ms, are made of."""
    if not windows or any(not 0 < slide <= size for size, slide in windows):
        raise ValueError("each window needs a size and a slide of at most that size, both above zero")
    return gcd(*(length for window in windows for length in window))


def item_pane_counts(events: DataFrame, pane: int, time_col: str = "ts") -> DataFrame:
    """Purchases and views per item and pane of ``pane`` ms: ``item_id``, ``pane_start_ms`` and the counts.

    Panes start at multiples of their length since the epoch. Events without a
    time, and those of other behaviours, don't count.
    """
    ms = F.unix_millis(time_col)
    counted = events.where(F.col("behavior").isin(*BUY_VIEW_MEASURES.values()) & F.col(time_col).isNotNull())
    return counted.groupBy("item_id", (ms - F.pmod(ms, F.lit(pane))).alias("pane_start_ms")).agg(
        *(F.count_if(F.col("behavior") == value).alias(name) for name, value in BUY_VIEW_MEASURES.items())
    )


def windows_from_panes(panes: DataFrame, windows: Sequence[tuple[int, int]]) -> DataFrame:
    """Add panes up to all ``windows``, pairs of size and slide in ms.

    Each length must be a multiple of the panes' own. Returns ``item_id``, the
    counts, ``window_start_ms`` and ``window_end_ms``, for each window with a
    counted event; the bounds tell windows of different lengths apart.
    """
    at = F.col("pane_start_ms")
    bounds = []
    for size, slide in dict.fromkeys(windows):
        last = at - F.pmod(at, F.lit(slide))
        for back in range(0, size, slide):
            start = last - back
            bounds.append(F.when(start + size > at, F.struct(start.alias("window_start_ms"), (start + size).alias("window_end_ms"))))
    placed = panes.select("item_id", *BUY_VIEW_MEASURES, F.explode(F.array_compact(F.array(*bounds))).alias("window"))
    return placed.groupBy("item_id", "window").agg(*(F.sum(name).alias(name) for name in BUY_VIEW_MEASURES)).select(
        "item_id", *BUY_VIEW_MEASURES, "window.window_start_ms", "window.window_end_ms"
    )
