"""Routing window counts to the purchase, view and exclusive feeds.

The live routes overlap: a window with both purchases and views reaches the
purchase feed, the view feed and the full feed.  The exclusive routes
(purchases only, views only) carry no window bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOUNDS = ("window_start_ms", "window_end_ms")


def purchased(counts: DataFrame) -> DataFrame:
    """Windows with at least one purchase: item, purchase count, bounds."""
    return counts.filter(F.col("buy_cnt") > 0).select(
        "item_id", F.col("buy_cnt").alias("cnt"), *BOUNDS
    )


def viewed(counts: DataFrame) -> DataFrame:
    """Windows with at least one page view: item, view count, bounds."""
    return counts.filter(F.col("view_cnt") > 0).select(
        "item_id", F.col("view_cnt").alias("cnt"), *BOUNDS
    )


def purchase_only(counts: DataFrame) -> DataFrame:
    """Windows bought in but not viewed, as (item_id, cnt)."""
    return counts.filter((F.col("buy_cnt") > 0) & (F.col("view_cnt") == 0)).select(
        "item_id", F.col("buy_cnt").alias("cnt")
    )


def view_only(counts: DataFrame) -> DataFrame:
    """Windows viewed but not bought in, as (item_id, cnt)."""
    return counts.filter((F.col("view_cnt") > 0) & (F.col("buy_cnt") == 0)).select(
        "item_id", F.col("view_cnt").alias("cnt")
    )
