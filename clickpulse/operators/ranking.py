"""Top items per window.

``row_number() <= k`` over a per-window ranking lets Spark insert a partial
per-task top-k (WindowGroupLimit) before the shuffle, so each task ships at
most k rows per window however many items were active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_window(counts: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The k items with the largest ``measure`` in each window (ties by item id)."""
    order = Window.partitionBy("window_start_ms", "window_end_ms").orderBy(
        F.col(measure).desc(), F.col("item_id").asc()
    )
    ranked = counts.filter(F.col(measure) > 0).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "window_start_ms", "window_end_ms", F.col("rank").cast("int").alias("rank"), "item_id", measure
    )
