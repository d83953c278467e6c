"""Items whose views weigh less the older they are.

An item's score at the end of an hour follows from the hours that have views of
it. Between them it only decays, and all items decay alike, so an item without
new views can rank among the best only if it is close to the best of some
earlier hour. Other hours of it are never made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

HOUR_US = 3_600_000_000


def _scores(views: DataFrame, half_life: float) -> DataFrame:
    """``item_id``, ``hour``, ``score`` at its end, and the item's next hour with views, for each hour with views of the item.

    Sums are kept in units that grow with time. So that these stay within a
    double, they start anew every 500 half-lives; hours also count in the period
    after theirs, and older ones no longer matter.
    """
    at = F.unix_micros("ts")
    hour = F.floor(at / HOUR_US)
    age = ((hour + 1) * HOUR_US - at) / (half_life * HOUR_US)
    fresh = views.groupBy("item_id", hour.alias("hour")).agg(F.sum(F.pow(F.lit(0.5), age)).alias("fresh"))
    period = int(500 * half_life)
    own = F.floor(F.col("hour") / period)
    placed = fresh.select("item_id", "hour", "fresh", own.alias("own"), F.explode(F.array(own, own + 1)).alias("period"))
    unit = F.pow(F.lit(2.0), (F.col("hour") - F.col("period") * period) / half_life)
    in_order = Window.partitionBy("item_id", "period").orderBy("hour")
    total = F.sum(F.col("fresh") * unit).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scored = placed.withColumns({"score": total / unit, "next": F.lead("hour").over(in_order)})
    return scored.where("own = period").select("item_id", "hour", "score", "next")


def trending_items(views: DataFrame, half_life: float = 6, top: int = 10, digits: int = 4) -> DataFrame:
    """The ``top`` items at the end of each UTC hour that has views, by views that halve in weight every ``half_life`` hours.

    Scores are rounded to ``digits`` decimals; equal ones rank by the lower
    item_id, and items at 0 are left out. Returns ``hour_start``, ``rank``,
    ``item_id`` and ``score``.
    """
    scores = materialize(_scores(views, half_life))
    best = scores.withColumn("rank", F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score")))).where(F.col("rank") <= top)
    hours = best.groupBy("hour").agg(F.max(F.when(F.col("rank") == top, F.col("score"))).alias("last"))
    # One row an hour: what the best items of this or an earlier hour still have at least.
    grown = F.max(F.log2("last") + F.col("hour") / half_life).over(Window.orderBy("hour"))
    bars = materialize(hours.select("hour", F.coalesce(F.pow(F.lit(2.0), grown - F.col("hour") / half_life), F.lit(0.0)).alias("bar")))

    tie = 1.01 * 10.0**-digits  # scores further apart never round to the same
    halvings = lambda ratio: F.floor(half_life * F.log2(ratio))
    behind = F.col("bar") - F.col("score")
    first = F.col("hour") + F.when(behind > tie, halvings(behind / tie)).otherwise(0)
    last = F.least(F.col("hour") + halvings(F.col("score") / (0.49 * 10.0**-digits)), F.col("next") - 1)
    lasting = scores.join(bars, "hour").select("item_id", "score", F.col("hour").alias("since"), first.alias("first"), last.alias("last")).where("first <= last")
    later = lasting.select("item_id", "since", "score", F.explode(F.sequence("first", "last")).alias("hour"))
    decayed = later.withColumn("score", F.col("score") * F.pow(F.lit(0.5), (F.col("hour") - F.col("since")) / half_life)).join(bars, "hour")
    current = decayed.where(F.col("score") >= F.col("bar") - tie).groupBy("hour", "item_id").agg(F.round(F.max("score"), digits).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score"), "item_id"))
    return current.withColumn("rank", rank).where(F.col("rank") <= top).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "item_id", "score")
