"""What a user does next: the way from view to cart to purchase, and carts that are left.

Only what follows within a day matters, so each user's history is cut by UTC
date, and cart events and purchases also go to the day before. A task then holds
at most two days of a user, one row a second, however busy the user is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from clickpulse import settings

DAY_US = 86_400_000_000


def _is(behavior: str) -> Column:
    return F.col("behavior") == behavior


def _moments(events: DataFrame, keys: list[str], starts: Column, follows: Column, **kinds: Column) -> tuple[DataFrame, WindowSpec]:
    """One row per key, day and instant, with a flag for each kind of event; and a window over what is at or after it."""
    at = F.unix_micros("ts")
    day = F.floor(at / DAY_US)
    days = F.when(follows, F.array(day - 1, day)).when(starts, F.array(day))
    placed = events.select(*keys, at.alias("at"), F.explode(days).alias("day"), *(c.alias(k) for k, c in kinds.items()))
    moments = placed.groupBy(*keys, "day", "at").agg(*(F.bool_or(k).alias(k) for k in kinds))
    return moments, Window.partitionBy(*keys, "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def purchase_paths(events: DataFrame) -> DataFrame:
    """How far each user got within 24 hours from the views of each UTC day.

    A path is a view, a cart event and a purchase, each at or after the one
    before, the purchase at most 24 hours after the view; items may differ.
    Returns ``user_id``, ``day``, ``steps`` (3 for a path, 2 if only a cart event
    follows, else 1) and ``fastest_s``, the seconds of the shortest path.
    """
    viewed, carted, bought = map(_is, (settings.BEHAVIOR_VIEW, settings.BEHAVIOR_CART, settings.BEHAVIOR_BUY))
    moments, later = _moments(events, ["user_id"], viewed, carted | bought, viewed=viewed, carted=carted, bought=bought)
    next_of = lambda kind, value: F.min(F.when(F.col(kind), value)).over(later)
    found = moments.withColumns({"cart_at": next_of("carted", F.col("at")), "buy_at": next_of("bought", F.col("at"))})
    found = found.withColumn("done_at", next_of("carted", F.col("buy_at")))
    took, in_time = F.col("done_at") - F.col("at"), F.col("done_at") - F.col("at") <= DAY_US
    steps = F.when(in_time, 3).when(F.col("cart_at") - F.col("at") <= DAY_US, 2).otherwise(1)
    views = found.where(F.col("viewed") & (F.floor(F.col("at") / DAY_US) == F.col("day")))
    return views.groupBy("user_id", "day").agg(F.max(steps).alias("steps"), F.floor(F.min(F.when(in_time, took)) / 1_000_000).cast("long").alias("fastest_s")).select(
        "user_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "steps", "fastest_s"
    )


def abandoned_carts(events: DataFrame, until: Column) -> DataFrame:
    """Cart events that no purchase of the item by the user followed within 24 hours.

    Only those whose 24 hours are over at ``until`` (microseconds). Returns
    ``user_id``, ``item_id`` and ``carted_at``, each once.
    """
    carted, bought = _is(settings.BEHAVIOR_CART), _is(settings.BEHAVIOR_BUY)
    moments, later = _moments(events, ["user_id", "item_id"], carted, bought, carted=carted, bought=bought)
    bought_at = F.min(F.when(F.col("bought"), F.col("at"))).over(later)
    carts = moments.withColumn("bought_at", bought_at).where(F.col("carted") & (F.floor(F.col("at") / DAY_US) == F.col("day")))
    left = carts.where((F.col("at") + DAY_US <= until) & (F.col("bought_at").isNull() | (F.col("bought_at") - F.col("at") > DAY_US)))
    return left.select("user_id", "item_id", F.timestamp_micros("at").alias("carted_at"))
