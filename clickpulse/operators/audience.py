"""Who viewed and who bought an item, over any range of hours, from stored summaries.

A summary is a theta sketch of the users of one item in one hour. Sketches can
be united over hours and intersected between behaviours; they are exact up to
4,096 users and within some 3% beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.windows import ms_to_date

SUMMARY = "item_id int, hour long, viewers binary, buyers binary, day date"
HOUR_US = 3_600_000_000


def hourly_audience(events: DataFrame) -> DataFrame:
    """Sketches of the viewers and the buyers of each item per UTC hour (hours since 1970), with the ``day`` to file them by."""
    hour = F.floor(F.unix_micros("ts") / HOUR_US)
    users = lambda behavior: F.theta_sketch_agg(F.when(F.col("behavior") == behavior, F.col("user_id")))
    counted = events.where(F.col("behavior").isin(*settings.COUNTED_BEHAVIORS))
    sketches = counted.groupBy("item_id", hour.alias("hour")).agg(users(settings.BEHAVIOR_VIEW).alias("viewers"), users(settings.BEHAVIOR_BUY).alias("buyers"))
    return sketches.withColumn("day", ms_to_date(F.col("hour") * 3_600_000))


def _united(summaries: DataFrame, *keys: str, **more) -> DataFrame:
    return summaries.groupBy(*keys).agg(*(F.theta_union_agg(c).alias(c) for c in ("viewers", "buyers")), *(c.alias(k) for k, c in more.items()))


def _estimates(united: DataFrame, *keys: str) -> DataFrame:
    both = F.theta_intersection("viewers", "buyers")
    return united.select(*keys, *(F.theta_sketch_estimate(c).alias(name) for c, name in (("viewers", "viewers"), ("buyers", "buyers"), (both, "both"))))


def audience_between(summaries: DataFrame, first_hour: int, end_hour: int) -> DataFrame:
    """``viewers``, ``buyers`` and ``both`` of each item from ``first_hour`` up to, not including, ``end_hour``."""
    return _estimates(_united(summaries.where((F.col("hour") >= first_hour) & (F.col("hour") < end_hour)), "item_id"), "item_id")


def rolling_audience(summaries: DataFrame, days: int = 7) -> DataFrame:
    """The same for each item and each day with an event of it, over that day and those before it, ``days`` in all."""
    daily = _united(summaries, "item_id", "day")
    spread = daily.select("item_id", "viewers", "buyers", F.col("day").alias("own"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("day", k))).alias("day"))
    united = _united(spread, "item_id", "day", active=F.bool_or(F.col("own") == F.col("day")))
    return _estimates(united.where("active"), "item_id", "day")
