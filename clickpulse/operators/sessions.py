"""Per-user activity sessions split by a gap of inactivity.

Sessionising needs each user's events in time order, and one very active user
may produce a large share of all events -- even of a single minute.  The work
is therefore done in steps so that no task holds a whole user:

1. Events are range partitioned on (user, time).  Spark samples the keys, so
   each range holds about the same number of events whatever the skew, and a
   heavy user's history is cut into consecutive chunks.
2. Partial sessions per (range, user): in time order, an event starts a new
   partial session when it comes ``gap`` or more after the previous one.
3. Per user, partial sessions in start order are chained: a partial starts a
   new session when it begins at or after the end (last event + gap) of all
   earlier ones.  A user has a handful of partials per range, so this step is
   small whatever the user's volume.

The live job takes steps 1 and 2 for each micro-batch and stores the partials;
step 3 joins them when sessions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse import settings


PARTIAL_SESSIONS = "user_id int, p_start timestamp, p_end timestamp, events long, buy_cnt long, view_cnt long"


def user_sessions(events: DataFrame, gap_minutes: int = 30, ranges: int | None = None) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events, buy_cnt, view_cnt.

    ``session_end`` is the last event time plus the gap.  Two consecutive
    events ``gap_minutes`` or more apart fall into different sessions.
    ``ranges`` is the number of (user, time) ranges, by default the
    session's shuffle partitions.
    """
    return join_partial_sessions(partial_sessions(events, gap_minutes, ranges))


def partial_sessions(events: DataFrame, gap_minutes: int = 30, ranges: int | None = None) -> DataFrame:
    """Sessions within each (user, time) range of ``events``, with the columns of ``PARTIAL_SESSIONS``."""
    gap_us = gap_minutes * 60 * 1_000_000
    ranges = ranges or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = events.repartitionByRange(ranges, "user_id", "ts").withColumn("_range", F.spark_partition_id())
    in_range = Window.partitionBy("_range", "user_id").orderBy("ts")
    since_previous = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_range))
    flagged = ranged.withColumn("_new", F.coalesce((since_previous >= gap_us).cast("int"), F.lit(1)))
    flagged = flagged.withColumn(
        "_partial", F.sum("_new").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return flagged.groupBy("_range", "user_id", "_partial").agg(
        F.min("ts").alias("p_start"),
        (F.max("ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("p_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == settings.BEHAVIOR_BUY).alias("buy_cnt"),
        F.count_if(F.col("behavior") == settings.BEHAVIOR_VIEW).alias("view_cnt"),
    ).drop("_range", "_partial")


def join_partial_sessions(partials: DataFrame) -> DataFrame:
    """Whole sessions from partial ones, which may overlap and come from any split of the events."""
    order = Window.partitionBy("user_id").orderBy("p_start", "p_end")
    end_before = F.max("p_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.coalesce(F.col("p_start") >= end_before, F.lit(True))
    chained = partials.withColumn("_new", starts_new.cast("int")).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy("user_id", "_session").agg(
        F.min("p_start").alias("session_start"),
        F.max("p_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("buy_cnt").alias("buy_cnt"),
        F.sum("view_cnt").alias("view_cnt"),
    ).drop("_session")
