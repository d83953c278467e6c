"""Late records: arrivals after every window holding their event time has closed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.operators import counting
from clickpulse.session import materialize

SLIDE_MS = 30_000
SIZE_MS = 60_000


def last_window_end_ms(ts: Column, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> Column:
    """End of the last sliding window holding ``ts``: floor(ts / slide) * slide + size."""
    return F.floor(F.unix_millis(ts) / F.lit(slide_ms)) * F.lit(slide_ms) + F.lit(size_ms)


def is_late(ts: Column, arrival: Column, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> Column:
    """True when the record arrived at or after its last window's end."""
    return F.unix_micros(arrival) >= last_window_end_ms(ts, size_ms, slide_ms) * F.lit(1000)


def lateness_ms(ts: Column, arrival: Column) -> Column:
    """Arrival minus event time in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(arrival) - F.unix_micros(ts)) / F.lit(1000)).cast("bigint")


def late_records(events: DataFrame) -> DataFrame:
    """Decoded events (with ``broker_ts``) that arrived after their windows closed."""
    late = events.filter(is_late(F.col("ts"), F.col("broker_ts")))
    return late.withColumn("lateness_ms", lateness_ms(F.col("ts"), F.col("broker_ts")))


def late_window_corrections(events: DataFrame) -> DataFrame:
    """Full event-time counts of exactly the item windows a late record touched.

    One aggregation computes the counts and whether any counted record of the
    window was late; windows without a late record are dropped afterwards.
    """
    flagged = events.withColumn("_late", is_late(F.col("ts"), F.col("broker_ts")))
    counts = counting.window_counts(
        flagged, ("item_id",), "ts", settings.WINDOW_SIZE, settings.WINDOW_SLIDE,
        extra_aggs=[F.max("_late").alias("_touched")],
    )
    return counts.filter(F.col("_touched")).drop("_touched")


def arrival_delay_seconds(ts: Column, arrival: Column) -> Column:
    """Arrival minus event time in seconds (negative when the event clock is ahead)."""
    return (F.unix_micros(arrival) - F.unix_micros(ts)).cast("double") / F.lit(1_000_000.0)


def arrival_delay_quantiles(events: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per partition: valid records and approximate p50/p95/p99 of arrival delay."""
    delays = events.select("kafka_partition", arrival_delay_seconds(F.col("ts"), F.col("broker_ts")).alias("d"))
    agg = delays.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "kafka_partition", "n",
        F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"),
    )


def _running_max_before():
    """A ``mapInPandas`` function: per partition (one arrival range, sorted), the
    greatest event time among the earlier records.

    Built by a factory so that the function travels to executors by value.
    """

    def scan(batches):
        best = None
        for pdf in batches:
            ts = pdf["_ts_us"].to_numpy(dtype="int64")
            if len(ts) == 0:
                pdf["_within"] = pd.Series([], dtype="Int64")
                yield pdf
                continue
            running = np.maximum.accumulate(ts)
            before = pd.Series(running, dtype="Int64").shift(1)
            if best is not None:
                before.iloc[0] = best
                before = before.where(before > best, best).astype("Int64")
            best = int(running[-1]) if best is None else max(best, int(running[-1]))
            pdf["_within"] = before.to_numpy()
            yield pdf

    return scan


def watermark_drops(
    events: DataFrame,
    delay_ms: int = 100,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    ranges: int | None = None,
) -> DataFrame:
    """Events an event-time stream with a ``delay_ms`` watermark drops, per item window.

    Records are taken one at a time in arrival order (broker_ts, partition,
    offset).  The watermark a record meets is the greatest event time among
    the counted records that arrived before it, minus the delay; the record
    is dropped from each of its windows whose end is at or before that
    watermark (it can still count in a later, open window).  This is the
    finest batching: a micro-batch run judges batch N against the event
    times of batches up to N-2, so it drops at most what is counted here.

    The running maximum is a distributed prefix scan.  Records are range
    partitioned on the arrival order -- Spark samples the keys, so the ranges
    hold similar numbers of records even when many arrive in the same
    second -- and sorted within each range, then checkpointed with their
    range number so both passes below see the same ranges.  Each range takes
    a running maximum over its own records (a vectorised cumulative maximum
    per partition: a window function would shuffle the ranges again) and
    adds the maximum of all earlier ranges, from a table with one row per
    range.  No task holds more than one range.
    """
    spark = events.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    ev = materialize(
        events.select("item_id", "behavior", *order, F.unix_micros("ts").alias("_ts_us"))
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    per_range = ev.groupBy("_range").agg(F.max("_ts_us").alias("_range_max"))
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_range_max").over(before_range).alias("_before"))
    scanned = ev.mapInPandas(
        _running_max_before(),
        "item_id int, behavior string, broker_ts timestamp, kafka_partition int, kafka_offset long, "
        "_ts_us long, _range int, _within long",
    )
    ev = scanned.join(prefix, "_range", "left")
    watermark_us = F.greatest(F.col("_before"), F.col("_within")) - F.lit(delay_ms * 1000)
    first_start = F.floor(F.col("_ts_us") / F.lit(slide_ms * 1000)) * F.lit(slide_ms)
    starts = F.array(*[first_start - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])
    windows = ev.select("item_id", "behavior", watermark_us.alias("_wm"), F.explode(starts).alias("window_start_ms"))
    dropped = windows.filter((F.col("window_start_ms") + F.lit(size_ms)) * F.lit(1000) <= F.col("_wm"))
    return dropped.groupBy("item_id", "window_start_ms").agg(
        (F.first("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        F.count_if(F.col("behavior") == settings.BEHAVIOR_BUY).alias("dropped_buy"),
        F.count_if(F.col("behavior") == settings.BEHAVIOR_VIEW).alias("dropped_view"),
        F.count(F.lit(1)).alias("dropped"),
    )
