"""Counts of item windows that a stream adds up over its micro-batches.

Each micro-batch stores the counts of its own records, filed by hour. To get the
sums of the windows that it touched, it reads those hours only, and once an hour
has had many micro-batches, their sum is stored and read in their place. So the
work of a micro-batch doesn't grow with the time that the job has run, no record
is ever too late, and no two records have to come in order.

    <root>/batch=7/merged=0/attempt=<time>/hour=474000/    counts of micro-batch 7
    <root>/batch=7/merged=1/attempt=<time>/hour=474000/    sums of that hour up to micro-batch 7

A micro-batch that runs again writes another attempt; the last complete one counts.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sinks.files import complete_attempts, matching_paths

WINDOW_KEY = ["item_id", "window_start_ms", "window_end_ms"]
COUNTS = "item_id int, buy_cnt long, view_cnt long, window_start_ms long, window_end_ms long"
#: Micro-batches of an hour that are read one by one before they are merged.
MERGE_AFTER = 16


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WINDOW_KEY).agg(F.sum("buy_cnt").alias("buy_cnt"), F.sum("view_cnt").alias("view_cnt"))


class PartialCounts:
    """The stored counts of one job; only one micro-batch runs at a time."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.stored: dict[int, list[str]] | None = None  # by hour: folders that add up to its counts

    def _write(self, spark: SparkSession, counts: DataFrame, batch_id: int, merged: int) -> dict[int, str]:
        """Store counts by hour and return the folder of each hour."""
        path = f"{self.root}/batch={batch_id}/merged={merged}/attempt={time.time_ns()}"
        hour = F.floor(F.col("window_start_ms") / 3_600_000)
        counts.withColumn("hour", hour).hint("rebalance", "hour").write.partitionBy("hour").parquet(path)
        return {int(re.search(r"hour=(-?\d+)", p)[1]): p for p in matching_paths(spark, f"{path}/hour=*")}

    def _recover(self, spark: SparkSession, before: int) -> dict[int, list[str]]:
        """What a job that starts again finds of the micro-batches before its next one."""
        found = defaultdict(list)
        complete = set(complete_attempts(spark, f"{self.root}/batch=*/merged=*"))
        for path in matching_paths(spark, f"{self.root}/batch=*/merged=*/attempt=*/hour=*"):
            batch, merged, hour = map(int, re.search(r"batch=(\d+)/merged=(\d)/attempt=\d+/hour=(-?\d+)", path).groups())
            if batch < before and path.rsplit("/", 1)[0] in complete:
                found[hour].append((batch, merged, path))
        stored = {}
        for hour, parts in found.items():
            last = max((batch for batch, merged, _ in parts if merged), default=-1)
            stored[hour] = [path for batch, merged, path in sorted(parts) if batch > last or (batch == last and merged)]
        return stored

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Store the counts of a micro-batch and return the sums of the windows in it."""
        spark = counts.sparkSession
        if self.stored is None:
            self.stored = self._recover(spark, batch_id)
        own = self._write(spark, counts, batch_id, 0)
        read = lambda paths: spark.read.schema(COUNTS).parquet(*paths)
        if not own:
            return spark.createDataFrame([], COUNTS)
        touched = read(own.values())
        earlier = [path for hour in own for path in self.stored.get(hour, [])]
        sums = _sum(touched.unionByName(read(earlier).join(touched, WINDOW_KEY, "left_semi"))) if earlier else touched
        for hour, path in own.items():
            self.stored.setdefault(hour, []).append(path)
        full = [hour for hour in own if len(self.stored[hour]) > MERGE_AFTER]
        if full:
            merged = self._write(spark, _sum(read([p for hour in full for p in self.stored[hour]])), batch_id, 1)
            self.stored |= {hour: [path] for hour, path in merged.items()}
        return sums
