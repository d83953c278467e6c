"""Consumer-group positions and lag on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring offsets that are matched with commits together.
OFFSET_BLOCK = 1024


def latest_commits(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Each group's current position per partition: its latest commit.

    Latest is the greatest commit_ts, then the greatest offset; a manual
    rewind counts when it is the latest.  Repeated commit rows change nothing.
    """
    if group is not None:
        offsets = offsets.filter(F.col("consumer_group") == group)
    latest = offsets.groupBy("consumer_group", "kafka_partition").agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("c")
    )
    return latest.select("consumer_group", "kafka_partition", F.col("c.committed_offset").alias("committed_offset"))


def committed_positions(offsets: DataFrame, group: str, partitions: list[int] | None = None) -> dict[int, int]:
    """A group's latest committed offset per partition, as Kafka ``startingOffsets``.

    One value per topic partition reaches the driver (a topic has at most
    thousands).  ``partitions`` lists partitions to include even without a
    commit; they start from the earliest offset (-2).
    """
    rows = latest_commits(offsets, group).collect()
    positions = {int(p): -2 for p in (partitions or [])}
    positions.update({r["kafka_partition"]: r["committed_offset"] for r in rows})
    return positions


def unread_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset (all records where no start is known).

    ``starts`` has one row per topic partition, so adaptive execution copies it
    to the tasks and the records are filtered where they are read.
    """
    small = starts.select("kafka_partition", F.col("committed_offset").alias("_start"))
    joined = messages.join(small, "kafka_partition", "left")
    return joined.filter(F.col("_start").isNull() | (F.col("kafka_offset") >= F.col("_start"))).drop("_start")


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and partition: committed position, end of the partition and records not yet read."""
    commits = latest_commits(offsets)
    per_partition = messages.groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_records")
    )
    unread = (
        messages.select("kafka_partition", "kafka_offset")
        .join(commits, "kafka_partition")
        .filter(F.col("kafka_offset") >= F.col("committed_offset"))
        .groupBy("consumer_group", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("_unread"))
    )
    groups = offsets.agg(F.collect_set("consumer_group").alias("groups")).scalar()
    pairs = per_partition.withColumn("_groups", groups).withColumn("consumer_group", F.explode("_groups"))
    report = pairs.join(commits, ["consumer_group", "kafka_partition"], "left").join(
        unread, ["consumer_group", "kafka_partition"], "left"
    )
    lag = F.when(F.col("committed_offset").isNull(), F.col("_records")).otherwise(
        F.coalesce(F.col("_unread"), F.lit(0))
    )
    return report.select(
        "consumer_group", "kafka_partition", "committed_offset", "end_offset", lag.cast("bigint").alias("lag_records")
    )


def next_positions(messages: DataFrame, group: str) -> DataFrame:
    """Commits for a group that has processed all of ``messages``: the offset after the last one, per partition."""
    ends = messages.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    return ends.select(
        F.lit(group).alias("consumer_group"), "topic", "kafka_partition", "committed_offset",
        F.current_timestamp().alias("commit_ts"), F.lit(None).cast("string").alias("metadata"),
    )


def commit_intervals(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and partition, ranges of offsets and when the group was first done with them.

    A record is done at the earliest commit that lies past it, so the commits of
    a partition cut its offsets into ranges ``[first, next)`` with one ``done_ts``.
    """
    key = ["consumer_group", "topic", "kafka_partition"]
    commits = offsets.groupBy(*key, "committed_offset").agg(F.min("commit_ts").alias("commit_ts"))
    onwards = Window.partitionBy(*key).orderBy(F.desc("committed_offset"))
    before = F.lead("committed_offset").over(onwards)
    cut = commits.select(*key, before.alias("first"), F.col("committed_offset").alias("next"), F.min("commit_ts").over(onwards).alias("done_ts"))
    stored = messages.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("low"), (F.max("kafka_offset") + 1).alias("high"))
    clipped = cut.join(stored, ["topic", "kafka_partition"]).withColumns(
        {"first": F.greatest("first", "low"), "next": F.least("next", "high")}
    )
    return clipped.where("first < next").select(*key, "first", "next", "done_ts")


def processing_delay_by_hour(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per consumer group and UTC hour of arrival: records, how many are done, and how long those waited.

    Records meet commits in blocks of neighbouring offsets, so no topic
    partition has to fit into one task.
    """
    hour = F.window("broker_ts", "1 hour")["start"].alias("hour_start")
    block = lambda offset: F.floor(offset / F.lit(OFFSET_BLOCK))
    blocks = F.sequence(block(F.col("first")), block(F.col("next") - 1))
    intervals = commit_intervals(messages, offsets).withColumn("block", F.explode(blocks))
    records = messages.select("topic", "kafka_partition", "kafka_offset", "broker_ts", hour, block(F.col("kafka_offset")).alias("block"))
    waited = F.unix_micros("done_ts") - F.unix_micros("broker_ts")
    done = (
        records.join(intervals, ["topic", "kafka_partition", "block"])
        .where("kafka_offset >= first and kafka_offset < next")
        .groupBy("consumer_group", "hour_start")
        .agg(F.count(F.lit(1)).alias("done"), (F.avg(waited) / 1e6).alias("avg_delay_s"), (F.max(waited) / 1e6).alias("max_delay_s"))
    )
    groups = offsets.agg(F.collect_set("consumer_group").alias("groups")).scalar()
    hours = messages.groupBy(hour).agg(F.count(F.lit(1)).alias("records"))
    rows = hours.withColumn("groups", groups).select(F.explode("groups").alias("consumer_group"), "hour_start", "records")
    return rows.join(done, ["consumer_group", "hour_start"], "left").select(
        "consumer_group", "hour_start", "records", F.coalesce("done", F.lit(0)).alias("done"), "avg_delay_s", "max_delay_s"
    )
