"""Recording a streaming job's consumed positions in a consumer-group commit log.

Spark tracks Kafka offsets in its own checkpoint; the commit log makes the
positions visible to lag monitoring and to restarts of other jobs.  A
listener on the driver receives each micro-batch's progress after the
batch's output has been committed, and appends one row per partition with
the next offset to read.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from clickpulse.schemas import OFFSETS_SCHEMA


def commit_rows(end_offset, group: str, when: dt.datetime, note: str | None = None) -> list[tuple]:
    """Commit rows from a Kafka source's ``endOffset`` (``{topic: {partition: next_offset}}``)."""
    if isinstance(end_offset, str):
        end_offset = json.loads(end_offset)
    rows = []
    for topic, partitions in (end_offset or {}).items():
        if not isinstance(partitions, dict):
            continue
        for partition, offset in sorted(partitions.items(), key=lambda kv: int(kv[0])):
            rows.append((group, topic, int(partition), int(offset), when, note))
    return rows


class OffsetCommitter(StreamingQueryListener):
    """Append consumed positions of a query's Kafka sources to a commit table (Parquet)."""

    def __init__(self, spark: SparkSession, commit_path: str, group: str, query_id: str | None = None):
        self.spark = spark
        self.commit_path = commit_path
        self.group = group
        self.query_id = query_id

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        if self.query_id and str(progress.id) != self.query_id:
            return
        when = dt.datetime.now(dt.timezone.utc)
        rows = []
        for source in progress.sources:
            try:
                rows += commit_rows(source.endOffset, self.group, when, f"batch={progress.batchId}")
            except (ValueError, TypeError, AttributeError):
                continue
        if rows:
            self.spark.createDataFrame(rows, OFFSETS_SCHEMA).write.mode("append").parquet(self.commit_path)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass
