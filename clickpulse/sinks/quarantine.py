"""Quarantine table for records that fail decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sinks.files import read_batches, write_batch_partition

REJECTED = "kafka_partition int, kafka_offset long, error string, value binary"


def write_quarantine(rejected: DataFrame, path: str, batch_id: int) -> None:
    """Store rejected records (partition, offset, error, raw value) as one batch.

    :func:`read_quarantine` returns a replayed batch once.
    """
    write_batch_partition(rejected.select("kafka_partition", "kafka_offset", "error", "value"), path, batch_id)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """All rejected records that were stored below ``path``."""
    return read_batches(spark, path, REJECTED).select("kafka_partition", "kafka_offset", "error", "value")
