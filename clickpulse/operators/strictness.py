"""The fail-fast decoding gate and its outcome report."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.decoding import GATE_MESSAGE, rejected_messages, strict_decode


def first_rejected(messages: DataFrame) -> DataFrame:
    """The earliest undecodable record by (partition, offset), as a one-row aggregate."""
    rejected = rejected_messages(messages)
    first = rejected.agg(
        F.min(F.struct("kafka_partition", "kafka_offset", "error")).alias("f"), F.count(F.lit(1)).alias("n")
    )
    return first.select("f.kafka_partition", "f.kafka_offset", "f.error", "n")


def run_strict_gate(messages: DataFrame) -> DataFrame:
    """Run the strict decoder to completion or to its stop, and report the outcome.

    The gate runs as a full write to Spark's no-op sink, so every record is
    decoded unless one fails first.  The report is built from a separate
    aggregate, so it is the same whichever task hit a bad record first.
    """
    message = None
    try:
        strict_decode(messages).write.format("noop").mode("overwrite").save()
    except PySparkException as exc:
        if GATE_MESSAGE not in str(exc):
            raise
        message = str(exc)
    return first_rejected(messages).select(
        F.lit(message is not None).alias("stopped"),
        "kafka_partition",
        "kafka_offset",
        "error",
        F.lit(message).cast("string").alias("message"),
    )
