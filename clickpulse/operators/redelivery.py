"""Producer redeliveries: records of one partition with byte-identical key and value.

Copies are found by grouping on (partition, key, SHA-256 of the value):
payloads can be kilobytes long, and the 32-byte digest keeps the shuffle
small while two different payloads sharing a digest is practically
impossible.  Two null keys (and two null values) are equal.  Spark
pre-aggregates copies inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators import decoding


def value_digest(value: str = "value") -> Column:
    """SHA-256 of the payload bytes, as 32 bytes (null for a null payload)."""
    return F.unhex(F.sha2(F.col(value), 256))


def first_valid_deliveries(messages: DataFrame) -> DataFrame:
    """Decoded events of each distinct message, taken from its lowest-offset copy.

    Records are decoded where they are read and only the typed fields travel
    through the shuffle, keyed by the payload digest.  A valid and an
    invalid record can never be byte-identical, so deduplicating the valid
    ones alone gives the same result as deduplicating every record first.
    """
    events = decoding.decode_events(
        messages.withColumn("_digest", value_digest()),
        keep=("kafka_partition", "kafka_offset", "message_key", "_digest"),
    )
    firsts = events.groupBy("kafka_partition", "message_key", "_digest").agg(
        F.min(F.struct("kafka_offset", *decoding.EVENT_FIELDS)).alias("first")
    )
    return firsts.select("kafka_partition", "first.kafka_offset", *[f"first.{c}" for c in decoding.EVENT_FIELDS])


def redelivery_summary(messages: DataFrame) -> DataFrame:
    """Per partition: records read, distinct messages, and the redelivered surplus."""
    per_message = messages.groupBy("kafka_partition", "message_key", value_digest().alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    summary = per_message.groupBy("kafka_partition").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("messages")
    )
    return summary.withColumn("redelivered", F.col("records") - F.col("messages"))
