"""Typed events back to wire messages, for replaying backfills through the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.functions.payload import event_time_text_utc


def encode_wire_events(events: DataFrame) -> DataFrame:
    """``message_key`` (item id in decimal) and ``value`` (the JSON event).

    The value holds exactly the five fields; ids are JSON integers and ``ts``
    is UTC text in the wire layout, so decoding it gives the row back.
    """
    payload = F.to_json(
        F.struct(
            F.col("user_id"),
            F.col("item_id"),
            F.col("category_id"),
            F.col("behavior"),
            event_time_text_utc(F.col("ts")).alias("ts"),
        )
    )
    return events.select(F.col("item_id").cast("string").alias("message_key"), payload.alias("value"))


def publish_to_kafka(
    messages: DataFrame,
    bootstrap: str = settings.KAFKA_BOOTSTRAP,
    topic: str = settings.KAFKA_TOPIC,
) -> None:
    """Send encoded events to the topic, keyed by item (needs the Kafka connector)."""
    (
        messages.select(F.col("message_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )
