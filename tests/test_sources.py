"""Topic sources: the Kafka column layout and starting offsets."""

import datetime as dt
import json

from clickpulse.schemas import MESSAGE_SCHEMA
from clickpulse.sources.topic import messages_from_kafka, starting_offsets_option


def test_kafka_columns_become_the_message_layout(spark):
    # A made-up row in the Kafka source's layout.
    raw = spark.createDataFrame(
        [(bytearray(b"10"), bytearray(b"{}"), "user_behavior", 3, 42, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    messages = messages_from_kafka(raw)
    assert messages.schema == MESSAGE_SCHEMA
    row = messages.first()
    assert (row.kafka_partition, row.kafka_offset, bytes(row.message_key)) == (3, 42, b"10")


def test_starting_offsets_option():
    assert starting_offsets_option("user_behavior", "earliest") == "earliest"
    got = json.loads(starting_offsets_option("user_behavior", {1: 50, 0: -2}))
    assert got == {"user_behavior": {"0": -2, "1": 50}}
