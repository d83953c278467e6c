"""Readers for the topic and the stored tables."""

from clickpulse.sources.tables import (
    read_behavior_log,
    read_consumer_offsets,
    read_index_documents,
    read_messages,
    read_table,
)
from clickpulse.sources.topic import (
    kafka_batch,
    kafka_stream,
    messages_from_kafka,
    replay_stream,
)

__all__ = [
    "kafka_batch",
    "kafka_stream",
    "messages_from_kafka",
    "read_behavior_log",
    "read_consumer_offsets",
    "read_index_documents",
    "read_messages",
    "read_table",
    "replay_stream",
]
