"""Schemas of the tables and streams the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records of the topic, as a Kafka source delivers them (renamed columns).
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("message_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# A decoded behaviour event: all five fields are required.
EVENT_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("item_id", IntegerType()),
        StructField("category_id", IntegerType()),
        StructField("behavior", StringType()),
        StructField("ts", TimestampType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Commit log of consumer groups.
OFFSETS_SCHEMA = StructType(
    [
        StructField("consumer_group", StringType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_ts", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

# Documents held by a search index.
INDEX_DOCUMENT_SCHEMA = StructType(
    [
        StructField("index_name", StringType()),
        StructField("doc_id", StringType()),
        StructField("indexed_at", TimestampType()),
        StructField("source", StringType()),
    ]
)
