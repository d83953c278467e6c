"""A topic kept as Parquet files, for publishing where no broker is reachable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.schemas import MESSAGE_SCHEMA
from clickpulse.sinks.files import read_batches, write_batch_partition

#: Offsets that one published batch may use in each partition.
BATCH_OFFSETS = 1 << 33


class FileTopic:
    """Published messages with the columns of the topic.

    Each writing task is a partition. Of a batch that is published again only
    the last attempt is read, so a rerun adds no copies.
    """

    def __init__(self, root: str, topic: str = settings.KAFKA_TOPIC):
        self.root, self.topic = root.rstrip("/"), topic

    def publish(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Store encoded events (``message_key``, ``value``) as batch ``batch_id``."""
        row = F.monotonically_increasing_id() % BATCH_OFFSETS
        placed = messages.select(
            F.lit(self.topic).alias("topic"),
            F.spark_partition_id().alias("kafka_partition"),
            (row + F.lit(batch_id * BATCH_OFFSETS)).alias("kafka_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("message_key").cast("binary").alias("message_key"),
            F.col("value").cast("binary").alias("value"),
        )
        write_batch_partition(placed, self.root, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields)
        return read_batches(spark, self.root, columns)
