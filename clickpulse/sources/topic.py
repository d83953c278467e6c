"""The behaviour topic as a stream or a batch.

Live jobs read Kafka (``format("kafka")``, which needs the
``spark-sql-kafka`` package on the cluster).  Offline, a folder of Parquet
files holding the same records -- a landing table or an export of the topic --
replays it through Spark's file stream source.  Both give the columns of
:data:`clickpulse.schemas.MESSAGE_SCHEMA`, so every downstream step is the
same.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.schemas import MESSAGE_SCHEMA


def messages_from_kafka(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the message layout."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("message_key"),
        F.col("value"),
    )


def starting_offsets_option(topic: str, starting_offsets) -> str:
    """The ``startingOffsets`` option: a keyword, or JSON of partition -> next offset."""
    if isinstance(starting_offsets, dict):
        return json.dumps({topic: {str(p): int(o) for p, o in sorted(starting_offsets.items())}})
    return starting_offsets


def _kafka_reader(reader, bootstrap: str, topic: str, starting_offsets, options: dict | None):
    starting_offsets = starting_offsets_option(topic, starting_offsets)
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def kafka_stream(
    spark: SparkSession,
    bootstrap: str = settings.KAFKA_BOOTSTRAP,
    topic: str = settings.KAFKA_TOPIC,
    starting_offsets="earliest",
    options: dict | None = None,
) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset by default.

    ``starting_offsets`` may be ``"earliest"``, ``"latest"`` or a mapping of
    partition to the next offset to read (a consumer group's committed
    position).  ``options`` pass through, e.g. ``minPartitions`` to spread one
    Kafka partition over several tasks or ``maxOffsetsPerTrigger``.
    """
    reader = _kafka_reader(spark.readStream, bootstrap, topic, starting_offsets, options)
    return messages_from_kafka(reader.load())


def kafka_batch(
    spark: SparkSession,
    bootstrap: str = settings.KAFKA_BOOTSTRAP,
    topic: str = settings.KAFKA_TOPIC,
    starting_offsets="earliest",
    options: dict | None = None,
) -> DataFrame:
    """The topic's retained records as a bounded batch."""
    reader = _kafka_reader(spark.read, bootstrap, topic, starting_offsets, options)
    return messages_from_kafka(reader.load())


def replay_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay stored topic records (Parquet) as a stream.

    ``path`` is a file, a folder or a glob of Parquet files with the message
    columns.  Files are taken oldest first, like offsets from the earliest position.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    # A stream source lists folders; a name filter makes one file or folder of them.
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if "*" not in path and files.exists(target) and files.getFileStatus(target).isFile():
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
