"""Batch readers for the Parquet tables of a data folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files).  The
readers only declare the scan; Catalyst prunes columns and pushes filters into
the Parquet reader, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import (
    EVENT_SCHEMA,
    INDEX_DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSETS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records: topic, partition, offset, broker time, key, value."""
    return read_table(spark, tables_dir, "behavior_messages", MESSAGE_SCHEMA)


def read_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed backfill events in the decoded event layout."""
    return read_table(spark, tables_dir, "behavior_log", EVENT_SCHEMA)


def read_consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets", OFFSETS_SCHEMA)


def read_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_documents", INDEX_DOCUMENT_SCHEMA)
