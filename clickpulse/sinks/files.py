"""Parquet outputs that are safe to rerun."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

#: Files that a task writing a micro-batch may have open at once.
OPEN_FILES = 8


def write_partitioned_counts(counts: DataFrame, path: str, partition_col: str = "window_date") -> None:
    """Write counts partitioned by date, replacing only the partitions written.

    Dynamic partition overwrite makes a rerun (or a retried job) replace the
    dates it produces and leave other dates alone, so no rows are duplicated.
    Rows are brought together by date first so each task writes few files; a
    date larger than a task's share is split over several.
    """
    (
        counts.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a table that a job wrote; no rows when it had none to write."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into a folder of its own; nothing is replaced or deleted.

        <path>/batch=7/attempt=1767225600000000000/

    A batch that runs again, after a failure, adds an attempt, and
    :func:`read_batches` takes the last complete one. ``partitions`` must have
    few values: a task keeps a file open for each, so it needn't sort its rows.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, max(OPEN_FILES, int(before)))
    try:
        df.write.partitionBy(*partitions).parquet(f"{path}/batch={int(batch_id)}/attempt={time.time_ns()}")
    finally:
        conf.set(writers, before)


def stored_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Size of all files below ``folders``."""
    paths = map(spark._jvm.org.apache.hadoop.fs.Path, folders)
    return sum(path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength() for path in paths)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(f.getPath()) for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """The last complete ``attempt=*`` folder in each folder that matches ``pattern``.

    An attempt is complete once Spark has put its ``_SUCCESS`` file there.
    """
    last: dict[str, int] = {}
    for marker in matching_paths(spark, f"{pattern}/attempt=*/_SUCCESS"):
        folder, attempt = marker.removesuffix("/_SUCCESS").rsplit("/attempt=", 1)
        last[folder] = max(int(attempt), last.get(folder, 0))
    return [f"{folder}/attempt={attempt}" for folder, attempt in sorted(last.items())]


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all micro-batches below ``path``, each batch once however often it ran."""
    folders = complete_attempts(spark, f"{path}/batch=*")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*folders).drop("attempt")
