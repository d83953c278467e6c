"""Session helpers: where jobs keep checkpoints and their own output.

Streaming checkpoints, index stores and landing tables must live on storage
that every executor and the driver share.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session.  Only a local-mode
session without the setting (a laptop, a unit test) gets a fresh temporary
folder; a cluster session without it is a configuration error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Input that one task of a large replay takes.
TASK_BYTES = 8 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output, from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            # SparkContext appends a random child folder; its parent is the setting.
            configured = configured.rstrip("/").rsplit("/", 1)[0]
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example an object-store or HDFS path)"
        )
    local = tempfile.mkdtemp(prefix="clickpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh path under the checkpoint root for one run of ``job``; writers create it."""
    return f"{checkpoint_root(spark)}/clickpulse/{job}/{uuid.uuid4().hex}"


def build_session(app_name: str = "clickpulse", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed partitions; the RocksDB provider keeps streaming state off the heap
    so that state for millions of item windows does not pressure executors.
    A session that is already running is returned unchanged.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def even_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Let a larger input take more tasks, not larger ones, in what is planned meanwhile.

    A task that groups rows keeps its groups in memory. Their number follows the
    part of a file that the task reads, or its share of a shuffle, so both are
    limited. The session's own settings return afterwards.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {
        partitions: max(int(spark.conf.get(partitions)), input_bytes // TASK_BYTES),
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For results that later steps scan more than once: the work behind them
    runs a single time, and the lineage is cut, so a lost executor costs a
    re-read of the checkpoint rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
