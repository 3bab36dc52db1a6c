"""Helpers for Spark session setup, the shared checkpoint folder and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Record exact sizes of skewed shuffle blocks, so that AQE can still detect and split skewed
    # join partitions when a shuffle has thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join over a sort-merge join when all partitions on one side fit within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use concurrent output writers to avoid sorting each task's rows by partition before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state grows with the number of campaigns, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression costs more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across repeated plans, such as in streams and backfills.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS`` and ``conf``. The master defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("recoup").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="recoup-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return a job's output path: ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{shared_folder(spark)}/recoup-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it is computed once and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_concurrently(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; return their results or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
