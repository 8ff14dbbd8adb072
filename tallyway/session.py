"""Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

# These settings only affect performance; results never depend on them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Records compress very well, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables are partitioned by month. Listing a few years on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Most queries begin with the same cleaning stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression triples the time it takes to build one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming deduplication keeps every response id in state, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tallyway").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_storage_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local-mode session may fall back to a temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallyway-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{get_shared_storage_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so that later passes survive executor loss."""
    get_shared_storage_root(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_count_within_limit(
    rows: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to `rows` if the caller-supplied `row_count` is at most `max_rows`."""
    return rows.hint("broadcast") if row_count <= max_rows else rows


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, weight: Column | None = None
) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the row count is at most `max_rows`.

    Pass `weight` to count a row as several, for example when it holds an array.
    """
    rows = checkpoint(rows)
    row_count = (
        rows.count() if weight is None else rows.agg(F.sum(weight)).first()[0] or 0
    )
    return broadcast_if_count_within_limit(rows, row_count, max_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
