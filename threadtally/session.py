"""SparkSession setup for the CLI and a helper for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this encoding has statistics for data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parsing response bodies is CPU-bound, so allow input splits smaller than the default 4 MB.
    "spark.sql.files.openCostInBytes": "1m",
    # The same applies after a shuffle, where the default 1 MB per partition would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative and streaming jobs rerun plans that need more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the library's jobs, leaving master and resources to ``spark-submit``.

    Any other session works too. On a cluster, it must set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName("threadtally")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that they share cluster resources.

    Waits for all actions to finish, even if one fails.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
