"""SparkSession setup and default configuration. None of these options affect job results."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 20

# Static options that can only be set at session startup.
STARTUP_OPTIONS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PREFERRED_OPTIONS = {
    # Tables can be heavily skewed by site, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly rows are expensive to sort. Use a shuffled hash join when build-side partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sensor data compresses so well that one megabyte takes seconds to process, so split it across tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Many jobs share the feature stages. Omitting the stage ID from class names lets them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Tables are partitioned by day or series; with one listing task per partition, task overhead would dominate.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Matches the input tables. Unlike the legacy INT96 default, it has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the preferred SQL options without overriding any already set on the session or cluster."""
    for option, value in _PREFERRED_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def build_session(app_name: str = "rimecast") -> SparkSession:
    """A session for the command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_OPTIONS)
        .config("spark.sql.session.timeZone", "UTC")
    )
    return apply_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, so that their Spark jobs can use otherwise idle executors.

    Returns the results in input order. If a step fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
