"""SparkSession configuration and helpers shared by the jobs."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Adaptive query execution splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many shuffles feed parsing or writes, which benefit from parallelism even on small compressed input.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    enable_hive: bool = False,
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding `SESSION_SETTINGS`.

    Leave `master` unset under `spark-submit`. Set `enable_hive` to persist catalog tables in the Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in order. If a step fails, the others run to completion before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
