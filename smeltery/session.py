"""SparkSession creation and configuration for these jobs.

The library runs in any session with adaptive query execution (AQE) enabled, which is Spark's default.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_TASKS = 4

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Pipelines rerun the same plans many times, and their generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Listing local files on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Keeps every core busy when a small table is written to many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.showConsoleProgress": "false",
    # With one session in one JVM, all threads can share the code that Spark generates.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("smeltery").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark workloads in a thread pool and return their results in input order.

    Every task runs to completion even if another fails. The first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_TASKS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
