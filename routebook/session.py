"""SparkSession setup, configuration overrides and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These settings do not affect results, so the jobs can also run in any other session.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Let Spark clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("routebook").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Limit AQE coalescing: small shuffles often feed writes to many partitions, which are faster on all cores.
    spark.conf.set(
        _MIN_PARTITION_SIZE_KEY, spark.conf.get(_MIN_PARTITION_SIZE_KEY, "64k")
    )
    enable_skew_join_optimization(spark)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even if that introduces an extra shuffle.

    Jobs apply this to any session they receive. An explicitly configured value is preserved.
    """
    spark.conf.set(_FORCE_SKEW_JOIN_KEY, spark.conf.get(_FORCE_SKEW_JOIN_KEY, "true"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily override the shuffle partition count, if given. Streams started in the block retain it."""
    return configured(
        spark,
        {_SHUFFLE_PARTITIONS_KEY: str(num_partitions or get_shuffle_partitions(spark))},
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so the cluster does not idle between their Spark jobs.

    Returns the results in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
