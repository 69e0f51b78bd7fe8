"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results, only the stability and performance of large, long-running jobs.
RECOMMENDED_SETTINGS = {
    # Clean up checkpoint files once the DataFrames that use them go out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A sales row is roughly 20x larger in a sort buffer or hash table than in a compressed file.
SMALL_TASK_BYTES = 16 * 2**20

# Higher partition counts must be configured explicitly on the session.
MAX_INITIAL_PARTITIONS = 10_000


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, resources and directories come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_task_size(
    spark: SparkSession,
    shuffled_bytes: int = 0,
    scan_factor: float = 1,
    shuffle_factor: float = 1,
) -> AbstractContextManager[None]:
    """Limit partition sizes within a `with` block so that each task can sort its rows in memory.

    The limit is `SMALL_TASK_BYTES` times `scan_factor` for file scans, or times `shuffle_factor` for shuffles.
    AQE only coalesces partitions, so the initial partition count is sized for `shuffled_bytes`, an estimate
    of the largest shuffle. Session settings that already produce smaller tasks are left unchanged.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": int(SMALL_TASK_BYTES * scan_factor),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": int(
            SMALL_TASK_BYTES * shuffle_factor
        ),
    }
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: str(limit)
        for name, limit in limits.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = min(
        round(shuffled_bytes / (SMALL_TASK_BYTES * shuffle_factor)),
        MAX_INITIAL_PARTITIONS,
    )
    if partitions > int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[initial_partitions_key] = str(partitions)
    return settings(spark, overrides)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This overlaps one job's straggler tasks and commit phase with the other jobs. All jobs finish
    before the first failure is raised, so a retry never races with an in-flight write.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
