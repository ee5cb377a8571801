"""Concurrent submission of independent Spark jobs, to keep executors from sitting idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session config: maximum concurrent jobs per call. Each model fit caches its own copy of the binned rows.
CONCURRENT_JOBS_SETTING = "spark.riskframe.concurrentJobs"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently, in result order. Cancelling the caller's job group cancels all jobs."""
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(CONCURRENT_JOBS)))
    ) as pool:
        # Wrap each job separately so it gets its own copy of Spark's local properties, which running queries mutate.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
