"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from propense.sources.workspace import get_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.propense.parallelJobs"


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Fitting a model runs many short Spark jobs and leaves executors idle between them, so concurrent fits improve
    utilization. The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(int(spark.conf.get(PARALLEL_JOBS_SETTING, "8")))
    try:
        # Create one wrapper per item, because a wrapper holds a single mutable copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
