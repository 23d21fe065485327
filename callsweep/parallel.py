"""Run independent Spark actions concurrently, so one job's stragglers overlap with the next job."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_THREADS,
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    An error is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Each wrapper gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
