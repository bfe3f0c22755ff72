"""Run independent Spark jobs concurrently so that small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_WORKERS = 8


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_WORKERS,
) -> list[T]:
    """Run all actions to completion in a thread pool, then return their results or raise the first failure."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
