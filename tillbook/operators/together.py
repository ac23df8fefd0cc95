"""Concurrent submission of independent Spark actions, so small jobs do not wait on each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Evaluate ``[action(item) for item in items]`` in a thread pool that inherits the caller's job group."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    return map_concurrently(spark, lambda action: action(), actions)
