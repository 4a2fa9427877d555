"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster underutilised."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_for_each(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run `action` concurrently for every key and return the results by key.

    Each job inherits the caller's job group and tags. A failure is raised only after all jobs have
    finished, so no writes are in progress when the caller retries.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in argument order."""
    return list(
        run_for_each(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )
