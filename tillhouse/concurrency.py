"""Submit independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run the actions in a thread pool and return their results in input order.

    A load touches a dozen small tables; processing them sequentially would leave the cluster idle.
    If an action fails, its exception is raised after all the others have finished.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
