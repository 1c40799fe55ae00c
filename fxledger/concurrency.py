"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run the tasks in a thread pool and return their results. The first error is raised after all tasks finish.

    Tasks inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
