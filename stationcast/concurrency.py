"""Submit independent Spark actions concurrently so that short jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_actions_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run `actions` in threads and return their results in order.

    The threads inherit the caller's job group, scheduler pool and scratch scope.
    """
    make_inheritable = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
