"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def started(spark: SparkSession, actions: Iterable[Callable]) -> Iterator[list[Future]]:
    """Submit the actions in the caller's job group and scratch scope, and yield their futures.

    On exit, cancel pending actions and wait for running ones, so no write continues after its job ends.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run the actions concurrently and return their results in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]
