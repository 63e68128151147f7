"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def submit_concurrently(
    spark: SparkSession, actions: Iterable[Callable], at_once: int
) -> Iterator[Iterator]:
    """Run up to ``at_once`` actions concurrently and yield an iterator of their results in submission order.

    Exiting the context, for example on an error, cancels any actions that have not started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run all actions concurrently and wait for their results, so small jobs do not leave the cluster idle."""
    with submit_concurrently(spark, actions, max(1, len(actions))) as results:
        return list(results)
