"""Run a small, independent write concurrently with a job's main write."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, action: Callable, *arguments) -> Iterator[None]:
    """Run ``action(*arguments)`` in a background thread while the ``with`` block executes.

    This uses cores that the block leaves idle. Both the action and the block must succeed.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()
