"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


class SparkThreadPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the submitting thread's job group and scheduler pool."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(thread_name_prefix="keyfold")
        self._spark = spark

    def submit(
        self, action: Callable[..., R], /, *args: Any, **kwargs: Any
    ) -> Future[R]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    with SparkThreadPool(spark) as pool:
        return list(pool.map(action, items))
