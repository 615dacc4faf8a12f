"""Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from outlay.session import releasing_shuffles

MAX_CONCURRENT_ACTIONS = 32

Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """Thread pool whose tasks inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int = MAX_CONCURRENT_ACTIONS):
        super().__init__(max_workers, thread_name_prefix="outlay")
        self._spark = spark

    def submit(self, action, /, *args) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(action), *args)


def run_in_dependency_order(
    spark: SparkSession,
    dependencies: Mapping[str, Iterable[str]],
    action: Callable[[str], Result],
) -> dict[str, Result]:
    """Run `action` for each name as soon as its dependencies have completed.

    `dependencies` must be in topological order. A failure skips all downstream actions and is
    re-raised.
    """
    futures: dict[str, Future] = {}

    def run_after_dependencies(name: str) -> Result:
        for dependency in dependencies[name]:
            if dependency in dependencies:
                futures[dependency].result()
        return action(name)

    with releasing_shuffles(spark), JobPool(spark) as pool:
        for name in dependencies:
            futures[name] = pool.submit(run_after_dependencies, name)
    return {name: future.result() for name, future in futures.items()}
