"""Spark session creation, temporary config overrides and concurrent job submission."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Active overrides per (session, config key), newest first, followed by the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = Lock()


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs also work with sessions created elsewhere."""
    builder = SparkSession.builder.appName("tallylake").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=config or {}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config. Contexts in different threads may overlap."""
    with _conf_lock:
        for key, value in values.items():
            _conf_overrides.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).insert(0, value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key, value in values.items():
                remaining = _conf_overrides[spark, key]
                remaining.remove(value)
                if remaining[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, remaining[0])
                if len(remaining) == 1:
                    del _conf_overrides[spark, key]


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, job: Callable[[], Result]
) -> Future:
    """Submit ``job`` with the caller's job group and tags, so that cancellation propagates."""
    return pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that straggler tasks do not leave cores idle.

    Waits for all jobs, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [_submit(spark, pool, job) for job in jobs]
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], prefetch_count: int
) -> Iterator[Result]:
    """Yield job results in order, running up to ``prefetch_count`` later jobs in the background."""
    with ThreadPoolExecutor(prefetch_count) as pool:
        futures = deque()
        for job in jobs:
            futures.append(_submit(spark, pool, job))
            if len(futures) > prefetch_count:
                yield futures.popleft().result()
        for future in futures:
            yield future.result()
