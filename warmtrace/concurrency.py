"""Submit independent Spark jobs concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

POOL_PROPERTY = "spark.scheduler.pool"

_MAX_CONCURRENT_JOBS = 4


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs concurrently and return their results in input order, propagating any exception.

    Jobs inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as thread_pool:
        futures = [
            thread_pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]


def in_pool(spark: SparkSession, pool: str, job: Callable[[], T]) -> T:
    """Run a job in a dedicated scheduler pool, so that under fair scheduling it never queues behind a longer job."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(POOL_PROPERTY)
    sc.setLocalProperty(POOL_PROPERTY, pool)
    try:
        return job()
    finally:
        sc.setLocalProperty(POOL_PROPERTY, previous_pool)
