"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results.

    Waits for all actions to finish before raising the first failure, so a retry never overlaps
    with an in-flight write.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
