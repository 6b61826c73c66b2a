"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from repotide.memory import release_memory

Result = TypeVar("Result")

# Enough to keep the executors busy with one step while another is being planned or finishing.
MAX_CONCURRENT_STEPS = 2


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and return results in input order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_steps(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Like `run_concurrently`, but limit peak memory usage for steps with large query plans.

    Concurrency is capped, and each step first releases memory left over from earlier steps.
    """

    def run_step(step: Callable[[], Result]) -> Result:
        release_memory(spark)
        return step()

    return run_concurrently(
        spark, [partial(run_step, step) for step in steps], MAX_CONCURRENT_STEPS
    )
