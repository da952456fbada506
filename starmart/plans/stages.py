"""Named stages for error reporting, and concurrent execution of independent actions."""

import contextvars
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")


class StageError(RuntimeError):
    """Raised when a job fails. `stage` names the failed stage and `__cause__` holds the original error."""

    def __init__(self, stage_name: str, cause: Exception):
        super().__init__(f"stage '{stage_name}' failed: {cause}")
        self.stage = stage_name


class NotConvergedError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit, so its result can't be trusted."""

    def __init__(self, algorithm: str, steps: int):
        super().__init__(f"{algorithm} did not converge in {steps} steps")


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the start of a stage and wrap any error raised inside it in a `StageError`."""
    log.info("stage '%s' started", name)
    try:
        yield
    except StageError:
        raise
    except Exception as error:
        raise StageError(name, error) from error


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Each inherits the caller's job group, tags and scratch scope. Blocks until all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
