"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from adcadence.sources.schemas import Tables

Result = TypeVar("Result")


def for_each_table(
    tables: Tables, action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run an action on all tables concurrently, so small writes don't leave the cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(action), name, df
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
