"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adcadence.sources.locations import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = ManagedFolder(spark, _get_shared_root(spark))
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, truncating its lineage.

    Unlike a checkpointed RDD, Parquet supports column pruning and accurate size statistics, so a
    small aggregate can be joined back to its large source table without shuffling that table.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    folder = ManagedFolder(rows.sparkSession, _get_shared_root(rows.sparkSession))
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


class IterationState:
    """State of an iterative job: each save truncates the lineage and deletes the previous state."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Store the next state and return it; the previous one can no longer be read."""
        prev_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        saved_df = _write_and_read_back(rows, self._folder)
        if prev_folder:
            prev_folder.remove()
        return saved_df


def _write_and_read_back(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
