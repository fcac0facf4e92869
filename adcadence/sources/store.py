"""Parquet tables with atomic overwrite, append and upsert.

Spark's overwrite mode deletes a table before it writes the new one, and plain Parquet has no
``MERGE``. Each write therefore goes to a new directory, a *part*, and becomes visible only when a
small versioned *commit* file references it::

    <table>/commits/0000000002.json
    <table>/parts/_part=0000000001-<id>/...
    <table>/parts/_part=0000000002-<id>/...

An interrupted job leaves at most an orphaned part. Upserts are merge-on-read: only changed keys are
written, and reads filter out superseded rows with one join. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.operators.frames import (
    skew_aware_join,
    null_safe_semi_join,
    union_by_name,
)
from adcadence.sources.concurrency import for_each_table
from adcadence.sources.layout import TableLayout
from adcadence.sources.locations import Location
from adcadence.sources.schemas import Tables
from adcadence.sources.scratch import create_scratch_folder

Progress = Mapping[str, Any]
RowFilter = Callable[[DataFrame], DataFrame]

# Compact once this many parts each contain the same number of writes. This keeps both the part
# count and write amplification logarithmic in the number of writes.
MERGE_AT = 8


class SchemaChanged(ValueError):
    """The incoming columns or key don't match those of the stored table."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``parts`` maps each part to its write count, oldest first."""

    version: int
    columns: dict[str, str]
    layout: TableLayout
    parts: dict[str, int] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)


class StoredTable:
    """A versioned table. The writer's checkpoint, ``progress``, is committed with the data."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._known_version = 0
        self._last_commit: Commit | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits.

        Versions are contiguous, so an exponential search avoids listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        lower_bound, step = self._known_version, 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, 2 * step
        candidates = range(lower_bound + 1, lower_bound + step)
        self._known_version = lower_bound + bisect_left(
            candidates, True, key=is_missing
        )
        return self._known_version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return (self._known_version or self.version) > 0

    @property
    def progress(self) -> Progress:
        """The writer's checkpoint from the latest commit, or empty if there are no commits."""
        version = self.version
        return self._commit(version).progress if version else {}

    @property
    def state(self) -> str:
        """An identifier for the current snapshot, unique across writes and tables."""
        return list(self._commit().parts)[-1]

    @property
    def dated_by(self) -> str | None:
        """The column used to partition the table by date, if any."""
        return self._commit().layout.dated_by

    def unused_parts(self, kept_versions: int = 2) -> list[str]:
        """List part directories that no retained version references, for the caller to delete.

        Parts that a running job may still be writing are excluded.
        """
        latest_version = self.version
        retained = range(
            max(1, latest_version - max(1, kept_versions) + 1), latest_version + 1
        )
        referenced_parts = {
            part for version in retained for part in self._commit(version).parts
        }
        part_dirs = Location(self.spark, self._part_path("*")).matches()
        parts_by_dir = {part_dir: part_dir.rpartition("=")[2] for part_dir in part_dirs}
        return [
            part_dir
            for part_dir, part in parts_by_dir.items()
            if part not in referenced_parts
            and int(part.partition("-")[0]) <= latest_version
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        return self._rows(self._commit(version))

    def read_range(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, pruning other partitions."""
        commit = self._commit()
        return self._rows(
            commit, lambda df: df.filter(commit.layout.between(start_date, end_date))
        )

    def read_days(self, days: DataFrame) -> DataFrame:
        """Like ``read_range``, but for the dates in a single-column DataFrame."""
        commit = self._commit()
        partition_filter = commit.layout.on_days(days)
        return self._rows(commit, lambda df: df.filter(partition_filter))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys``, which has some or all of the key columns."""
        return self._rows(self._commit(), lambda df: null_safe_semi_join(df, keys))

    def last_written(self) -> DataFrame:
        """Read only the rows from the latest write."""
        commit = self._commit()
        return _drop_tombstones(self._scan(commit, list(commit.parts)[-1:]), commit)

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows.

        ``verify`` is called on the written rows before the commit and may raise to abort it.
        """
        commit = self._write(
            Commit(self.version, dict(df.dtypes), self.layout), df, progress
        )
        written_df = self._rows(commit)
        if verify:
            verify(written_df)
        self._publish(commit)
        return written_df

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to a table without a key, creating it if needed."""
        if self.layout.key:
            raise ValueError(f"{self.path} has a key and can only be upserted into")
        self._extend(df, progress, None)

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the keys that appear only in ``remove``."""
        if not self.layout.key:
            raise ValueError(f"{self.path} has no key to upsert on")
        self._extend(df, progress, remove)

    def require_schema(self, df: DataFrame) -> None:
        """Raise ``SchemaChanged`` if the table exists with a different schema from ``df``."""
        if self.exists and (stored_schema := self._commit().columns) != dict(df.dtypes):
            raise SchemaChanged(
                f"{self.path} holds {stored_schema}, not {dict(df.dtypes)}"
            )

    def _extend(
        self, df: DataFrame, progress: Progress | None, remove: DataFrame | None
    ) -> None:
        if not self.exists:
            self.replace(df, progress)
            return
        self.require_schema(df)
        commit = self._commit()
        if list(commit.layout.key) != list(self.layout.key):
            raise SchemaChanged(f"{self.path} has the key {commit.layout.key}")
        if remove is not None:
            df = union_by_name(
                [df, remove.select(*self.layout.key, F.lit(True).alias("_removed"))]
            )
        self._publish(self._write(self._merge_newest_parts(commit), df, progress))

    def _merge_newest_parts(self, commit: Commit) -> Commit:
        parts = list(commit.parts.items())
        older_parts = dict(parts[:-MERGE_AT])
        recent_parts = dict(parts[-MERGE_AT:])
        if len(recent_parts) < MERGE_AT or len(set(recent_parts.values())) > 1:
            return commit
        df = self._current(commit, list(recent_parts)).select(
            *commit.columns, "_removed"
        )
        if not older_parts:
            df = _drop_tombstones(df, commit)
        base = Commit(commit.version, commit.columns, commit.layout, older_parts)
        compacted = self._write(
            base, df, commit.progress, writes=sum(recent_parts.values())
        )
        self._publish(compacted)
        return self._merge_newest_parts(compacted)

    def _write(
        self, base: Commit, df: DataFrame, progress: Progress | None, writes: int = 1
    ) -> Commit:
        """Write a part on top of ``base`` and return its commit without publishing it."""
        version = base.version + 1
        part = f"{version:010d}-{uuid4().hex[:12]}"
        base.layout.writer(df).parquet(self._part_path(part))
        parts = {**base.parts, part: writes}
        return Commit(
            version, base.columns, base.layout, parts, progress or base.progress
        )

    def _rows(self, commit: Commit, row_filter: RowFilter | None = None) -> DataFrame:
        return _drop_tombstones(
            self._current(commit, list(commit.parts), row_filter), commit
        )

    def _current(
        self, commit: Commit, parts: Sequence[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read ``parts``, keeping only the rows and tombstones from each key's latest part."""
        df = self._scan(commit, parts, row_filter)
        if not commit.layout.key or len(parts) == 1:
            return df
        updates = self._scan(commit, parts[1:], row_filter)
        latest_parts = updates.groupBy(*commit.layout.key).agg(
            F.max("_part").alias("_newest")
        )
        joined_df = skew_aware_join(
            df, latest_parts, commit.layout.key, match_nulls=True
        )
        return joined_df.filter("_newest IS NULL OR _part = _newest")

    def _scan(
        self, commit: Commit, parts: Sequence[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        meta_cols = {
            "_removed": "boolean",
            "_part": "string",
            **commit.layout.date_columns,
        }
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in (commit.columns | meta_cols).items()
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/parts")
        df = reader.parquet(*map(self._part_path, parts))
        return row_filter(df) if row_filter else df

    def _commit(self, version: int | None = None) -> Commit:
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        commit = self._last_commit
        if not commit or commit.version != version:
            fields = json.loads(self._commit_file(version).read_text())
            commit = self._last_commit = Commit(
                **{**fields, "layout": TableLayout(**fields["layout"])}
            )
        return commit

    def _publish(self, commit: Commit) -> None:
        self._commit_file(commit.version).create_text(
            json.dumps(asdict(commit), indent=2)
        )

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010d}.json")

    def _part_path(self, part: str) -> str:
        return f"{self.path}/parts/_part={part}"


class Warehouse:
    """The root directory for a job's tables. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark).path

    def within(self, subdir: str) -> "Warehouse":
        """Return a warehouse rooted at the given subdirectory."""
        return Warehouse(self.spark, f"{self.path}/{subdir}")

    def table(self, name: str, layout: TableLayout = TableLayout()) -> StoredTable:
        """Return the named table, which need not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", layout)

    def publish_views(self) -> list[str]:
        """Register each table's current snapshot as a temp view and return the view names."""
        commit_dirs = Location(self.spark, f"{self.path}/*/commits").matches()
        tables = {
            name: self.table(name)
            for name in (path.split("/")[-2] for path in commit_dirs)
        }
        names = [name for name, table in tables.items() if table.exists]
        for name in names:
            tables[name].read().createOrReplaceTempView(name)
        return names

    def replace_all(self, tables: Tables) -> Tables:
        """Overwrite each table in a separate commit and return the written DataFrames."""
        return for_each_table(tables, lambda name, df: self.table(name).replace(df))


def _drop_tombstones(df: DataFrame, commit: Commit) -> DataFrame:
    return df.filter(F.isnull("_removed")).select(*commit.columns)
