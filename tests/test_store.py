"""Tests for atomic table writes and for scratch data on shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from adcadence.sources import scratch, store
from adcadence.sources.layout import TableLayout
from adcadence.sources.locations import Location
from adcadence.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationState,
    materialize,
    materialized,
)
from adcadence.sources.store import SchemaChanged, StoredTable
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), TableLayout(key=("key",)))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key bigint, value string")


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_replace_keeps_earlier_versions_readable(table, frame):
    assert not table.exists and table.progress == {}
    table.replace(frame((1, "old")))
    table.replace(frame((2, "new")), {"run": 2})
    assert collect_sorted_rows(table.read()) == [(2, "new")]
    assert collect_sorted_rows(table.read(version=1)) == [(1, "old")]
    assert table.progress == {"run": 2}


def test_upsert_replaces_all_rows_per_key_and_writes_only_upserted_keys(table, frame):
    table.replace(frame((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.upsert(
        frame((1, "f"), (None, "g"), (4, "h")), remove=frame((3, None), (1, None))
    )
    assert_same_rows(
        collect_sorted_rows(table.last_written()), [(1, "f"), (None, "g"), (4, "h")]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "f"),
        (2, "c"),
        (4, "h"),
        (None, "g"),
    ]
    table.upsert(frame((3, "back"), (3, "twice")))
    keys_df = frame((3, None), (None, None)).select("key")
    assert collect_sorted_rows(table.read_keys(keys_df)) == [
        (3, "back"),
        (3, "twice"),
        (None, "g"),
    ]


def test_append_requires_unkeyed_table_and_upsert_requires_keyed_table(
    table, frame, warehouse
):
    log_table = warehouse.table("log")
    for _ in range(2):
        log_table.append(frame((1, "a")))
    assert collect_sorted_rows(log_table.read()) == [(1, "a")] * 2
    for invalid_write in (
        table.append,
        log_table.upsert,
        warehouse.table("log", table.layout).upsert,
    ):
        with pytest.raises(ValueError, match="key"):
            invalid_write(frame((1, "b")))


def test_compaction_preserves_rows_and_deletes(table, frame, monkeypatch):
    monkeypatch.setattr(store, "MERGE_AT", 2)
    for run in range(1, 10):
        table.upsert(
            frame((run, "own"), (0, f"run {run}")), {"run": run}, frame((run - 2, None))
        )
        written = [(0, f"run {run}"), (run, "own")]
        assert collect_sorted_rows(
            table.last_written()
        ) == written and table.progress == {"run": run}
        assert_same_rows(
            collect_sorted_rows(table.read()), written + [(run - 1, "own")] * (run > 1)
        )
    assert len({file.parent for file in get_input_paths(table.read())}) == 2


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(table, frame, write):
    table.replace(frame((1, "kept")))
    failing_df = frame((1, "x")).withColumn(
        "value", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    table.upsert(frame((2, "next")))
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "next")]


def test_upsert_rejects_schema_mismatch(table, frame):
    table.replace(frame((1, "kept")))
    with pytest.raises(SchemaChanged):
        table.upsert(frame((1, "7")).withColumn("value", F.col("value").cast("int")))
    assert table.version == 1


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, str(tmp_path / "commit.json"))
    commit_file.create_text("first")
    with pytest.raises(FileExistsError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first"


@pytest.mark.parametrize("period", ["day", "week"])
def test_date_filtered_reads_prune_partitions(spark, tmp_path, period):
    days = [
        None,
        date(2024, 1, 7),
        date(2024, 1, 8),
        date(2024, 1, 9),
        date(2024, 2, 5),
    ]
    table = StoredTable(
        spark, str(tmp_path), TableLayout(dated_by="day", period=period)
    )
    df = spark.createDataFrame([(day,) for day in days], "day date")
    table.replace(df)
    # Corrupt the last partition so the read fails unless that partition is pruned.
    (file,) = tmp_path.glob("parts/*/*2024-02-05/*.parquet")
    file.write_bytes(b"not a Parquet file")
    days_df = df.filter("day IS NULL OR day < '2024-01-09'")
    assert collect_sorted_rows(table.read_days(days_df)) == collect_sorted_rows(days_df)
    assert collect_sorted_rows(table.read_range(days[3], date(2024, 1, 31))) == [
        (days[3],)
    ]


def test_scratch_data_is_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = Path(urlparse(checkpoint_dir).path)
    assert all(
        file.is_relative_to(root)
        for file in get_input_paths(materialize(spark.range(3)))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_data_is_deleted_after_use(spark):
    with materialized(spark.range(3)) as df:
        scratch_files = get_input_paths(df)
    state = IterationState()
    first_df = state.save(spark.range(3))
    scratch_files += get_input_paths(first_df)
    assert state.save(first_df.union(first_df)).count() == 6
    assert scratch_files and not any(file.exists() for file in scratch_files)
