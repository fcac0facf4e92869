"""Tests for the user activity dimension and its persisted tables, using hand-computed results."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adcadence.plans.activity import cohorts, jobs, refresh
from adcadence.plans.activity.dimension import user_activity
from adcadence.sources.schemas import CHALLENGES, EVENT_TABLES, LOGINS, PLAYS
from adcadence.sources.store import SchemaChanged
from adcadence.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    make_datetime,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

ON_TIME = make_datetime("12:00")
LATE = make_datetime("12:00", "2024-06-20")
CUTOFF = datetime(2024, 6, 1)
TABLES = {
    LOGINS: [
        (1, "FI", make_datetime("09:00"), LATE),
        (1, "SE", make_datetime("09:30"), ON_TIME),
        (2, "US", make_datetime("09:00"), ON_TIME),
        (2, "CA", make_datetime("09:00"), ON_TIME),
        (3, "DE", make_datetime("09:00"), LATE),
    ],
    PLAYS: [
        (101, 1, "Zulu", make_datetime("10:00:02"), ON_TIME),
        (102, 1, "Alto", make_datetime("11:00:02"), ON_TIME),
        (301, 3, "Mid", make_datetime("10:00:02.001"), ON_TIME),
        (401, 4, "Solo", make_datetime("10:00:00"), ON_TIME),
    ],
    CHALLENGES: [
        (1, 1, "Bronze", "guitar", make_datetime("10:00:00"), ON_TIME),
        (2, 1, "Silver", "piano", make_datetime("10:00:01.500"), LATE),
        (3, 1, "Gold", "guitar", make_datetime("11:00:00"), ON_TIME),
        (4, 3, "Bronze", "piano", make_datetime("10:00:00"), ON_TIME),
        (5, 3, "Gold", "piano", make_datetime("10:00:02.001"), ON_TIME),
    ],
}
RESULT_COLUMNS = ("user_id", "country", "last_played_song_name", "challenge_times")
RESULT_COLUMNS += ("first_challenge_song", "first_challenge")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("events"), TABLES)


@pytest.fixture
def events(spark, data_dir):
    return read_tables(spark, data_dir, EVENT_TABLES)


def test_dimension_attributes_play_to_closest_challenge(spark, data_dir):
    assert collect_sorted_rows(
        jobs.user_activity_build(spark, data_dir), *RESULT_COLUMNS
    ) == [
        (1, "FI", "Alto", 2, "Zulu", "Silver"),
        (2, "CA", None, None, None, None),
        (3, "DE", "Mid", None, None, None),
    ]


def test_original_version_duplicates_ties_and_mismatches_song_and_challenge(
    spark, data_dir
):
    assert collect_sorted_rows(
        jobs.user_activity_original(spark, data_dir), *RESULT_COLUMNS
    ) == [
        (1, "FI", "Alto", 2, "Alto", "Bronze"),
        (2, "CA", None, None, None, None),
        (2, "US", None, None, None, None),
        (3, "DE", "Mid", None, None, None),
    ]


def test_refresh_by_event_time_misses_late_plays_and_login_only_users(spark, tmp_path):
    logins = [
        (user_id, "FI", make_datetime("09:00"), ON_TIME) for user_id in (1, 2)
    ] + [(3, "FI", LATE, LATE)]
    plays = [
        (1, 1, "Stored", make_datetime("11:00"), ON_TIME),
        (2, 1, "Late", make_datetime("10:00"), LATE),
    ]
    input_dir = write_tables(
        tmp_path, {LOGINS: logins, PLAYS: [*plays, (3, 2, "New", LATE, LATE)]}
    )
    refreshed_df = jobs.user_activity_refresh(spark, input_dir)
    assert collect_sorted_rows(
        refreshed_df, "user_id", "first_song_name", "written_by_run"
    ) == [
        (1, "Stored", 1),
        (2, "New", 2),
    ]
    assert collect_sorted_rows(
        jobs.changed_users(spark, input_dir).filter("missed"), "user_id"
    ) == [(1,), (3,)]


def test_refresh_by_arrival_rewrites_only_users_with_new_rows(events, warehouse):
    table = warehouse.table("users", refresh.DIMENSION_LAYOUT)
    for cutoff in (CUTOFF, CUTOFF, None, None, CUTOFF):
        refresh.refresh_by_arrival(table, events, cutoff)
    assert table.version == 2
    assert collect_sorted_rows(table.last_written(), "user_id", "written_by_run") == [
        (1, 2),
        (3, 2),
    ]
    assert collect_sorted_rows(
        table.read().drop("written_by_run")
    ) == collect_sorted_rows(user_activity(events))


@pytest.mark.parametrize(
    "run", [refresh.refresh_by_arrival, refresh.refresh_by_event_time]
)
def test_refresh_fails_on_schema_mismatch(events, warehouse, run):
    table = warehouse.table("users", refresh.DIMENSION_LAYOUT)
    run(table, refresh.filter_received_before(events, CUTOFF))
    with pytest.raises(SchemaChanged):
        run(table, {**events, LOGINS: events[LOGINS].withColumn("country", F.lit(358))})
    assert table.version == 1


def test_late_login_reassigns_user_and_removes_empty_cohort(events, warehouse):
    users = warehouse.table("users", refresh.DIMENSION_LAYOUT)
    funnel = warehouse.table("funnel", cohorts.FUNNEL_LAYOUT)
    refresh.refresh_by_arrival(users, events, CUTOFF)
    cohorts.refresh_funnel(funnel, users)
    assert collect_sorted_rows(funnel.read(), "country", "users") == [
        ("CA", 1),
        ("SE", 1),
    ]

    # Skip one funnel refresh to simulate an interrupted run; the funnel must still catch up.
    refresh.refresh_by_arrival(users, events, datetime(2024, 7, 1))
    refresh.refresh_by_arrival(users, events, datetime(2024, 8, 1))
    for _ in range(2):
        cohorts.refresh_funnel(funnel, users)
    assert collect_sorted_rows(funnel.read(), "country", "users") == [
        ("CA", 1),
        ("DE", 1),
        ("FI", 1),
    ]
    assert collect_sorted_rows(funnel.last_written(), "country") == [("DE",), ("FI",)]


def test_layout_preserves_rows_and_sorts_by_user_and_event_time(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        jobs.event_tables_layout(spark, awkward_dir, warehouse.path)
    stored_tables = read_tables(spark, warehouse.path, EVENT_TABLES)
    for name, source_df in read_tables(spark, awkward_dir, EVENT_TABLES).items():
        assert_same_rows(
            collect_sorted_rows(stored_tables[name]), collect_sorted_rows(source_df)
        )
    for file in Path(warehouse.path, PLAYS).rglob("*.parquet"):
        rows = pq.ParquetFile(file).read(["user_id", "event_happened_at"]).drop_null()
        assert rows == rows.sort_by([(name, "ascending") for name in rows.column_names])
    day = date(2024, 6, 2)
    expected_df = stored_tables[PLAYS].filter(
        F.col("event_happened_at").cast("date") == day
    )
    assert (
        collect_sorted_rows(warehouse.table(PLAYS).read_range(day, day))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_sample_keeps_full_user_histories_and_is_deterministic_per_seed(
    spark, sample_dir, warehouse
):
    sample_counts = collect_sorted_rows(
        jobs.user_event_sample(spark, sample_dir, warehouse.path)
    )
    sampled_ids = {user_id for user_id, *_ in sample_counts}
    event_counts = Counter(
        row[:2]
        for row in fetch_sql_rows(sample_dir, "all_events")
        if row[1] is not None
    )
    assert all(
        row[1:] == tuple(event_counts[table, row[0]] for table in EVENT_TABLES)
        for row in sample_counts
    )
    total_users = len({user_id for _, user_id in event_counts})
    assert abs(len(sampled_ids) - total_users / 10) <= 1.5 * total_users**0.5 + 1

    all_rows = fetch_sql_rows(sample_dir, "user_activity_build")
    sampled_df = jobs.user_activity_build(spark, f"{warehouse.path}/sample")
    assert_same_rows(
        collect_sorted_rows(sampled_df),
        [row for row in all_rows if row[0] in sampled_ids],
    )
    for seed, should_match in [(0, True), (1, False)]:
        resampled_ids = {
            user_id
            for user_id, *_ in collect_sorted_rows(
                jobs.user_event_sample(spark, sample_dir, seed=seed)
            )
        }
        assert (resampled_ids == sampled_ids) is should_match
