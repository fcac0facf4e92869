"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from adcadence.catalog import JOBS
from adcadence.sources.schemas import (
    CAMPAIGN_UPDATES,
    CHALLENGES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    LOGINS,
    PLAYS,
    STATE_REPORT,
)
from adcadence.sources.store import StoredTable
from adcadence.streaming import jobs
from adcadence.streaming.batches import Pace
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_datetime,
    land_files,
    collect_sorted_rows,
    write_tables,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]


def fail_every_other_commit(monkeypatch):
    """Patch ``StoredTable`` so every second commit raises ``InterruptedError``."""
    original_publish = StoredTable._publish
    lock = threading.Lock()
    committed = []

    def publish_or_fail(table, commit):
        with lock:
            if committed:
                committed.clear()
                raise InterruptedError("stopped for the test")
            committed.append(original_publish(table, commit))

    monkeypatch.setattr(StoredTable, "_publish", publish_or_fail)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, job, tmp_path, warehouse, monkeypatch
):
    tables = generate_edge_case_tables(seed=2)
    for rows in tables.values():
        Random(0).shuffle(rows)
    lookups = {name: tables[name] for name in (CAMPAIGN_UPDATES, GEO_DICTIONARY)}

    def land_batch(index):
        batch = {
            name: rows[index::3] for name, rows in tables.items() if name not in lookups
        }
        return land_files(
            tmp_path / "landing", batch if index else batch | lookups, str(index)
        )

    monkeypatch.setattr("adcadence.sources.store.MERGE_AT", 2)
    land_batch(0)
    JOBS[job](spark, land_batch(1), warehouse.path, Pace(max_files=1))
    landing_dir, result_df = land_batch(2), None
    fail_every_other_commit(monkeypatch)
    while result_df is None:
        try:
            result_df = JOBS[job](spark, landing_dir, warehouse.path)
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
    assert_matches_sql(result_df, write_tables(tmp_path / "whole", tables), job)


def test_state_report_removes_country_remainder_and_restatement_restores_it(
    spark, tmp_path, warehouse
):
    def process_batch(label, feed, row):
        landing_dir = land_files(
            tmp_path / "landing", {feed: [("2024-01-01", 1, 10, *row)]}, label
        )
        return collect_sorted_rows(
            jobs.stream_ad_mart(spark, landing_dir, warehouse.path), "state_id", "spend"
        )

    assert process_batch(
        "country", COUNTRY_REPORT, (9, 90, 9, make_datetime("04:00"))
    ) == [(None, 9)]
    assert process_batch(
        "state", STATE_REPORT, (11, 9, 90, 9, make_datetime("05:00"))
    ) == [(11, 9)]
    assert process_batch(
        "restated", COUNTRY_REPORT, (12, 90, 9, make_datetime("06:00"))
    ) == [(11, 9), (None, 3)]


def test_delayed_event_merges_two_sessions(spark, tmp_path, warehouse):
    def process_batch(label, tables):
        landing_dir = land_files(tmp_path / "landing", tables, label)
        return collect_sorted_rows(
            jobs.stream_practice_sessions(spark, landing_dir, warehouse.path)
        )

    plays = [
        (1, 1, "A", make_datetime("10:00"), make_datetime("12:00")),
        (2, 1, "B", make_datetime("11:00"), make_datetime("12:00")),
    ]
    late_play = (
        3,
        1,
        "C",
        make_datetime("10:30"),
        make_datetime("10:30:00.000001", "2024-01-02"),
    )
    assert len(process_batch("plays", {PLAYS: [*plays, late_play]})) == 2
    delayed_challenge = (
        4,
        1,
        "Gold",
        "piano",
        make_datetime("10:30"),
        make_datetime("10:30", "2024-01-02"),
    )
    assert process_batch("bridge", {CHALLENGES: [delayed_challenge]}) == [
        (1, make_datetime("10:00"), make_datetime("11:00"), 2, 1)
    ]
    rejected_df = warehouse.table("stream_practice_sessions/left_out").read()
    assert collect_sorted_rows(rejected_df, "event_id", "reason") == [(3, "late")]


def test_late_events_update_first_attribution(spark, tmp_path, warehouse):
    def process_batch(label, tables):
        landing_dir = land_files(tmp_path / "landing", tables, label)
        users_df = jobs.stream_user_activity(spark, landing_dir, warehouse.path)
        return collect_sorted_rows(users_df, "first_challenge_song", "first_challenge")

    def make_matched_events(event_id, song, hour):
        play = (
            event_id,
            1,
            song,
            make_datetime(f"{hour}:00:01"),
            make_datetime("23:00"),
        )
        challenge = (
            event_id,
            1,
            "Bronze",
            "bass",
            make_datetime(f"{hour - 1:02d}:59:59.5"),
            make_datetime("23:00"),
        )
        return {PLAYS: [play], CHALLENGES: [challenge]}

    assert process_batch("before login", make_matched_events(1, "Alto", 10)) == []
    login = {LOGINS: [(1, "FI", make_datetime("09:00"), make_datetime("23:00"))]}
    assert process_batch("later play", make_matched_events(2, "Mid", 11) | login) == [
        ("Alto", "Bronze")
    ]
    closer_challenge = {
        CHALLENGES: [
            (9, 1, "Gold", "bass", make_datetime("09:59:59.9"), make_datetime("23:00"))
        ]
    }
    assert process_batch("closer challenge", closer_challenge) == [("Alto", "Gold")]
    assert process_batch("reused play id", make_matched_events(1, "Zulu", 12)) == [
        ("Mid", "Bronze")
    ]


def test_recent_batch_does_not_scan_historical_events(spark, tmp_path, warehouse):
    def process_batch(label, days):
        logins = [
            (1, "FI", make_datetime("09:00", day), make_datetime("23:00", day))
            for day in days
        ]
        id_day_pairs = [(int(day.replace("-", "")), day) for day in days]
        plays = [
            (
                event_id,
                1,
                day,
                make_datetime("10:00:01", day),
                make_datetime("23:00", day),
            )
            for event_id, day in id_day_pairs
        ]
        challenges = [
            (
                event_id,
                1,
                "Gold",
                "guitar",
                make_datetime("10:00", day),
                make_datetime("23:00"),
            )
            for event_id, day in id_day_pairs
        ]
        tables = {LOGINS: logins, PLAYS: plays, CHALLENGES: challenges}
        landing_dir = land_files(tmp_path / "landing", tables, label)
        users_df = jobs.stream_user_activity(spark, landing_dir, warehouse.path)
        return collect_sorted_rows(
            users_df, "first_challenge_song", "last_played_song_name", "challenge_times"
        )

    process_batch("history", [f"2024-{month:02d}-01" for month in range(1, 11)])
    # Corrupt all stored events and matches so scanning them fails. Per-user tables stay intact.
    for file in Path(warehouse.path).rglob("*.parquet"):
        if not {"first_matches", "user_activity"} & set(file.parts):
            file.write_bytes(b"damaged")
    assert process_batch("recent", ["2024-11-01"]) == [("2024-01-01", "2024-11-01", 11)]


def test_landing_dir_is_listed_on_every_trigger(spark, tmp_path, warehouse):
    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while (
            raw_table.version < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    raw_table = warehouse.table(f"stream_feed_ingest/{GEO_DICTIONARY}")
    staged_file = tmp_path / f"{GEO_DICTIONARY}.csv"
    landing_dir = tmp_path / "landing"
    staged_file.write_text("id,country_code,name,location_type\n1,FI,Finland,Country\n")
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        paths = str(landing_dir), warehouse.path
        future = pool.submit(
            jobs.stream_feed_ingest, spark, *paths, Pace(every="1 second")
        )
        try:
            wait_for_commit(version=1)
            staged_file.rename(landing_dir / staged_file.name)
            wait_for_commit(version=2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "feed", "loaded_rows") == [
        (GEO_DICTIONARY, 1)
    ]


def test_report_rows_are_routed_to_clean_or_quarantine_exactly_once(
    spark, tmp_path, warehouse
):
    report = [
        ("2024-01-01", 1, 10, "-0.004", 5, 5, make_datetime("04:00")),
        ("2024-01-01", 2, None, 1, -1, 0, make_datetime("04:00")),
    ]
    landing_dir = land_files(tmp_path / "landing", {COUNTRY_REPORT: report}, "only")
    for _ in range(2):
        jobs.stream_report_quality(spark, landing_dir, warehouse.path)
    job_warehouse = warehouse.within("stream_report_quality")
    assert collect_sorted_rows(job_warehouse.table("clean").read(), "campaign_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        job_warehouse.table("quarantine").read(), "campaign_id", "broken_rules"
    ) == [(2, ["null_value", "negative_metric", "excess_clicks"])]


def test_running_stream_ingests_files_regardless_of_modification_time(
    spark, tmp_path, warehouse
):
    def land_backdated_file(event_id):
        play = (event_id, 1, "Alto", make_datetime("10:00"), make_datetime("10:00"))
        staging_dir = land_files(tmp_path / "drafts", {PLAYS: [play]}, str(event_id))
        file = Path(staging_dir, f"{PLAYS}.parquet", f"{event_id}.parquet")
        os.utime(file, (10**9 // event_id,) * 2)
        os.renames(file, tmp_path / "landing" / file.parent.name / file.name)

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while (
            plays_table.version < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    plays_table = warehouse.table("stream_play_dedup/plays")
    land_backdated_file(1)
    with ThreadPoolExecutor(1) as pool:
        paths = str(tmp_path / "landing"), warehouse.path
        future = pool.submit(
            jobs.stream_play_dedup, spark, *paths, Pace(every="1 second")
        )
        try:
            wait_for_commit(version=1)
            land_backdated_file(2)
            wait_for_commit(version=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "event_id") == [(1,), (2,)]


def test_rejects_table_written_by_another_streaming_query(
    spark, awkward_dir, warehouse
):
    other_query_progress = {"query_id": "another", "batch": 5}
    warehouse.table("stream_play_dedup/plays").replace(
        spark.range(1), other_query_progress
    )
    with pytest.raises(StreamingQueryException, match="another streaming query"):
        jobs.stream_play_dedup(spark, awkward_dir, warehouse.path)
