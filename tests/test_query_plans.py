"""Test the physical plan properties that jobs rely on to scale."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from adcadence.catalog import JOBS
from adcadence.operators.frames import skew_aware_join
from adcadence.plans.activity.dimension import user_activity
from adcadence.plans.ads import reports
from adcadence.plans.ads.incremental import get_affected_reports
from adcadence.plans.ads.mart import attach_campaign_name
from adcadence.plans.ads.staging import read_staged
from adcadence.plans.quality.checks import not_null, run_checks
from adcadence.sources.arrivals import IncrementalBatch
from adcadence.sources.schemas import (
    AD_REPORTS,
    CAMPAIGN_UPDATES,
    COLUMNS,
    COUNTRY_REPORT,
    EVENT_TABLES,
    LOADED_AT,
    PLAYS,
    STATE_REPORT,
)
from adcadence.sources.tables import read_event_days, read_tables
from tests.support import (
    get_final_plan,
    collect_sorted_rows,
    spark_settings,
    write_tables,
)

UNTRUNCATED_FILTERS_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "job",
    [
        "network_performance",
        "geo_rollup",
        "spend_in_local_currency",
        "mart_spend_audit",
        "report_day_gaps",
        "challenge_play_pairs",
        "play_challenge_gap_counts",
        "user_activity_version_diff",
        "changed_users",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(spark, awkward_dir, job):
    with spark_settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(JOBS[job](spark, awkward_dir))
    for operator in ("CartesianProduct", "Broadcast", "Python", "InPandas"):
        assert operator not in plan


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark):
    range_df = spark.range(300_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with spark_settings(spark, {**NO_BROADCAST_CONF, **low_threshold_conf}):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in get_final_plan(
            joined_df.agg(F.max("value"), F.max("count"))
        )


def test_user_activity_windows_are_bucketed_by_time_slot(spark, awkward_dir):
    plan = get_final_plan(user_activity(read_tables(spark, awkward_dir, EVENT_TABLES)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_slot" in line for line in windows)
    assert "received_at" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(JOBS["top_songs_by_country"](spark, awkward_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_reconciled_metrics_scan_state_report_once(spark, awkward_dir):
    plan = get_final_plan(JOBS["approx_cpc_quantiles"](spark, awkward_dir))
    assert (
        sum("FileScan" in line and "state_id" in line for line in plan.splitlines())
        == 1
    )


def test_multiple_aggregations_share_one_scan(spark, awkward_dir):
    mart_df = JOBS["ad_mart_build"](spark, awkward_dir)
    assert get_final_plan(reports.completeness_profile(mart_df)).count("FileScan") == 1
    assert get_final_plan(reports.campaign_leaders(mart_df)).count("FileScan") == 1
    checks = not_null(STATE_REPORT, *COLUMNS[STATE_REPORT])
    results_df = run_checks(read_tables(spark, awkward_dir, [STATE_REPORT]), checks)
    assert get_final_plan(results_df).count("FileScan") == 1


def test_quality_suite_scans_mart_twice(spark, awkward_dir):
    with spark_settings(spark, UNTRUNCATED_FILTERS_CONF):
        plan = get_final_plan(JOBS["ad_quality_suite"](spark, awkward_dir))
    assert (
        sum("FileScan" in line and "/ad_mart/" in line for line in plan.splitlines())
        == 2
    )


def test_skewed_campaign_join_fanout_is_spread_across_partitions(spark):
    facts_df = spark.range(3_000).selectExpr("id % 300 AS campaign_id", "id AS fact")
    name_expr = "if(id % 30 = 0, string(id), 'same') AS campaign_name"
    updates_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id % 290) AS campaign_id", name_expr
    )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        joined_df = attach_campaign_name(facts_df, updates_df)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    expected_df = facts_df.join(updates_df, "campaign_id", "left")
    assert max(partition_sizes) < sum(partition_sizes) / 7
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and sum(partition_sizes) == expected_df.count()
    )


def test_incremental_run_scans_only_affected_report_dates(spark, tmp_path):
    loaded_at_by_date = {
        "2024-01-01": "2024-01-02",
        "2024-01-05": "2024-02-01",
        None: "2024-02-01",
    }
    tables = {
        COUNTRY_REPORT: [
            (day, 1, 10, 1, 1, 1, loaded_at)
            for day, loaded_at in loaded_at_by_date.items()
        ],
        STATE_REPORT: [
            (day, 1, 10, 11, 1, 1, 1, "2024-01-06") for day in loaded_at_by_date
        ],
    }
    feeds = read_staged(
        spark, write_tables(tmp_path, tables), CAMPAIGN_UPDATES, *AD_REPORTS
    )
    bookmark = IncrementalBatch.since(
        None, feeds, LOADED_AT, datetime(2024, 1, 20)
    ).bookmark
    state_report_df = get_affected_reports(
        IncrementalBatch.since(bookmark, feeds, LOADED_AT, None)
    )[STATE_REPORT]
    with spark_settings(spark, UNTRUNCATED_FILTERS_CONF):
        (scan,) = (
            line
            for line in get_final_plan(state_report_df).splitlines()
            if STATE_REPORT in line
        )
    assert (
        "Or(EqualTo(date,2024-01-05),IsNull(date))"
        in scan.partition("PushedFilters")[2]
    )
    assert collect_sorted_rows(state_report_df, "date") == [
        (date(2024, 1, 5),),
        (None,),
    ]


def test_plays_without_nearby_challenge_are_filtered_before_window(spark, sample_dir):
    attributed_df = JOBS["challenge_attribution"](spark, sample_dir)
    candidate_paths = [
        path for path in attributed_df.inputFiles() if "challenge_opened" not in path
    ]
    assert PLAYS not in "".join(candidate_paths)
    assert spark.read.parquet(*candidate_paths).count() < 1.1 * attributed_df.count()


def test_date_range_reads_use_partition_pruning(spark, awkward_dir, warehouse):
    JOBS["event_tables_layout"](spark, awkward_dir, warehouse.path)
    day = date(2024, 6, 2)
    plays_df = read_event_days(spark, warehouse.path, PLAYS, day, day)
    attributed_df = JOBS["challenge_attribution"](spark, warehouse.path, day, day)
    assert collect_sorted_rows(plays_df) == collect_sorted_rows(
        read_event_days(spark, awkward_dir, PLAYS, day, day)
    )
    assert {
        played_at.date()
        for (played_at,) in collect_sorted_rows(attributed_df, "played_at")
    } == {day}
    for df in plays_df, attributed_df:
        assert "PartitionFilters: [isnotnull(_period" in get_final_plan(df)
