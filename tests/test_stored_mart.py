"""Tests for the stored mart: SQL views, data quality checks and staleness detection."""

import pytest

from adcadence.catalog import JOBS
from adcadence.plans.ads import jobs
from adcadence.plans.ads.mart import StaleMart
from adcadence.sources.schemas import NETWORK2_REPORT
from adcadence.sources.store import Warehouse
from tests.support import assert_matches_sql, land_files, collect_sorted_rows
from tests.test_ad_mart import DAY, LATER, TABLES

pytestmark = pytest.mark.filterwarnings("error::adcadence.plans.ads.mart.StaleMart")
MART_CHECKS = (
    "check_not_null",
    "check_non_negative",
    "check_clicks_within_impressions",
    "check_geo_resolved",
    "check_country_extracted",
    "check_grain",
)


@pytest.fixture
def data_dir(tmp_path):
    return land_files(tmp_path / "feeds", TABLES, "first")


def test_mart_view_is_queryable_in_current_and_new_sessions(spark, data_dir, warehouse):
    for _ in range(2):
        jobs.ad_mart_build(spark, data_dir, warehouse.path)
    new_session = spark.newSession()
    assert Warehouse(new_session, warehouse.path).publish_views() == ["ad_mart"]
    assert [
        session.sql("SELECT * FROM ad_mart").count() for session in (spark, new_session)
    ] == [7, 7]
    union_sql = "TABLE stg_net1_country_report UNION ALL TABLE stg_net1_detailed_report"
    assert spark.sql(union_sql).filter("state_id IS NOT NULL").count() == 2


def test_checks_and_preview_require_only_stored_mart(spark, awkward_dir, warehouse):
    jobs.ad_mart_build(spark, awkward_dir, warehouse.path)
    for check in MART_CHECKS:
        assert_matches_sql(JOBS[check](spark, warehouse.path), awkward_dir, check)
    assert JOBS["check_accepted_values"](spark, warehouse.path).isEmpty()
    assert jobs.mart_preview(spark, warehouse.path).count() == 10


def test_preview_does_not_write_mart(spark, data_dir, warehouse):
    assert jobs.mart_preview(spark, data_dir, warehouse.path, count=3).count() == 3
    assert not warehouse.table("ad_mart").exists


@pytest.mark.parametrize("build", [jobs.ad_mart_build, jobs.ad_mart_incremental])
def test_reports_bypass_stale_mart(spark, tmp_path, data_dir, build):
    build(spark, data_dir, data_dir)
    assert all(
        "/ad_mart/" in path for path in jobs.daily_trend(spark, data_dir).inputFiles()
    )
    land_files(
        tmp_path / "feeds",
        {NETWORK2_REPORT: [(9, "new", DAY, 4, 1, 1, LATER)]},
        "second",
    )
    with pytest.warns(StaleMart):
        assert collect_sorted_rows(
            jobs.daily_trend(spark, data_dir), "daily_spend"
        ) == [(30,), (95,)]


def test_new_feed_load_invalidates_mart_in_same_warehouse(
    spark, awkward_dir, warehouse
):
    JOBS["ad_load_build_test"](spark, awkward_dir, warehouse.path)
    assert all(
        "/ad_mart/" in path
        for path in jobs.top_states(spark, warehouse.path).inputFiles()
    )
    JOBS["ad_feed_load"](spark, awkward_dir, warehouse.path)
    with pytest.warns(StaleMart):
        jobs.top_states(spark, warehouse.path)


def test_unused_parts_excludes_parts_referenced_by_retained_versions(
    spark, data_dir, warehouse
):
    table = warehouse.table("ad_mart")
    jobs.ad_mart_build(spark, data_dir, warehouse.path)
    table.append(table.read().limit(1))
    assert table.unused_parts(kept_versions=1) == []
    jobs.ad_mart_build(spark, data_dir, warehouse.path)
    assert table.unused_parts(kept_versions=2) == []
    unused_parts = {
        folder.split("/")[-1] for folder in table.unused_parts(kept_versions=1)
    }
    active_parts = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert len(unused_parts) == 2 and unused_parts.isdisjoint(active_parts)
