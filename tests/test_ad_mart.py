"""Tests for building and persisting the base and reconciled marts, using hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adcadence.plans.ads import jobs, reconciled
from adcadence.plans.ads.incremental import MART_LAYOUT, refresh_mart
from adcadence.plans.ads.mart import ad_mart
from adcadence.plans.ads.staging import read_staged
from adcadence.plans.ads.versions import QUARANTINE_TABLE
from adcadence.plans.quality.jobs import ad_quality_suite
from adcadence.sources import schemas
from adcadence.sources.store import SchemaChanged
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)

DAY = "2024-01-02"
LOADED = "2024-01-03 04:00:00"
LATER = "2024-01-09 04:00:00"
TABLES = {
    schemas.CAMPAIGN_UPDATES: [
        (1, "2024-01-01", "Alpha", LOADED),
        (2, "2024-01-01", "Beta", LOADED),
        (2, "2024-01-03", "Beta v2", LATER),
    ],
    schemas.GEO_DICTIONARY: [
        (10, "US", "United States", "Country"),
        (11, "US", "California", "State"),
        (12, "US", "Texas", "State"),
        (20, "NA", "Namibia", "Country"),
    ],
    schemas.COUNTRY_REPORT: [
        (DAY, 1, 10, 100, 1000, 50, LOADED),
        (DAY, 2, 20, 30, 0, 0, LOADED),
        (DAY, 3, 99, -5, 10, 20, LOADED),
    ],
    schemas.STATE_REPORT: [
        (DAY, 1, 10, 11, 40, 400, 20, LATER),
        (DAY, 1, 10, 12, 50, 500, 25, LOADED),
        (DAY, 1, 10, None, 1, 1, 1, LOADED),
    ],
    schemas.NETWORK2_REPORT: [
        (1, "promo_iOS_US_Broad", DAY, "19.995", 200, 10, LOADED),
        (7, "promo_iOS_Worldwide", DAY, 0, 100, 0, LOADED),
        (8, None, DAY, 6, 300, 3, LOADED),
    ],
}
RESULT_COLUMNS = (
    "campaign_name",
    "country_code",
    "state_name",
    "spend",
    "cpm",
    "cpc",
    "ctr",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ads"), TABLES)


def test_mart_keeps_one_state_and_duplicates_renamed_campaigns(
    spark, data_dir, warehouse
):
    expected = [
        ("Alpha", "US", "California", 40, 0.1, 2.0, 5.0),
        ("Beta", "NA", None, 30, 0.0, 0.0, 0.0),
        ("Beta v2", "NA", None, 30, 0.0, 0.0, 0.0),
        (None, None, None, -5, -0.5, -0.25, 200.0),
        ("promo_iOS_US_Broad", "US", None, 20, 0.1, 2.0, 5.0),
        ("promo_iOS_Worldwide", "", None, 0, 0.0, 0.0, 0.0),
        (None, None, None, 6, 0.02, 2.0, 1.0),
    ]
    for by_week in (False, True):
        jobs.ad_mart_build(spark, data_dir, warehouse.path, by_week)
    assert_same_rows(
        collect_sorted_rows(warehouse.table("ad_mart").read(), *RESULT_COLUMNS),
        expected,
    )
    assert_same_rows(
        collect_sorted_rows(
            jobs.mart_preview(spark, data_dir, warehouse.path), *RESULT_COLUMNS
        ),
        expected,
    )
    views = [f"stg_{feed}" for feed in schemas.AD_FEEDS] + [
        "network1_unified",
        "network2_with_geo",
    ]
    assert [spark.table(view).count() for view in views] == [3, 4, 3, 3, 3, 4, 3]


def test_reconciled_mart_keeps_all_states_and_unallocated_remainder(
    spark, data_dir, warehouse
):
    expected = [
        ("Alpha", "US", "California", 40, 100.0, 2.0, 5.0),
        ("Alpha", "US", "Texas", 50, 100.0, 2.0, 5.0),
        ("Alpha", "US", None, 10, 100.0, 2.0, 5.0),
        ("Beta", "NA", None, 30, 0.0, 0.0, 0.0),
        (None, None, None, -5, -500.0, -0.25, 200.0),
        ("promo_iOS_US_Broad", "US", None, 20, 100.0, 2.0, 5.0),
        ("promo_iOS_Worldwide", None, None, 0, 0.0, 0.0, 0.0),
        (None, None, None, 6, 20.0, 2.0, 1.0),
    ]
    mart_df = jobs.ad_mart_reconciled(spark, data_dir, warehouse.path)
    assert_same_rows(collect_sorted_rows(mart_df, *RESULT_COLUMNS), expected)
    quarantined_df = warehouse.table(QUARANTINE_TABLE).read()
    assert collect_sorted_rows(quarantined_df, "feed", "state_id", "spend") == [
        (schemas.STATE_REPORT, None, 1)
    ]


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.filter("state_id IS DISTINCT FROM 12"), "1 country totals"),
        (lambda df: df.union(df.filter("campaign_id = 7")), "1 repeated keys"),
    ],
)
def test_mart_is_not_published_when_reconciliation_fails(
    spark, data_dir, warehouse, monkeypatch, spoil, complaint
):
    original_reconcile = reconciled.reconcile
    monkeypatch.setattr(
        reconciled, "reconcile", lambda *args: spoil(original_reconcile(*args))
    )
    with pytest.raises(reconciled.ReconciliationFailed, match=complaint):
        jobs.ad_mart_reconciled(spark, data_dir, warehouse.path)
    assert not warehouse.table("ad_mart_reconciled").exists


def test_network_performance_is_sorted_by_spend(spark, data_dir):
    assert jobs.network_performance(spark, data_dir).collect() == [
        ("ad_network_1", 3, 2, Decimal(95), 410, 40, 2.38, 9.76),
        ("ad_network_2", 3, 2, Decimal(26), 600, 13, 2.0, 2.17),
    ]


@pytest.mark.parametrize(
    "job", ["campaign_leaders", "geo_coverage", "network_mean_ctr"]
)
def test_reports_read_persisted_mart_when_available(spark, awkward_dir, warehouse, job):
    jobs.ad_mart_build(spark, awkward_dir, warehouse.path)
    assert_matches_sql(getattr(jobs, job)(spark, warehouse.path), awkward_dir, job)


def test_quality_suite_runs_all_checks_and_reports_failures(spark, data_dir):
    results = ad_quality_suite(spark, data_dir).collect()
    assert len(results) == 38
    assert {name: failures for name, failures, passed in results if not passed} == {
        "net1_detailed_report.not_null.state_id": 1,
        "net2_report.not_null.campaign_name": 1,
        "mart.not_null.country_code": 2,
        "mart.non_negative": 1,
        "mart.clicks_within_impressions": 1,
        "mart.geo_resolved": 1,
        "mart.country_extracted": 1,
        "mart.grain": 1,
    }


def test_campaign_leaders_must_exceed_spend_and_click_thresholds(spark, tmp_path):
    report_rows = [
        (1, "at the spend limit", DAY, 100, 100, 99, LOADED),
        (2, "at the click limit", DAY, "100.01", 100, 50, LOADED),
        (3, "above both", DAY, "100.01", 100, 51, LOADED),
    ]
    input_dir = write_tables(tmp_path, {schemas.NETWORK2_REPORT: report_rows})
    leaders_df = jobs.campaign_leaders(spark, input_dir)
    expected = [("Top by Spend", 2), ("Top by Spend", 3), ("Top by CTR", 3)]
    assert leaders_df.select("category", "campaign_id").collect() == expected


def test_local_spend_is_rounded_only_once(spark, tmp_path):
    tables = {
        schemas.NETWORK2_REPORT: [(1, "a_US_b", DAY, "0.01", 1, 1, LOADED)],
        schemas.FX_RATES: [
            ("2019-01-01", "US", "AAA", "0.499999"),
            ("2024-01-03", "US", "AAA", 9),
        ],
    }
    converted_df = jobs.spend_in_local_currency(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(converted_df, "per_usd", "local_spend") == [
        (Decimal("0.499999"), 0)
    ]


def test_incremental_refresh_rewrites_only_affected_rows(spark, data_dir, warehouse):
    table = warehouse.table("ad_mart", MART_LAYOUT)
    feeds = read_staged(spark, data_dir)
    refresh_mart(table, feeds, datetime(2024, 1, 5))
    assert collect_sorted_rows(
        table.read().filter("state_name IS NOT NULL"), "state_name"
    ) == [("Texas",)]

    refresh_mart(table, feeds)
    written_rows = collect_sorted_rows(
        table.last_written(), "campaign_name", "state_name"
    )
    assert_same_rows(
        written_rows, [("Alpha", "California"), ("Beta", None), ("Beta v2", None)]
    )
    assert_same_rows(
        collect_sorted_rows(table.read()), collect_sorted_rows(ad_mart(feeds))
    )

    refresh_mart(table, feeds)
    refresh_mart(table, feeds, datetime(2024, 1, 5))
    assert table.version == 2


def test_incremental_refresh_applies_geo_dictionary_changes(
    spark, data_dir, warehouse, tmp_path
):
    jobs.ad_mart_incremental(spark, data_dir, warehouse.path, cutoffs=())
    geo_rows = [*TABLES[schemas.GEO_DICTIONARY], (99, "FI", "Finland", "Country")]
    updated_dir = write_tables(
        tmp_path / "newer", {**TABLES, schemas.GEO_DICTIONARY: geo_rows}
    )
    mart_df = jobs.ad_mart_incremental(spark, updated_dir, warehouse.path, cutoffs=())
    assert_matches_sql(mart_df, updated_dir, "ad_mart_build")


def test_incremental_refresh_fails_on_schema_mismatch(spark, data_dir, warehouse):
    table = warehouse.table("ad_mart", MART_LAYOUT)
    feeds = read_staged(spark, data_dir)
    refresh_mart(table, feeds, datetime(2024, 1, 5))
    mismatched_df = feeds[schemas.NETWORK2_REPORT].withColumn(
        "clicks", F.col("clicks").cast("double")
    )
    with pytest.raises(SchemaChanged):
        refresh_mart(table, {**feeds, schemas.NETWORK2_REPORT: mismatched_df})
    assert table.version == 1
