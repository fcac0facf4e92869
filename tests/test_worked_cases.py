"""Tests for reports, audits and pipeline steps against hand-computed rows and sort orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from adcadence.catalog import JOBS
from adcadence.sources.schemas import (
    CAMPAIGN_UPDATES,
    CHALLENGES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    LOGINS,
    NETWORK2_REPORT,
    PLAYS,
    STATE_REPORT,
)
from tests import test_activity, test_ad_mart
from tests.support import (
    assert_same_rows,
    make_datetime,
    collect_sorted_rows,
    write_tables,
)

N1, N2 = "ad_network_1", "ad_network_2"
FIRST, DAY, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
LOADED = datetime(2024, 1, 3, 4)
LATER = datetime(2024, 1, 9, 4)

EXPECTED_ORDERED = {
    "top_countries": [
        ("NA", "Namibia", 1, 60, 0, 0, None, None),
        ("US", "United States", 1, 60, 600, 30, 2.0, 5.0),
        (None, None, 2, 1, 310, 23, 0.04, 7.42),
        ("", None, 1, 0, 100, 0, None, 0.0),
    ],
    "top_states": [("US", "California", "State", 1, 40, 20, 5.0)],
    "geo_coverage": [
        (N1, "country", 3, 55, 75.0, 57.89),
        (N1, "state", 1, 40, 25.0, 42.11),
        (N2, "country", 3, 26, 100.0, 100.0),
    ],
    "daily_trend": [(DAY, N1, 95, 410, 40, 9.76), (DAY, N2, 26, 600, 13, 2.17)],
    "cross_network_geo": [("US", 40, 20, 5.0, 5.0), (None, -5, 6, 200.0, 1.0)],
    "top_clicked_countries": [
        ("US", "United States", 40, 20, 2.0),
        ("US", None, 20, 10, 2.0),
        (None, None, 1, 23, 1 / 23),
    ],
    "state_mean_ctr": [("US", "California", "state", 40, 5.0)],
}
EXPECTED_UNORDERED = {
    "completeness_profile": [
        ("Total Records", 7),
        ("Records with State Detail", 1),
        ("Records with Missing Country Name", 4),
        ("Records with Zero Spend", 1),
        ("Records with Zero Impressions", 2),
    ],
    "network_mean_ctr": [(N1, 95, 410, 40, 51.25), (N2, 26, 600, 13, 2.0)],
    "ad_period_totals": [
        (period, FIRST, *totals)
        for period in ("week", "month")
        for totals in [
            (N1, "US", 1, 1, 100, 1000, 50, 100.0, 2.0, 5.0),
            (N1, "NA", 1, 1, 30, 0, 0, None, None, None),
            (N1, None, 1, 1, -5, 10, 20, -500.0, -0.25, 200.0),
            (N2, "US", 1, 1, 20, 200, 10, 100.0, 2.0, 5.0),
            (N2, None, 1, 2, 6, 400, 3, 15.0, 2.0, 0.75),
        ]
    ],
    "geo_rollup": [
        ("all", None, None, None, 151, 1610, 83, 6, None),
        ("country", "US", None, None, 120, 1200, 60, 2, 12_000 / 151),
        ("country", "NA", None, None, 30, 0, 0, 1, 3_000 / 151),
        ("country", None, None, None, 1, 410, 23, 3, 100 / 151),
        ("state", "US", 11, "California", 40, 400, 20, 1, 100 / 3),
        ("state", "US", 12, "Texas", 50, 500, 25, 1, 125 / 3),
        ("state", "US", None, None, 30, 300, 15, 2, 25.0),
        ("state", "NA", None, None, 30, 0, 0, 1, 100.0),
        ("state", None, None, None, 1, 410, 23, 3, 100.0),
    ],
    "unlocated_spend_allocation": [
        (FIRST, "US", 11, 40, Decimal("13.33"), Decimal("53.33")),
        (FIRST, "US", 12, 50, Decimal("16.67"), Decimal("66.67")),
        (FIRST, "NA", None, 0, 30, 30),
    ],
    "feed_freshness": [
        (CAMPAIGN_UPDATES, THIRD, 180, True, LATER, 3, 3, 6),
        (COUNTRY_REPORT, DAY, 181, True, LOADED, 3, 0, 1),
        (STATE_REPORT, DAY, 181, True, LATER, 3, 1, 7),
        (NETWORK2_REPORT, DAY, 181, True, LOADED, 3, 0, 1),
    ],
    "geo_report_reconciliation": [
        (DAY, 1, 10, 2, 100, 90, 10, 100, 5, "states_short"),
        (DAY, 2, 20, 0, 30, 0, 30, 0, 0, "country_only"),
        (DAY, 3, 99, 0, -5, 0, -5, 10, 20, "country_only"),
    ],
    "mart_spend_audit": [
        (1, 100, 40, 40, 60, 0),
        (2, 30, 30, 60, 0, 30),
        (3, -5, -5, -5, 0, 0),
    ],
    "campaign_name_periods": [
        (1, FIRST, None, "Alpha", 1),
        (2, FIRST, THIRD, "Beta", 1),
        (2, THIRD, None, "Beta v2", 2),
    ],
    "network2_country_names": [
        (DAY, 1, "promo_iOS_US_Broad", "US", "United States", "resolved", 20),
        (DAY, 7, "promo_iOS_Worldwide", "", None, "no_code", 0),
        (DAY, 8, None, None, None, "no_code", 6),
    ],
    "check_non_negative": [(DAY, N1, 3, -5, 10, 20)],
    "check_clicks_within_impressions": [(DAY, N1, 3, 10, 20)],
    "check_geo_resolved": [(DAY, N1, 3, None, None)],
    "check_country_extracted": [(DAY, N2, 8, None, None)],
    "check_grain": [(DAY, N1, 2, "NA", "NO_STATE", 2)],
    "stage_campaign_updates": [
        (1, FIRST, "Alpha", LOADED),
        (2, FIRST, "Beta", LOADED),
        (2, THIRD, "Beta v2", LATER),
    ],
    "stage_geo_dictionary": test_ad_mart.TABLES[GEO_DICTIONARY],
    "stage_country_report": [
        (DAY, 1, 10, None, 100, 1000, 50, LOADED, "country"),
        (DAY, 2, 20, None, 30, 0, 0, LOADED, "country"),
        (DAY, 3, 99, None, -5, 10, 20, LOADED, "country"),
    ],
    "stage_state_report": [
        (DAY, 1, 10, 11, 40, 400, 20, LATER, "state"),
        (DAY, 1, 10, 12, 50, 500, 25, LOADED, "state"),
        (DAY, 1, 10, None, 1, 1, 1, LOADED, "state"),
    ],
    "stage_network2_report": [
        (1, "promo_iOS_US_Broad", DAY, 20, 200, 10, LOADED),
        (7, "promo_iOS_Worldwide", DAY, 0, 100, 0, LOADED),
        (8, None, DAY, 6, 300, 3, LOADED),
    ],
    "prefer_detailed_geo": [
        (DAY, 1, 10, 11, 40, 400, 20),
        (DAY, 2, 20, None, 30, 0, 0),
        (DAY, 3, 99, None, -5, 10, 20),
    ],
    "first_login": [
        (1, "FI", make_datetime("09:00")),
        (2, "CA", make_datetime("09:00")),
        (3, "DE", make_datetime("09:00")),
    ],
    "first_login_with_ties": [
        (user, country, make_datetime("09:00"))
        for user, country in zip((1, 2, 2, 3), "FI CA US DE".split())
    ],
    "first_and_last_play": [
        (1, "Zulu", make_datetime("10:00:02"), make_datetime("11:00:02"), "Alto"),
        (3, "Mid", make_datetime("10:00:02.001"), make_datetime("10:00:02.001"), "Mid"),
        (4, "Solo", make_datetime("10:00"), make_datetime("10:00"), "Solo"),
    ],
    "count_challenges": [(1, 2)],
    "first_attributed_play": [(1, "Zulu", "Silver", make_datetime("10:00:02"))],
    "min_attribution": [(1, "Alto", "Bronze", make_datetime("10:00:02"))],
    "min_gap_pairs": [
        (
            1,
            101,
            "Zulu",
            make_datetime("10:00:02"),
            1,
            "Bronze",
            make_datetime("10:00"),
            2000,
        ),
        (
            1,
            101,
            "Zulu",
            make_datetime("10:00:02"),
            2,
            "Silver",
            make_datetime("10:00:01.5"),
            500,
        ),
        (
            1,
            102,
            "Alto",
            make_datetime("11:00:02"),
            3,
            "Gold",
            make_datetime("11:00"),
            2000,
        ),
    ],
    "cohort_retention": [(FIRST, 0, 2, 3, 200 / 3)],
    "cost_per_signup": [
        (FIRST, "US", 120, 60, 0, 0, None, None),
        (FIRST, "NA", 30, 0, 0, 0, None, None),
        (FIRST, None, 1, 23, 0, 0, None, None),
        (FIRST, "FI", 0, 0, 1, 1, 0.0, 0.0),
        (FIRST, "DE", 0, 0, 1, 1, 0.0, 0.0),
        (FIRST, "CA", 0, 0, 1, 0, 0.0, None),
    ],
    "top_songs_by_country": [
        ("FI", 1, "Alto", 1, 1, 0),
        ("FI", 2, "Zulu", 1, 1, 1),
        ("DE", 1, "Mid", 1, 1, 1),
    ],
    "challenge_conversion": [
        ("Bronze", 2, 2, 0, 0, 0.0, None),
        ("Silver", 1, 1, 1, 1, 100.0, 500.0),
        ("Gold", 2, 2, 1, 1, 50.0, 2000.0),
    ],
    "play_challenge_gap_counts": [
        (1, 2, 3, 1, 3, 0, 0, 2, 500),
        (3, 1, 2, 1, 0, 1, 0, 0, 2001),
        (4, 1, 0, 0, 0, 0, 0, 0, None),
    ],
    "user_activity_version_diff": [
        (1, 1, False, True, True, False),
        (2, 2, True, False, False, False),
    ],
    "user_activity_checks": [(4, "no_login")],
    "event_delivery_audit": [
        (LOGINS, FIRST, 3, 0, 0, 0, 0),
        (LOGINS, date(2024, 6, 20), 2, 0, 0, 2, 0),
        (PLAYS, FIRST, 4, 0, 0, 0, 0),
        (CHALLENGES, FIRST, 4, 0, 0, 0, 0),
        (CHALLENGES, date(2024, 6, 20), 1, 0, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = test_ad_mart.TABLES | test_activity.TABLES
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def january(day: int) -> date:
    return FIRST + timedelta(day - 1)


@pytest.mark.parametrize("job", EXPECTED_ORDERED)
def test_job_returns_expected_rows_in_order(spark, data_dir, job):
    assert JOBS[job](spark, data_dir).collect() == EXPECTED_ORDERED[job]


@pytest.mark.parametrize("job", EXPECTED_UNORDERED)
def test_job_returns_expected_rows_in_any_order(spark, data_dir, job):
    assert_same_rows(
        collect_sorted_rows(JOBS[job](spark, data_dir)), EXPECTED_UNORDERED[job]
    )


@pytest.mark.parametrize("job", ["state_mean_ctr", "top_states"])
def test_states_are_sorted_by_spend_descending(spark, sample_dir, job):
    spends = [row.total_spend for row in JOBS[job](spark, sample_dir).collect()]
    assert len(spends) > 5 and spends == sorted(spends, reverse=True)


def test_restatement_lag_uses_last_load_that_changes_metrics(spark, tmp_path):
    loads_by_campaign = {
        1: [(5, 1), (5, 1), (5, 1)],
        2: [(5, 1), (8, 1), (8, 1)],
        3: [(5, 1), (5, 1), (5, 2)],
    }
    report = [
        (campaign, "name", FIRST, spend, 10, clicks, january(day))
        for campaign, metrics in loads_by_campaign.items()
        for day, (spend, clicks) in zip((2, 4, 9), metrics)
    ]
    result_df = JOBS["report_restatements"](
        spark, write_tables(tmp_path, {NETWORK2_REPORT: report})
    )
    expected = [
        (0, 1, 0, 0, 0, 100 / 3),
        (2, 1, 1, 3, 3, 200 / 3),
        (7, 1, 0, 0, 0, 100.0),
    ]
    assert_same_rows(collect_sorted_rows(result_df.drop("feed")), expected)


def test_day_gaps_distinguish_campaign_pause_from_feed_outage(spark, tmp_path):
    campaign_days = [(1, 1), (1, 6), (2, 2), (2, 3)]
    report = [
        (campaign, "name", january(day), 1, 1, 1, LOADED)
        for campaign, day in campaign_days
    ]
    result_df = JOBS["report_day_gaps"](
        spark, write_tables(tmp_path, {NETWORK2_REPORT: report})
    )
    assert collect_sorted_rows(result_df) == [
        (NETWORK2_REPORT, 1, january(2), january(5), 4, 2)
    ]


def test_rolling_kpis_and_spend_spikes_use_calendar_day_windows(spark, tmp_path):
    spend_by_day = dict.fromkeys(range(1, 8), 10) | {9: 30, 10: 31}
    report = [
        (1, "name", january(day), spend, 100, 2, LOADED)
        for day, spend in spend_by_day.items()
    ]
    input_dir = write_tables(tmp_path, {NETWORK2_REPORT: report})
    last_day_values = (N2, 1, january(10), 31)
    assert collect_sorted_rows(JOBS["campaign_spend_spikes"](spark, input_dir)) == [
        (*last_day_values, 8, 10.0, 3.1)
    ]
    rolling_kpis = collect_sorted_rows(JOBS["campaign_rolling_kpis"](spark, input_dir))
    assert_same_rows(
        rolling_kpis[-1:], [(*last_day_values, 101, 600, 12, 101 / 12, 2.0, 30, 131)]
    )


def test_location_audit_reports_first_failed_check_per_location(spark, tmp_path):
    locations = [(99, 98), (11, 12), (10, 98), (20, 11), (20, 11), (10, 11)]
    report = [
        (january(day), 1, *location, 2, 1, 1, LOADED)
        for day, location in enumerate(locations, 1)
    ]
    tables = {STATE_REPORT: report, GEO_DICTIONARY: test_ad_mart.TABLES[GEO_DICTIONARY]}
    assert collect_sorted_rows(
        JOBS["location_id_audit"](spark, write_tables(tmp_path, tables))
    ) == [
        (10, 98, 1, 2, january(3), "unknown_state"),
        (11, 12, 1, 2, january(2), "not_a_country"),
        (20, 11, 2, 4, january(5), "foreign_state"),
        (99, 98, 1, 2, january(1), "unknown_country"),
    ]


def test_lineage_groups_campaigns_transitively_by_shared_name(spark, tmp_path):
    names = [(3, "A"), (2, "A"), (2, "B"), (5, "B"), (5, ""), (1, "")]
    tables = {
        CAMPAIGN_UPDATES: [(campaign, DAY, name, LOADED) for campaign, name in names],
        COUNTRY_REPORT: [
            (DAY, campaign, 10, campaign, 1, 1, LOADED) for campaign in (3, 5, 9)
        ],
    }
    assert collect_sorted_rows(
        JOBS["campaign_lineage"](spark, write_tables(tmp_path, tables))
    ) == [
        (1, 1, 1, 0, 0),
        (2, 2, 3, 0, 8),
        (3, 2, 3, 3, 8),
        (5, 2, 3, 5, 8),
        (9, 9, 1, 9, 9),
    ]


def test_parses_attributes_only_from_conforming_campaign_names(spark, tmp_path):
    names = ["ad_network_2_iOS_FI__Broad_v_2", "ad_network_2_iOS_fi_Teens"]
    report = [
        (1, name, day, 1, 1, 1, LOADED) for name in names for day in (FIRST, THIRD)
    ]
    input_dir = write_tables(tmp_path, {NETWORK2_REPORT: report})
    assert collect_sorted_rows(JOBS["campaign_name_attributes"](spark, input_dir)) == [
        (1, names[0], True, "iOS", "FI", None, "Broad", "v_2", FIRST, THIRD),
        (1, names[1], False, None, None, None, None, None, FIRST, THIRD),
    ]
