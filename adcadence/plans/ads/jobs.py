"""Job entry points for the ad tables in ``data_dir``. Jobs that write tables use ``out_dir``.

Standard reports read the stored ``ad_mart`` if it is up to date, and otherwise use the feeds.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adcadence.plans.ads import (
    audits,
    campaigns,
    incremental,
    mart,
    reconciled,
    reports,
    rollups,
    trends,
    versions,
)
from adcadence.plans.ads.staging import publish_staging, read_staged
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import (
    AD_FEEDS,
    AD_REPORTS,
    CAMPAIGN_UPDATES,
    COUNTRY_REPORT,
    FX_RATES,
    GEO_DICTIONARY,
    NETWORK1_FEEDS,
    NETWORK2_REPORT,
    STATE_REPORT,
    Tables,
)
from adcadence.sources.store import Warehouse
from adcadence.sources.tables import publish_view, read_table, get_table_fingerprints

LOAD_CUTOFFS = (datetime(2024, 6, 1), datetime(2024, 6, 24))
FRESHNESS_CHECK_DATE = date(2024, 7, 1)


def ad_mart_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    by_week: bool = False,
) -> DataFrame:
    """Build and store the daily ad performance mart used by existing dashboards.

    ``by_week`` partitions it by week, which adds a shuffle but speeds up date-range queries.
    """
    layout = TableLayout(dated_by="date" if by_week else None)
    fingerprints = get_table_fingerprints(spark, data_dir, AD_FEEDS)
    feeds = read_staged(spark, data_dir)
    return mart.publish_mart(feeds, Warehouse(spark, out_dir), fingerprints, layout)


def ad_mart_reconciled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, validate and store the reconciled mart, which neither loses nor duplicates spend."""
    feeds = read_staged(spark, data_dir)
    return reconciled.publish_reconciled_mart(feeds, Warehouse(spark, out_dir))


def ad_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the stored mart up to each cutoff, then with all remaining loads."""
    table = Warehouse(spark, out_dir).table(mart.MART_TABLE, incremental.MART_LAYOUT)
    fingerprints = get_table_fingerprints(spark, data_dir, AD_FEEDS)
    feeds = read_staged(spark, data_dir)
    for cutoff in cutoffs:
        incremental.refresh_mart(table, feeds, cutoff)
    incremental.refresh_mart(table, feeds, built_from=fingerprints)
    return publish_view(table.read(), mart.MART_TABLE)


def mart_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Preview the mart stored in ``out_dir`` or ``data_dir``, computing it if missing or stale."""
    stored_mart = mart.read_stored_mart(spark, out_dir, data_dir) if out_dir else None
    return (
        mart.read_or_build_mart(spark, data_dir) if stored_mart is None else stored_mart
    ).limit(count)


def stage_campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 1's campaign updates as a staging view."""
    return _publish_staging_view(spark, data_dir, CAMPAIGN_UPDATES)


def stage_geo_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 1's geo dictionary as a staging view."""
    return _publish_staging_view(spark, data_dir, GEO_DICTIONARY)


def stage_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 1's country-level report as a staging view."""
    return _publish_staging_view(spark, data_dir, COUNTRY_REPORT)


def stage_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 1's state-level report as a staging view."""
    return _publish_staging_view(spark, data_dir, STATE_REPORT)


def stage_network2_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 2's report as a staging view."""
    return _publish_staging_view(spark, data_dir, NETWORK2_REPORT)


def prefer_detailed_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network 1 report row that the mart keeps per day, campaign and country."""
    return mart.prefer_detailed_geo(
        read_staged(spark, data_dir, COUNTRY_REPORT, STATE_REPORT)
    )


def network1_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 1's most granular report rows, with names and location ids, as a view."""
    feeds = read_staged(spark, data_dir, *NETWORK1_FEEDS)
    return publish_view(mart.network1_unified(feeds), "network1_unified")


def network2_with_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network 2's rows, with country codes parsed from campaign names, as a view."""
    report = read_staged(spark, data_dir, NETWORK2_REPORT)[NETWORK2_REPORT]
    return publish_view(mart.network2_with_geo(report), "network2_with_geo")


def ad_reports_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each report record and quarantine rows with incomplete keys."""
    feeds = read_staged(spark, data_dir, *AD_REPORTS)
    versions.quarantine_incomplete(feeds, Warehouse(spark, out_dir))
    return versions.get_current_reports(feeds)


def network_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two networks by reach, totals, cost per click and click-through rate."""
    return reports.network_performance(_load_mart(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the top countries by spend across both networks."""
    return reports.top_countries(_load_mart(spark, data_dir), count)


def top_states(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """List the top states by spend."""
    return reports.top_states(_load_mart(spark, data_dir), count)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each network's rows and spend that has state-level detail."""
    return reports.geo_coverage(_load_mart(spark, data_dir))


def campaign_leaders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the top campaigns by spend and by click-through rate."""
    return reports.campaign_leaders(
        _load_mart(spark, data_dir, mart.folded_by_campaign), count
    )


def daily_trend(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """List each network's latest daily totals."""
    return reports.daily_trend(_load_mart(spark, data_dir), count)


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart rows that have state detail, lack a country name, or show no activity."""
    return reports.completeness_profile(_load_mart(spark, data_dir))


def cross_network_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the networks' spend and click-through rates in markets where both advertise."""
    return reports.cross_network_geo(_load_mart(spark, data_dir))


def network_mean_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's totals and mean row-level click-through rate."""
    return reports.network_mean_ctr(_load_mart(spark, data_dir))


def top_clicked_countries(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the top countries by spend, counting only rows with clicks."""
    return reports.top_clicked_countries(_load_mart(spark, data_dir), count)


def state_mean_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named state's spend and mean row-level click-through rate."""
    return reports.state_mean_ctr(_load_mart(spark, data_dir))


def ad_period_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store weekly and monthly totals by network and country for dashboards."""
    totals = rollups.aggregate_by_period(_load_reconciled_metrics(spark, data_dir))
    return Warehouse(spark, out_dir).table("ad_period_totals").replace(totals)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down global spend by country and state."""
    return rollups.geo_rollup(_load_reconciled_metrics(spark, data_dir))


def unlocated_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly spend per state by allocating spend reported only at country level."""
    return rollups.allocate_unlocated_spend(_load_reconciled_metrics(spark, data_dir))


def spend_in_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily spend to each market's local currency."""
    fx_rates = read_table(spark, data_dir, FX_RATES)
    return rollups.spend_in_local_currency(
        _load_reconciled_metrics(spark, data_dir), fx_rates
    )


def approx_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost-per-click quantiles to show the variation that blended averages hide."""
    return rollups.estimate_cpc_quantiles(_load_reconciled_metrics(spark, data_dir))


def campaign_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validity periods of each network 1 campaign name."""
    return campaigns.build_name_history(
        read_staged(spark, data_dir, CAMPAIGN_UPDATES)[CAMPAIGN_UPDATES]
    )


def campaign_name_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse platform, country, audience and targeting from network 2's campaign names."""
    return campaigns.parse_campaign_attributes(
        read_staged(spark, data_dir, NETWORK2_REPORT)[NETWORK2_REPORT]
    )


def network2_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add full country names to network 2's rows, and flag missing or unknown codes."""
    feeds = read_staged(spark, data_dir, NETWORK2_REPORT, GEO_DICTIONARY)
    report_with_geo = mart.network2_with_geo(feeds[NETWORK2_REPORT])
    return campaigns.resolve_country_names(report_with_geo, feeds[GEO_DICTIONARY])


def campaign_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relaunched network 1 campaigns by shared names, and total their spend."""
    return campaigns.build_campaign_lineage(
        read_staged(spark, data_dir, CAMPAIGN_UPDATES, COUNTRY_REPORT)
    )


def campaign_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily spend, trailing seven-day rates and cumulative spend."""
    feeds = read_staged(spark, data_dir, COUNTRY_REPORT, NETWORK2_REPORT)
    return trends.compute_rolling_kpis(versions.get_current_reports(feeds))


def campaign_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a campaign's spend spikes far above its recent median."""
    feeds = read_staged(spark, data_dir, COUNTRY_REPORT, NETWORK2_REPORT)
    return trends.detect_spend_spikes(versions.get_current_reports(feeds))


def feed_freshness(
    spark: SparkSession, data_dir: str, check_date: date = FRESHNESS_CHECK_DATE
) -> DataFrame:
    """Check each dated feed for staleness and late-arriving rows."""
    feeds = read_staged(spark, data_dir, CAMPAIGN_UPDATES, *AD_REPORTS)
    return audits.feed_freshness(feeds, check_date)


def geo_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that network 1's state-level metrics sum to its country-level metrics."""
    feeds = read_staged(spark, data_dir, COUNTRY_REPORT, STATE_REPORT)
    return audits.reconcile_geo_totals(reconciled.partition_current_by_country(feeds))


def mart_spend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spend the mart loses or duplicates for each network 1 campaign."""
    return audits.mart_spend_audit(read_staged(spark, data_dir, *NETWORK1_FEEDS))


def report_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in campaign reports, distinguishing campaign pauses from feed outages."""
    return audits.report_day_gaps(read_staged(spark, data_dir, *AD_REPORTS))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days metrics take to stabilize and how much restatements change spend."""
    return audits.summarize_restatements(read_staged(spark, data_dir, *AD_REPORTS))


def location_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List network 1 report locations that are missing from or conflict with the geo dictionary."""
    feeds = read_staged(spark, data_dir, GEO_DICTIONARY, COUNTRY_REPORT, STATE_REPORT)
    return audits.find_location_problems(
        versions.get_current_reports(feeds), feeds[GEO_DICTIONARY]
    )


def _publish_staging_view(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return publish_staging(read_staged(spark, data_dir, feed))[feed]


def _load_mart(
    spark: SparkSession,
    data_dir: str,
    derive: Callable[[Tables], DataFrame] = mart.folded_mart,
) -> DataFrame:
    return mart.read_or_build_mart(spark, data_dir, derive)


def _load_reconciled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled.build_reconciled_metrics(read_staged(spark, data_dir))
