"""Deduplicate report rows restated by the ad networks, keeping the latest version of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import any_null, any_of
from adcadence.functions.ordering import max_row
from adcadence.operators.frames import union_with_label
from adcadence.plans.ads.staging import NETWORK_1, NETWORK_2
from adcadence.sources.schemas import (
    COUNTRY_REPORT,
    LOADED_AT,
    METRICS,
    NETWORK2_REPORT,
    STATE_REPORT,
    Tables,
)
from adcadence.sources.store import Warehouse

REPORT_KEY = ("feed", "date", "campaign_id", "country_id", "state_id")
REPORT_VALUES = ("campaign_name", *METRICS)
QUARANTINE_TABLE = "ad_reports_quarantine"

_REQUIRED_KEY_COLUMNS = {
    COUNTRY_REPORT: ("date", "campaign_id", "country_id"),
    STATE_REPORT: ("date", "campaign_id", "country_id", "state_id"),
    NETWORK2_REPORT: ("date", "campaign_id"),
}
_OPTIONAL_COLUMN_TYPES = {
    "country_id": "bigint",
    "state_id": "bigint",
    "campaign_name": "string",
}


def union_reports(feeds: Tables) -> DataFrame:
    """Union the staged reports in ``feeds``, labeling each row with its source ``feed``."""
    reports = union_with_label(
        {feed: feeds[feed] for feed in _REQUIRED_KEY_COLUMNS if feed in feeds}, "feed"
    )
    null_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
    }
    return reports.withColumns(
        {name: null_cols[name] for name in null_cols if name not in reports.columns}
    )


def count_reports(feeds: Tables) -> int:
    """Count staged report rows: an upper bound on current rows that requires no column reads."""
    return union_reports(feeds).count()


def key_is_incomplete() -> Column:
    """Return whether a unioned report row has a null in any key column its feed requires."""
    return any_of(
        (F.col("feed") == feed) & any_null(*key)
        for feed, key in _REQUIRED_KEY_COLUMNS.items()
    )


def network_of_feed() -> Column:
    """Derive ``ad_network`` from a unioned report row's ``feed``."""
    network = F.when(F.col("feed") == NETWORK2_REPORT, NETWORK_2).otherwise(NETWORK_1)
    return network.alias("ad_network")


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded row per key, breaking ties by the highest metric values."""
    return (
        reports.filter(~key_is_incomplete())
        .groupBy(*REPORT_KEY)
        .agg(
            max_row(LOADED_AT, *METRICS, "campaign_name").alias("latest"),
            F.count("*").alias("versions"),
        )
        .select("*", "latest.*")
        .select(*REPORT_KEY, *REPORT_VALUES, LOADED_AT, "versions")
    )


def get_current_reports(feeds: Tables) -> DataFrame:
    """Deduplicate the staged reports in ``feeds`` to one current row per key."""
    return get_latest_versions(union_reports(feeds))


def quarantine_incomplete(feeds: Tables, warehouse: Warehouse) -> DataFrame:
    """Quarantine rows with incomplete keys for review; ``get_current_reports`` excludes them."""
    incomplete = union_reports(feeds).filter(key_is_incomplete())
    return warehouse.table(QUARANTINE_TABLE).replace(incomplete)
