"""Incremental refresh of the stored mart."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.times import date_in
from adcadence.operators.frames import (
    skew_aware_join,
    null_safe_semi_join,
    union_by_name,
)
from adcadence.plans.ads.mart import BUILT_FROM, ad_mart
from adcadence.plans.ads.staging import NETWORK_1, NETWORK_2
from adcadence.plans.ads.versions import network_of_feed, union_reports
from adcadence.sources.arrivals import IncrementalBatch
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import (
    AD_REPORTS,
    CAMPAIGN_UPDATES,
    GEO_DICTIONARY,
    LOADED_AT,
    NETWORK2_REPORT,
    Tables,
)
from adcadence.sources.store import StoredTable

MART_LAYOUT = TableLayout(key=("ad_network", "date", "campaign_id"), dated_by="date")


def refresh_mart(
    table: StoredTable,
    feeds: Tables,
    cutoff: datetime | None = None,
    built_from: Mapping[str, str] | None = None,
) -> None:
    """Refresh the stored mart from staged rows loaded before ``cutoff``, or all rows by default.

    Only campaign days affected by new rows are recomputed and upserted. The geo dictionary has no
    load timestamps, so changes to it are detected by checksum and trigger a full rebuild.
    ``built_from`` holds the feed fingerprints to record when the run processes all feed rows.
    """
    dictionary = {GEO_DICTIONARY: feeds[GEO_DICTIONARY]}
    timestamped_feeds = {
        feed: df for feed, df in feeds.items() if feed != GEO_DICTIONARY
    }
    previous_progress = table.progress
    batch = IncrementalBatch.since(
        previous_progress.get("loads"), timestamped_feeds, LOADED_AT, cutoff
    )
    checksum = _compute_checksum(feeds[GEO_DICTIONARY])
    progress = {"loads": batch.bookmark, "dictionary": checksum, BUILT_FROM: built_from}

    if "loads" not in previous_progress or checksum != previous_progress["dictionary"]:
        mart = ad_mart({**batch.seen, **dictionary})
        table.require_schema(mart)
        table.replace(mart, progress)
    elif batch.advanced or built_from not in (None, previous_progress[BUILT_FROM]):
        table.upsert(
            ad_mart({**batch.seen, **dictionary, **get_affected_reports(batch)}),
            progress,
        )


def get_affected_reports(batch: IncrementalBatch) -> Tables:
    """Return report rows for campaign days with new data, plus all rows of updated campaigns.

    Scans for those campaign days are pruned to the new rows' dates. Other dates are read only if a
    campaign was updated in this batch, and then only within the range of updated campaign ids.
    """
    new_keys = union_reports(batch.new).select(network_of_feed(), "date", "campaign_id")
    updated_campaigns = batch.new[CAMPAIGN_UPDATES].select("campaign_id")
    affected_ranges = (
        union_by_name([new_keys, updated_campaigns])
        .groupBy("ad_network", F.col("date").cast("string").alias("day"))
        .agg(
            F.min("campaign_id").alias("lowest"), F.max("campaign_id").alias("highest")
        )
        .collect()
    )
    updated_range = next(
        (row for row in affected_ranges if row.ad_network is None), None
    )

    def get_affected_rows(report: str) -> DataFrame:
        network = NETWORK_2 if report == NETWORK2_REPORT else NETWORK_1
        days = {row.day for row in affected_ranges if row.ad_network == network}
        campaign_days = new_keys.filter(F.col("ad_network") == network).drop(
            "ad_network"
        )
        affected_rows = null_safe_semi_join(
            batch.seen[report].filter(date_in("date", days)), campaign_days
        )
        if network == NETWORK_2 or not updated_range:
            return affected_rows
        updated_ids = updated_campaigns.distinct()
        history = batch.seen[report].filter(
            F.col("campaign_id").between(*updated_range[2:])
        )
        return skew_aware_join(
            affected_rows, updated_ids, ["campaign_id"], "left_anti"
        ).unionByName(
            skew_aware_join(history, updated_ids, ["campaign_id"], "left_semi")
        )

    return {report: get_affected_rows(report) for report in AD_REPORTS}


def _compute_checksum(df: DataFrame) -> str:
    """Compute a table checksum that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    return str(df.agg(F.sum(row_hash)).first()[0])
