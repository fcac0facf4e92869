"""Micro-batch handlers for ad report streams. Input rows use the ``union_reports`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import any_null, any_of, true_condition_names
from adcadence.functions.rates import ratio
from adcadence.operators.frames import null_safe_semi_join, union_by_name
from adcadence.plans.ads.mart import COUNTRY_DAY_KEY
from adcadence.plans.ads.reconciled import reconcile
from adcadence.plans.ads.reports import sum_metrics
from adcadence.plans.ads.versions import (
    QUARANTINE_TABLE,
    REPORT_KEY,
    key_is_incomplete,
    get_latest_versions,
    network_of_feed,
)
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import LOADED_AT, METRICS, NETWORK2_REPORT
from adcadence.streaming.batches import MicroBatch, get_affected_days

MART_TABLE = "ad_mart_reconciled"
DAILY_SPEND_TABLE = "daily_spend"
FAILURE_COUNTS_TABLE = "daily_failures"

_CURRENT_LAYOUT = TableLayout(key=REPORT_KEY, dated_by="date")
# A country's state rows and remainder depend on each other, so they are replaced together.
_MART_LAYOUT = TableLayout(key=("ad_network", *COUNTRY_DAY_KEY), dated_by="date")
_RULE_COUNTERS = {
    "null_value": "null_rows",
    "negative_metric": "negative_rows",
    "excess_clicks": "excess_click_rows",
}


def update_mart(batch: MicroBatch, updates: DataFrame, dictionary: DataFrame) -> None:
    """Rebuild the reconciled rows for each network, day, campaign and country in the batch."""
    key_columns = (network_of_feed(), *COUNTRY_DAY_KEY)
    affected_keys = (
        batch.rows.filter(~key_is_incomplete()).select(*key_columns).distinct()
    )
    current_df = batch.affected(
        _upsert_current_reports(batch).select("*", network_of_feed()), affected_keys
    )
    reconciled_df = reconcile(current_df, dictionary, updates, batch.rows.count())
    batch.upsert(
        batch.table(MART_TABLE, _MART_LAYOUT), reconciled_df, remove=affected_keys
    )


def update_daily_spend(batch: MicroBatch) -> None:
    """Recompute daily totals per network for the days affected by the batch."""
    daily_df = (
        _upsert_current_reports(batch)
        .groupBy("date", network_of_feed())
        .agg(*sum_metrics(prefix="daily"))
        .withColumn("daily_ctr", ratio("daily_clicks", "daily_impressions", 100))
    )
    batch.upsert(
        batch.table(DAILY_SPEND_TABLE, TableLayout(key=("date", "ad_network"))),
        daily_df,
    )


def route_by_quality(batch: MicroBatch) -> None:
    """Append each row to ``clean`` or ``quarantine`` and update the daily failure counts."""
    checked_df = batch.rows.withColumn("broken_rules", _failed_rule_names())
    is_invalid = F.size("broken_rules") > 0
    batch.append(
        batch.table("clean"), checked_df.filter(~is_invalid).drop("broken_rules")
    )
    batch.append(batch.table("quarantine"), checked_df.filter(is_invalid))

    counts_df = checked_df.groupBy(
        "feed", F.col(LOADED_AT).cast("date").alias("load_day")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.array_contains("broken_rules", rule)).alias(counter)
            for rule, counter in _RULE_COUNTERS.items()
        ),
        F.count_if(is_invalid).alias("bad_rows"),
    )
    key_columns = counts_df.columns[:2]
    count_columns = counts_df.columns[2:]
    table = batch.table(FAILURE_COUNTS_TABLE, TableLayout(key=key_columns))
    if table.exists:
        combined_df = union_by_name(
            [counts_df, table.read_keys(counts_df.select(*key_columns))]
        )
        counts_df = combined_df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
    batch.upsert(table, counts_df)


def _upsert_current_reports(batch: MicroBatch) -> DataFrame:
    """Upsert the latest report versions and return all current rows for the affected days."""
    batch.append(batch.table(QUARANTINE_TABLE), batch.rows.filter(key_is_incomplete()))
    table = batch.table("ad_reports_current", _CURRENT_LAYOUT)
    candidates_df = batch.rows.filter(~key_is_incomplete())
    affected_days = get_affected_days(candidates_df, "date")
    if table.exists:
        existing_df = null_safe_semi_join(
            table.read_days(affected_days), candidates_df.select(*REPORT_KEY)
        )
        candidates_df = union_by_name([candidates_df, existing_df])
    batch.upsert(table, get_latest_versions(candidates_df).drop("versions"))
    return table.read_days(affected_days)


def _failed_rule_names() -> Column:
    missing_campaign_name = (F.col("feed") == NETWORK2_REPORT) & F.isnull(
        "campaign_name"
    )
    failure_conditions = {
        "null_value": key_is_incomplete() | any_null(*METRICS) | missing_campaign_name,
        "negative_metric": any_of(F.col(metric) < 0 for metric in METRICS),
        "excess_clicks": F.col("clicks") > F.col("impressions"),
    }
    return true_condition_names(failure_conditions)
