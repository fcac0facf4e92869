"""Standardize column names and types for the five ad feeds, keeping all rows and extra columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.functions.rates import MONEY
from adcadence.sources.schemas import (
    AD_FEEDS,
    CAMPAIGN_UPDATES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    NETWORK2_REPORT,
    STATE_REPORT,
    Tables,
    get_csv_columns,
)
from adcadence.sources.tables import publish_view, read_tables

NETWORK_1 = "ad_network_1"
NETWORK_2 = "ad_network_2"


def stage_campaign_updates(raw: DataFrame) -> DataFrame:
    """Stage network 1's campaign change history."""
    return raw.withColumnRenamed("name", "campaign_name")


def stage_geo_dictionary(raw: DataFrame) -> DataFrame:
    """Stage network 1's location lookup table."""
    return raw.withColumnsRenamed({"id": "location_id", "name": "location_name"})


def stage_country_report(raw: DataFrame) -> DataFrame:
    """Stage network 1's country-level report with the same schema as the state-level report."""
    return _stage_network1_report(
        raw.withColumn("state_id", F.lit(None).cast("bigint")), "country"
    )


def stage_state_report(raw: DataFrame) -> DataFrame:
    """Stage network 1's state-level report."""
    return _stage_network1_report(raw, "state")


def stage_network2_report(raw: DataFrame) -> DataFrame:
    """Stage network 2's campaign-level report."""
    return _round_spend_to_cents(raw).withColumnRenamed("id", "campaign_id")


_STAGING_TRANSFORMS = {
    CAMPAIGN_UPDATES: stage_campaign_updates,
    GEO_DICTIONARY: stage_geo_dictionary,
    COUNTRY_REPORT: stage_country_report,
    STATE_REPORT: stage_state_report,
    NETWORK2_REPORT: stage_network2_report,
}


def stage_feeds(raw: Tables) -> Tables:
    """Stage each feed in ``raw`` and return the results keyed by feed name."""
    return {feed: _STAGING_TRANSFORMS[feed](df) for feed, df in raw.items()}


def read_staged(spark: SparkSession, data_dir: str, *feeds: str) -> Tables:
    """Read and stage the given feeds (all five by default) from ``data_dir``."""
    return stage_feeds(read_tables(spark, data_dir, feeds or AD_FEEDS))


def publish_staging(feeds: Tables) -> Tables:
    """Publish staged feeds as ``stg_<feed>`` views."""
    return {feed: publish_view(df, f"stg_{feed}") for feed, df in feeds.items()}


def _stage_network1_report(raw: DataFrame, granularity: str) -> DataFrame:
    shared_cols = get_csv_columns(STATE_REPORT)
    extra_cols = [name for name in raw.columns if name not in shared_cols]
    return _round_spend_to_cents(raw).select(
        *shared_cols, *extra_cols, F.lit(granularity).alias("report_granularity")
    )


def _round_spend_to_cents(report: DataFrame) -> DataFrame:
    return report.withColumn("spend", F.col("spend").cast(MONEY))
