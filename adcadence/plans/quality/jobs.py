"""Data quality jobs for the ad tables in a data folder.

A ``check_`` job passes if it returns no rows. Like the reports, it reads the folder's stored mart
if it is up to date, and falls back to the feeds otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.operators.frames import union_by_name
from adcadence.plans.ads.mart import (
    read_or_build_mart,
    folded_mart,
    network1_unified,
    network2_with_geo,
    publish_mart,
)
from adcadence.plans.ads.staging import read_staged
from adcadence.plans.quality import ad_checks
from adcadence.plans.quality.checks import find_missing_values, run_checks
from adcadence.sources.schemas import (
    AD_FEEDS,
    GEO_DICTIONARY,
    NETWORK1_FEEDS,
    NETWORK2_REPORT,
)
from adcadence.sources.store import Warehouse
from adcadence.sources.tables import get_table_fingerprints


def ad_quality_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the mart, then count the failures of every check declared for it and its feeds."""
    fingerprints = get_table_fingerprints(spark, data_dir, AD_FEEDS)
    feeds = read_staged(spark, data_dir)
    mart = publish_mart(feeds, Warehouse(spark, out_dir), fingerprints)
    return run_checks({**feeds, ad_checks.MART: mart}, ad_checks.AD_CHECKS).drop(
        "model"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows with a null in a required column, along with that column's name."""
    return find_missing_values(
        read_or_build_mart(spark, data_dir), ad_checks.REQUIRED_IN_MART
    )


def check_unique_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate location ids in the geo dictionary, which cause join fan-out in the mart."""
    geo_dictionary = read_staged(spark, data_dir, GEO_DICTIONARY)[GEO_DICTIONARY]
    return ad_checks.UNIQUE_LOCATION.violations(geo_dictionary)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location types, networks and granularities that are not accepted values.

    The location type check is skipped if the folder contains only the mart.
    """
    models = {ad_checks.MART: read_or_build_mart(spark, data_dir, folded_mart)}
    if get_table_fingerprints(spark, data_dir, [GEO_DICTIONARY]):
        models |= read_staged(spark, data_dir, GEO_DICTIONARY)
    return union_by_name(
        check.violations(models[check.model]).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            "*",
        )
        for check in ad_checks.ACCEPTED_VALUES
        if check.model in models
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows with negative spend, impressions or clicks."""
    return ad_checks.NON_NEGATIVE.violations(read_or_build_mart(spark, data_dir))


def check_clicks_within_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows with more clicks than impressions."""
    return ad_checks.CLICKS_WITHIN_IMPRESSIONS.violations(
        read_or_build_mart(spark, data_dir)
    )


def check_geo_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network 1 mart rows whose country the geo dictionary did not resolve."""
    mart = read_or_build_mart(spark, data_dir, network1_unified, NETWORK1_FEEDS)
    return ad_checks.GEO_RESOLVED.violations(mart)


def check_country_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network 2 mart rows with a null country code."""
    mart = read_or_build_mart(
        spark,
        data_dir,
        lambda feeds: network2_with_geo(feeds[NETWORK2_REPORT]),
        [NETWORK2_REPORT],
    )
    return ad_checks.COUNTRY_EXTRACTED.violations(mart)


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, campaign and location combinations with more than one mart row."""
    return ad_checks.GRAIN.violations(read_or_build_mart(spark, data_dir, folded_mart))
