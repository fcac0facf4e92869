"""The daily ad performance mart used by existing dashboards.

Its rules distort the totals but are preserved so that published numbers can be reproduced: only one
state is kept per day, campaign and country, each row is duplicated for every campaign update, and
``cpm`` is the cost of a single impression. ``reconciled`` builds the mart without these defects.
"""

import warnings
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from adcadence.functions.columns import truncating_div
from adcadence.functions.names import extract_country_code
from adcadence.functions.ordering import min_row
from adcadence.functions.rates import ratio_or_zero
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.plans.ads.staging import (
    NETWORK_1,
    NETWORK_2,
    publish_staging,
    read_staged,
)
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import (
    AD_FEEDS,
    CAMPAIGN_UPDATES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    METRICS,
    NETWORK2_REPORT,
    STATE_REPORT,
    Tables,
)
from adcadence.sources.store import Warehouse
from adcadence.sources.tables import publish_view, get_table_fingerprints

MART_TABLE = "ad_mart"
# Key in a stored mart's progress metadata that holds the fingerprints of its source feeds.
BUILT_FROM = "built_from"
UPDATES_PER_SALT_BUCKET = 64
# Any campaign outside the 1,000 most updated accounts for less than 0.1% of all updates.
MAX_SALTED_CAMPAIGNS = 1_000
COUNTRY_DAY_KEY = ("date", "campaign_id", "country_id")
MART_COLUMNS = (
    "date",
    "ad_network",
    "campaign_id",
    "campaign_name",
    "country_code",
    "country_name",
    "state_name",
    "state_type",
    "geo_granularity",
    *METRICS,
    "cpm",
    "cpc",
    "ctr",
)


class StaleMart(UserWarning):
    """A stored mart was skipped because the feeds have changed since it was built."""


def prefer_detailed_geo(feeds: Tables) -> DataFrame:
    """Deduplicate network 1 reports by day, campaign and country, preferring the lowest state id."""
    reports = union_by_name([feeds[STATE_REPORT], feeds[COUNTRY_REPORT]])
    return (
        reports.withColumn("coarse", F.col("report_granularity") == "country")
        .groupBy(*COUNTRY_DAY_KEY)
        .agg(min_row("coarse", "state_id", *METRICS).alias("kept"))
        .select(*COUNTRY_DAY_KEY, "kept.*")
        .drop("coarse")
    )


def attach_campaign_name(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Join campaign names, producing one copy of each row per update of its campaign.

    The join is salted to spread the fan-out across tasks. A frequently updated campaign's updates
    are distributed over salt buckets (the ``lane`` column), with identical updates collapsed into
    a count, and its rows are replicated to every bucket.
    """
    valid_updates = updates.filter(F.isnotnull("campaign_id")).select(
        "campaign_id", "campaign_name"
    )
    hot_key_buckets = (
        valid_updates.groupBy("campaign_id")
        .agg(F.ceil(F.count("*") / UPDATES_PER_SALT_BUCKET).alias("lanes"))
        .filter(F.col("lanes") > 1)
        .orderBy(F.desc("lanes"), "campaign_id")
        .limit(MAX_SALTED_CAMPAIGNS)
        .agg(F.map_from_entries(F.collect_list(F.struct("campaign_id", "lanes"))))
    )
    num_buckets = F.coalesce(
        F.try_element_at(hot_key_buckets.scalar(), F.col("campaign_id")), F.lit(1)
    )
    salt_offset = F.explode(F.sequence(F.lit(1), F.least("count", "lanes")))
    salted_updates = (
        valid_updates.groupBy("campaign_id", "campaign_name")
        .count()
        .withColumn("lanes", num_buckets)
        .withColumn("share", salt_offset)
        .select(
            "campaign_id",
            "campaign_name",
            F.pmod(F.hash("campaign_name") + F.col("share"), "lanes").alias("lane"),
            (truncating_div(F.col("count") - F.col("share"), F.col("lanes")) + 1).alias(
                "repeats"
            ),
        )
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated_rows = df.withColumn("lanes", num_buckets).withColumn("lane", all_salts)
    joined = skew_aware_join(replicated_rows, salted_updates, ["campaign_id", "lane"])
    copy_index = F.explode_outer(F.sequence(F.lit(1), "repeats"))
    return joined.withColumn("repeat", copy_index).select(*df.columns, "campaign_name")


def attach_geo(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join country and state attributes, and label each row's geo granularity."""
    countries = dictionary.select(
        F.col("location_id").alias("country_id"),
        "country_code",
        F.col("location_name").alias("country_name"),
    )
    states = dictionary.select(
        F.col("location_id").alias("state_id"),
        F.col("location_name").alias("state_name"),
        F.col("location_type").alias("state_type"),
    )
    joined = skew_aware_join(
        skew_aware_join(df, countries, ["country_id"]), states, ["state_id"]
    )
    granularity = F.when(F.isnotnull("state_id"), "state").otherwise("country")
    return joined.withColumn("geo_granularity", granularity)


def add_ad_kpis(df: DataFrame, cpm_scale: int) -> DataFrame:
    """Add cost per ``cpm_scale`` impressions, cost per click and click-through rate in percent."""
    return df.withColumns(
        {
            "cpm": ratio_or_zero("spend", "impressions", cpm_scale),
            "cpc": ratio_or_zero("spend", "clicks"),
            "ctr": ratio_or_zero("clicks", "impressions", 100),
        }
    )


def network1_unified(feeds: Tables) -> DataFrame:
    """Enrich network 1's most granular report rows with campaign and location names."""
    # The campaign join has the largest fan-out, so it runs last.
    return attach_campaign_name(
        _build_network1_geo_rows(feeds), feeds[CAMPAIGN_UPDATES]
    ).select(
        "date",
        "campaign_id",
        "campaign_name",
        "country_id",
        "country_code",
        "country_name",
        "state_id",
        "state_name",
        "state_type",
        "geo_granularity",
        *METRICS,
        F.lit(NETWORK_1).alias("ad_network"),
    )


def network2_with_geo(report: DataFrame) -> DataFrame:
    """Enrich network 2's rows with the country code parsed from the campaign name."""
    null_string = F.lit(None).cast("string")
    return report.select(
        "date",
        "campaign_id",
        "campaign_name",
        extract_country_code("campaign_name").alias("country_code"),
        null_string.alias("state_name"),
        null_string.alias("state_type"),
        F.lit("country").alias("geo_granularity"),
        *METRICS,
        F.lit(NETWORK_2).alias("ad_network"),
    )


def ad_mart(feeds: Tables) -> DataFrame:
    """Build the mart from the five staged feeds."""
    return _union_networks(
        network1_unified(feeds), network2_with_geo(feeds[NETWORK2_REPORT])
    )


def folded_mart(feeds: Tables) -> DataFrame:
    """Build the mart without campaign names, recording each row's join fan-out in ``copies``.

    The cost of aggregating it is independent of the number of campaign updates.
    """
    network1 = _add_copy_counts(
        _build_network1_geo_rows(feeds), feeds[CAMPAIGN_UPDATES].groupBy("campaign_id")
    )
    network2 = network2_with_geo(feeds[NETWORK2_REPORT]).withColumn("copies", F.lit(1))
    mart = add_ad_kpis(union_by_name([network1, network2]), cpm_scale=1)
    return mart.select(*MART_COLUMNS, "copies").drop("campaign_name")


def folded_by_campaign(feeds: Tables) -> DataFrame:
    """Like ``folded_mart``, for totals by campaign name; aggregates network 1 before the name join."""
    totals = (
        _build_network1_geo_rows(feeds)
        .groupBy("campaign_id")
        .agg(*(F.sum(m).alias(m) for m in METRICS))
    )
    network1 = _add_copy_counts(
        totals, feeds[CAMPAIGN_UPDATES].groupBy("campaign_id", "campaign_name")
    )
    network2 = network2_with_geo(feeds[NETWORK2_REPORT]).withColumn("copies", F.lit(1))
    return union_by_name([network1, network2.select(*network1.columns)])


def publish_mart(
    feeds: Tables,
    warehouse: Warehouse,
    fingerprints: Mapping[str, str],
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Store the mart with its feed fingerprints, publish all views, and return the stored mart."""
    views = publish_staging(feeds)
    network1 = publish_view(network1_unified(views), "network1_unified")
    network2 = publish_view(
        network2_with_geo(views[NETWORK2_REPORT]), "network2_with_geo"
    )
    mart = _union_networks(network1, network2)
    stored_mart = warehouse.table(MART_TABLE, layout).replace(
        mart, {BUILT_FROM: fingerprints}
    )
    return publish_view(stored_mart, MART_TABLE)


def read_stored_mart(
    spark: SparkSession, warehouse_dir: str, feeds_dir: str
) -> DataFrame | None:
    """Read the stored mart, or return None if it is missing or stale relative to ``feeds_dir``."""
    table = Warehouse(spark, warehouse_dir).table(MART_TABLE)
    if not table.exists:
        return None
    stored_fingerprints = table.progress.get(BUILT_FROM) or {}
    if (
        get_table_fingerprints(spark, feeds_dir, AD_FEEDS).items()
        <= stored_fingerprints.items()
    ):
        return table.read()
    warnings.warn(
        f"{table.path} is behind the feeds in {feeds_dir}", StaleMart, stacklevel=2
    )
    return None


def read_or_build_mart(
    spark: SparkSession,
    data_dir: str,
    derive: Callable[[Tables], DataFrame] = ad_mart,
    feeds: Sequence[str] = AD_FEEDS,
) -> DataFrame:
    """Read the mart in ``data_dir`` if it is up to date; otherwise ``derive`` it from the feeds."""
    stored_mart = read_stored_mart(spark, data_dir, data_dir)
    return (
        derive(read_staged(spark, data_dir, *feeds))
        if stored_mart is None
        else stored_mart
    )


def _build_network1_geo_rows(feeds: Tables) -> DataFrame:
    return attach_geo(prefer_detailed_geo(feeds), feeds[GEO_DICTIONARY])


def _add_copy_counts(network1: DataFrame, grouped_updates: GroupedData) -> DataFrame:
    with_counts = skew_aware_join(
        network1, grouped_updates.agg(F.count("*").alias("copies")), ["campaign_id"]
    )
    return with_counts.fillna({"copies": 1}).withColumn("ad_network", F.lit(NETWORK_1))


def _union_networks(*networks: DataFrame) -> DataFrame:
    return add_ad_kpis(union_by_name(networks), cpm_scale=1).select(*MART_COLUMNS)
