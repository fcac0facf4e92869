"""Campaign name history, attributes parsed from names, and lineage across relaunches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, sum_or_zero
from adcadence.functions.names import (
    blank_to_null,
    follows_convention,
    parse_name_attributes,
)
from adcadence.functions.rates import MONEY_TOTAL
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.operators.graphs import connected_components
from adcadence.plans.ads.versions import get_current_reports
from adcadence.sources.schemas import CAMPAIGN_UPDATES, COUNTRY_REPORT, Tables
from adcadence.sources.scratch import materialize


def build_name_history(updates: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 name history from campaign updates; ``valid_to`` is exclusive."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("valid_from")
    daily_names = (
        updates.filter(all_not_null("campaign_id", "update_date", "campaign_name"))
        .groupBy("campaign_id", F.col("update_date").alias("valid_from"))
        .agg(F.max("campaign_name").alias("campaign_name"))
    )
    return (
        daily_names.withColumn(
            "previous_name", F.lag("campaign_name").over(campaign_window)
        )
        .filter(~F.col("campaign_name").eqNullSafe(F.col("previous_name")))
        .select(
            "campaign_id",
            "valid_from",
            F.lead("valid_from").over(campaign_window).alias("valid_to"),
            "campaign_name",
            F.row_number().over(campaign_window).alias("version"),
        )
    )


def attach_name_as_of_date(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Join the campaign name as of each row's date; the first name also covers earlier dates."""
    name_history = build_name_history(updates).withColumnRenamed(
        "campaign_id", "named_id"
    )
    has_started = (F.col("version") == 1) | (F.col("valid_from") <= F.col("date"))
    not_ended = F.isnull("valid_to") | (F.col("date") < F.col("valid_to"))
    # Null-safe only so that Spark can split a skewed campaign key, as in ``skew_aware_join``.
    same_campaign = F.col("campaign_id").eqNullSafe(F.col("named_id"))
    joined = df.join(name_history, same_campaign & has_started & not_ended, "left")
    return joined.select(*df.columns, "campaign_name")


def parse_campaign_attributes(report: DataFrame) -> DataFrame:
    """Parse each network 2 campaign name into attributes, with its first and last report dates."""
    names = report.groupBy("campaign_id", "campaign_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return names.select(
        "campaign_id",
        "campaign_name",
        follows_convention("campaign_name").alias("conforms"),
        *parse_name_attributes("campaign_name"),
        "first_date",
        "last_date",
    )


def resolve_country_names(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolve country codes from network 2's campaign names against network 1's geo dictionary."""
    countries = (
        dictionary.filter(
            (F.col("location_type") == "Country") & (F.col("country_code") != "")
        )
        .groupBy("country_code")
        .agg(F.min("location_name").alias("country_name"), F.lit(True).alias("listed"))
    )
    status = (
        F.when(blank_to_null("country_code").isNull(), "no_code")
        .when(F.col("listed"), "resolved")
        .otherwise("unknown_code")
    )
    return skew_aware_join(df, countries, ["country_code"]).select(
        "date",
        "campaign_id",
        "campaign_name",
        "country_code",
        "country_name",
        status.alias("status"),
        "spend",
    )


def build_campaign_lineage(feeds: Tables) -> DataFrame:
    """Group campaigns transitively linked by shared names into families, and total their spend."""
    campaign_ids = [
        feeds[feed].select("campaign_id") for feed in (CAMPAIGN_UPDATES, COUNTRY_REPORT)
    ]
    spend = get_current_reports({COUNTRY_REPORT: feeds[COUNTRY_REPORT]}).select(
        "campaign_id", "spend"
    )
    members = (
        union_by_name([*campaign_ids, spend])
        .filter(F.isnotnull("campaign_id"))
        .groupBy("campaign_id")
        .agg(sum_or_zero("spend").alias("campaign_spend"))
        .join(_assign_family_ids(feeds[CAMPAIGN_UPDATES]), "campaign_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "campaign_id"))
    )
    members = materialize(members)
    family_totals = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        F.sum("campaign_spend").cast(MONEY_TOTAL).alias("family_spend"),
    )
    return skew_aware_join(members, family_totals, ["family_id"]).select(
        "campaign_id", "family_id", "family_size", "campaign_spend", "family_spend"
    )


def _assign_family_ids(updates: DataFrame) -> DataFrame:
    """Return the ``family_id`` of each campaign that is connected to one with a lower id.

    Each campaign is linked only to the lowest campaign id with the same name. This yields the same
    connected components as linking all pairs, but needs just one edge per campaign and name, even
    for a widely shared placeholder name.
    """
    campaign_names = (
        updates.filter(F.isnotnull("campaign_id") & (F.col("campaign_name") != ""))
        .select("campaign_id", "campaign_name")
        .distinct()
    )
    min_ids = campaign_names.groupBy("campaign_name").agg(
        F.min("campaign_id").alias("lowest_id")
    )
    edges = skew_aware_join(campaign_names, min_ids, ["campaign_name"], "inner")
    return connected_components(edges, "campaign_id", "lowest_id").toDF(
        "campaign_id", "family_id"
    )
