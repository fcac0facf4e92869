"""Data quality audits for the third-party ad feeds and the mart built from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, any_of, sum_or_zero
from adcadence.functions.ordering import max_row
from adcadence.functions.rates import MONEY_TOTAL, ratio
from adcadence.functions.times import day_of
from adcadence.operators.frames import (
    skew_aware_join,
    repartition_by_row_count,
    union_by_name,
    union_with_label,
)
from adcadence.plans.ads.mart import COUNTRY_DAY_KEY, prefer_detailed_geo
from adcadence.plans.ads.reconciled import (
    compare_country_to_states,
    partition_current_by_country,
    deduplicate_locations,
)
from adcadence.plans.ads.reports import sum_metrics
from adcadence.plans.ads.versions import (
    REPORT_KEY,
    count_reports,
    key_is_incomplete,
    union_reports,
)
from adcadence.sources.schemas import (
    CAMPAIGN_UPDATES,
    GEO_DICTIONARY,
    LOADED_AT,
    METRICS,
    Tables,
)


def feed_freshness(feeds: Tables, check_date: date, max_lag_days: int = 1) -> DataFrame:
    """Report the age of each dated feed's latest date and its number of late-arriving rows."""

    def summarize_feed(feed: str) -> DataFrame:
        date_col = "update_date" if feed == CAMPAIGN_UPDATES else "date"
        age_days = F.datediff(F.lit(check_date), F.max(date_col))
        delay_days = F.datediff(day_of(LOADED_AT), date_col)
        return feeds[feed].agg(
            F.max(date_col).alias("latest_date"),
            age_days.alias("age_days"),
            F.coalesce(age_days > max_lag_days, F.lit(True)).alias("stale"),
            F.max(LOADED_AT).alias("last_loaded_at"),
            F.count("*").alias("row_count"),
            F.count_if(delay_days > max_lag_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )

    return union_with_label({feed: summarize_feed(feed) for feed in feeds}, "feed")


def reconcile_geo_totals(current_reports: DataFrame) -> DataFrame:
    """Compare network 1's country-level metrics with the sums of its state-level metrics."""
    gaps = {
        f"{metric}_gap": F.zeroifnull(f"country_{metric}")
        - F.zeroifnull(f"state_{metric}")
        for metric in METRICS
    }
    status = (
        F.when(F.col("states") == 0, "country_only")
        .when(~F.col("has_country_row"), "states_only")
        .when(any_of(gap < 0 for gap in gaps.values()), "states_exceed")
        .when(any_of(gap > 0 for gap in gaps.values()), "states_short")
        .otherwise("equal")
    )
    gaps["spend_gap"] = gaps["spend_gap"].cast(MONEY_TOTAL)
    return compare_country_to_states(current_reports).select(
        *COUNTRY_DAY_KEY,
        "states",
        *(
            F.zeroifnull(column).alias(column)
            for column in ("country_spend", "state_spend")
        ),
        *(gap.alias(name) for name, gap in gaps.items()),
        status.alias("status"),
    )


def mart_spend_audit(feeds: Tables) -> DataFrame:
    """Split each network 1 campaign's mart discrepancy into lost spend and duplicated spend.

    Join fan-out is calculated from lookup key counts, without generating the duplicate rows.
    """
    mart_rows = prefer_detailed_geo(feeds).withColumn("in_mart", F.col("spend"))
    lookups = {
        "campaign_id": feeds[CAMPAIGN_UPDATES],
        "country_id": feeds[GEO_DICTIONARY].withColumnRenamed(
            "location_id", "country_id"
        ),
        "state_id": feeds[GEO_DICTIONARY].withColumnRenamed("location_id", "state_id"),
    }
    for key, lookup in lookups.items():
        with_counts = skew_aware_join(
            mart_rows, lookup.groupBy(key).count(), [key]
        ).fillna({"count": 1})
        mart_rows = with_counts.withColumn(
            "in_mart", F.col("in_mart") * F.col("count")
        ).drop("count")

    # Reconciled rows sum to the country-level spend if present, otherwise to the state-level total.
    reconciled = compare_country_to_states(partition_current_by_country(feeds)).select(
        "campaign_id", F.coalesce("country_spend", "state_spend").alias("reconciled")
    )
    reconciled_spend, kept_spend, mart_spend = map(
        sum_or_zero, ("reconciled", "spend", "in_mart")
    )
    spend_totals = {
        "reconciled_spend": reconciled_spend,
        "kept_spend": kept_spend,
        "mart_spend": mart_spend,
        "lost_spend": reconciled_spend - kept_spend,
        "multiplied_spend": mart_spend - kept_spend,
    }
    return (
        union_by_name([reconciled, mart_rows])
        .groupBy("campaign_id")
        .agg(
            *(
                amount.cast(MONEY_TOTAL).alias(name)
                for name, amount in spend_totals.items()
            )
        )
    )


def report_day_gaps(feeds: Tables) -> DataFrame:
    """Find date gaps in each campaign's reports and count the feed outage days in each gap.

    Each feed's reporting dates are numbered sequentially, so outage days can be derived from the
    row numbers at a gap's boundaries without exploding it into one row per day.
    """
    reports = union_reports(feeds).filter(all_not_null("campaign_id", "date"))
    campaign_days = reports.select("feed", "campaign_id", "date").distinct()
    feed_days = (
        campaign_days.select("feed", "date")
        .distinct()
        .withColumn(
            "feed_day", F.row_number().over(Window.partitionBy("feed").orderBy("date"))
        )
    )
    campaign_window = Window.partitionBy("feed", "campaign_id").orderBy("date")
    next_date = F.lead("date").over(campaign_window)
    days_to_next = F.datediff(next_date, "date")
    feed_days_to_next = F.lead("feed_day").over(campaign_window) - F.col("feed_day")
    return (
        skew_aware_join(campaign_days, feed_days, ["feed", "date"])
        .select(
            "feed",
            "campaign_id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (days_to_next - 1).alias("missing_days"),
            (days_to_next - feed_days_to_next).alias("outage_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def summarize_restatements(feeds: Tables) -> DataFrame:
    """Summarize how long report records take to stabilize and how much their spend is restated.

    Returns one row per feed and number of days between a record's first load and its last change.
    ``settled_pct`` is the cumulative percentage of the feed's records that had stabilized by then.
    """
    # Deduplicate within each load, keeping the record with the highest metrics.
    versions = (
        union_reports(feeds)
        .filter(~key_is_incomplete())
        .groupBy(*REPORT_KEY, LOADED_AT)
        .agg(max_row(*METRICS).alias("figure"))
    )
    previous_metrics = F.lag("figure").over(
        Window.partitionBy(*REPORT_KEY).orderBy(LOADED_AT)
    )
    first = F.min_by("figure.spend", LOADED_AT)
    last = F.max_by("figure.spend", LOADED_AT)
    days_to_settle = F.datediff(day_of(F.max(LOADED_AT)), day_of(F.min(LOADED_AT)))
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("figures").over(feed_window.orderBy("days_to_settle"))
    return (
        repartition_by_row_count(versions, REPORT_KEY, count_reports(feeds))
        .withColumn("changed", ~F.col("figure").eqNullSafe(previous_metrics))
        .filter("changed")
        .groupBy(*REPORT_KEY)
        .agg(
            days_to_settle.alias("days_to_settle"),
            (F.zeroifnull(last) - F.zeroifnull(first)).alias("move"),
        )
        .groupBy("feed", "days_to_settle")
        .agg(
            F.count("*").alias("figures"),
            F.count_if(F.col("move") != 0).alias("changed_figures"),
            F.sum("move").cast(MONEY_TOTAL).alias("net_spend_change"),
            F.sum(F.abs("move")).cast(MONEY_TOTAL).alias("gross_spend_change"),
        )
        .withColumn(
            "settled_pct",
            ratio(cumulative_count, F.sum("figures").over(feed_window), 100),
        )
    )


def find_location_problems(
    current_reports: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """List reported locations that fail validation against the geo dictionary, with their spend.

    Each location gets the first ``problem`` that applies: an unknown country, an id whose type
    isn't country, an unknown state, or a state that the dictionary assigns to another country.
    """
    locations = (
        current_reports.filter(F.isnotnull("country_id"))
        .groupBy("country_id", "state_id")
        .agg(
            F.count("*").alias("report_rows"),
            *sum_metrics("spend"),
            F.max("date").alias("last_date"),
        )
    )
    for level in ("country", "state"):
        lookup = deduplicate_locations(dictionary).select(
            F.col("location_id").alias(f"{level}_id"), F.struct("*").alias(level)
        )
        locations = skew_aware_join(locations, lookup, [f"{level}_id"])
    problem = (
        F.when(F.isnull("country"), "unknown_country")
        .when(~F.col("country.location_type").eqNullSafe("Country"), "not_a_country")
        .when(F.isnotnull("state_id") & F.isnull("state"), "unknown_state")
        .when(
            F.col("state.country_code") != F.col("country.country_code"),
            "foreign_state",
        )
    )
    return (
        locations.withColumn("problem", problem)
        .filter(problem.isNotNull())
        .drop("country", "state")
    )
