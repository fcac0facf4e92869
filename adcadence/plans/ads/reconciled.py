"""Reconciled ad mart for accurate spend reporting: all states, with no gaps or double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import any_of, sum_or_zero
from adcadence.functions.names import blank_to_null
from adcadence.functions.ordering import min_row
from adcadence.functions.rates import MONEY
from adcadence.operators.frames import repartition_by_row_count, union_by_name
from adcadence.plans.ads.campaigns import attach_name_as_of_date
from adcadence.plans.ads.mart import (
    COUNTRY_DAY_KEY,
    MART_COLUMNS,
    add_ad_kpis,
    attach_geo,
    network2_with_geo,
)
from adcadence.plans.ads.staging import NETWORK_1
from adcadence.plans.ads.versions import (
    count_reports,
    get_current_reports,
    quarantine_incomplete,
)
from adcadence.sources.schemas import (
    CAMPAIGN_UPDATES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    METRICS,
    NETWORK2_REPORT,
    STATE_REPORT,
    Tables,
)
from adcadence.sources.scratch import materialized
from adcadence.sources.store import Warehouse


class ReconciliationFailed(RuntimeError):
    """Raised when the mart has duplicate keys or its totals don't match the country report."""


def partition_current_by_country(feeds: Tables) -> DataFrame:
    """Return the current report rows in small partitions keyed by ``COUNTRY_DAY_KEY``."""
    return repartition_by_row_count(
        get_current_reports(feeds), COUNTRY_DAY_KEY, count_reports(feeds)
    )


def compare_country_to_states(current: DataFrame, *extra_keys: str) -> DataFrame:
    """Pair each current country row with its state totals; either side may be missing.

    Returns ``states``, ``has_country_row`` and the metrics as ``country_*`` and ``state_*``.
    """
    is_state = F.col("feed") == STATE_REPORT
    level_conditions = {"country": ~is_state, "state": is_state}
    return (
        current.filter(F.col("feed").isin(COUNTRY_REPORT, STATE_REPORT))
        .groupBy(*COUNTRY_DAY_KEY, *extra_keys)
        .agg(
            F.count_if(is_state).alias("states"),
            F.bool_or(~is_state).alias("has_country_row"),
            *(
                F.sum(F.when(condition, F.col(metric))).alias(f"{level}_{metric}")
                for level, condition in level_conditions.items()
                for metric in METRICS
            ),
        )
    )


def reconcile_network1_metrics(
    current: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return all state rows, plus a null-state row for any country-minus-states residual.

    Each state row is exploded into its own group and its country's, so one aggregation gives both.
    """
    by_country = repartition_by_row_count(current, COUNTRY_DAY_KEY, row_count)
    exploded_state_id = F.explode(F.array_distinct(F.array("state_id", F.lit(None))))
    is_state = F.isnotnull("state_id")

    def reconcile_metric(metric: str) -> Column:
        residual = F.col(f"country_{metric}") - F.zeroifnull(f"state_{metric}")
        return F.when(is_state, F.col(f"state_{metric}")).otherwise(residual)

    has_residual = any_of(F.col(metric) != 0 for metric in METRICS)
    return (
        compare_country_to_states(
            by_country.withColumn("state_id", exploded_state_id), "state_id"
        )
        .withColumns({metric: reconcile_metric(metric) for metric in METRICS})
        .filter(is_state | (F.col("states") == 0) | has_residual)
        .withColumn("spend", F.col("spend").cast(MONEY))
        .select(*COUNTRY_DAY_KEY, "state_id", *METRICS)
    )


def deduplicate_locations(dictionary: DataFrame) -> DataFrame:
    """Deduplicate the geo dictionary by ``location_id`` to prevent join fan-out."""
    entry = min_row("country_code", "location_name", "location_type").alias("entry")
    return dictionary.groupBy("location_id").agg(entry).select("location_id", "entry.*")


def reconcile(
    current: DataFrame,
    dictionary: DataFrame,
    updates: DataFrame | None,
    row_count: int | None = None,
) -> DataFrame:
    """Build the mart from current report rows; network 1 campaign names require ``updates``.

    Partitions are sized by row count. If ``current`` isn't materialized, pass an estimated
    ``row_count`` to avoid computing it twice.
    """
    locations = deduplicate_locations(dictionary)
    network1 = reconcile_network1_metrics(current, row_count)
    if updates is not None:
        network1 = attach_name_as_of_date(network1, updates)
    network2 = network2_with_geo(current.filter(F.col("feed") == NETWORK2_REPORT))
    networks = [
        attach_geo(network1, locations).withColumn("ad_network", F.lit(NETWORK_1)),
        network2.withColumn("country_code", blank_to_null("country_code")),
    ]
    mart = add_ad_kpis(union_by_name(networks), cpm_scale=1000)
    return mart.select(*MART_COLUMNS, "country_id", "state_id")


def build_reconciled_metrics(feeds: Tables) -> DataFrame:
    """Build the mart without campaign names, skipping a join that aggregations don't need."""
    mart = reconcile(
        get_current_reports(feeds), feeds[GEO_DICTIONARY], None, count_reports(feeds)
    )
    return mart.drop("campaign_name")


def validate_mart(mart: DataFrame, current: DataFrame) -> None:
    """Raise unless the mart is unique by campaign, date and location and matches country totals."""
    reported = current.filter(F.col("feed") == COUNTRY_REPORT).select(
        F.lit(NETWORK_1).alias("ad_network"),
        *COUNTRY_DAY_KEY,
        *(F.col(metric).alias(f"reported_{metric}") for metric in METRICS),
    )
    metric_cols = [*METRICS, *(f"reported_{metric}" for metric in METRICS)]
    has_mismatch = any_of(
        F.sum(f"reported_{metric}") != sum_or_zero(metric) for metric in METRICS
    )
    counts = (
        # Each country has few states, so both aggregations can share one shuffle by country.
        repartition_by_row_count(union_by_name([mart, reported]), COUNTRY_DAY_KEY)
        .groupBy("ad_network", *COUNTRY_DAY_KEY, "state_id")
        .agg(
            F.count("geo_granularity").alias("rows"),
            *(F.sum(c).alias(c) for c in metric_cols),
        )
        .groupBy("ad_network", *COUNTRY_DAY_KEY)
        .agg(
            F.count_if(F.col("rows") > 1).alias("repeats"),
            has_mismatch.alias("differs"),
        )
        .agg(F.sum("repeats"), F.count_if("differs"))
        .toDF("repeated keys", "country totals off")
        .first()
    )
    if failures := [
        f"{count} {check}" for check, count in counts.asDict().items() if count
    ]:
        raise ReconciliationFailed(", ".join(failures))


def publish_reconciled_mart(feeds: Tables, warehouse: Warehouse) -> DataFrame:
    """Quarantine incomplete report rows, then publish and return the mart if it is valid."""
    quarantine_incomplete(feeds, warehouse)
    with materialized(get_current_reports(feeds)) as current:
        mart = reconcile(current, feeds[GEO_DICTIONARY], feeds[CAMPAIGN_UPDATES])
        table = warehouse.table("ad_mart_reconciled")
        return table.replace(
            mart, verify=lambda written: validate_mart(written, current)
        )
