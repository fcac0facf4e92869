"""Dashboard aggregates of the reconciled mart, by period, geography and currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import (
    count_distinct_small,
    sum_or_zero,
    truncating_div,
)
from adcadence.functions.rates import MONEY_TOTAL, ratio
from adcadence.functions.times import month_start, week_start
from adcadence.operators.sketches import aggregate_with_percentiles
from adcadence.operators.temporal import asof_join
from adcadence.plans.ads.reports import sum_metrics
from adcadence.sources.scratch import materialize

_MARKET_KEY = ["month", "country_code"]


def aggregate_by_period(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by week and by month for each network and country."""
    periods = F.create_map(
        F.lit("week"), week_start("date"), F.lit("month"), month_start("date")
    )
    return (
        mart.select(F.explode(periods).alias("period", "period_start"), "*")
        .groupBy("period", "period_start", "ad_network", "country_code")
        .agg(
            count_distinct_small(F.datediff("date", "period_start")).alias(
                "active_days"
            ),
            F.count_distinct("campaign_id").alias("num_campaigns"),
            *sum_metrics(),
        )
        .withColumns(
            {
                "cpm": ratio("total_spend", "total_impressions", 1000),
                "cpc": ratio("total_spend", "total_clicks"),
                "ctr": ratio("total_clicks", "total_impressions", 100),
            }
        )
    )


def geo_rollup(mart: DataFrame) -> DataFrame:
    """Roll up to state, country and global totals, with each row's share of its parent's spend."""
    level = (
        F.when(F.grouping("country_code") == 1, "all")
        .when(F.grouping("state_id") == 1, "country")
        .otherwise("state")
    )
    state_key = ["country_code", "state_id", "state_name"]
    rollup = mart.groupingSets([state_key, ["country_code"], []], *state_key).agg(
        level.alias("level"),
        *sum_metrics(),
        F.count_distinct("ad_network", "campaign_id").alias("num_campaigns"),
    )

    def get_level_spend(level_name: str, partition_by: str) -> Column:
        spend = F.when(F.col("level") == level_name, F.col("total_spend"))
        return F.max(spend).over(Window.partitionBy(partition_by))

    # Country rows and the global row all have a null state_id, so they share a window partition.
    parent_spend = F.when(
        F.col("level") == "state",
        get_level_spend("country", partition_by="country_code"),
    )
    parent_spend = parent_spend.when(
        F.col("level") == "country", get_level_spend("all", partition_by="state_id")
    )
    return rollup.select(
        "level",
        *(name for name in rollup.columns if name != "level"),
        ratio("total_spend", parent_spend, 100).alias("pct_of_parent"),
    )


def allocate_unlocated_spend(mart: DataFrame) -> DataFrame:
    """Allocate each country's monthly null-state spend across its states, exact to the cent.

    Allocation is proportional to each state's positive spend and uses the largest remainder
    method. If no state has positive spend, the amount stays on a row with a null ``state_id``.
    """
    market_window = Window.partitionBy(*_MARKET_KEY)
    is_unlocated = F.isnull("state_id")
    weight = F.greatest("located", F.lit(0))
    share_numerator = F.abs("pool").cast("decimal(19,0)") * weight
    remainder_window = market_window.orderBy(
        F.desc("remainder"), F.asc_nulls_last("state_id")
    )
    residual_cents = F.abs("pool") - F.sum("share").over(market_window)
    amount = F.col("share") + (
        F.row_number().over(remainder_window) <= residual_cents
    ).cast("int")
    allocated = F.when(is_unlocated, F.col("pool")).otherwise(
        F.zeroifnull(F.when(F.col("pool") < 0, -amount).otherwise(amount))
    )
    return (
        _aggregate_located_and_unlocated_spend(mart)
        .withColumns(
            {
                "pool": F.sum("pool").over(market_window),
                "total_weight": F.sum(F.when(weight > 0, weight)).over(market_window),
            }
        )
        .filter(~is_unlocated | F.isnull("total_weight"))
        .withColumns(
            {
                "share": truncating_div(share_numerator, F.col("total_weight")),
                "remainder": share_numerator % F.col("total_weight"),
            }
        )
        .withColumn("allocated", allocated)
        .select(
            *_MARKET_KEY,
            "state_id",
            _from_cents(F.col("located")).alias("located_spend"),
            _from_cents(F.col("allocated")).alias("allocated_spend"),
            _from_cents(F.col("located") + F.col("allocated")).alias("estimated_spend"),
        )
    )


def spend_in_local_currency(mart: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert daily spend per network and country at the latest exchange rate as of each date."""
    grouped = mart.groupBy("date", "ad_network", "country_code")
    daily = materialize(grouped.agg(F.sum("spend").alias("usd_spend")))
    valid_rates = fx_rates.filter((F.col("per_usd") > 0) & F.isnotnull("currency"))
    # The as-of join matches strictly earlier dates, so add one day to include same-day rates.
    converted = asof_join(
        daily,
        valid_rates.select("country_code", "rate_date", "per_usd", "currency"),
        ["country_code"],
        F.unix_date("date") + 1,
        F.unix_date("rate_date"),
        slot=366,
        how="left",
    )
    # Above 19 digits the product would exceed Spark's maximum precision and be rounded twice.
    unrounded_spend = F.col("usd_spend").cast("decimal(19,2)") * F.col("per_usd")
    local_spend = unrounded_spend.cast("decimal(38,2)").alias("local_spend")
    return converted.select(
        *daily.columns, "rate_date", "currency", "per_usd", local_spend
    )


def estimate_cpc_quantiles(mart: DataFrame) -> DataFrame:
    """Compute approximate percentiles of row-level CPC by network and country."""
    paid_clicks = mart.filter((F.col("clicks") > 0) & (F.col("spend") >= 0))
    return aggregate_with_percentiles(
        paid_clicks.groupBy("ad_network", "country_code"),
        "cpc",
        {"cpc_p10": 0.1, "cpc_p50": 0.5, "cpc_p90": 0.9, "cpc_p99": 0.99},
        F.count("*").alias("row_count"),
    )


def _aggregate_located_and_unlocated_spend(mart: DataFrame) -> DataFrame:
    """Sum ``located`` cents per state, and unlocated ``pool`` cents on a null-state market row."""
    is_unlocated = F.isnull("state_id")
    # The market subtotal serves as the null-state row, so it exists even without unlocated spend.
    return (
        mart.filter(F.isnotnull("country_code"))
        .withColumns(
            {
                "month": month_start("date"),
                "unlocated": F.when(is_unlocated, F.col("spend")),
            }
        )
        .groupingSets(
            [[*_MARKET_KEY, "state_id"], _MARKET_KEY], *_MARKET_KEY, "state_id"
        )
        .agg(
            (F.grouping("state_id") == 1).alias("subtotal"),
            F.when(is_unlocated, 0)
            .otherwise(_to_cents(sum_or_zero("spend")))
            .alias("located"),
            _to_cents(sum_or_zero("unlocated")).alias("pool"),
        )
        .filter(F.col("subtotal") == is_unlocated)
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _from_cents(cents: Column) -> Column:
    return (cents.cast(MONEY_TOTAL) / 100).cast(MONEY_TOTAL)
