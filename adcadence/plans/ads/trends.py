"""Daily campaign trends: rolling KPIs and spend spike detection.

Windows run over daily aggregates, so even the largest campaign has at most one row per day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adcadence.functions.columns import floor_div, sum_or_zero
from adcadence.functions.rates import MONEY_TOTAL, ratio
from adcadence.plans.ads.versions import network_of_feed
from adcadence.sources.schemas import METRICS, STATE_REPORT

_CAMPAIGN_KEY = ("ad_network", "campaign_id")


def aggregate_by_campaign_day(current: DataFrame) -> DataFrame:
    """Sum current report rows by campaign and date, skipping state rows to avoid double counts."""
    return (
        current.filter(F.col("feed") != STATE_REPORT)
        .groupBy(network_of_feed(), "campaign_id", "date")
        .agg(*(sum_or_zero(metric).alias(f"daily_{metric}") for metric in METRICS))
        .withColumn("day_number", F.unix_date("date"))
    )


def compute_rolling_kpis(current: DataFrame) -> DataFrame:
    """Compute trailing 7-day KPIs, prior 7-day spend and cumulative spend by campaign and date."""
    window_7d = _day_range_window(-6, 0)
    spend = F.sum("daily_spend")
    clicks = F.sum("daily_clicks").over(window_7d)
    impressions = F.sum("daily_impressions").over(window_7d)
    return aggregate_by_campaign_day(current).select(
        *_CAMPAIGN_KEY,
        "date",
        "daily_spend",
        spend.over(window_7d).cast(MONEY_TOTAL).alias("spend_7d"),
        impressions.alias("impressions_7d"),
        clicks.alias("clicks_7d"),
        ratio(spend.over(window_7d), clicks).alias("cpc_7d"),
        ratio(clicks, impressions, 100).alias("ctr_7d"),
        F.zeroifnull(spend.over(_day_range_window(-13, -7)))
        .cast(MONEY_TOTAL)
        .alias("previous_spend_7d"),
        spend.over(_day_range_window(Window.unboundedPreceding, 0))
        .cast(MONEY_TOTAL)
        .alias("spend_to_date"),
    )


def detect_spend_spikes(
    current: DataFrame, baseline_days: int = 28, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Return the campaign days whose spend exceeds ``factor`` times the preceding days' median."""
    baseline = F.sort_array(
        F.collect_list("daily_spend").over(_day_range_window(-baseline_days, -1))
    )
    baseline_size = F.size("baseline")
    twice_median = F.get(
        "baseline", floor_div(baseline_size - 1, 2).cast("int")
    ) + F.get("baseline", floor_div(baseline_size, 2).cast("int"))
    is_spike = (twice_median > 0) & (F.col("daily_spend") * 2 > twice_median * factor)
    return (
        aggregate_by_campaign_day(current)
        .withColumn("baseline", baseline)
        .filter((baseline_size >= min_days) & is_spike)
        .select(
            *_CAMPAIGN_KEY,
            "date",
            "daily_spend",
            baseline_size.alias("baseline_days"),
            (twice_median / 2).cast("double").alias("median_spend"),
            ratio("daily_spend", twice_median, 2).alias("spike_ratio"),
        )
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-campaign range window bounded by calendar-day offsets from the current row."""
    return (
        Window.partitionBy(*_CAMPAIGN_KEY)
        .orderBy("day_number")
        .rangeBetween(start, end)
    )
