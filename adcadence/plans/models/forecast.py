"""Forecast one week of daily spend per network and country.

The forecast is bottom-up: each active campaign is projected at its recent median level, which is
robust to isolated spikes, and scaled by the weekly seasonality of all campaigns. The same forecast
is backtested on earlier weeks, and the median actual-to-forecast ratio corrects for bias, such as
from launches and spikes in large markets or pauses in small ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import floor_div, deterministic_sum, sum_or_zero
from adcadence.functions.rates import MONEY_TOTAL
from adcadence.sources.scratch import materialize

DAYS_PER_WEEK = 7
LEVEL_DAYS = 28
RUNNING_DAYS = 3
SEASONALITY_WEEKS = 8
BACKTEST_WEEKS = 4

_SERIES_KEY = ["ad_network", "country_code"]
_CAMPAIGN_KEY = [*_SERIES_KEY, "campaign_id"]


def forecast_week(mart: DataFrame, start: date) -> DataFrame:
    """Forecast seven days from ``start`` using earlier data; return forecast and actual spend."""
    daily_spend = materialize(
        mart.filter(F.isnotnull("country_code"))
        .groupBy(*_CAMPAIGN_KEY, F.datediff("date", F.lit(start)).alias("day"))
        .agg(sum_or_zero("spend").alias("spend"))
    )
    actuals = daily_spend.groupBy(*_SERIES_KEY, "day").agg(
        F.sum("spend").alias("actual")
    )
    base_forecasts = _forecast_bottom_up(
        daily_spend, _fit_weekly_seasonality(daily_spend)
    ).join(actuals, [*_SERIES_KEY, "day"], "left")

    # The window input stays small: one row per series and day, regardless of campaign count.
    backtest_ratio = F.when(
        F.col("day") < 0, F.try_divide(F.zeroifnull("actual"), "guess")
    )
    correction = F.median(backtest_ratio).over(Window.partitionBy("size_class"))
    forecasts = base_forecasts.select(
        *_SERIES_KEY,
        "day",
        (F.col("guess") * F.coalesce(correction, F.lit(1.0))).alias("forecast"),
    )
    series = daily_spend.filter(F.col("day") < 0).select(*_SERIES_KEY).distinct()
    return (
        series.withColumn("day", _explode_week_days(F.lit(0)))
        .join(actuals, [*_SERIES_KEY, "day"], "left")
        .join(forecasts, [*_SERIES_KEY, "day"], "left")
        .select(
            *_SERIES_KEY,
            F.date_add(F.lit(start), "day").alias("date"),
            F.zeroifnull("actual").cast(MONEY_TOTAL).alias("actual_spend"),
            F.greatest("forecast", F.lit(0.0)).alias("forecast_spend"),
        )
    )


def _fit_weekly_seasonality(daily_spend: DataFrame) -> Column:
    """Estimate each weekday's seasonal index, weighting all complete campaign weeks equally."""
    weekday = F.pmod("day", F.lit(DAYS_PER_WEEK))
    week_window = Window.partitionBy(*_CAMPAIGN_KEY, floor_div("day", DAYS_PER_WEEK))
    relative_spend = (
        F.col("spend").cast("double") * DAYS_PER_WEEK / F.sum("spend").over(week_window)
    )
    factors = (
        daily_spend.filter(
            F.col("day").between(-SEASONALITY_WEEKS * DAYS_PER_WEEK, -1)
            & (F.col("spend") > 0)
        )
        .select(
            "day",
            F.when(
                F.count("*").over(week_window) == DAYS_PER_WEEK, relative_spend
            ).alias("relative"),
        )
        .dropna()
        .groupBy(weekday)
        .agg(deterministic_sum("relative") / F.count("*"))
    )
    factor_by_day = dict(factors.collect())
    return F.get(
        F.lit([factor_by_day.get(day) or 1.0 for day in range(DAYS_PER_WEEK)]), weekday
    )


def _forecast_bottom_up(daily_spend: DataFrame, seasonality: Column) -> DataFrame:
    """Forecast daily spend for the target and backtest weeks, each from the data preceding it."""
    origins = F.lit([-weeks * DAYS_PER_WEEK for weeks in range(BACKTEST_WEEKS + 1)])
    lag_days = F.col("origin") - F.col("day")
    size_class = F.floor(F.log2(F.count("*")) / 2)
    return (
        daily_spend.withColumn("origin", F.explode(origins))
        .filter(lag_days.between(1, LEVEL_DAYS))
        .groupBy(*_CAMPAIGN_KEY, "origin")
        .agg(
            F.median(F.col("spend") / seasonality).alias("level"),
            F.min(lag_days).alias("silent_for"),
        )
        .filter(F.col("silent_for") <= RUNNING_DAYS)
        .groupBy(*_SERIES_KEY, "origin")
        .agg(deterministic_sum("level").alias("level"), size_class.alias("size_class"))
        .withColumn("day", _explode_week_days(F.col("origin")))
        .select(
            *_SERIES_KEY,
            "day",
            "size_class",
            (F.col("level") * seasonality).alias("guess"),
        )
    )


def _explode_week_days(first_day: Column) -> Column:
    return F.explode(F.sequence(first_day, first_day + DAYS_PER_WEEK - 1))
