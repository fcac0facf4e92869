"""Predict the click-through rate (CTR) per campaign, country and day.

The rate is a global baseline times one factor each for the weekday, the country, the campaign and
the campaign-country pair. Factors are fitted sequentially as observed over expected clicks and
shrunk towards 1, so groups with little or no history fall back on the coarser factors.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import deterministic_sum, sum_or_zero
from adcadence.operators.frames import skew_aware_join
from adcadence.plans.ads.mart import COUNTRY_DAY_KEY
from adcadence.sources.scratch import IterationState

# Prior strength: a factor is shrunk halfway towards 1 at this many expected clicks.
PRIOR_CLICKS = 20
MIN_CTR, MAX_CTR = 1e-6, 100 - 1e-6

_CELL_KEY = ["campaign_id", "country_id", "weekday"]
_FACTORS = (
    ["weekday"],
    ["country_id"],
    ["campaign_id"],
    ["country_id"],
    ["campaign_id", "country_id"],
)


def predict_click_rates(current_reports: DataFrame, scored_from: date) -> DataFrame:
    """Train on current country report rows before ``scored_from`` and score the remaining rows."""
    valid_rows = current_reports.filter(
        (F.col("impressions") > 0) & F.col("clicks").between(0, F.col("impressions"))
    ).select(
        *COUNTRY_DAY_KEY, "impressions", "clicks", F.weekday("date").alias("weekday")
    )
    is_training = F.col("date") < scored_from
    training_totals = (
        sum_or_zero(F.when(is_training, F.col(name))).alias(name)
        for name in ("impressions", "clicks")
    )
    rates = _fit_cell_rates(valid_rows.groupBy(*_CELL_KEY).agg(*training_totals))
    expected_ctr = F.least(
        F.greatest(F.col("rate") * 100, F.lit(MIN_CTR)), F.lit(MAX_CTR)
    )
    return skew_aware_join(valid_rows.filter(~is_training), rates, _CELL_KEY).select(
        *COUNTRY_DAY_KEY, "impressions", "clicks", expected_ctr.alias("expected_ctr")
    )


def _fit_cell_rates(cells: DataFrame) -> DataFrame:
    """Fit a ``rate`` per campaign, country and weekday. Cells without history have zero weight."""
    state = IterationState()
    cells = state.save(cells)
    baseline = cells.agg(
        (sum_or_zero("clicks") + 1) / (sum_or_zero("impressions") + 2)
    ).first()[0]
    cells = cells.withColumn("rate", F.lit(baseline))
    expected_clicks = deterministic_sum(F.col("rate") * F.col("impressions"))
    factor = (F.sum("clicks") + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
    for keys in _FACTORS:
        factors = cells.groupBy(*keys).agg(factor.alias("factor"))
        adjusted = skew_aware_join(cells, factors, keys).withColumn(
            "rate", F.col("rate") * F.col("factor")
        )
        cells = state.save(adjusted.drop("factor"))
    return cells.select(*_CELL_KEY, "rate")
