"""Retention model: predict from a user's first week whether they play in the next three weeks."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import count_distinct_small
from adcadence.functions.times import timestamp_literal
from adcadence.operators.frames import skew_aware_join
from adcadence.plans.activity.dimension import first_login
from adcadence.plans.activity.events import get_valid_events
from adcadence.sources.schemas import CHALLENGES, LOGINS, PLAYS, Tables
from adcadence.sources.scratch import materialize

OBSERVED_DAYS = 7
OUTCOME_DAYS = 28

_FEATURES = [
    "logins",
    "plays",
    "challenges",
    "late_plays",
    "active_days",
    "last_active_day",
]


def build_first_week_features(events: Tables, signed_up_before: datetime) -> DataFrame:
    """Build each user's first-week features and ``came_back`` label (any play in weeks 2-4)."""
    signups = first_login(events[LOGINS]).filter(
        F.col("first_login") < timestamp_literal(signed_up_before)
    )
    account_age = F.col("event_at") - F.col("first_login")
    day, source = F.col("day"), F.col("source_table")
    is_first_week = day < OBSERVED_DAYS

    def log1p_count(condition: Column) -> Column:
        return F.log1p(F.count_if(is_first_week & condition))

    valid_events = get_valid_events(events).select(
        "user_id", "source_table", "event_id", "event_at"
    )
    return (
        skew_aware_join(
            valid_events, signups.select("user_id", "first_login"), ["user_id"], "inner"
        )
        .filter(
            (account_age >= F.lit(timedelta(0)))
            & (account_age < F.lit(timedelta(OUTCOME_DAYS)))
        )
        .distinct()
        .withColumn("day", F.extract(F.lit("DAY"), account_age))
        .groupBy("user_id", "first_login")
        .agg(
            F.bool_or(~is_first_week & (source == PLAYS)).alias("came_back"),
            log1p_count(source == LOGINS).alias("logins"),
            log1p_count(source == PLAYS).alias("plays"),
            log1p_count(source == CHALLENGES).alias("challenges"),
            log1p_count((source == PLAYS) & (day >= OBSERVED_DAYS // 2)).alias(
                "late_plays"
            ),
            count_distinct_small(F.when(is_first_week, day)).alias("active_days"),
            F.max(F.when(is_first_week, day)).alias("last_active_day"),
        )
    )


def predict_return_probabilities(
    events: Tables, scored_from: datetime, scored_until: datetime
) -> DataFrame:
    """Train on sign-ups before ``scored_from`` and score those from then until ``scored_until``."""
    user_features = materialize(build_first_week_features(events, scored_until))
    is_training = F.col("first_login") < timestamp_literal(scored_from)
    probability = 1 / (1 + F.exp(-_fit_log_odds(user_features.filter(is_training))))
    return user_features.filter(~is_training).select(
        "user_id", "first_login", "came_back", probability.alias("return_probability")
    )


def _fit_log_odds(user_features: DataFrame) -> Column:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    num_retained, num_churned = user_features.agg(
        F.count_if("came_back"), F.count_if(~F.col("came_back"))
    ).first()
    if not num_retained or not num_churned:
        return F.lit(math.log((num_retained + 1) / (num_churned + 1)))
    training_data = VectorAssembler(
        inputCols=_FEATURES, outputCol="features"
    ).transform(user_features.withColumn("label", F.col("came_back").cast("double")))
    model = LogisticRegression(regParam=0.01).fit(training_data)
    # Round to remove floating-point noise caused by the order in which task results are summed.
    weights = model.coefficients.toArray().round(6).tolist()
    terms = (F.col(name) * weight for name, weight in zip(_FEATURES, weights))
    return sum(terms, F.lit(round(model.intercept, 6)))
