"""Jobs that fit models on the tables in a data directory and return their predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adcadence.plans.activity.dimension import first_login
from adcadence.plans.ads.reconciled import build_reconciled_metrics
from adcadence.plans.ads.staging import read_staged
from adcadence.plans.ads.versions import get_current_reports
from adcadence.plans.models.attribution_window import estimate_attribution_probabilities
from adcadence.plans.models.click_rate import predict_click_rates
from adcadence.plans.models.forecast import forecast_week
from adcadence.plans.models.recommendations import recommend_songs
from adcadence.plans.models.returning import predict_return_probabilities
from adcadence.plans.models.segments import segment_users
from adcadence.plans.models.signup_response import (
    estimate_experiment_response,
    estimate_signup_response,
)
from adcadence.sources.schemas import (
    CHALLENGES,
    COUNTRY_REPORT,
    EVENT_TABLES,
    LOGINS,
    PLAYS,
    SPEND_EXPERIMENT,
)
from adcadence.sources.tables import read_table, read_tables


def click_rate_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2024, 6, 17)
) -> DataFrame:
    """Predict the click-through rate of recent country report rows from earlier data."""
    current_reports = get_current_reports(read_staged(spark, data_dir, COUNTRY_REPORT))
    return predict_click_rates(current_reports, scored_from)


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 6, 24)
) -> DataFrame:
    """Forecast a week of daily spend per network and country, alongside the actual spend."""
    return forecast_week(build_reconciled_metrics(read_staged(spark, data_dir)), start)


def signup_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each network's spend on sign-ups per country, to guide budgeting."""
    signups = first_login(read_table(spark, data_dir, LOGINS))
    return estimate_signup_response(
        build_reconciled_metrics(read_staged(spark, data_dir)), signups
    )


def spend_experiment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's incremental sign-ups per test market from randomised budgets."""
    return estimate_experiment_response(read_table(spark, data_dir, SPEND_EXPERIMENT))


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = datetime(2024, 4, 1),
    scored_until: datetime = datetime(2024, 6, 3),
) -> DataFrame:
    """Predict from each recent user's first week whether they will play in the next three weeks."""
    events = read_tables(spark, data_dir, EVENT_TABLES)
    return predict_return_probabilities(events, scored_from, scored_until)


def user_segments(
    spark: SparkSession, data_dir: str, count: int = 4, seed: int = 0
) -> DataFrame:
    """Segment users by practice volume, frequency and variety."""
    return segment_users(read_tables(spark, data_dir, EVENT_TABLES), count, seed)


def song_recommendations(
    spark: SparkSession,
    data_dir: str,
    history_until: datetime = datetime(2024, 6, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend unplayed songs to each player based on what similar users play."""
    return recommend_songs(read_table(spark, data_dir, PLAYS), history_until, count)


def attribution_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each play came from the preceding challenge."""
    plays, challenges = read_tables(spark, data_dir, [PLAYS, CHALLENGES]).values()
    return estimate_attribution_probabilities(plays, challenges)
