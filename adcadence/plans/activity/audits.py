"""Data quality checks for the activity dimension and event delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import any_null, true_condition_names
from adcadence.functions.times import day_of
from adcadence.plans.activity.events import union_events, get_distinct_users
from adcadence.sources.schemas import CHALLENGES, PLAYS, RECEIVED_AT, Tables


def find_dimension_violations(dimension: DataFrame, events: Tables) -> DataFrame:
    """Return one row per user and violated rule: nulls, out-of-order events or missing users."""
    active_users = get_distinct_users(
        {name: events[name] for name in (PLAYS, CHALLENGES)}
    )
    in_dimension = F.isnotnull("listed")
    rules = {
        "missing_country": in_dimension & F.isnull("country"),
        "missing_first_login": in_dimension & F.isnull("first_login"),
        "play_before_login": F.col("first_played_at") < F.col("first_login"),
        "unnamed_first_song": F.isnotnull("first_played_at")
        & F.isnull("first_song_name"),
        "no_login": ~in_dimension,
    }
    users = dimension.withColumn("listed", F.lit(True)).join(
        active_users, "user_id", "full"
    )
    return users.select("user_id", F.explode(true_condition_names(rules)).alias("rule"))


def audit_delivery(
    events: Tables, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count duplicate, incomplete, late and early rows per table and arrival date."""
    all_events = union_events(events).withColumn("received_day", day_of(RECEIVED_AT))
    group_keys = ["source_table", "received_day"]
    dedup_keys = [
        name for name in all_events.columns if name not in (RECEIVED_AT, "received_day")
    ]
    first_arrival_counts = (
        all_events.groupBy(*dedup_keys)
        .agg(F.min("received_day").alias("received_day"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("originals"))
    )
    counts = all_events.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(any_null("user_id", "event_at")).alias("incomplete_rows"),
        F.count_if(F.col(RECEIVED_AT) - F.col("event_at") > F.lit(late_after)).alias(
            "late_rows"
        ),
        F.count_if(F.col(RECEIVED_AT) < F.col("event_at")).alias("early_rows"),
    )
    duplicate_count = (F.col("row_count") - F.zeroifnull("originals")).alias(
        "repeat_rows"
    )
    return counts.join(first_arrival_counts, group_keys, "left").select(
        *group_keys,
        "row_count",
        duplicate_count,
        "incomplete_rows",
        "late_rows",
        "early_rows"
    )
