"""Month-end snapshots of the lifetime metrics that the dimension overwrites on refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.times import month_start
from adcadence.operators.frames import union_by_name
from adcadence.plans.activity.dimension import COUNTED_INSTRUMENT
from adcadence.plans.activity.events import get_valid_events
from adcadence.sources.schemas import LOGINS, PLAYS, Tables


def build_monthly_snapshots(events: Tables) -> DataFrame:
    """Return each user's lifetime metrics as of the end of every month in which they were active.

    Cumulative distinct counts are computed as running sums by counting each value in the month it
    first appears, so the window processes only one row per user and month.
    """
    valid_events = get_valid_events(events).withColumn("month", month_start("event_at"))
    source = F.col("source_table")
    event_time = F.col("event_at")
    activity = valid_events.select(
        "user_id",
        "month",
        F.when(source == LOGINS, event_time).alias("first_login"),
        F.when(source == PLAYS, event_time).alias("first_played_at"),
        F.when(source == PLAYS, F.struct(event_time, "event_id", "song_name")).alias(
            "last_play"
        ),
    )
    counted_challenges = valid_events.filter(F.col("instrument") == COUNTED_INSTRUMENT)
    first_occurrences = [
        _count_first_occurrences(counted_challenges, "event_id", "challenge_times"),
        _count_first_occurrences(valid_events, "song_name", "distinct_songs"),
    ]
    agg_funcs = {
        "first_login": F.min,
        "first_played_at": F.min,
        "last_play": F.max,
        "challenge_times": F.sum,
        "distinct_songs": F.sum,
    }
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return (
        union_by_name([activity, *first_occurrences])
        .groupBy("user_id", "month")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {
                name: func(name).over(cumulative_window)
                for name, func in agg_funcs.items()
            }
        )
        .select(
            "user_id",
            "month",
            "first_login",
            "first_played_at",
            F.col("last_play.event_at").alias("last_played_at"),
            F.col("last_play.song_name").alias("last_played_song_name"),
            F.zeroifnull("challenge_times").alias("challenge_times"),
            F.zeroifnull("distinct_songs").alias("distinct_songs"),
        )
    )


def _count_first_occurrences(
    events: DataFrame, value_column: str, count_column: str
) -> DataFrame:
    """Emit a count of 1 per user and distinct value, in the month the value first appears."""
    return (
        events.filter(F.isnotnull(value_column))
        .groupBy("user_id", value_column)
        .agg(F.min("month").alias("month"))
        .select("user_id", "month", F.lit(1).alias(count_column))
    )
